"""Build word vectors by random indexing and pool them into one vector per document.

Based on Kanerva, Kristoferson and Holst (2000). Every word has a fixed, sparse, random *index*
vector. Its *context* vector is the sum of its neighbours' index vectors across the corpus. Words
are hashed into a fixed number of rows, so the table does not grow with the corpus.
"""

import math
import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staffmart.llm.arrays import splitmix64, text_slices
from staffmart.llm.vectors import normalize_rows
from staffmart.llm.words import WHITE_SPACE, Words, split_words

_ROWS = 2**15
_DIMENSIONS = 64
_NONZEROS = 4
POOLED_WIDTH = 2 * _DIMENSIONS + 5

# Treat punctuation runs as separate words and preserve case: both are strong quality signals.
_BYTE_KINDS = bytes(
    0 if byte in WHITE_SPACE else 2 if chr(byte) in string.punctuation else 1
    for byte in range(256)
)


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return each hashed word's index vector concatenated with its context vector from ``text``."""
    dim_cols = [f"d{dimension}" for dimension in range(_DIMENSIONS)]

    def sum_context_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_ROWS * _DIMENSIONS, np.int64)
        nonzeros = _index_nonzeros()
        for texts in (
            batch[0][chunk] for batch in batches for chunk in text_slices(batch[0])
        ):
            words = split_words(texts, _BYTE_KINDS)
            word_ids = _word_row_indices(words)
            bigram_starts = np.flatnonzero(np.diff(words.owners()) == 0)
            left = word_ids[bigram_starts]
            right = word_ids[bigram_starts + 1]
            for word, neighbour in ((left, right), (right, left)):
                for dimensions, signs in nonzeros:
                    np.add.at(
                        sums,
                        word * _DIMENSIONS + dimensions[neighbour],
                        signs[neighbour],
                    )
        sums = sums.reshape(_ROWS, _DIMENSIONS)
        seen_ids = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [seen_ids, *np.ascontiguousarray(sums[seen_ids].T)], ["row", *dim_cols]
        )

    schema = ", ".join(f"{name} long" for name in ["row", *dim_cols])
    partial_sums = docs.select("text").mapInArrow(sum_context_vectors, schema)
    seen_ids, *totals = partial_sums.groupBy("row").sum(*dim_cols).toArrow().columns
    context_vectors = np.zeros((_ROWS, _DIMENSIONS), np.float32)
    context_vectors[seen_ids.to_numpy()] = np.column_stack(totals)

    index_vectors = np.zeros((_ROWS, _DIMENSIONS), np.float32)
    for dimensions, signs in _index_nonzeros():
        index_vectors[np.arange(_ROWS), dimensions] += signs
    return np.hstack([normalize_rows(index_vectors), normalize_rows(context_vectors)])


def pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return one feature vector per text, all zeros for a text with no words.

    Each holds the mean word vector plus five statistics that mean pooling does not expose: the log
    word count, the norm of the mean index vector, and the fractions of words that are distinct,
    that repeat the previous word, and that end a previously seen trigram.
    """
    pooled = np.zeros((len(texts), POOLED_WIDTH), np.float32)
    for chunk in text_slices(texts):
        words = split_words(texts[chunk], _BYTE_KINDS)
        word_ids = _word_row_indices(words)
        for output_row, (start, stop) in zip(
            pooled[chunk], pairwise(words.bounds.tolist())
        ):
            if stop > start:
                output_row[:] = _pool_text(word_ids[start:stop], word_vectors)
    return pooled


def _pool_text(word_ids: np.ndarray, word_vectors: np.ndarray) -> np.ndarray:
    unique_ids, counts = np.unique(word_ids, return_counts=True)
    mean = counts.astype(np.float32) @ word_vectors[unique_ids] / len(word_ids)
    trigrams = np.sort((word_ids[:-2] * _ROWS + word_ids[1:-1]) * _ROWS + word_ids[2:])
    text_stats = [
        math.log(len(word_ids)),
        math.sqrt(mean[:_DIMENSIONS] @ mean[:_DIMENSIONS]),
        len(unique_ids) / len(word_ids),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]) / len(word_ids),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / len(word_ids),
    ]
    return np.concatenate([mean, text_stats])


def _word_row_indices(words: Words) -> np.ndarray:
    return (words.hashes() % np.uint64(_ROWS)).astype(np.int64)


def _index_nonzeros() -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the per-row dimensions and signs for each nonzero entry of the index vectors."""
    random_bits = (splitmix64(np.arange(_NONZEROS * _ROWS)) >> np.uint64(1)).astype(
        np.int64
    )
    return [
        (bits // 2 % _DIMENSIONS, bits % 2 * 2 - 1)
        for bits in random_bits.reshape(_NONZEROS, _ROWS)
    ]
