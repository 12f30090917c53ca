"""Word shingle sets and their MinHash signatures."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staffmart.llm.arrays import counts_to_offsets, concat_ranges, splitmix64
from staffmart.llm.words import span_hashes, split_words

MINWISE_TOKENS = 128


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    stops = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
    shingles = span_hashes(words.hashes(), starts, stops)

    offsets = counts_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], np.diff(counts_to_offsets(is_first)[offsets])


def set_digests(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 128-bit digest of each shingle set. Equal sets have equal digests."""
    digests = np.zeros((len(sizes), 2), np.uint64)
    starts = counts_to_offsets(sizes[sizes > 0])[:-1]
    for column, hashes in enumerate((shingles, splitmix64(shingles))):
        digests[sizes > 0, column] = np.add.reduceat(hashes, starts)
    return digests


def minwise_tokens(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash signature, keeping the low 16 bits per permutation."""
    signatures = np.zeros((len(sizes), MINWISE_TOKENS), np.uint16)
    non_empty = np.flatnonzero(sizes)
    hashes32 = shingles.astype(np.uint32)
    starts = counts_to_offsets(sizes[non_empty])[:-1]
    odd_multipliers = splitmix64(np.arange(MINWISE_TOKENS)).astype(
        np.uint32
    ) | np.uint32(1)
    for column, multiplier in enumerate(odd_multipliers):
        signatures[non_empty, column] = np.minimum.reduceat(
            hashes32 * multiplier, starts
        )
    return signatures
