"""Vectorized tokenization of text batches into word offsets and hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staffmart.llm.arrays import counts_to_offsets, concat_ranges, splitmix64

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_SPACE_OR_WORD = bytes(byte not in WHITE_SPACE for byte in range(256))
_TAIL_MASKS = np.array([2 ** (8 * length) - 1 for length in range(9)], np.uint64)
_HASH_BASE = 0xD1342543DE82EF95


class Words(NamedTuple):
    """A tokenized batch of texts. Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``.

    ``text_starts``, ``starts`` and ``ends`` are byte offsets into ``utf8``, the concatenated texts.
    """

    utf8: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processed in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) // 8
        offsets = 8 * concat_ranges(0, chunk_counts)
        remaining = np.repeat(lengths, chunk_counts) - offsets
        uint64_view = np.ndarray(
            len(self.utf8), "<u8", self.utf8 + bytes(8), strides=(1,)
        )
        chunks = (
            uint64_view[np.repeat(self.starts, chunk_counts) + offsets]
            & _TAIL_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            splitmix64(chunks ^ splitmix64(remaining)),
            counts_to_offsets(chunk_counts)[:-1],
        )


def split_words(texts: pa.Array, byte_class_table: bytes = _SPACE_OR_WORD) -> Words:
    """Split texts into runs of the same byte class, skipping class 0. Null texts yield no words."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    utf8 = content[offsets[0] : offsets[-1]].to_pybytes()
    text_starts = offsets - offsets[0]

    byte_classes = np.frombuffer(utf8.translate(byte_class_table), np.uint8)
    is_boundary = np.ones(len(utf8) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    return Words(
        utf8,
        text_starts,
        starts,
        boundaries[word_runs + 1],
        np.searchsorted(starts, text_starts),
    )


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a rolling hash of each word span ``hashes[start:stop]`` in O(1) time per span."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_HASH_BASE), out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[stops] - prefix_sums[starts])
        * powers(pow(_HASH_BASE, -1, 2**64))[starts]
    )
