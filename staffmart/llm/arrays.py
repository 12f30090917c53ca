"""Shared NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2**20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with one SplitMix64 step. The mapping is bijective."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array in which row ``i`` holds the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), pa.array(values)
    )


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row lengths of an Arrow list array with no nulls."""
    return np.asarray(pc.list_flatten(list_array)), np.asarray(
        pc.list_value_length(list_array)
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about 1 MiB to limit memory usage."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0))
    _, starts = np.unique(
        counts_to_offsets(sizes)[:-1] // _SLICE_BYTES, return_index=True
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )
