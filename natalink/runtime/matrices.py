"""Vectorized NumPy helpers for Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

# Sized so that a chunk's intermediate arrays fit in the CPU cache.
ROWS_PER_CHUNK = 1 << 14


def chunk_slices(n_rows: int) -> Iterator[slice]:
    """Yield consecutive fixed-size slices that cover ``n_rows`` rows."""
    return (
        slice(start, start + ROWS_PER_CHUNK)
        for start in range(0, n_rows, ROWS_PER_CHUNK)
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Call ``take`` without its bounds check, which is much faster. Indices must be valid."""
    return values.take(indices, mode="wrap")


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    if not len(list_array):
        return np.empty((0, 1))
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield each key with its rows. Batches must be sorted by non-negative integer key columns."""

    def iter_runs():
        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy() for name in key_columns])
            starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield tuple(keys[start]), batch.slice(start, end - start)

    return (
        (key, map(itemgetter(1), runs))
        for key, runs in groupby(iter_runs(), itemgetter(0))
    )
