"""Vectorised helpers for processing Arrow string arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 24 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row position of each element of a ragged array."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def slice_texts_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Batch whole texts into slices by byte size rather than row count to limit memory use."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer of a string array and the offsets into it."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_arrays(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack numeric arrays into binary values, which Spark transfers much faster than arrays."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_arrays(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and array lengths encoded by :func:`pack_arrays`."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    data, offsets = raw_bytes(packed)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def filter_lists(lists: pa.Array, wanted: np.ndarray) -> pa.ListArray:
    """Filter list elements by ``wanted``, a boolean mask over the flattened values."""
    filtered_offsets = lengths_to_offsets(wanted)[
        lengths_to_offsets(list_lengths(lists))
    ]
    return build_list_array(lists.flatten().filter(wanted), np.diff(filtered_offsets))


def concat_lists(lists: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Concatenate each group of ``counts[i]`` consecutive lists into one list."""
    offsets = lengths_to_offsets(list_lengths(lists))[lengths_to_offsets(counts)]
    return build_list_array(lists.flatten(), np.diff(offsets))


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Split texts on ASCII whitespace and drop empty tokens."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return tokens if non_empty.all() else filter_lists(tokens, non_empty)


def split_words(texts: pa.Array, char_classes: str = r"\pL\pM\pN") -> pa.ListArray:
    """Split texts into lowercase words made up of the given regex character classes."""
    return split_tokens(
        pc.replace_substring_regex(pc.utf8_lower(texts), f"[^{char_classes} ]+", " ")
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each full string, deterministic across processes."""
    data, offsets = raw_bytes(strings)
    lengths = np.diff(offsets)
    block_counts = lengths // 8 + 1
    row_indices, block_indices = ragged_indices(block_counts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    blocks = uint64_windows[offsets[row_indices] + 8 * block_indices]
    blocks &= _LOW_BYTES[np.minimum(lengths[row_indices] - 8 * block_indices, 8)]
    blocks = mix64(blocks + GOLDEN_GAMMA * (block_indices + 1).view(np.uint64))
    return np.add.reduceat(
        blocks, lengths_to_offsets(block_counts)[:-1]
    ) + lengths.astype(np.uint64)


class MemoizedFunction:
    """Apply a function to distinct strings only, caching the results up to a byte limit.

    A full cache evicts its newer half, because frequent words tend to be cached early.
    """

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], limit: int = MAX_CACHE_BYTES
    ):
        self._function, self._limit = function, limit
        self._keys = pa.array([], pa.string())
        self._values = function(self._keys)

    def __call__(self, strings: pa.Array) -> pa.Array:
        values, indices = self.look_up(strings)
        return values.take(indices)

    def look_up(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a lookup table of results and each input string's index into it."""
        n_cached = len(self._keys)
        encoded = pa.concat_arrays(
            [self._keys, strings.cast(pa.string())]
        ).dictionary_encode()
        values = pa.concat_arrays(
            [self._values, self._function(encoded.dictionary[n_cached:])]
        )
        self._keys, self._values = encoded.dictionary, values
        while len(self._keys) and self._keys.nbytes + self._values.nbytes > self._limit:
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        return values, encoded.indices[n_cached:].to_numpy()
