"""Ragged arrays in Arrow's layout: a flat NumPy array of values plus ``bounds``, the offsets of the sequences."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

_BLOCK_BYTES = 2 << 20


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks that each hold about 2 MB of ``column``, or a single larger value."""
    for batch in batches:
        block_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy()) // _BLOCK_BYTES
        )
        for start, stop in pairwise(run_bounds(block_ids)):
            yield batch.slice(start, stop - start)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def range_indexes(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the ranges ``[start, start + length)``."""
    bounds = lengths_to_bounds(lengths)
    indexes = np.repeat(starts - bounds[:-1], lengths)
    indexes += np.arange(bounds[-1])
    return indexes


def pack_sequences(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value, which Spark can move without per-element overhead."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_sequences(
    packed: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds packed by :func:`pack_sequences`. The values may share memory with ``packed``."""
    large_binary = packed.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    if isinstance(large_binary, pa.ChunkedArray):
        large_binary = large_binary.combine_chunks()
    if not len(large_binary):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // itemsize,
    )


def gather_sequences(
    entries: pa.Array, indexes: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Look up each sequence of ``indexes`` in ``entries`` and concatenate the results into one binary value."""
    data, entry_bounds = unpack_sequences(entries.take(indexes), np.uint8)
    return pack_sequences(data, entry_bounds[bounds])
