"""Helpers for slicing and converting Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in chunks of roughly this size to limit per-task memory usage.
MAX_CHUNK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n consecutive items to their n + 1 boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal rows."""
    return (
        slice(start, stop)
        for start, stop in pairwise(
            [*find_run_starts(*columns).tolist(), len(columns[0])]
        )
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = MAX_CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split `texts` into chunks, each exceeding `chunk_bytes` by at most its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return iter_runs(lengths_to_offsets(lengths)[:-1] // chunk_bytes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose i-th element is the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
