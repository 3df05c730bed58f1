"""Executor-side ragged arrays, stored as flat NumPy values plus row lengths, with conversions to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Bounds memory usage regardless of Spark's batch size.
SLICE_BYTES = 4 << 20
TOKENIZED_SLICE_BYTES = SLICE_BYTES // 2


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row's integer or boolean values. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of a list column, which must not contain nulls."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()


def binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of `values`. Row lengths are in elements, not bytes."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def flatten_binary(
    column: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of a string or binary column viewed as `dtype`. Nulls are empty rows."""
    column = (column.fill_null(b"") if column.null_count else column).cast(
        pa.large_binary()
    )
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of a column, each covering at most `max_bytes` plus one row.

    Arrow's memory pool retains freed memory, so it is explicitly released after each slice.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // max_bytes)
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of the `text` column in each batch."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], max_bytes):
            yield batch[row_slice]
