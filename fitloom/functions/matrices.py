"""Process array columns as NumPy matrices on the executors.

Spark interprets higher-order array functions element by element. For vectors with thousands of elements,
passing Arrow batches to a vectorized function is several times faster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_ROWS = 256

ELEMENT_TYPES = {
    "smallint": np.int16,
    "int": np.int32,
    "float": np.float32,
    "double": np.float64,
}


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type | None = None
) -> np.ndarray:
    """View a column of equal-length, null-free arrays or byte strings as a matrix with one row per input row."""
    arrays = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if pa.types.is_binary(arrays.type) or pa.types.is_large_binary(arrays.type):
        arrays = _as_byte_lists(arrays)
    values = arrays.flatten()
    if arrays.null_count or values.null_count:
        raise ValueError("Vectors must not be null or hold nulls.")
    widths = np.diff(arrays.offsets.to_numpy())
    width = int(widths.max(initial=0))
    if (widths != width).any():
        raise ValueError("Vectors must all have the same length.")
    return np.asarray(values.to_numpy(), dtype).reshape(len(arrays), width)


def _as_byte_lists(strings: pa.Array) -> pa.Array:
    validity, offsets, data = strings.buffers()
    values = pa.Array.from_buffers(pa.uint8(), len(data), [None, data])
    list_type = pa.list_ if pa.types.is_binary(strings.type) else pa.large_list
    return pa.Array.from_buffers(
        list_type(pa.uint8()),
        len(strings),
        [validity, offsets],
        -1,
        strings.offset,
        [values],
    )


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to a byte string. Values must be between 0 and 255."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(matrix, np.uint8).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy array to an Arrow list array, flattening all axes except the first."""
    width = int(np.prod(matrix.shape[1:]))
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).reshape(-1))


def configure_allocator() -> None:
    """Make the worker's allocator reuse memory from temporary matrices, cutting training step time by a third.

    malloc returns large freed blocks to the OS, causing page faults on the next allocation. Freeing an even
    larger block raises its dynamic mmap threshold and prevents this. The threshold is capped at 32 MiB.
    """
    np.empty(31 << 20, np.uint8)


@contextmanager
def retained_memory() -> Iterator[None]:
    """Retain 270 MiB of freed memory until the context exits, versus up to 62 MiB with ``configure_allocator``.

    malloc only trims the heap above the last live block, so one block stays allocated above a freed region.
    Neither uses physical memory until it is written to.
    """
    configure_allocator()
    blocks = [np.empty(30 << 20, np.uint8) for _ in range(10)]
    del blocks[:-1]
    yield


def split_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``rows`` rows to bound downstream memory usage."""
    configure_allocator()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Regroup batches into chunks of exactly ``rows`` rows; only the last may be shorter."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch) >= (rows_needed := rows - sum(map(len, pending))):
            yield pa.concat_batches([*pending, batch.slice(0, rows_needed)])
            pending, batch = [], batch.slice(rows_needed)
        pending += [batch] * bool(len(batch))
    if pending:
        yield pa.concat_batches(pending)


def map_matrix(
    func: Callable[..., np.ndarray],
    element_type: str,
    vectors: Column,
    *scalars: Column,
    rows: int = CHUNK_ROWS,
) -> Column:
    """Apply ``func(matrix, *scalars)`` to ``rows`` vectors at a time, returning an ``array<element_type>`` column."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        configure_allocator()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start in range(0, len(columns[0]), rows):
                vector_col, *scalar_cols = (
                    column.slice(start, rows) for column in columns
                )
                result = func(
                    to_matrix(vector_col),
                    *(col.to_numpy(zero_copy_only=False) for col in scalar_cols),
                )
                yield from_matrix(np.asarray(result, ELEMENT_TYPES[element_type]))

    apply.__name__ = getattr(func, "__name__", "map_matrix")
    return F.arrow_udf(apply, f"array<{element_type}>")(vectors, *scalars)
