"""Tree aggregation of matrix-valued state, such as Gram matrices, gradients and network weights.

Each task reduces its rows to one partial aggregate whose size depends only on the model. Partials
are serialised as binary rows and tree-reduced in small groups until few enough remain to collect.
They are always merged in source order, so the summation order is the same on every run.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.matrices import split_batches
from fitloom.runtime import materialize
from fitloom.sizing import task_count

MergeFn = Callable[[Sequence[np.ndarray]], np.ndarray]

# Each row holds one chunk of a source's partial aggregate for one result.
PARTIAL_SCHEMA = "result int, piece int, source long, payload binary"
_ARROW_SCHEMA = pa.schema(
    {
        "result": pa.int32(),
        "piece": pa.int32(),
        "source": pa.int64(),
        "payload": pa.binary(),
    }
)

CHUNK_BYTES = 1 << 20
FAN_IN = 32
# Target average input size per merge task.
MERGE_TASK_BYTES = 64 << 20
# Partials are merged on the executors until one source remains or their total size is within this limit.
COLLECT_BYTES = 80 << 20
PORTION_BYTES = 96 << 20
# Coalesce inputs with more partitions than this, so partials stay small relative to the input.
MAX_SOURCES = 16_384
_ALL_SOURCES = 2**63


def add(arrays: Sequence[np.ndarray]) -> np.ndarray:
    total = arrays[0].copy()
    for array in arrays[1:]:
        total += array
    return total


def encode_partial(
    values: np.ndarray, source_id: int, result: int = 0, divisible: bool = True
) -> Iterator[pa.RecordBatch]:
    """Serialise a partial aggregate. If ``divisible`` (merged element-wise), chunk it for parallel merging."""
    flat_values = np.ascontiguousarray(values).reshape(-1)
    num_chunks = math.ceil(flat_values.nbytes / CHUNK_BYTES) if divisible else 1
    for chunk_id, chunk in enumerate(np.array_split(flat_values, max(num_chunks, 1))):
        yield _encode_chunk(result, chunk_id, source_id, chunk)


def merge_partials(
    partials_df: DataFrame,
    num_sources: int,
    bytes_per_source: int,
    merge_fn: MergeFn = add,
    dtype: type = np.float64,
    collect_bytes: int = COLLECT_BYTES,
) -> dict[int, np.ndarray]:
    """Merge the partials of sources ``0 .. num_sources - 1`` into one flat array per result."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_key, merged in _merge_consecutive(batches, FAN_IN, merge_fn, dtype):
            yield _encode_chunk(*group_key, merged)

    num_cores = partials_df.sparkSession.sparkContext.defaultParallelism
    while num_sources > FAN_IN**2 or (
        num_sources > 1 and num_sources * bytes_per_source > collect_bytes
    ):
        num_partitions = max(
            min(num_cores, FAN_IN),
            math.ceil(num_sources * bytes_per_source / MERGE_TASK_BYTES),
        )
        repartitioned_df = partials_df.repartition(
            num_partitions, "result", "piece", F.expr(f"source DIV {FAN_IN}")
        )
        partials_df = repartitioned_df.mapInArrow(merge_partition, PARTIAL_SCHEMA)
        num_sources = math.ceil(num_sources / FAN_IN)

    collected = _collect_in_batches(
        partials_df, math.ceil(bytes_per_source / PORTION_BYTES)
    )
    chunks_by_result: dict[int, list[np.ndarray]] = {}
    for (result, *_), merged in _merge_consecutive(
        collected.to_batches(), _ALL_SOURCES, merge_fn, dtype
    ):
        chunks_by_result.setdefault(result, []).append(merged.reshape(-1))
    return {
        result: np.concatenate(chunks) for result, chunks in chunks_by_result.items()
    }


def _merge_consecutive(
    batches: Iterable[pa.RecordBatch], fan_in: int, merge_fn: MergeFn, dtype: type
) -> Iterator[tuple[tuple[int, int, int], np.ndarray]]:
    """Merge each chunk across groups of ``fan_in`` consecutive sources.

    Yields ((result, chunk id, source group), values) in key order.
    """
    rows = [
        row
        for batch in batches
        for row in zip(
            *(column.to_pylist() for column in batch.columns[:3]),
            batch["payload"],
            strict=True,
        )
    ]
    rows.sort(key=lambda row: row[:3])
    for group_key, group_rows in groupby(
        rows, key=lambda row: (row[0], row[1], row[2] // fan_in)
    ):
        yield group_key, merge_fn(
            [np.frombuffer(payload.as_buffer(), dtype) for *_, payload in group_rows]
        )


def _encode_chunk(
    result: int, chunk_id: int, source_id: int, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [[result], [chunk_id], [source_id], [values.tobytes()]], _ARROW_SCHEMA
    )


def _collect_in_batches(partials_df: DataFrame, num_batches: int) -> pa.Table:
    """Collect large results in batches, since the JVM holds several copies of the data during a collect."""
    if num_batches <= 1:
        return partials_df.toArrow()
    materialized_df = materialize(partials_df)
    return pa.concat_tables(
        materialized_df.filter(F.col("piece") % num_batches == batch_id).toArrow()
        for batch_id in range(num_batches)
    )


def aggregate_rows(
    df: DataFrame,
    aggregate_fn: Callable[[pa.RecordBatch], np.ndarray],
    result_size: int,
    merge_fn: MergeFn = add,
    rows: int = 2048,
    use_idle_cores: bool = True,
) -> np.ndarray:
    """Reduce ``df`` to ``result_size`` doubles: apply ``aggregate_fn`` per batch of ``rows`` rows, then ``merge_fn``.

    ``df`` should be a scan or a checkpoint. Empty input returns zeros. Input with few partitions is
    repartitioned to use idle cores, up to the number of partials that can be collected without a merge stage.
    """
    num_partitions = task_count(df)
    target_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        max(1, COLLECT_BYTES // (8 * result_size)),
    )
    if use_idle_cores and 2 * num_partitions <= target_partitions:
        df = df.repartition(target_partitions)
        num_partitions = target_partitions
    elif num_partitions > MAX_SOURCES:
        df = df.coalesce(MAX_SOURCES)
        num_partitions = MAX_SOURCES

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in split_batches(batches, rows):
            partial = np.asarray(aggregate_fn(batch), np.float64).reshape(result_size)
            if acc is None:
                acc = partial
            else:
                acc = (
                    np.add(acc, partial, out=acc)
                    if merge_fn is add
                    else merge_fn([acc, partial]).reshape(result_size)
                )
        if acc is not None:
            yield from encode_partial(
                acc, TaskContext.get().partitionId(), divisible=merge_fn is add
            )

    merged = merge_partials(
        df.mapInArrow(aggregate_partition, PARTIAL_SCHEMA),
        num_partitions,
        8 * result_size,
        merge_fn,
    )
    return merged[0] if merged else np.zeros(result_size)
