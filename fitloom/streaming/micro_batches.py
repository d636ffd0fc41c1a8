"""Shared streaming helpers for processing available micro-batches and deduplicating streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Deduplication state is unbounded, so use RocksDB to keep it on executor disk instead of the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost an extra lookup per row.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def process_available_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on every available micro-batch, checkpointing to ``<output_dir>/checkpoint``.

    After an interruption the last batch is replayed with the same ID, so ``process_batch`` must be idempotent.
    """
    spark = stream.sparkSession

    def process_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE, including skew join handling, so reapply the parent session's setting.
        with _override_conf(
            batch_df.sparkSession, {AQE_ENABLED_KEY: spark.conf.get(AQE_ENABLED_KEY)}
        ):
            process_batch(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch_with_aqe)
        .trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the original values can be restored immediately.
    with _override_conf(
        spark,
        {key: spark.conf.get(key, value) for key, value in STATE_STORE_CONF.items()},
    ):
        query = writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows by ``keys`` over the lifetime of the stream.

    Spark's streaming deduplication has no map-side step, so duplicates are first dropped within
    each Arrow batch. This keeps a heavily duplicated key from overloading one task after the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(
                list(keys), use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].to_numpy())

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        list(keys)
    )
