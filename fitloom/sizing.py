"""Size checks. Every collect and broadcast is bounded by a limit defined here or supplied by the caller."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_MODEL_BYTES = 1 << 30


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame that Spark plans as a local relation, for settings or fitted parameters."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it is within the row and byte limits, otherwise return it unchanged for a shuffle join."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def broadcast_model(spark: SparkSession, parameters: object) -> Broadcast:
    """Broadcast model parameters after checking their serialised size. The check does not copy any arrays."""
    buffers: list[pickle.PickleBuffer] = []
    size = len(pickle.dumps(parameters, 5, buffer_callback=buffers.append)) + sum(
        len(buf.raw()) for buf in buffers
    )
    if size > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {size:,} bytes is too large for every task to hold."
        )
    return spark.sparkContext.broadcast(parameters)


def task_count(df: DataFrame) -> int:
    """Return the number of partitions (read tasks) of ``df``, which should be a scan or a checkpoint."""
    return df.rdd.getNumPartitions()


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work.

    An input with enough partitions for at least half the cores, as any large input has, is returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if 2 * task_count(df) < num_cores else df
