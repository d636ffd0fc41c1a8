"""CSV reader and writer with shared options for lossless round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MISSING_MARKER = "?"

# Multiline CSV files are not splittable across tasks, so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": MISSING_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files to a new directory, each with a header row and ``?`` for nulls."""
    writer = df.write.options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: str | StructType
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on any header or record that does not match it."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path)
