"""Schemas and readers for the jobs' input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.runtime import ship_package
from fitloom.sources.csv import read_csv

SCHEMAS = {
    "car_names": "row_id bigint, car_name string",
    "car_features": (
        "row_id bigint, cylinders int, displacement string, horsepower string, weight string, "
        "acceleration string, model_year int, origin int"
    ),
    "car_targets": "row_id bigint, mpg string",
    "car_feed": "message_id bigint, row_id bigint, sent_at timestamp_ntz, csv_line string",
    "linear_models": (
        "model_id bigint, model_name string, intercept double, w_cylinders double, w_displacement double, "
        "w_horsepower double, w_weight double, w_acceleration double, w_model_year double, "
        "w_origin_2 double, w_origin_3 double, horsepower_fill double"
    ),
    "photos": "row_id bigint, batch_name string, pixels array<smallint>, label int",
    "batch_files": "file_id bigint, folder string, file_name string, written_at timestamp_ntz, file_bytes binary",
    "batch_meta": "file_name string, file_bytes binary",
    "net_weights": "tensor_name string, shape array<int>, weights array<float>",
    "search_runs": (
        "run_id bigint, study_id bigint, stage string, config_no int, arch string, opt string, lr double, "
        "wd double, dropout double, use_bn boolean, epochs int, started_at timestamp_ntz"
    ),
    "step_losses": "run_id bigint, epoch int, step bigint, batch_rows int, loss float, logged_at timestamp_ntz",
    "val_guesses": "run_id bigint, epoch int, row_id bigint, guess int, logged_at timestamp_ntz",
    "embeddings": "vec_id bigint, embedding array<float>",
    "customer": "c_custkey bigint, c_acctbal double, c_mktsegment string",
    "orders": (
        "o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz, "
        "o_orderpriority string"
    ),
}

BYTES_PER_TRIGGER = 64 << 30


def load_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table with an explicit schema.

    Fails if the files are missing a declared column, which Spark would otherwise silently fill with nulls.
    """
    if file_format == "csv":
        return read_csv(spark, path, schema)
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    actual_cols = spark.read.format(file_format).load(path).columns
    if missing_cols := [
        name for name in expected_schema.names if name not in actual_cols
    ]:
        raise ValueError(
            f"{path} lacks the declared column(s) {', '.join(missing_cols)}."
        )
    return spark.read.schema(expected_schema).format(file_format).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``SCHEMAS`` from ``data_dir``."""
    ship_package(spark)
    return load_table(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table declared in ``SCHEMAS`` as a file stream, limiting the input size of each micro-batch."""
    ship_package(spark)
    rate_limit = (
        {"maxFilesPerTrigger": files_per_trigger}
        if files_per_trigger
        else {"maxBytesPerTrigger": BYTES_PER_TRIGGER}
    )
    # The streaming file source rejects a single file path but accepts a glob that matches one file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**rate_limit)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
