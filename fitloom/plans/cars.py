"""Load, audit and maintain the car table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.cleaning import (
    join_on_key,
    lookup_code_names,
    profile_text_columns,
    coerce_numeric,
    concat_rows,
    find_rows_with_nulls,
    replace_sentinels_with_null,
    subset,
)
from fitloom.runtime import materialize, resolve_output_dir
from fitloom.sizing import create_local_df
from fitloom.sources.records import parse_records
from fitloom.sources.results import (
    KeyedTable,
    get_latest_per_key,
    write_report,
    write_reports,
)
from fitloom.sources.tables import read_table

TARGET = "mpg"
TEXT_FEATURES = ("displacement", "horsepower", "weight", "acceleration")
NUMERIC_FEATURES = ("cylinders", *TEXT_FEATURES, "model_year")
FEATURES = (*NUMERIC_FEATURES, "origin")
CAR_VALUE_COLUMNS = (TARGET, *FEATURES, "car_name")

RECORD_SCHEMA = (
    "mpg double, cylinders int, displacement double, horsepower double, weight double, "
    "acceleration double, model_year int, origin int, car_name string"
)

# Maps origin codes to region names.
ORIGIN_NAMES = {1: "American", 2: "European", 3: "Asian"}

# The latest message per car has the greatest sent_at, with ties broken by the highest message_id.
MESSAGE_ORDER = ("sent_at", "message_id")


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_numeric(read_table(spark, data_dir, "car_features"), TEXT_FEATURES)


def load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_numeric(read_table(spark, data_dir, "car_targets"), [TARGET])


def load_features_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join features to targets on ``row_id``, keeping cars with no mpg value."""
    return load_features(spark, data_dir).join(
        load_targets(spark, data_dir), "row_id", "left"
    )


def load_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the name, feature and target tables into one typed row per car."""
    names_df = replace_sentinels_with_null(read_table(spark, data_dir, "car_names"))
    source_dfs = [
        load_targets(spark, data_dir),
        load_features(spark, data_dir),
        names_df,
    ]
    return join_on_key(source_dfs).select("row_id", *CAR_VALUE_COLUMNS)


def build_origin_lookup(spark: SparkSession) -> DataFrame:
    return create_local_df(
        spark, ORIGIN_NAMES.items(), "origin int, origin_name string"
    )


def parse_feed(messages: DataFrame) -> DataFrame:
    """Add each message's ``status`` ('ok', 'no_id' or 'malformed') and, for 'ok' messages, the parsed car fields."""
    has_id = F.col("row_id").isNotNull()
    parsed_df = parse_records(
        messages, F.when(has_id, F.col("csv_line")), RECORD_SCHEMA
    )
    status = (
        F.when(~has_id, "no_id").when(F.col("well_formed"), "ok").otherwise("malformed")
    )
    return parsed_df.select(
        *messages.columns, status.alias("status"), *CAR_VALUE_COLUMNS
    )


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the car feed, deduplicate redelivered messages and parse the result."""
    return parse_feed(read_table(spark, data_dir, "car_feed").distinct())


def accepted(feed: DataFrame) -> DataFrame:
    return feed.filter("status = 'ok'").drop("status", "csv_line")


def get_rejected_messages(feed: DataFrame) -> DataFrame:
    return feed.filter("status != 'ok'").drop(*CAR_VALUE_COLUMNS)


def car_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the three raw tables and write the typed result to ``cars``. Sentinels and invalid numbers become null."""
    return write_report(
        load_cars(spark, data_dir),
        f"{resolve_output_dir(spark, out_dir, 'car_table_load')}/cars",
    )


def car_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the typed car table to the ``cars_csv`` directory as CSV and read it back."""
    folder = resolve_output_dir(spark, out_dir, "car_csv_roundtrip")
    return write_report(load_cars(spark, data_dir), f"{folder}/cars_csv", "csv")


def car_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, sentinel, valid and unparseable values in each numeric column stored as a string."""
    target_profile = profile_text_columns(
        read_table(spark, data_dir, "car_targets"), [TARGET]
    )
    return concat_rows(
        [
            target_profile,
            profile_text_columns(
                read_table(spark, data_dir, "car_features"), TEXT_FEATURES
            ),
        ]
    )


def get_incomplete_cars(cars: DataFrame) -> DataFrame:
    return find_rows_with_nulls(
        cars, show=["row_id", "car_name", "model_year", "horsepower"]
    )


def car_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars with at least one null value after cleaning."""
    return get_incomplete_cars(load_cars(spark, data_dir))


def origin_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to cars with a valid origin code and non-null horsepower, and add the region name."""
    cars = subset(
        load_features_with_target(spark, data_dir),
        F.col("origin").isin(*ORIGIN_NAMES),
        known=["horsepower"],
    )
    enriched_df = lookup_code_names(
        cars, build_origin_lookup(spark), origin_name="origin"
    )
    return enriched_df.select("row_id", "origin", "origin_name", "horsepower", TARGET)


def car_feed_parse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each distinct message once, writing valid records to ``accepted`` and the rest to ``quarantine``."""
    feed = materialize(load_feed(spark, data_dir))
    report_builders = {
        "accepted": lambda: accepted(feed),
        "quarantine": lambda: get_rejected_messages(feed),
    }
    write_reports(
        spark, resolve_output_dir(spark, out_dir, "car_feed_parse"), report_builders
    )
    return feed.drop("csv_line")


def open_car_table(
    spark: SparkSession, path: str, initial_cars: DataFrame
) -> KeyedTable:
    """Open the stored car table, initialising it from ``initial_cars`` if it does not exist.

    Each row stores its source message's ID and timestamp so that an older message cannot overwrite it.
    """
    table = KeyedTable(
        spark, path, keys=["row_id"], newest_by=MESSAGE_ORDER, hidden=["sent_at"]
    )
    if not table.exists():
        null_metadata_cols = {
            "message_id": F.lit(None).cast("long"),
            "sent_at": F.lit(None).cast("timestamp_ntz"),
        }
        table.replace(initial_cars.withColumns(null_metadata_cols))
    return table


def upsert_feed(table: KeyedTable, messages: DataFrame) -> None:
    """Parse and upsert raw messages. They may be out of order, duplicated or split across batches."""
    updates = accepted(parse_feed(messages)).select(
        "row_id", *CAR_VALUE_COLUMNS, "message_id", "sent_at"
    )
    table.upsert(get_latest_per_key(updates, ["row_id"], MESSAGE_ORDER))


def car_feed_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the ``current_cars`` table, keeping the latest record for each car."""
    folder = resolve_output_dir(spark, out_dir, "car_feed_upsert")
    table = open_car_table(spark, f"{folder}/current_cars", load_cars(spark, data_dir))
    upsert_feed(table, read_table(spark, data_dir, "car_feed"))
    return table.read()


JOBS = (
    car_table_load,
    car_csv_roundtrip,
    car_cell_audit,
    car_missing_rows,
    origin_subsets,
    car_feed_parse,
    car_feed_upsert,
)
