"""Tests for declared table schemas, CSV I/O, result tables and the persisted car table."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fitloom.plans.cars import (
    car_feed_upsert,
    car_table_load,
    load_cars,
    upsert_feed,
    open_car_table,
)
from fitloom.plans.cars_sql import MERGED_CARS
from fitloom.sizing import create_local_df
from fitloom.sources.csv import read_csv, write_csv
from fitloom.sources.files import Folder
from fitloom.sources.results import KeyedTable, ResultTable, read_report
from fitloom.sources.tables import load_table, read_table
from tests.helpers import assert_same_rows, make_data_dir, rows, run_sql
from tests.odd_tables import NAMES


def inject_failure(df):
    return df.withColumn(
        df.columns[0],
        F.when(F.rand() < 2, F.raise_error("stopped")).otherwise(F.col(df.columns[0])),
    )


def test_missing_column_is_named_in_error(spark, tiny_dir, tmp_path):
    features = pq.read_table(f"{tiny_dir}/car_features.parquet").drop_columns("weight")
    with pytest.raises(ValueError, match=r"lacks the declared column\(s\) weight"):
        car_table_load(spark, make_data_dir(tiny_dir, tmp_path, car_features=features))


@pytest.mark.parametrize("files", [1, 30])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, files):
    # These edge-case names are synthetic test data.
    names = [
        *NAMES,
        "\r",
        "\r\n",
        "ends\r",
        " ",
        "\ufeffmark",
        "nul\0byte",
        "\u2028",
        '"?"',
        "\\",
        "\\n",
    ]
    df = create_local_df(
        spark,
        [(name, index, name) for index, name in enumerate(names) if name != "?"],
        "a string, id int, b string",
    )
    write_csv(df.repartition(files), f"{tmp_path}/csv")
    assert_same_rows(load_table(spark, f"{tmp_path}/csv", df.schema, "csv"), df)


def test_read_csv_fails_on_header_schema_mismatch(spark, tmp_path):
    write_csv(
        create_local_df(spark, [(1, 2)], "mpg int, weight int"), f"{tmp_path}/csv"
    )
    with pytest.raises(Exception, match="header does not conform to the schema"):
        read_csv(spark, f"{tmp_path}/csv", "weight int, mpg int").collect()


def test_failed_write_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = ResultTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(spark.range(3))
    initial_locations = table.locations()
    with pytest.raises(Exception, match="stopped"):
        table.replace(inject_failure(spark.range(5)))
    assert table.read().count() == 3
    assert rows(table.replace(table.read().filter("id > 0"))) == [(1,), (2,)]
    assert table.superseded()[:1] == initial_locations
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path))
    for batch_id in (1, 11, 11, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(table.read()) == [(1,), (11,)]


def test_readers_see_only_latest_row_per_key_across_merges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"], merge_width=2)
    reader = ResultTable(spark, tmp_path)
    latest = {}
    for key, version in [(1, 5), (2, None), (1, 3), (2, 0), (3, 1), (1, 6), (3, 2)]:
        table.upsert(create_local_df(spark, [(key, version)], "key int, version int"))
        latest[key] = max(
            latest.get(key), version, key=lambda value: -1 if value is None else value
        )
        assert (
            rows(reader.read())
            == rows(spark.read.parquet(*reader.locations()))
            == sorted(latest.items())
        )
    assert (
        rows(table.compact())
        == rows(spark.read.parquet(*reader.locations()))
        == sorted(latest.items())
    )


def test_upsert_does_not_list_history_or_rewrite_table(spark, tmp_path, monkeypatch):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["id"], ["version"], merge_width=3)

    open_table().replace(spark.range(100).withColumn("version", F.lit(0)))
    (base_location,), table = open_table().locations(), open_table()
    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        for batch_id in [*range(1, 13), 12, 9]:
            table.upsert(
                spark.range(batch_id, batch_id + 1).withColumn(
                    "version", F.lit(batch_id)
                ),
                batch_id,
            )
    assert rows(table.read()) == [(key, key if key <= 12 else 0) for key in range(100)]
    assert base_location not in table.superseded()
    assert len(list(tmp_path.glob("0*"))) == 6


def test_remove_superseded_only_deletes_data_written_by_same_instance(spark, tmp_path):
    ResultTable(spark, str(tmp_path)).replace(spark.range(1))
    table = ResultTable(spark, str(tmp_path))
    initial_locations = table.locations()
    for size in (2, 3):
        table.replace(spark.range(size))
    table.remove_superseded()
    assert (table.superseded(), table.read().count()) == (initial_locations, 3)


def test_stored_car_table_matches_upsert_result(spark, odd_dir, tmp_path):
    merged_df = car_feed_upsert(spark, odd_dir, str(tmp_path))
    table_path = f"{tmp_path}/current_cars"
    assert_same_rows(read_report(spark, table_path), merged_df)
    assert_same_rows(
        spark.read.parquet(*ResultTable(spark, table_path).locations()), merged_df
    )


def test_upsert_feed_handles_out_of_order_replayed_and_failed_batches(
    spark, odd_dir, tmp_path
):
    feed_df = read_table(spark, odd_dir, "car_feed")
    cars_df = load_cars(spark, odd_dir)
    is_recent = F.col("sent_at") >= "2024-03-20 12:00:00"
    table = open_car_table(spark, str(tmp_path), cars_df)
    with pytest.raises(Exception, match="stopped"):
        upsert_feed(table, inject_failure(feed_df))
    assert_same_rows(table.read().select(cars_df.columns), cars_df)
    for batch_df in (
        feed_df.filter(is_recent),
        feed_df.filter(~is_recent),
        feed_df.filter(~is_recent),
    ):
        upsert_feed(open_car_table(spark, str(tmp_path), cars_df), batch_df)
    assert_same_rows(table.read(), run_sql(MERGED_CARS, odd_dir))
