"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitloom.plans.cars import load_feed, get_rejected_messages
from fitloom.sources.files import Folder
from fitloom.sources.results import ResultTable, read_report
from fitloom.streaming.car_feed import stream_feed_scoring
from fitloom.streaming.car_feed_sql import CURRENT_PREDICTIONS
from fitloom.streaming.images import stream_batch_ingest, stream_photo_scoring
from fitloom.streaming.training_logs import stream_best_accuracy, stream_loss_windows
from fitloom.streaming.training_logs_sql import BEST_AND_LAST_ACCURACY, HOURLY_LOSSES
from tests.helpers import (
    assert_same_rows,
    make_data_dir,
    run_sql,
    session_settings,
    write_part_files,
)


@pytest.fixture
def bumpy_run(spark, odd_dir, tmp_path, monkeypatch):
    """Run a job on empty and then partial input, inject a write failure on the rest, and restart it to completion."""

    def run(job, table_name, writes_before_crash=1):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        table = table.take(np.random.default_rng(1).permutation(table.num_rows))
        data_dir = make_data_dir(odd_dir, tmp_path / "data", **{table_name: []})
        output_dir = str(tmp_path / "out")
        input_dir = tmp_path / "data" / f"{table_name}.parquet"
        split_index = table.num_rows // 3
        assert job(spark, data_dir, output_dir).isEmpty()
        write_part_files(table[:split_index], input_dir, first=1)
        job(spark, data_dir, output_dir)
        write_part_files(table[split_index:], input_dir, pieces=2, first=2)

        allowed_writes = iter(range(writes_before_crash))
        original_write_bytes = Folder.write_bytes

        def failing_write(*args):
            if next(allowed_writes, None) is None:
                raise OSError("storage went away")
            return original_write_bytes(*args)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="storage went away"
        ):
            patch.setattr(Folder, "write_bytes", failing_write)
            job(spark, data_dir, output_dir, files_per_trigger=1)
        return job(spark, data_dir, output_dir, files_per_trigger=1), output_dir

    return run


def assert_stored_rows_equal(expected_df, path):
    spark = expected_df.sparkSession
    assert_same_rows(read_report(spark, path), expected_df)
    assert_same_rows(
        spark.read.parquet(*ResultTable(spark, path).locations()), expected_df
    )


def test_feed_scoring_keeps_prediction_from_latest_message_per_car(
    spark, odd_dir, bumpy_run
):
    predictions_df, output_dir = bumpy_run(stream_feed_scoring, "car_feed")
    assert_same_rows(predictions_df, run_sql(CURRENT_PREDICTIONS, odd_dir))
    assert_stored_rows_equal(predictions_df, f"{output_dir}/predictions")
    assert_stored_rows_equal(
        get_rejected_messages(load_feed(spark, odd_dir)), f"{output_dir}/quarantine"
    )


def test_best_accuracy_discards_stale_partial_epoch_results(odd_dir, bumpy_run):
    runs_df, output_dir = bumpy_run(stream_best_accuracy, "val_guesses")
    assert_same_rows(runs_df, run_sql(BEST_AND_LAST_ACCURACY, odd_dir))
    assert_stored_rows_equal(runs_df, f"{output_dir}/runs")


def test_hourly_windows_ignore_session_time_zone(spark, odd_dir, bumpy_run):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        windows_df, output_dir = bumpy_run(
            stream_loss_windows, "step_losses", writes_before_crash=0
        )
        assert_same_rows(windows_df, run_sql(HOURLY_LOSSES, odd_dir))
        assert_stored_rows_equal(windows_df, f"{output_dir}/windows")
