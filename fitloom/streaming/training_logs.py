"""Streaming jobs that monitor training runs from their logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import finite_or_null, is_finite
from fitloom.operators.run_logs import (
    PREDICTION_KEY,
    STEP_KEY,
    summarize_run_accuracy,
    epoch_accuracy,
)
from fitloom.plans.search_logs import load_photo_labels
from fitloom.runtime import materialize, resolve_output_dir
from fitloom.sizing import broadcast_if_small
from fitloom.sources.results import KeyedTable
from fitloom.sources.tables import stream_table
from fitloom.streaming.micro_batches import (
    process_available_batches,
    deduplicate_stream,
)

RUN_SCHEMA = "run_id bigint, n_epochs bigint, best_epoch int, best_accuracy double, last_accuracy double"


def stream_best_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert each run's best and latest validation accuracy into ``runs``, and per-epoch accuracy into ``epochs``.

    A run's summary is recomputed whenever one of its epochs changes. A running maximum could
    retain an inflated accuracy computed before all of an epoch's predictions had arrived.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_best_accuracy")
    epochs = KeyedTable(
        spark, f"{output_dir}/epochs", ["run_id", "epoch"], newest_by=["total"]
    )
    runs = KeyedTable(
        spark,
        f"{output_dir}/runs",
        ["run_id"],
        newest_by=["batch_id"],
        hidden=["batch_id"],
    )
    predictions = stream_table(
        spark, data_dir, "val_guesses", files_per_trigger
    ).select(*PREDICTION_KEY, "guess")
    labels = load_photo_labels(spark, data_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_predictions = materialize(batch_df)
        # Validation sets are small, so filtering the labels first usually avoids shuffling the full table.
        val_labels = labels.join(
            broadcast_if_small(new_predictions.select("row_id").distinct()),
            "row_id",
            "left_semi",
        )
        new_counts = materialize(
            epoch_accuracy(new_predictions.join(val_labels, "row_id"))
        )
        existing_counts = epochs.read_or_empty(new_counts.schema).join(
            new_counts, ["run_id", "epoch"], "left_semi"
        )
        epochs.upsert(
            _aggregate_accuracy(new_counts.unionByName(existing_counts)), batch_id
        )
        affected_df = epochs.read().join(new_counts, "run_id", "left_semi")
        runs.upsert(
            summarize_run_accuracy(affected_df).withColumn(
                "batch_id", F.lit(batch_id).cast("long")
            ),
            batch_id,
        )

    process_available_batches(
        deduplicate_stream(predictions, PREDICTION_KEY), process_batch, output_dir
    )
    return runs.read_or_empty(RUN_SCHEMA)


def _aggregate_accuracy(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("run_id", "epoch").agg(
        F.sum("correct").alias("correct"), F.sum("total").alias("total")
    )
    return totals_df.withColumn("accuracy", F.col("correct") / F.col("total"))


def stream_loss_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert each run's hourly batch, image and non-finite loss counts and mean finite loss into ``windows``."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_loss_windows")
    windows = KeyedTable(
        spark,
        f"{output_dir}/windows",
        ["run_id", "window_start"],
        newest_by=["n_batches"],
    )
    steps = deduplicate_stream(
        stream_table(spark, data_dir, "step_losses", files_per_trigger), STEP_KEY
    )
    hourly_df = steps.groupBy("run_id", F.window("logged_at", "1 hour")).agg(
        F.count("*").alias("n_batches"),
        F.sum("batch_rows").alias("n_images"),
        F.count_if(~is_finite(F.col("loss"))).alias("n_diverged"),
        F.avg(finite_or_null(F.col("loss"))).alias("mean_loss"),
    )
    updates_df = hourly_df.selectExpr(
        "run_id", "window.start AS window_start", "* EXCEPT (run_id, window)"
    )
    process_available_batches(
        updates_df,
        lambda batch_df, _: windows.upsert(batch_df),
        output_dir,
        mode="update",
    )
    return windows.read_or_empty(updates_df.schema)


JOBS = (stream_best_accuracy, stream_loss_windows)
