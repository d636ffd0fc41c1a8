"""Streaming jobs for image ingestion and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.images import DEFAULT_IMAGE_FORMAT, is_valid_image
from fitloom.operators.networks.architectures import TwoLayerNet
from fitloom.operators.scoring import classify
from fitloom.plans.network_scoring import load_network
from fitloom.plans.photos import has_valid_label
from fitloom.runtime import materialize, resolve_output_dir
from fitloom.sources.batch_files import decode_files, inspect_files
from fitloom.sources.results import ResultTable
from fitloom.sources.tables import stream_table
from fitloom.streaming.micro_batches import (
    process_available_batches,
    deduplicate_stream,
)


def stream_batch_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append images from valid files to ``images`` and record rejected files in ``quarantine``, exactly once."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_batch_ingest")
    images = ResultTable(spark, f"{output_dir}/images")
    quarantine = ResultTable(spark, f"{output_dir}/quarantine")
    file_stream = stream_table(spark, data_dir, "batch_files", files_per_trigger).drop(
        "written_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = materialize(batch_df)
        images.append(decode_files(files), batch_id)
        quarantine.append(
            inspect_files(files).filter("status != 'ok'").drop("n_images"), batch_id
        )

    process_available_batches(
        deduplicate_stream(file_stream, ["file_id"]), process_batch, output_dir
    )
    return images.read_or_empty(decode_files(file_stream).schema)


def _count_photos_by_batch(photos: DataFrame) -> DataFrame:
    is_valid = F.col("whole")
    return photos.groupBy("batch_name").agg(
        F.count("*").alias("n_photos"),
        F.count_if(is_valid).alias("n_scored"),
        F.count_if(is_valid & has_valid_label()).alias("n_labelled"),
        F.count_if(is_valid & (F.col("prediction") == F.col("label"))).alias(
            "n_correct"
        ),
    )


def stream_photo_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Classify photos with the stored two-layer network and track running accuracy per ``batch_name``.

    Predictions for valid photos are appended to ``predictions``. Each micro-batch's counts are appended
    to ``tallies`` and summed on read, so no streaming state is needed.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_photo_scoring")
    predictions = ResultTable(spark, f"{output_dir}/predictions")
    counts = ResultTable(spark, f"{output_dir}/tallies")
    photos = stream_table(spark, data_dir, "photos", files_per_trigger).withColumn(
        "whole", is_valid_image(F.col("pixels"))
    )
    # Invalid photos must still be counted. Substitute a black image so all rows are processed in a single pass.
    placeholder = F.array_repeat(F.lit(0).cast("short"), DEFAULT_IMAGE_FORMAT.size)
    input_df = photos.withColumn(
        "pixels", F.when(F.col("whole"), F.col("pixels")).otherwise(placeholder)
    )
    scored_df = classify(input_df, *load_network(spark, data_dir, TwoLayerNet)).drop(
        "pixels"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        predictions.append(batch_df.filter("whole").drop("whole"), batch_id)
        counts.append(_count_photos_by_batch(batch_df), batch_id)

    process_available_batches(scored_df, process_batch, output_dir)
    counts_df = counts.read_or_empty(_count_photos_by_batch(scored_df).schema)
    totals_df = counts_df.groupBy("batch_name").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )
    return totals_df.withColumn("accuracy", F.try_divide("n_correct", "n_labelled"))


JOBS = (stream_batch_ingest, stream_photo_scoring)
