"""Validate, split and transform the decoded photos."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.cleaning import lookup_code_names, concat_rows
from fitloom.operators.images import (
    augment,
    channel_moments,
    image_status,
    is_valid_image,
    normalize_channels,
    pack_pixels,
    random_crop,
    random_flip,
    to_unit_range,
)
from fitloom.operators.metrics import class_balance
from fitloom.operators.ordering import with_row_index
from fitloom.operators.splits import (
    TEST,
    TRAIN,
    assign_batch_ids,
    filter_splits,
    ordered_batches,
    range_split,
    shuffled_batches,
    stratified_split,
    with_epoch_positions,
)
from fitloom.runtime import (
    materialize,
    materialize_parquet,
    resolve_output_dir,
    run_concurrently,
)
from fitloom.sizing import repartition_to_cores
from fitloom.sources.batch_files import read_label_names, infer_subset
from fitloom.sources.results import ResultTable, write_report
from fitloom.sources.tables import read_table

NUM_CLASSES = 10
SEED = 42
BATCH_SIZE = 64
EPOCHS = range(1, 6)


def is_test() -> Column:
    return F.col("subset") == TEST


def has_valid_label() -> Column:
    return F.col("label").between(0, NUM_CLASSES - 1)


def load_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photos").withColumn(
        "subset", infer_subset(F.col("batch_name"))
    )


def load_intact_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load photos with valid pixel data, regardless of label."""
    return (
        load_photos(spark, data_dir)
        .filter(is_valid_image(F.col("pixels")))
        .drop("batch_name")
    )


def load_usable_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load photos with both valid pixel data and a valid label."""
    return load_intact_photos(spark, data_dir).filter(has_valid_label())


def stage_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate photos once and pack the usable ones into a Parquet staging table for jobs that read them repeatedly."""
    return materialize_parquet(
        pack_pixels(repartition_to_cores(load_usable_photos(spark, data_dir)))
    )


def split_by_class(images: DataFrame) -> DataFrame:
    """Split images for the classical models, holding out a stratified 10% of non-test images for validation."""
    return stratified_split(images, "label", fraction=0.1, seed=SEED, is_test=is_test())


def split_by_position(images: DataFrame) -> DataFrame:
    """Split images for the neural networks, holding out the last 2% of non-test images for validation."""
    return range_split(images, train=0.98, is_test=is_test())


def class_name_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the pickled metadata file into class ids and names."""
    return read_label_names(read_table(spark, data_dir, "batch_meta"))


def photo_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each photo's size, pixel values and label. Invalid records are written in full to ``quarantine``."""
    validated = load_photos(spark, data_dir).withColumn(
        "status", image_status(F.col("pixels"), F.col("label"), NUM_CLASSES)
    )
    output_dir = resolve_output_dir(spark, out_dir, "photo_validation")
    quarantine = write_report(
        validated.filter("status != 'ok'"), f"{output_dir}/quarantine"
    )
    # Rows not in quarantine are valid, so joining to it avoids a second scan of the pixel data.
    statuses = validated.select("row_id", "subset").join(
        quarantine.select("row_id", "status"), "row_id", "left"
    )
    return statuses.fillna({"status": "ok"})


def channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-channel statistics over the non-test photos, for use as dataset-specific normalisation constants."""
    return channel_moments(load_intact_photos(spark, data_dir).filter(~is_test()))


def photo_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 10% of the non-test photos for validation, stratified by class."""
    return split_by_class(
        materialize(load_usable_photos(spark, data_dir).drop("pixels"))
    ).select("row_id", "label", "split")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and class distribution of the training, validation and test splits."""
    balance = class_balance(photo_stratified_split(spark, data_dir), NUM_CLASSES)
    with_names = lookup_code_names(
        balance, class_name_read(spark, data_dir), class_name="label"
    )
    return with_names.select("split", "label", "class_name", "n", "split_size", "share")


def _load_split_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_by_position(
        materialize(load_usable_photos(spark, data_dir).select("row_id", "subset"))
    )


def photo_range_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each subset by id, assigning the first 98% of non-test photos to training and the rest to validation."""
    indexed = with_row_index(
        _load_split_ids(spark, data_dir), ["row_id"], within=["subset"]
    )
    return indexed.select("row_id", "position", "split")


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training photos to batches, reshuffling each epoch. Test photos are batched in order as epoch 0."""
    ids = _load_split_ids(spark, data_dir).drop("subset")
    train = shuffled_batches(filter_splits(ids, TRAIN), EPOCHS, BATCH_SIZE, SEED)
    test = ordered_batches(filter_splits(ids, TEST), BATCH_SIZE).withColumn(
        "epoch", F.lit(0)
    )
    return concat_rows([train, test]).select(
        "epoch", "row_id", "split", "position", "batch_id"
    )


def photo_unit_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each intact photo to floats in [0, 1], for models that do their own normalisation."""
    photos = repartition_to_cores(load_intact_photos(spark, data_dir).drop("subset"))
    return photos.select(
        "row_id", "label", to_unit_range(F.col("pixels")).alias("inputs")
    )


def photo_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each intact photo with fixed per-channel constants to produce network inputs."""
    photos = repartition_to_cores(load_intact_photos(spark, data_dir).drop("subset"))
    return photos.select(
        "row_id", "label", normalize_channels(F.col("pixels")).alias("inputs")
    )


def photo_random_flip(spark: SparkSession, data_dir: str, epoch: int = 1) -> DataFrame:
    """Flip each intact photo horizontally with probability 0.5, using a fixed seed for reproducibility."""
    photos = repartition_to_cores(
        load_intact_photos(spark, data_dir).select("row_id", "pixels")
    )
    return random_flip(photos, SEED, epoch).select("row_id", "flipped", "pixels")


def photo_random_crop(spark: SparkSession, data_dir: str, epoch: int = 1) -> DataFrame:
    """Randomly crop each intact photo with four pixels of zero padding, using a fixed seed for reproducibility."""
    photos = repartition_to_cores(
        load_intact_photos(spark, data_dir).select("row_id", "pixels")
    )
    return random_crop(photos, SEED, epoch).select(
        "row_id", "offset_y", "offset_x", "pixels"
    )


def photo_augment(spark: SparkSession, data_dir: str, epoch: int = 1) -> DataFrame:
    """Prepare one epoch's inputs: training photos are flipped, cropped and normalised, the others only normalised."""
    photos = split_by_position(stage_photos(spark, data_dir))
    augmented = augment(photos, SEED, epoch, only=F.col("split") == TRAIN)
    return augmented.select(
        "row_id", "split", "label", "flipped", "offset_y", "offset_x", "inputs"
    )


def augmented_batch_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each epoch's shuffled, augmented training batches to ``epoch_<n>`` and read them back to build a manifest.

    A restarted job skips epochs that have already been written.
    """
    output_dir = resolve_output_dir(spark, out_dir, "augmented_batch_export")
    tables = {
        epoch: ResultTable(spark, f"{output_dir}/epoch_{epoch}") for epoch in EPOCHS
    }
    if pending_epochs := [
        epoch for epoch, table in tables.items() if not table.exists()
    ]:
        train = filter_splits(split_by_position(stage_photos(spark, data_dir)), TRAIN)
        indexed = materialize(with_epoch_positions(train, pending_epochs, SEED))
        run_concurrently(
            spark,
            {
                epoch: partial(_export_epoch, indexed, epoch, tables[epoch])
                for epoch in pending_epochs
            },
        )
    return _build_manifest(concat_rows(table.read() for table in tables.values()))


def _export_epoch(train: DataFrame, epoch: int, table: ResultTable) -> None:
    """Write one epoch's batches, keeping each batch in a single file.

    Augmentation runs after the shuffle because raw pixels are a quarter of the size of the network inputs.
    """
    indexed = train.withColumns(
        {"epoch": F.lit(epoch), "position": F.col("positions")[epoch]}
    )
    ordered = (
        assign_batch_ids(indexed, BATCH_SIZE)
        .repartition("batch_id")
        .sortWithinPartitions("position")
    )
    table.replace(
        augment(ordered, SEED, epoch).select(
            "epoch", "batch_id", "position", "row_id", "label", "inputs"
        )
    )


def _build_manifest(exported: DataFrame) -> DataFrame:
    batches = exported.groupBy("epoch", "batch_id").agg(
        F.sum(F.size(F.array_compact("inputs"))).alias("n_values"),
        F.sort_array(F.collect_list(F.struct("position", "row_id", "label"))).alias(
            "members"
        ),
    )
    return batches.selectExpr(
        "epoch",
        "batch_id",
        "size(members) AS n_images",
        "n_values",
        "members.row_id AS row_ids",
        "members.label AS labels",
    )


JOBS = (
    class_name_read,
    photo_validation,
    channel_statistics,
    photo_stratified_split,
    split_class_balance,
    photo_range_split,
    epoch_batches,
    photo_unit_range,
    photo_normalize,
    photo_random_flip,
    photo_random_crop,
    photo_augment,
    augmented_batch_export,
)
