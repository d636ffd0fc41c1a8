import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.sql import functions as F

from fitloom.operators.images import (
    channel_moments,
    channels_first,
    sample_augmentations,
    flatten_image,
    random_flip,
    to_unit_range,
)
from fitloom.plans import photos as jobs
from fitloom.sizing import create_local_df
from fitloom.sources.results import ResultTable, read_report
from fitloom.sources.versions import COMMITS_DIR
from tests import brute_force
from tests.helpers import assert_same_rows, columns, rows


@pytest.fixture(scope="module")
def pixels(spark, odd_dir):
    valid_photos = columns(jobs.load_intact_photos(spark, odd_dir))
    return dict(
        zip(valid_photos["row_id"].tolist(), valid_photos["pixels"], strict=True)
    )


def test_random_flip_mirrors_images_and_is_self_inverse(spark, odd_dir, pixels):
    flipped_df = jobs.photo_random_flip(spark, odd_dir)
    for row in flipped_df.collect():
        assert_array_equal(
            row.pixels, brute_force.move(pixels[row.row_id], row.flipped)
        )
    assert_array_equal(
        columns(random_flip(flipped_df, jobs.SEED, 1))["pixels"], list(pixels.values())
    )


def test_random_crop_shifts_and_zero_pads(spark, odd_dir, pixels):
    cropped_rows = jobs.photo_random_crop(spark, odd_dir).collect()
    assert len(cropped_rows) == len(pixels)
    for row in cropped_rows:
        assert_array_equal(
            row.pixels,
            brute_force.move(pixels[row.row_id], False, row.offset_y, row.offset_x),
        )


def test_augmentation_matches_flip_and_crop_jobs_on_train_split(spark, odd_dir, pixels):
    flips = dict(jobs.photo_random_flip(spark, odd_dir).drop("pixels").collect())
    offsets = {
        row[0]: row[1:]
        for row in jobs.photo_random_crop(spark, odd_dir).drop("pixels").collect()
    }
    for row in jobs.photo_augment(spark, odd_dir).collect():
        params = (
            (flips[row.row_id], *offsets[row.row_id])
            if row.split == "train"
            else (False, 4, 4)
        )
        assert (row.flipped, row.offset_y, row.offset_x) == params
        assert_array_equal(
            row.inputs,
            brute_force.normalize(
                brute_force.move(pixels[row.row_id], *params)
            ).ravel(),
        )


def test_augmentations_are_uniform_independent_and_resampled_each_epoch(spark):
    count = 40_000
    first, second = (
        columns(
            spark.range(count).withColumns(sample_augmentations(F.col("id"), 42, epoch))
        )
        for epoch in (1, 2)
    )
    joint_counts = np.bincount(
        81 * first["flipped"] + 9 * first["offset_y"] + first["offset_x"], minlength=162
    )
    assert np.abs(joint_counts - count / 162).max() < 5 * (count / 162) ** 0.5
    assert abs((first["flipped"] == second["flipped"]).mean() - 0.5) < 0.02


def test_tensors_transpose_to_channels_first_and_flatten_in_row_major_order(spark):
    tensor = np.arange(12).reshape(2, 3, 2)
    df = create_local_df(spark, [(tensor.tolist(),)], "t array<array<array<smallint>>>")
    transposed, flattened = df.select(
        channels_first(F.col("t"), 2), flatten_image(F.col("t"))
    ).first()
    assert (transposed, flattened) == (
        tensor.transpose(2, 0, 1).tolist(),
        list(range(12)),
    )


def test_pixels_scale_to_the_unit_range(spark):
    assert spark.range(1).select(to_unit_range(F.lit([0, 51, 255]))).first()[0] == [
        0,
        np.float32(0.2),
        1,
    ]


def test_channel_moments_are_null_for_empty_input(spark):
    assert rows(
        channel_moments(create_local_df(spark, [], "pixels array<smallint>"))
    ) == [(c, 0, None, None) for c in range(3)]


def test_class_balance_matches_stratified_split_counts(spark, odd_dir):
    balance_df = jobs.split_class_balance(spark, odd_dir)
    counts_df = (
        jobs.photo_stratified_split(spark, odd_dir)
        .groupBy("split", "label")
        .agg(F.count("*").alias("n"))
    )
    assert_same_rows(
        balance_df.filter("n > 0").select("split", "label", "n"), counts_df
    )
    assert (
        balance_df.filter("class_name IS NOT NULL AND share = n / split_size").count()
        == 30
    )


def test_restarted_export_rewrites_only_uncommitted_epoch(spark, tiny_dir, tmp_path):
    def get_locations():
        return [
            ResultTable(spark, f"{tmp_path}/epoch_{epoch}").locations()
            for epoch in jobs.EPOCHS
        ]

    baseline = jobs.augmented_batch_export(spark, tiny_dir, str(tmp_path)).toArrow()
    old_locations = get_locations()
    next(tmp_path.glob(f"epoch_3/{COMMITS_DIR}/0*.json")).unlink()
    assert_same_rows(
        jobs.augmented_batch_export(spark, tiny_dir, str(tmp_path)), baseline
    )
    assert [
        old == new for old, new in zip(old_locations, get_locations(), strict=True)
    ] == [True, True, False, True, True]
    expected_df = jobs.photo_augment(spark, tiny_dir, epoch=3).filter("split = 'train'")
    assert_same_rows(
        *(
            df.select("row_id", "inputs")
            for df in (read_report(spark, f"{tmp_path}/epoch_3"), expected_df)
        ),
        0,
    )
