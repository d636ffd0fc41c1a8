"""Test the on-disk size of wide results written to Parquet."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from fitloom.plans.photo_vectors import pixel_standardize
from fitloom.runtime import increase_parquet_dictionary_size
from tests.helpers import make_data_dir

PAGE_SIZES = ("parquet.dictionary.page.size", "parquet.page.size")


@pytest.fixture(autouse=True)
def default_page_sizes(spark):
    def reset_page_sizes():
        for key in PAGE_SIZES:
            spark.conf.unset(key)

    reset_page_sizes()
    yield
    reset_page_sizes()


def test_standardized_pixels_are_dictionary_encoded_losslessly(
    spark, tiny_dir, tmp_path
):
    # Random noise covers every intensity at every position, the worst case for dictionary encoding.
    pixels = np.random.default_rng(0).integers(0, 256, (1500, 3072), np.int16)
    photos = [
        (row_id, "data_batch_1", image, row_id % 10)
        for row_id, image in enumerate(pixels)
    ]
    result_df = pixel_standardize(
        spark, make_data_dir(tiny_dir, tmp_path, photos=photos)
    )
    result_df.coalesce(1).write.parquet(str(tmp_path / "result"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "result").glob("*.parquet"))
        < 5 * pixels.size
    )

    saved_table = pq.read_table(tmp_path / "result").sort_by("row_id")
    train_pixels = pixels[saved_table["split"].to_numpy() == "train"]
    expected = (pixels - train_pixels.mean(axis=0)) / (train_pixels.std(axis=0) + 1e-8)
    assert np.abs(np.stack(saved_table["features"].to_numpy()) - expected).max() < 1e-12


def test_preserves_user_configured_page_sizes(spark):
    spark.conf.set("parquet.page.size", "4096")
    increase_parquet_dictionary_size(spark, 1 << 20)
    assert [spark.conf.get(key, None) for key in PAGE_SIZES] == [None, "4096"]
