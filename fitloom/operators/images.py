"""Validation and transforms for image columns. None of them triggers a shuffle.

An image is a flat array of values from 0 to 255 in channels-first (CHW) order. The
transforms also accept images packed into a binary column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import all_between
from fitloom.functions.draws import random_int_below
from fitloom.functions.matrices import to_binary_array, map_matrix, to_matrix
from fitloom.operators.reduction import aggregate_rows
from fitloom.sizing import create_local_df

MAX_PIXEL_VALUE = 255

# Commonly used RGB means and standard deviations for small natural images, on a 0 to 1 scale.
CHANNEL_MEANS = (0.4914, 0.4822, 0.4465)
CHANNEL_DEVIATIONS = (0.2023, 0.1994, 0.2010)

AUGMENTATION_COLUMNS = ("flipped", "offset_y", "offset_x")


@dataclass(frozen=True)
class ImageFormat:
    """Image dimensions, normalisation constants and random crop padding."""

    height: int = 32
    width: int = 32
    means: tuple[float, ...] = CHANNEL_MEANS
    deviations: tuple[float, ...] = CHANNEL_DEVIATIONS
    padding: int = 4

    @classmethod
    def described(cls, fields: dict) -> ImageFormat:
        """Build an ``ImageFormat`` from a dict of fields deserialised from JSON."""
        return cls(
            **fields | {name: tuple(fields[name]) for name in ("means", "deviations")}
        )

    @property
    def channels(self) -> int:
        return len(self.means)

    @property
    def size(self) -> int:
        return self.channels * self.height * self.width

    def unflatten(self, images: np.ndarray) -> np.ndarray:
        return images.reshape(len(images), self.channels, self.height, self.width)

    @cached_property
    def _normalized_levels(self) -> np.ndarray:
        """Lookup table of normalised values by channel and intensity, computed in float64 and cast once to float32."""
        levels = np.arange(MAX_PIXEL_VALUE + 1) / MAX_PIXEL_VALUE
        return (
            (levels - np.array(self.means)[:, None])
            / np.array(self.deviations)[:, None]
        ).astype(np.float32)

    def normalize(self, images: np.ndarray) -> np.ndarray:
        planes = self.unflatten(images)
        return np.stack(
            [
                lookup.take(planes[:, c])
                for c, lookup in enumerate(self._normalized_levels)
            ],
            axis=1,
        )

    def flip(self, images: np.ndarray, flip_mask: np.ndarray) -> np.ndarray:
        planes = self.unflatten(images).copy()
        planes[flip_mask] = planes[flip_mask, :, :, ::-1]
        return planes

    def crop(
        self, images: np.ndarray, offset_y: np.ndarray, offset_x: np.ndarray
    ) -> np.ndarray:
        pad_width = (self.padding, self.padding)
        padded = np.pad(self.unflatten(images), [(0, 0), (0, 0), pad_width, pad_width])
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, (self.height, self.width), axis=(2, 3)
        )
        return windows[np.arange(len(images)), :, offset_y, offset_x]

    def augment(
        self,
        images: np.ndarray,
        flip_mask: np.ndarray,
        offset_y: np.ndarray,
        offset_x: np.ndarray,
    ) -> np.ndarray:
        """Flip, crop, then normalise, so the zero padding becomes ``-mean / std``."""
        return self.normalize(
            self.crop(self.flip(images, flip_mask), offset_y, offset_x)
        )


DEFAULT_IMAGE_FORMAT = ImageFormat()


def is_valid_image(pixels: Column, fmt: ImageFormat = DEFAULT_IMAGE_FORMAT) -> Column:
    """Return true if the pixel array is non-null, has the expected length and contains only in-range values."""
    return (F.size(pixels) == fmt.size) & all_between(pixels, 0, MAX_PIXEL_VALUE)


def image_status(
    pixels: Column,
    label: Column,
    num_classes: int,
    fmt: ImageFormat = DEFAULT_IMAGE_FORMAT,
) -> Column:
    """Return the first validation error for a labelled image, or 'ok'."""
    return (
        F.when(pixels.isNull(), "no_pixels")
        .when(F.size(pixels) != fmt.size, "bad_length")
        .when(~all_between(pixels, 0, MAX_PIXEL_VALUE), "bad_value")
        .when(label.isNull(), "no_label")
        .when(~label.between(0, num_classes - 1), "bad_label")
        .otherwise("ok")
    )


def pack_pixels(df: DataFrame, column: str = "pixels") -> DataFrame:
    """Pack each pixel array into a single binary value, unless the column is already binary.

    Spark decodes, copies and converts arrays element by element but binary values in bulk, so packing
    makes every downstream scan, shuffle and transfer to Python about ten times cheaper.
    """

    @F.arrow_udf("binary")
    def pack(images: pa.Array) -> pa.Array:
        return to_binary_array(to_matrix(images))

    return (
        df
        if dict(df.dtypes)[column] == "binary"
        else df.withColumn(column, pack(column))
    )


def sample_augmentations(
    row_id: Column, seed: int, epoch: int, fmt: ImageFormat = DEFAULT_IMAGE_FORMAT
) -> dict[str, Column]:
    """Sample the flip flag and crop offsets independently. Deterministic for a given row id, seed and epoch."""
    num_offsets = 2 * fmt.padding + 1
    return {
        "flipped": random_int_below(2, row_id, seed, "flip", epoch) == 1,
        "offset_y": random_int_below(num_offsets, row_id, seed, "crop_y", epoch),
        "offset_x": random_int_below(num_offsets, row_id, seed, "crop_x", epoch),
    }


def to_unit_range(pixels: Column) -> Column:
    """Scale pixels to floats from 0 to 1."""

    def scale(images: np.ndarray) -> np.ndarray:
        return images / MAX_PIXEL_VALUE

    return map_matrix(scale, "float", pixels)


def normalize_channels(
    pixels: Column, fmt: ImageFormat = DEFAULT_IMAGE_FORMAT
) -> Column:
    """Scale pixels to [0, 1], then normalise each channel by the format's mean and standard deviation."""

    def normalize(images: np.ndarray) -> np.ndarray:
        return fmt.normalize(images)

    return map_matrix(normalize, "float", pixels)


def random_flip(
    df: DataFrame,
    seed: int,
    epoch: int,
    fmt: ImageFormat = DEFAULT_IMAGE_FORMAT,
    column: str = "pixels",
    id_col: str = "row_id",
) -> DataFrame:
    """Flip each image horizontally with probability 0.5 and record the outcome in ``flipped``."""
    flagged_df = df.withColumn(
        "flipped", sample_augmentations(F.col(id_col), seed, epoch, fmt)["flipped"]
    )
    return flagged_df.withColumn(
        column, map_matrix(fmt.flip, "smallint", F.col(column), F.col("flipped"))
    )


def random_crop(
    df: DataFrame,
    seed: int,
    epoch: int,
    fmt: ImageFormat = DEFAULT_IMAGE_FORMAT,
    column: str = "pixels",
    id_col: str = "row_id",
) -> DataFrame:
    """Zero-pad images and crop them to their original size at a random ``offset_y`` and ``offset_x``."""
    offsets = sample_augmentations(F.col(id_col), seed, epoch, fmt)
    del offsets["flipped"]
    cropped = map_matrix(fmt.crop, "smallint", F.col(column), *map(F.col, offsets))
    return df.withColumns(offsets).withColumn(column, cropped)


def augment(
    df: DataFrame,
    seed: int,
    epoch: int,
    only: Column | None = None,
    fmt: ImageFormat = DEFAULT_IMAGE_FORMAT,
    column: str = "pixels",
    id_col: str = "row_id",
) -> DataFrame:
    """Add the augmented network ``inputs`` for one epoch, along with the augmentation parameters used.

    Rows that do not match the ``only`` predicate, such as held-out rows, are normalised but not augmented.
    """
    params = sample_augmentations(F.col(id_col), seed, epoch, fmt)
    if only is not None:
        identity_params = dict(
            zip(AUGMENTATION_COLUMNS, (False, fmt.padding, fmt.padding), strict=True)
        )
        params = {
            name: F.when(only, param).otherwise(identity_params[name])
            for name, param in params.items()
        }
    inputs = map_matrix(
        fmt.augment, "float", F.col(column), *map(F.col, AUGMENTATION_COLUMNS)
    )
    return df.withColumns(params).withColumn("inputs", inputs)


def channels_first(
    tensor: Column, channels: int = DEFAULT_IMAGE_FORMAT.channels
) -> Column:
    """Transpose a nested array from [row][column][channel] (HWC) to [channel][row][column] (CHW)."""

    def extract_channel(channel: int) -> Column:
        return F.transform(
            tensor, lambda row: F.transform(row, lambda pixel: pixel[channel])
        )

    return F.array(*map(extract_channel, range(channels)))


def flatten_image(tensor: Column) -> Column:
    """Flatten a 3D nested array in row-major order."""
    return F.flatten(F.flatten(tensor))


def channel_moments(
    df: DataFrame, fmt: ImageFormat = DEFAULT_IMAGE_FORMAT, column: str = "pixels"
) -> DataFrame:
    """Compute each channel's mean and population standard deviation over all pixels, on a 0 to 1 scale.

    Tasks build intensity histograms, which are exact and need only 256 counts per channel.
    """
    levels = np.arange(MAX_PIXEL_VALUE + 1) / MAX_PIXEL_VALUE

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        planes = fmt.unflatten(to_matrix(batch.column(0)))
        return np.stack(
            [
                np.bincount(planes[:, c].ravel(), minlength=len(levels))
                for c in range(fmt.channels)
            ]
        )

    histograms = aggregate_rows(
        df.select(column), compute_histograms, fmt.channels * len(levels), rows=256
    )
    rows = []
    for channel, frequencies in enumerate(histograms.reshape(fmt.channels, -1)):
        mean = std = None
        if frequencies.any():
            mean = np.average(levels, weights=frequencies)
            std = np.sqrt(np.average((levels - mean) ** 2, weights=frequencies))
        rows.append((channel, int(frequencies.sum()), mean, std))
    return create_local_df(
        df.sparkSession, rows, "channel int, n_values bigint, mean double, std double"
    )
