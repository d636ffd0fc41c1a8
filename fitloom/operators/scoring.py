"""Batch inference on images with a saved network or a custom scoring function."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax
from fitloom.functions.matrices import map_matrix
from fitloom.operators.images import DEFAULT_IMAGE_FORMAT, ImageFormat
from fitloom.operators.networks.architectures import Network
from fitloom.operators.networks.layers import Tensors
from fitloom.sizing import broadcast_model

Parameters = TypeVar("Parameters")


def score_with(
    df: DataFrame,
    score_fn: Callable[[np.ndarray, Parameters], np.ndarray],
    parameters: Parameters,
    num_classes: int = 10,
    image_format: ImageFormat = DEFAULT_IMAGE_FORMAT,
    column: str = "pixels",
    batch_size: int = 64,
) -> DataFrame:
    """Add ``scores``, ``prediction`` and ``top_score`` columns from ``score_fn(inputs, parameters)``.

    ``inputs`` is a batch of normalised images with shape (batch, channels, height, width). ``score_fn``
    must return one row of ``num_classes`` scores per image. Ties resolve to the lowest class index.
    """
    broadcast_params = broadcast_model(df.sparkSession, parameters)

    def score_batch(images: np.ndarray) -> np.ndarray:
        scores = np.asarray(
            score_fn(image_format.normalize(images), broadcast_params.value)
        )
        if scores.shape != (len(images), num_classes):
            raise ValueError(
                f"The scoring function must return one row of {num_classes} scores per image, "
                f"but gave the shape {scores.shape} for {len(images)} images."
            )
        return scores

    scored_df = df.withColumn(
        "scores", map_matrix(score_batch, "double", F.col(column), rows=batch_size)
    )
    return scored_df.withColumns(
        {"prediction": argmax(F.col("scores")), "top_score": F.array_max("scores")}
    )


def classify(
    df: DataFrame, network: Network, tensors: Tensors, column: str = "pixels"
) -> DataFrame:
    """Classify images with the given network and weights. See ``score_with`` for the output columns."""
    network.check(tensors)
    return score_with(
        df, network.scores, tensors, network.classes, network.form, column
    )
