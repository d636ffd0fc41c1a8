"""Per-dimension standardisation of wide array columns."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.matrices import map_matrix, to_matrix
from fitloom.operators.reduction import aggregate_rows
from fitloom.operators.stages import Fitted, Learner

# Added to each standard deviation to avoid division by zero for constant dimensions.
STD_EPSILON = 1e-8


def get_reference_vector(vectors_df: DataFrame) -> np.ndarray:
    """Return an arbitrary vector from a single-column DataFrame.

    Subtracting it before summing avoids catastrophic cancellation in the variance when the mean is large.
    It also makes constant dimensions exactly zero and keeps integer values integral, so their sums are exact.
    """
    first_row = vectors_df.first()
    if first_row is None:
        raise ValueError("Cannot learn a scaling without training rows.")
    return np.array(list(first_row[0]), np.float64)


def mean_and_std(
    count: float, sums: np.ndarray, sums_of_squares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mean = sums / count
    return mean, np.sqrt(np.maximum(sums_of_squares / count - mean**2, 0.0))


@dataclass(eq=False)
class VectorStandardizerModel(Fitted):
    """Add ``output`` by scaling each dimension of ``column`` as ``(value - mean) / (deviation + 1e-8)``."""

    column: str
    output: str
    rows: int
    mean: np.ndarray
    deviation: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mean = self.mean
        scale = self.deviation + STD_EPSILON

        def standardize(vectors: np.ndarray) -> np.ndarray:
            centred = vectors - mean
            return np.divide(centred, scale, out=centred)

        return dataset.withColumn(
            self.output, map_matrix(standardize, "double", F.col(self.column), rows=64)
        )


@dataclass(eq=False)
class VectorStandardizer(Learner):
    """Fit the per-dimension mean and population standard deviation in one pass, without exploding the arrays."""

    column: str
    output: str = "features"

    def _fit(self, dataset: DataFrame) -> VectorStandardizerModel:
        vectors_df = dataset.select(self.column)
        reference = get_reference_vector(vectors_df)

        def compute_power_sums(batch: pa.RecordBatch) -> np.ndarray:
            shifted = to_matrix(batch.column(0)) - reference
            return np.concatenate(
                [
                    [len(shifted)],
                    shifted.sum(axis=0),
                    np.einsum("rd,rd->d", shifted, shifted),
                ]
            )

        totals = aggregate_rows(
            vectors_df, compute_power_sums, 1 + 2 * len(reference), rows=64
        )
        shifted_mean, std = mean_and_std(totals[0], *np.split(totals[1:], 2))
        return VectorStandardizerModel(
            self.column, self.output, int(totals[0]), reference + shifted_mean, std
        )
