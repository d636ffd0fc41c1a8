"""Least squares by a distributed QR factorisation (Demmel et al., "Communication-optimal QR", 2012).

Each task reduces its rows to a small triangular R factor, and factors are merged by stacking and
refactorising them, all in a single pass. Unlike the normal equations, this does not square the condition
number, so linearly dependent columns are distinguished from correlated ones and get the minimum-norm solution.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.matrices import to_matrix
from fitloom.operators.features import assemble_vector
from fitloom.operators.reduction import aggregate_rows
from fitloom.operators.stages import Fitted, Learner
from fitloom.sizing import create_local_df

# Relative threshold below which a singular value or a centred column's norm is treated as rounding error.
RANK_TOLERANCE = 1e-12


def compute_r_factor(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    expand: Callable[[np.ndarray], np.ndarray],
    num_terms: int,
) -> np.ndarray:
    """Return the R factor of ``[1, expand(features), target]``, where ``expand`` produces ``num_terms`` columns."""
    width = num_terms + 2

    def factorize_batch(batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch.column(0))
        return _local_r_factor(
            np.column_stack(
                [np.ones(len(values)), expand(values[:, :-1]), values[:, -1]]
            )
        )

    vectors_df = df.select(assemble_vector([*features, target]))
    r_factor = aggregate_rows(
        vectors_df, factorize_batch, width * width, _merge_factors, rows=8192
    ).reshape(width, width)
    if not r_factor[0, 0]:
        raise ValueError("Cannot fit a regression without training rows.")
    return r_factor


def _local_r_factor(matrix: np.ndarray) -> np.ndarray:
    r_factor = np.linalg.qr(matrix, mode="r")
    return np.pad(r_factor, [(0, r_factor.shape[1] - len(r_factor)), (0, 0)])


def _merge_factors(factors: Sequence[np.ndarray]) -> np.ndarray:
    return _local_r_factor(
        np.concatenate(factors).reshape(-1, math.isqrt(factors[0].size))
    )


def solve_factor(r_factor: np.ndarray, num_terms: int, standardize: bool) -> np.ndarray:
    """Solve for the first ``num_terms`` terms of an R factor and return the intercept followed by the weights.

    Rank-deficient systems get the minimum-norm solution, with the norm measured on standardised
    terms if ``standardize`` is set. Constant terms get weight 0.
    """
    means = r_factor[0, 1:] / r_factor[0, 0]
    centred = r_factor[1 : num_terms + 1, 1 : num_terms + 1]
    norms = np.linalg.norm(centred, axis=0)
    non_constant = norms > RANK_TOLERANCE * np.abs(r_factor[0, 1 : num_terms + 1])
    scale = norms[non_constant] if standardize else 1.0
    weights = np.zeros(num_terms)
    weights[non_constant] = (
        np.linalg.lstsq(
            centred[:, non_constant] / scale,
            r_factor[1 : num_terms + 1, -1],
            RANK_TOLERANCE,
        )[0]
        / scale
    )
    return np.concatenate([[means[-1] - means[:num_terms] @ weights], weights])


@dataclass(eq=False)
class LinearModel(Fitted):
    """Adds a ``predicted`` column: the intercept plus the weighted sum of the features."""

    intercept: float
    weights: dict[str, float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return dataset.withColumn("predicted", sum(terms, F.lit(self.intercept)))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", self.intercept), *self.weights.items()]
        return create_local_df(spark, rows, "term string, coefficient double")


@dataclass(eq=False)
class LeastSquares(Learner):
    """Linear regression with an intercept and no regularisation."""

    features: Sequence[str]
    target: str

    def _fit(self, dataset: DataFrame) -> LinearModel:
        num_terms = len(self.features)
        r_factor = compute_r_factor(
            dataset, self.features, self.target, np.asarray, num_terms
        )
        intercept, *weights = solve_factor(
            r_factor, num_terms, standardize=False
        ).tolist()
        return LinearModel(intercept, dict(zip(self.features, weights, strict=True)))
