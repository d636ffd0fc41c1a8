"""Polynomial regression: expand the features, standardise the terms and fit by least squares.

The expanded features are never materialised or shuffled; tasks expand a batch of rows and aggregate it immediately.

The caller chooses between two solvers:

* 'qr' gives the exact minimum-norm fit from a triangular factor, whose size is quadratic in the number of terms.
* 'moments' suits thousands of terms. Tasks sum the *distinct* entries of the Gram matrix, which are just the
  monomials up to twice the degree. Eight features at degree 7 have 41 million entries but only 319,770 distinct
  ones, which cuts both the arithmetic per row and the size of a task's result about 65-fold. It standardises
  the features first and adds a small ridge penalty. When the solution is unique, or the features are already
  standardised, it agrees with 'qr' to at least three decimal places; otherwise it picks a different, equally good fit.

The R factor and the Gram matrix also contain those of every lower degree, so a degree sweep takes one pass per solver.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fitloom.functions.matrices import map_matrix, to_matrix
from fitloom.functions.monomials import (
    count_monomials,
    evaluate_monomials,
    list_monomials,
)
from fitloom.operators.features import StandardScaler, assemble_vector
from fitloom.operators.least_squares import (
    RANK_TOLERANCE,
    solve_factor,
    compute_r_factor,
)
from fitloom.operators.reduction import aggregate_rows
from fitloom.operators.stages import Fitted, Learner
from fitloom.runtime import run_concurrently

QR, MOMENTS = "qr", "moments"
MAX_TERMS = 13_000

# Added to the diagonal of the terms' correlation matrix. It is just above rounding error, so it
# selects the minimum-norm solution for linearly dependent terms without otherwise shrinking the fit.
RIDGE = 1e-10
_BLOCK_SIZE = 256


def count_terms(features: int, degree: int) -> int:
    return count_monomials(features, degree) - 1


@dataclass(eq=False)
class PolynomialModel(Fitted):
    """Adds ``predicted``: the dot product of ``coefficients`` and the monomials of ``(features - centre) / scale``."""

    features: list[str]
    degree: int
    coefficients: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("predicted", predictions([self])[0])


@dataclass(eq=False)
class PolynomialRegression(Learner):
    """Least-squares regression on all standardised monomials of the features up to ``degree``."""

    features: Sequence[str]
    target: str
    degree: int
    solver: str = QR

    def _fit(self, dataset: DataFrame) -> PolynomialModel:
        return fit_degrees(
            dataset, self.features, self.target, {self.degree: self.solver}
        )[0]


def fit_degrees(
    df: DataFrame, features: Sequence[str], target: str, solvers: Mapping[int, str]
) -> list[PolynomialModel]:
    """Fit one model for each degree in ``solvers`` with its assigned solver, sharing the passes over ``df``."""
    fit_fns = {QR: _fit_by_qr, MOMENTS: _fit_by_moments}
    degrees = list(solvers)
    if not set(solvers.values()) <= set(fit_fns):
        raise ValueError(f"Unknown solver; choose from {', '.join(fit_fns)}.")
    if min(degrees) < 1 or count_terms(len(features), max(degrees)) > MAX_TERMS:
        raise ValueError(
            f"Degrees must be at least 1 and give at most {MAX_TERMS:,} terms."
        )
    fit_jobs = {
        name: partial(
            fit_fns[name],
            df,
            features,
            target,
            [degree for degree in degrees if solvers[degree] == name],
        )
        for name in set(solvers.values())
    }
    models = [
        model
        for fitted in run_concurrently(df.sparkSession, fit_jobs).values()
        for model in fitted
    ]
    return sorted(models, key=lambda model: degrees.index(model.degree))


def predictions(models: Sequence[PolynomialModel]) -> Column:
    """Return an array column with one prediction per model. All models must use the same features."""
    model_params = []
    for model in models:
        factorization = _factorize_monomials(len(model.features), model.degree)
        weights = np.zeros(factorization.shape)
        weights[factorization.left, factorization.right] = model.coefficients
        model_params.append((model.degree, model.centre, model.scale, weights))

    def predict(values: np.ndarray) -> np.ndarray:
        columns = []
        for degree, centre, scale, weights in model_params:
            left, right = _evaluate_monomial_factors((values - centre) / scale, degree)
            columns.append(np.einsum("tr,tr->r", left, weights @ right))
        return np.column_stack(columns)

    return map_matrix(predict, "double", assemble_vector(models[0].features), rows=512)


def _fit_by_qr(
    df: DataFrame, features: Sequence[str], target: str, degrees: Sequence[int]
) -> list[PolynomialModel]:
    n_features = len(features)
    max_degree = max(degrees)
    r_factor = compute_r_factor(
        df,
        features,
        target,
        lambda x: evaluate_monomials(x, max_degree)[1:].T,
        count_terms(n_features, max_degree),
    )
    fits = {
        degree: solve_factor(
            r_factor, count_terms(n_features, degree), standardize=True
        )
        for degree in degrees
    }
    return [
        PolynomialModel(list(features), *fit, np.zeros(n_features), np.ones(n_features))
        for fit in fits.items()
    ]


@dataclass(frozen=True)
class _MonomialFactorization:
    """Indices that factor each monomial into one over the first half of the features and one over the rest.

    Summing every monomial over the rows then reduces to multiplying two small matrices.
    """

    left: np.ndarray
    right: np.ndarray
    shape: tuple[int, int]


@cache
def _monomial_indices(features: int, degree: int) -> dict[tuple[int, ...], int]:
    return {
        monomial: index
        for index, monomial in enumerate(list_monomials(features, degree))
    }


@cache
def _factorize_monomials(features: int, degree: int) -> _MonomialFactorization:
    n_left = features // 2
    left_indices = _monomial_indices(n_left, degree)
    right_indices = _monomial_indices(features - n_left, degree)
    left, right = [], []
    for monomial in list_monomials(features, degree):
        split_index = bisect_left(monomial, n_left)
        left.append(left_indices[monomial[:split_index]])
        right.append(
            right_indices[
                tuple(
                    feature_index - n_left for feature_index in monomial[split_index:]
                )
            ]
        )
    return _MonomialFactorization(
        np.array(left), np.array(right), (len(left_indices), len(right_indices))
    )


def _evaluate_monomial_factors(
    values: np.ndarray, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    n_left = values.shape[1] // 2
    return evaluate_monomials(values[:, :n_left], degree), evaluate_monomials(
        values[:, n_left:], degree
    )


@cache
def _product_index_table(features: int, degree: int) -> np.ndarray:
    """Return a lookup table from each pair of monomials up to ``degree`` to the index of their product."""
    indices = _monomial_indices(features, 2 * degree)
    monomials = list_monomials(features, degree)
    return np.array(
        [[indices[tuple(sorted(a + b))] for b in monomials] for a in monomials]
    )


def _fit_by_moments(
    df: DataFrame, features: Sequence[str], target: str, degrees: Sequence[int]
) -> list[PolynomialModel]:
    # High powers of standardised features are far less collinear, and span the same polynomials.
    scaler = StandardScaler([*features, target]).fit(df)
    *centre, target_mean = scaler.means.values()
    *scale, target_std = scaler.deviations.values()
    gram, target_moments = _compute_moments(
        scaler.transform(df), features, target, max(degrees)
    )

    means = gram[0].copy()
    variances = gram.diagonal() - means**2
    has_variance = variances > RANK_TOLERANCE * gram.diagonal()
    inv_stds = has_variance / np.sqrt(np.where(has_variance, variances, 1.0))
    for gram_row, mean, inv_std in zip(gram, means, inv_stds, strict=True):
        gram_row -= mean * means
        gram_row *= inv_std * inv_stds
    gram[np.diag_indices_from(gram)] = 1 + RIDGE
    lower = np.linalg.cholesky(gram.T)

    models = []
    for degree in degrees:
        n_monomials = count_monomials(len(features), degree)
        weights = _solve_ridge(
            lower[:n_monomials, :n_monomials], (target_moments * inv_stds)[:n_monomials]
        )
        weights *= inv_stds[:n_monomials] * target_std
        weights[0] = target_mean - means[:n_monomials] @ weights
        models.append(
            PolynomialModel(
                list(features), degree, weights, np.array(centre), np.array(scale)
            )
        )
    return models


def _compute_moments(
    df: DataFrame, features: Sequence[str], target: str, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the monomials' Gram matrix and their cross-moments with the target, averaged over all rows."""
    n_left = len(features) // 2
    n_right = len(features) - n_left
    factorization = _factorize_monomials(len(features), degree)
    # Pair the left monomials of each degree with the right monomials that keep the total within 2 * degree.
    left_ends = [
        count_monomials(n_left, left_degree) for left_degree in range(2 * degree + 1)
    ]
    right_counts = [
        count_monomials(n_right, 2 * degree - left_degree)
        for left_degree in range(2 * degree + 1)
    ]
    degree_blocks = list(zip([0, *left_ends], left_ends, right_counts, strict=False))
    offsets = np.cumsum(
        [0, *(count for start, end, count in degree_blocks for _ in range(start, end))]
    )

    def sum_products(batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch.column(0))
        left, right = _evaluate_monomial_factors(values[:, :-1], 2 * degree)
        sums = [
            left[start:end] @ right[:count].T for start, end, count in degree_blocks
        ]
        sums.append(
            (left[: factorization.shape[0]] * values[:, -1])
            @ right[: factorization.shape[1]].T
        )
        return np.concatenate(sums, axis=None)

    vectors_df = df.select(assemble_vector([*features, target]))
    sums = aggregate_rows(
        vectors_df,
        sum_products,
        int(offsets[-1] + np.prod(factorization.shape)),
        rows=512,
    )
    moments, target_moments = np.split(sums / sums[0], [offsets[-1]])

    left_offsets = offsets[_product_index_table(n_left, degree)][:, factorization.left]
    right_indices = _product_index_table(n_right, degree)[:, factorization.right]
    gram = np.empty((len(factorization.left), len(factorization.left)))
    for gram_row, left, right in zip(
        gram, factorization.left, factorization.right, strict=True
    ):
        gram_row[:] = moments[left_offsets[left] + right_indices[right]]
    return (
        gram,
        target_moments.reshape(factorization.shape)[
            factorization.left, factorization.right
        ],
    )


def _solve_ridge(
    lower: np.ndarray, rhs: np.ndarray, refinements: int = 2
) -> np.ndarray:
    """Solve by blocked forward and back substitution on a Cholesky factor. Each refinement reduces the ridge bias."""
    blocks = [
        slice(start, start + _BLOCK_SIZE) for start in range(0, len(lower), _BLOCK_SIZE)
    ]
    solution = np.zeros(len(lower))
    for _ in range(1 + refinements):
        solution = rhs + RIDGE * solution
        for block in blocks:
            partial_sum = lower[block, : block.start] @ solution[: block.start]
            solution[block] = np.linalg.solve(
                lower[block, block], solution[block] - partial_sum
            )
        for block in reversed(blocks):
            partial_sum = solution[block.stop :] @ lower[block.stop :, block]
            solution[block] = np.linalg.solve(
                lower[block, block].T, solution[block] - partial_sum
            )
    return solution
