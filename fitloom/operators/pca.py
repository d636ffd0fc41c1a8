"""Principal component analysis (PCA) of standardised vectors.

Standardisation is fused into the fit and the projection, so the wide intermediate table of doubles is
never materialised. MLlib's PCA does not centre what it projects and leaves component signs arbitrary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.matrices import map_matrix, to_matrix
from fitloom.operators.reduction import aggregate_rows
from fitloom.operators.stages import Fitted, Learner
from fitloom.operators.vectors import (
    STD_EPSILON,
    VectorStandardizer,
    get_reference_vector,
)
from fitloom.sizing import create_local_df

VARIANCE_SCHEMA = "component int, ratio double, cumulative double"

# Components with a smaller explained variance ratio are rounding noise.
MIN_VARIANCE_RATIO = 1e-9
MAX_EXACT_DIM = 8_192
_STRIP_SIZE = 256
_KRYLOV_BLOCK_SIZE = 16


@dataclass(eq=False)
class PCAModel(Fitted):
    """Adds ``output``: the projection of ``(column - mean) / scale`` onto the rows of ``axes``."""

    column: str
    output: str
    mean: np.ndarray
    scale: np.ndarray
    axes: np.ndarray
    ratios: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        mean = self.mean
        weights = (self.axes / self.scale).T

        def project(vectors: np.ndarray) -> np.ndarray:
            return (vectors - mean) @ weights

        return dataset.withColumn(
            self.output, map_matrix(project, "double", F.col(self.column))
        )

    def explained_variance(
        self, spark: SparkSession, with_axes: bool = False
    ) -> DataFrame:
        """Return each ``component``'s explained variance ``ratio`` and the ``cumulative`` ratio."""
        columns = [range(1, len(self.ratios) + 1), self.ratios, self.ratios.cumsum()]
        schema = VARIANCE_SCHEMA
        if with_axes:
            columns = [*columns, self.axes]
            schema = f"{schema}, axis array<double>"
        return create_local_df(spark, zip(*columns, strict=True), schema)


@dataclass(eq=False)
class ExactPCA(Learner):
    """Exact PCA from the covariance matrix, which is aggregated in a single pass."""

    column: str
    count: int = 100
    output: str = "coords"

    def _fit(self, dataset: DataFrame) -> PCAModel:
        mean, covariance = _mean_and_covariance(dataset.select(self.column))
        std = np.sqrt(np.maximum(covariance.diagonal(), 0.0))
        scale = std + STD_EPSILON
        covariance /= scale
        covariance /= scale[:, None]
        variances, components = _leading_eigenvectors(covariance, self.count)
        components_and_ratios = _select_top_components(
            variances, components * (std > 0), covariance.trace(), self.count
        )
        return PCAModel(self.column, self.output, mean, scale, *components_and_ratios)


@dataclass(eq=False)
class RandomizedPCA(Learner):
    """Approximate PCA without a covariance matrix (Musco and Musco, "Randomized block Krylov methods", 2015).

    Each pass multiplies a small block of vectors by the data, so a task's work and result size are linear
    rather than quadratic in the dimension. Iteration stops once no cumulative variance improves by more
    than the relative ``tolerance``. The reported variances are exact for the returned components.
    """

    column: str
    count: int = 100
    output: str = "coords"
    tolerance: float = 0.004
    seed: int = 42

    def _fit(self, dataset: DataFrame) -> PCAModel:
        vectors_df = dataset.select(self.column)
        scaler = VectorStandardizer(self.column).fit(vectors_df)
        mean = scaler.mean
        scale = scaler.deviation + STD_EPSILON
        has_variance = scaler.deviation > 0

        def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
            weights = block / scale

            def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
                centred = to_matrix(batch.column(0)) - mean
                return (weights @ centred.T) @ centred

            product = aggregate_rows(vectors_df, multiply_batch, block.size, rows=256)
            return product.reshape(block.shape) / (scale * scaler.rows)

        total_variance = float(((scaler.deviation / scale) ** 2).sum())
        cumulative = 0.0
        for basis, products in _iter_krylov_subspaces(
            multiply_by_covariance, len(mean), self.count + self.count // 4, self.seed
        ):
            variances, rotation = _rayleigh_ritz(basis, products, self.count)
            previous = cumulative
            cumulative = variances.cumsum()
            if (cumulative - previous <= self.tolerance * cumulative).all():
                break
        components = rotation @ basis
        return PCAModel(
            self.column,
            self.output,
            mean,
            scale,
            *_select_top_components(
                variances, components * has_variance, total_variance, self.count
            ),
        )


def _mean_and_covariance(vectors_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    reference = get_reference_vector(vectors_df)
    dim = len(reference) + 1
    if dim > MAX_EXACT_DIM + 1:
        raise ValueError(
            f"Exact axes need vectors of at most {MAX_EXACT_DIM:,} entries; use ApproximateAxes."
        )
    # The matrix is symmetric, so tasks send only the row strips that cover its upper triangle.
    starts = range(0, dim, _STRIP_SIZE)
    ends = np.cumsum(
        [min(_STRIP_SIZE, dim - start) * (dim - start) for start in starts]
    )

    def sum_products(batch: pa.RecordBatch) -> np.ndarray:
        # Append a column of ones so that the Gram matrix also holds the column sums and row count.
        values = np.ones((batch.num_rows, dim))
        sums = np.empty(ends[-1])
        np.subtract(to_matrix(batch.column(0)), reference, out=values[:, :-1])
        for start, strip in zip(starts, np.split(sums, ends[:-1]), strict=True):
            np.matmul(
                values[:, start : start + _STRIP_SIZE].T,
                values[:, start:],
                out=strip.reshape(-1, dim - start),
            )
        return sums

    sums = aggregate_rows(vectors_df, sum_products, int(ends[-1]), rows=1024)
    moments = np.empty((dim, dim))
    for start, strip in zip(starts, np.split(sums / sums[-1], ends[:-1]), strict=True):
        strip_rows = strip.reshape(-1, dim - start)
        moments[start : start + _STRIP_SIZE, start:] = strip_rows
        moments[start:, start : start + _STRIP_SIZE] = strip_rows.T
    mean_offset = moments[-1, :-1]
    return reference + mean_offset, moments[:-1, :-1] - np.outer(
        mean_offset, mean_offset
    )


def _leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest eigenvalues of a symmetric matrix and their eigenvectors as rows, to full precision.

    Block Krylov iteration finds a few eigenpairs out of thousands about eight times faster than a full
    decomposition, which is the fallback for slow convergence or multiplicities that may exceed the block size.
    """
    for basis, products in _iter_krylov_subspaces(
        lambda block: block @ matrix, len(matrix), _KRYLOV_BLOCK_SIZE, seed=0
    ):
        if 3 * len(basis) > len(matrix):
            break
        if len(basis) >= 4 * k and len(basis) % (8 * _KRYLOV_BLOCK_SIZE) == 0:
            eigvals, rotation = _rayleigh_ritz(basis, products, k)
            eigvecs = rotation @ basis
            if (
                np.linalg.norm(
                    rotation @ products - eigvals[:, None] * eigvecs, axis=1
                ).max()
                <= 1e-13 * eigvals[0]
            ):
                nonzero = eigvals[eigvals > 1e-12 * eigvals[0]]
                if np.isclose(
                    nonzero[_KRYLOV_BLOCK_SIZE - 1 :],
                    nonzero[: 1 - _KRYLOV_BLOCK_SIZE],
                    rtol=1e-6,
                    atol=0,
                ).any():
                    break
                return eigvals, eigvecs
    eigvals, eigvecs = np.linalg.eigh(matrix)
    return eigvals[::-1], eigvecs.T[::-1]


def _iter_krylov_subspaces(
    multiply: Callable[[np.ndarray], np.ndarray], dim: int, block_size: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grow an orthonormal Krylov basis from a random block, yielding its rows and their products with the matrix."""
    random = np.random.default_rng(seed)
    basis = np.empty((0, dim))
    products = np.empty((0, dim))
    block = np.zeros((block_size, dim))
    while len(basis) < dim:
        block = block[: dim - len(basis)]
        new_vectors, residual_norms = _orthonormalize(block, basis)
        is_dependent = residual_norms <= 1e-14 * np.linalg.norm(block)
        new_vectors[is_dependent] = random.standard_normal((is_dependent.sum(), dim))
        # Reorthogonalising also removes the rounding error left along earlier basis vectors.
        new_vectors, _ = _orthonormalize(new_vectors, basis)
        block = multiply(new_vectors)
        basis = np.vstack([basis, new_vectors])
        products = np.vstack([products, block])
        yield basis, products


def _orthonormalize(
    block: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormalise each row against the basis and preceding rows; return the rows and their residual norms."""
    q, r = np.linalg.qr((block - (block @ basis.T) @ basis).T)
    return q.T, np.abs(r.diagonal())


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` Ritz values (variances) of a subspace and their vectors' coordinates in ``basis``."""
    variances, rotation = np.linalg.eigh(products @ basis.T)
    return variances[::-1][:k], rotation.T[::-1][:k]


def _select_top_components(
    variances: np.ndarray, components: np.ndarray, total_variance: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` non-negligible components, each with its largest loading positive, and variance ratios."""
    num_components = (
        int(np.count_nonzero(variances[:k] >= MIN_VARIANCE_RATIO * total_variance))
        if total_variance > 0
        else 0
    )
    components = components[:num_components]
    magnitudes = np.abs(components)
    # Treat loadings that differ only by rounding as ties; the first one determines the sign.
    max_indices = (
        magnitudes >= magnitudes.max(axis=1, keepdims=True) * (1 - 1e-10)
    ).argmax(axis=1)
    return (
        components
        * np.sign(components[np.arange(num_components), max_indices])[:, None],
        variances[:num_components] / total_variance,
    )
