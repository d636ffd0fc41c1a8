"""Polynomial feature expansion.

Monomials are ordered by degree, then lexicographically by their sorted feature indices, so feature
values 2 and 3 expand to 1, 2, 3, 4, 6, 9 at degree two. Lower-degree expansions are always a prefix.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import comb

import numpy as np
from pyspark.sql import Column

from fitloom.functions.matrices import map_matrix


def count_monomials(n_features: int, degree: int) -> int:
    """Return the number of monomials up to ``degree``, including the constant term."""
    return comb(n_features + degree, degree)


def list_monomials(n_features: int, degree: int) -> list[tuple[int, ...]]:
    """Return each monomial as a tuple of feature indices, starting with the empty tuple for the constant term."""
    return [
        factors
        for d in range(degree + 1)
        for factors in combinations_with_replacement(range(n_features), d)
    ]


def evaluate_monomials(values: np.ndarray, degree: int) -> np.ndarray:
    """Expand a (rows, features) matrix into a (monomials, rows) matrix whose first row is the constant term."""
    n_features = values.shape[1]
    columns = np.ascontiguousarray(values.T)
    terms = np.empty((count_monomials(n_features, degree), len(values)))
    terms[0] = 1.0
    end = 1
    for prev_degree in range(degree):
        prev_end = end
        for feature_idx, column in enumerate(columns):
            # The previous degree ends with exactly those monomials whose feature indices are all >= feature_idx.
            n_terms = comb(n_features - feature_idx - 1 + prev_degree, prev_degree)
            np.multiply(
                terms[prev_end - n_terms : prev_end],
                column,
                out=terms[end : end + n_terms],
            )
            end += n_terms
    return terms


def polynomial_terms(vector: Column, degree: int) -> Column:
    """Expand an array column into all monomials up to ``degree``, excluding the constant term."""

    def expand(values: np.ndarray) -> np.ndarray:
        return evaluate_monomials(values, degree)[1:].T

    return map_matrix(expand, "double", vector, rows=1024)
