"""Nearest neighbours by Euclidean distance: exact and approximate search, regression and classification."""

from fitloom.operators.neighbors.approximate import with_approximate_neighbors
from fitloom.operators.neighbors.cells import Limits
from fitloom.operators.neighbors.exact import neighbor_rows, with_neighbors
from fitloom.operators.neighbors.models import (
    NeighborClassifier,
    NeighborRegressor,
    majority_vote,
    neighbor_mean,
    neighbor_means,
)

__all__ = [
    "Limits",
    "NeighborClassifier",
    "NeighborRegressor",
    "majority_vote",
    "neighbor_mean",
    "neighbor_means",
    "neighbor_rows",
    "with_approximate_neighbors",
    "with_neighbors",
]
