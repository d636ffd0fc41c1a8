"""k-NN regression and classification. Neighbour lists are sorted, so one search at the largest k covers smaller k."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.operators.features import assemble_vector
from fitloom.operators.neighbors.approximate import with_approximate_neighbors
from fitloom.operators.neighbors.cells import Limits
from fitloom.operators.neighbors.exact import with_neighbors
from fitloom.operators.stages import Learner


def neighbor_mean(labels: Column, k: int | Column) -> Column:
    """Return the unweighted mean of the first ``k`` labels (all of them if fewer), or null if there are none."""
    top_k_labels = F.slice(labels, 1, k)
    return F.try_divide(
        F.aggregate(top_k_labels, F.lit(0.0), lambda acc, label: acc + label),
        F.size(top_k_labels),
    )


def neighbor_means(labels: Column, k_values: Sequence[int]) -> Column:
    """Compute ``neighbor_mean`` for all ``k_values`` in one pass, as an array of (``k``, ``predicted``) structs."""

    def append_prefix_sum(prefix_sums: Column, label: Column) -> Column:
        return F.concat(prefix_sums, F.array(F.element_at(prefix_sums, -1) + label))

    def compute_means(prefix_sums: Column) -> Column:
        def compute_mean(k: Column) -> Column:
            count = F.least(k, F.size(prefix_sums) - 1)
            return F.struct(
                k.alias("k"),
                F.try_divide(F.get(prefix_sums, count), count).alias("predicted"),
            )

        return F.transform(F.lit(list(k_values)), compute_mean)

    return F.aggregate(labels, F.array(F.lit(0.0)), append_prefix_sum, compute_means)


def majority_vote(labels: Column, k: int | Column) -> Column:
    """Return a struct of the mode of the first ``k`` labels and its ``votes``, breaking ties by lowest label."""
    top_k_labels = F.slice(labels, 1, k)

    def count_votes(label: Column) -> Column:
        votes = F.size(top_k_labels) - F.size(F.array_remove(top_k_labels, label))
        return F.struct(
            votes.alias("votes"), (-label).alias("precedence"), label.alias("label")
        )

    return F.array_max(F.transform(F.array_distinct(top_k_labels), count_votes))


class NeighborModel(Model):
    """A fitted k-NN model. Its state is the training DataFrame itself, so the model is not saved."""

    def __init__(self, predict: Callable[[DataFrame], DataFrame]):
        super().__init__()
        self._predict = predict

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._predict(dataset)


@dataclass(eq=False)
class NeighborRegressor(Learner):
    """Adds ``predicted``: the mean target of the ``k`` nearest training rows."""

    features: Sequence[str]
    target: str
    k: int = 5
    id_col: str = "row_id"

    def neighbor_labels(self, queries: DataFrame, train: DataFrame) -> DataFrame:
        """Add ``labels``: the targets of the nearest training rows, nearest first."""
        assembled_df, train = (
            df.withColumn("_vector", assemble_vector(self.features))
            for df in (queries, train)
        )
        # Drop features that the vector stores unchanged and restore them afterwards, to avoid shuffling them twice.
        double_cols = {name for name, dtype in queries.dtypes if dtype == "double"} - {
            self.id_col
        }
        packed_cols = {
            name: F.col("_vector")[idx]
            for idx, name in enumerate(self.features)
            if name in double_cols
        }
        neighbors_df = with_neighbors(
            assembled_df.drop(*packed_cols),
            train,
            "_vector",
            self.k,
            self.target,
            self.id_col,
            field="label",
        )
        restored_df = neighbors_df.withColumns(packed_cols).to(
            StructType([*queries.schema, neighbors_df.schema["neighbors"]]).toNullable()
        )
        return restored_df.withColumn("labels", F.col("neighbors")).drop("neighbors")

    def _fit(self, dataset: DataFrame) -> NeighborModel:
        def predict(queries: DataFrame) -> DataFrame:
            neighbors_df = self.neighbor_labels(queries, dataset)
            return neighbors_df.withColumn(
                "predicted", neighbor_mean(F.col("labels"), self.k)
            ).drop("labels")

        return NeighborModel(predict)


@dataclass(eq=False)
class NeighborClassifier(Learner):
    """Adds ``prediction`` and ``votes``: the majority class of the ``k`` nearest training rows.

    The search is exact by default, which for high-dimensional vectors means comparing nearly every pair.
    If ``recall`` is set, the search is approximate and finds about that fraction of the true neighbours.
    """

    vector: str
    label: str = "label"
    k: int = 5
    id_col: str = "row_id"
    places: int = 6
    recall: float | None = None
    limits: Limits = Limits()

    def neighbor_labels(self, queries: DataFrame, train: DataFrame) -> DataFrame:
        """Add ``labels``: the classes of the nearest training rows, nearest first."""
        search_kwargs = {
            "label": self.label,
            "id_col": self.id_col,
            "limits": self.limits,
        }
        if self.recall is None:
            neighbors_df = with_neighbors(
                queries, train, self.vector, self.k, places=self.places, **search_kwargs
            )
        else:
            neighbors_df = with_approximate_neighbors(
                queries, train, self.vector, self.k, self.recall, **search_kwargs
            )
        return neighbors_df.withColumn("labels", F.col("neighbors.label")).drop(
            "neighbors"
        )

    def _fit(self, dataset: DataFrame) -> NeighborModel:
        def predict(queries: DataFrame) -> DataFrame:
            votes_df = self.neighbor_labels(queries, dataset).withColumn(
                "_vote", majority_vote(F.col("labels"), self.k)
            )
            return votes_df.select(
                *queries.columns,
                F.col("_vote.label").alias("prediction"),
                "_vote.votes",
            )

        return NeighborModel(predict)
