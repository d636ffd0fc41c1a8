"""Tune, compare and test classifiers on a table with a ``split``, a ``label`` and a vector column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.cleaning import concat_rows
from fitloom.operators.linear_classifiers import (
    LOGISTIC,
    SVM,
    LinearClassifier,
    fit_linear_classifiers,
    predictions,
)
from fitloom.operators.metrics import accuracy, confusion_matrix
from fitloom.operators.neighbors import NeighborClassifier, majority_vote
from fitloom.operators.selection import preference_order, mark_best
from fitloom.operators.splits import TEST, TRAIN, VAL, filter_splits
from fitloom.runtime import materialize, run_concurrently
from fitloom.sizing import broadcast_if_small

KNN = "knn"
# This order also breaks ties between model families.
FAMILIES = (LOGISTIC, SVM, KNN)

# Hyperparameter grids for C and k.
PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
NEIGHBOR_COUNTS = (1, 3, 5, 7, 10, 15, 20)


def build_classifier(
    family: str,
    hyperparameter: float,
    features_col: str,
    classes: int = 10,
    recall: float | None = None,
) -> Estimator:
    """Build the estimator for a model family and hyperparameter (C or k). ``recall`` enables approximate neighbor search."""
    if family == KNN:
        return NeighborClassifier(features_col, k=int(hyperparameter), recall=recall)
    return LinearClassifier(family, features_col, hyperparameter, classes=classes)


def predict_linear_grid(
    df: DataFrame,
    features_col: str,
    penalties: Sequence[float] = PENALTIES,
    classes: int = 10,
) -> DataFrame:
    """Return a ``prediction`` per validation row for both linear ``model`` families at every ``setting`` of C."""
    param_grid = [(family, float(c)) for family in (LOGISTIC, SVM) for c in penalties]
    models = fit_linear_classifiers(
        filter_splits(df, TRAIN), features_col, param_grid, classes=classes
    )
    scored = filter_splits(df, VAL).select(
        "label", predictions(models).alias("predictions")
    )
    return scored.select(
        "label", F.posexplode_outer("predictions").alias("place", "prediction")
    ).select(
        F.get(F.lit([family for family, _ in param_grid]), "place").alias("model"),
        F.get(F.lit([c for _, c in param_grid]), "place").alias("setting"),
        F.get(F.lit([model.objective for model in models]), "place").alias("objective"),
        "label",
        "prediction",
    )


def predict_knn_grid(
    df: DataFrame,
    features_col: str,
    k_values: Sequence[int] = NEIGHBOR_COUNTS,
    recall: float | None = None,
) -> DataFrame:
    """Return a majority-vote ``prediction`` per validation row at every ``setting`` of k, using one neighbor search."""
    knn = NeighborClassifier(features_col, k=max(k_values), recall=recall)
    neighbors = knn.neighbor_labels(filter_splits(df, VAL), filter_splits(df, TRAIN))
    return neighbors.select(
        "label", "labels", F.explode(F.lit(list(k_values))).alias("k")
    ).select(
        F.lit(KNN).alias("model"),
        F.col("k").cast("double").alias("setting"),
        F.lit(None).cast("double").alias("objective"),
        "label",
        majority_vote(F.col("labels"), F.col("k"))["label"].alias("prediction"),
    )


def tuning_curves(val_predictions: DataFrame) -> DataFrame:
    """Compute ``val_accuracy`` per model and setting. ``best`` flags each model's highest; ties go to the lowest setting."""
    scores = accuracy(
        val_predictions, by=["model", "setting", "objective"]
    ).withColumnRenamed("accuracy", "val_accuracy")
    return mark_best(scores, "val_accuracy", ["setting"], by=["model"])


@dataclass(frozen=True)
class ClassifierComparison:
    """Validation results for the three model families."""

    curves: DataFrame
    # Each family's best setting and accuracy; ``selected`` flags the best model overall.
    winners: DataFrame
    # The confusion matrix for each row of ``winners``.
    confusion: DataFrame


def compare_classifiers(
    df: DataFrame,
    features_col: str,
    penalties: Sequence[float] = PENALTIES,
    k_values: Sequence[int] = NEIGHBOR_COUNTS,
    classes: int = 10,
    recall: float | None = None,
) -> ClassifierComparison:
    """Tune all model families and compare the best of each, reusing the grid search predictions to avoid refitting."""
    grid_searches = {
        "linear": lambda: predict_linear_grid(df, features_col, penalties, classes),
        "neighbors": lambda: predict_knn_grid(df, features_col, k_values, recall),
    }
    val_predictions = materialize(
        concat_rows(run_concurrently(df.sparkSession, grid_searches).values())
    )
    curves = materialize(tuning_curves(val_predictions))
    best_scores = curves.filter("best").select("model", "setting", "val_accuracy")
    best_models = mark_best(
        best_scores,
        "val_accuracy",
        [preference_order("model", FAMILIES)],
        output="selected",
    )
    lookup = broadcast_if_small(best_models)
    return ClassifierComparison(
        curves,
        best_models,
        confusion_matrix(
            val_predictions.join(lookup, ["model", "setting"]), classes, best_models
        ),
    )


def refit_and_test(
    estimator: Estimator, df: DataFrame
) -> tuple[Transformer, DataFrame]:
    """Refit on the training and validation splits; return the model and its test accuracy."""
    model = estimator.fit(filter_splits(df, TRAIN, VAL))
    return model, accuracy(model.transform(filter_splits(df, TEST)))
