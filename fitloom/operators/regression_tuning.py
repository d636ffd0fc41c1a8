"""Tune and compare regression models on a DataFrame with a ``split`` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.cleaning import concat_rows
from fitloom.operators.metrics import fit_report, regression_metrics, validation_curve
from fitloom.operators.neighbors import NeighborRegressor, neighbor_means
from fitloom.operators.polynomial import count_terms, fit_degrees, predictions
from fitloom.operators.selection import leaderboard, preference_order, select_best
from fitloom.operators.splits import TEST, TRAIN, VAL, filter_splits
from fitloom.sizing import repartition_to_cores


def fit_and_predict(estimator: Estimator, df: DataFrame) -> DataFrame:
    """Fit on the training split and predict on the training and validation splits."""
    return estimator.fit(filter_splits(df, TRAIN)).transform(
        filter_splits(df, TRAIN, VAL)
    )


def refit_and_predict(estimator: Estimator, df: DataFrame) -> DataFrame:
    """Refit on the training and validation splits and predict on the test split."""
    return estimator.fit(filter_splits(df, TRAIN, VAL)).transform(
        filter_splits(df, TEST)
    )


def fit_evaluate(estimator: Estimator, df: DataFrame, target: str) -> DataFrame:
    """Report training and validation metrics for any estimator whose model adds a ``predicted`` column."""
    return fit_report(
        fit_and_predict(estimator, df).withColumn("actual", F.col(target))
    )


def degree_sweep(
    df: DataFrame, features: Sequence[str], target: str, degrees: Mapping[int, str]
) -> DataFrame:
    """Compute the polynomial regression validation curve over ``degrees``, a mapping of degree to solver."""
    models = fit_degrees(filter_splits(df, TRAIN), features, target, degrees)
    scored_df = repartition_to_cores(filter_splits(df, TRAIN, VAL)).withColumn(
        "_predictions", predictions(models)
    )
    exploded_df = scored_df.select(
        "split",
        F.col(target).alias("actual"),
        F.posexplode_outer("_predictions").alias("place", "predicted"),
    )
    param_cols = {
        "degree": F.get(F.lit(list(degrees)), "place"),
        "n_terms": F.get(
            F.lit([count_terms(len(features), degree) for degree in degrees]), "place"
        ),
    }
    return validation_curve(exploded_df.withColumns(param_cols), list(param_cols))


def neighbor_count_sweep(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    ks: Sequence[int],
    id_col: str = "row_id",
) -> DataFrame:
    """Compute the k-NN regression validation curve over ``ks`` with a single neighbour search."""
    regressor = NeighborRegressor(features, target, max(ks), id_col)
    neighbors_df = regressor.neighbor_labels(
        filter_splits(df, TRAIN, VAL), filter_splits(df, TRAIN)
    )
    predictions_df = neighbors_df.select(
        "split",
        F.col(target).alias("actual"),
        F.inline_outer(neighbor_means(F.col("labels"), ks)),
    )
    return validation_curve(predictions_df, ["k"])


def select_best_param(curve_df: DataFrame, param_col: str) -> int:
    """Return the hyperparameter value with the lowest ``val_rmse``, breaking ties by smallest value."""
    return select_best(curve_df, "val_rmse", [param_col], maximize=False).first()[
        param_col
    ]


def stack_predictions(
    predictions_by_model: Mapping[str, DataFrame], target: str, id_col: str = "row_id"
) -> DataFrame:
    """Union per-model predictions into columns ``model``, id, ``split``, ``actual`` and ``predicted``."""
    return concat_rows(
        scored_df.select(
            F.lit(name).alias("model"),
            id_col,
            "split",
            F.col(target).alias("actual"),
            "predicted",
        )
        for name, scored_df in predictions_by_model.items()
    )


def compare_regressors(
    predictions_df: DataFrame, preference: Sequence[str]
) -> DataFrame:
    """Evaluate each ``model`` and rank by RMSE, breaking ties by the order in ``preference``."""
    metrics_df = regression_metrics(predictions_df, by=["model"])
    return leaderboard(
        metrics_df, "rmse", [preference_order("model", preference)], maximize=False
    )
