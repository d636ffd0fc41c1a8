"""Apply stored linear models to the car dataset and evaluate their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import finite_or_null
from fitloom.operators import metrics
from fitloom.operators.pairing import cross_join_entries
from fitloom.operators.selection import leaderboard
from fitloom.operators.splits import TEST, filter_splits
from fitloom.plans.car_design import INPUT_COLUMNS, origin_indicators, split_labelled
from fitloom.plans.cars import TARGET, load_features, load_targets
from fitloom.runtime import materialize
from fitloom.sources.tables import read_table


def apply_linear_models(cars: DataFrame, models: DataFrame) -> DataFrame:
    """Cross join cars with the stored models and add a ``predicted`` column.

    Missing horsepower is imputed with each model's own fill value. The prediction is null if any
    other feature is missing, even one with a zero coefficient, or if the result is not finite.
    """
    joined_df = cross_join_entries(
        origin_indicators().transform(cars), models.drop("model_name")
    )
    imputed_df = joined_df.withColumn(
        "horsepower", F.coalesce("horsepower", "horsepower_fill")
    )
    prediction_expr = F.expr(
        " + ".join(["intercept", *(f"w_{name} * {name}" for name in INPUT_COLUMNS)])
    )
    return imputed_df.withColumn("predicted", finite_or_null(prediction_expr))


def linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mpg for every car with each stored linear model."""
    scored_df = apply_linear_models(
        load_features(spark, data_dir), read_table(spark, data_dir, "linear_models")
    )
    return scored_df.select("model_id", "row_id", "predicted")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared for each stored model on the labelled rows, and rank by RMSE."""
    models = read_table(spark, data_dir, "linear_models")
    cars = load_features(spark, data_dir).join(load_targets(spark, data_dir), "row_id")
    metrics_df = metrics.regression_metrics(
        apply_linear_models(cars, models), actual=TARGET, by=["model_id"]
    )
    all_model_metrics = (
        models.select("model_id", "model_name")
        .join(metrics_df, "model_id", "left")
        .fillna({"n": 0})
    )
    return leaderboard(all_model_metrics, "rmse", ["model_id"], maximize=False)


def prediction_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted vs. actual plot points, metrics and axis bounds for each stored model on the test set."""
    test_targets = filter_splits(split_labelled(load_targets(spark, data_dir)), TEST)
    test_df = materialize(test_targets.join(load_features(spark, data_dir), "row_id"))
    scored_df = apply_linear_models(
        test_df, read_table(spark, data_dir, "linear_models")
    )
    predictions = scored_df.select(
        "model_id", "row_id", F.col(TARGET).alias("actual"), "predicted"
    )
    return metrics.prediction_diagnostics(
        predictions.filter("predicted IS NOT NULL"), by=["model_id"]
    )


JOBS = (linear_score, regression_metrics, prediction_diagnostics)
