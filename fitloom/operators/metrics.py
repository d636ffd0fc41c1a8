"""Regression and classification metrics, computed overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.operators.selection import mark_best
from fitloom.operators.splits import SPLITS, TRAIN, VAL
from fitloom.sizing import broadcast_if_small, create_local_df

SCORE_DECIMALS = 4


def _regression_scores(actual: str, predicted: str) -> list[Column]:
    error = F.col(actual) - F.col(predicted)
    scored_actual = F.when(F.col(predicted).isNotNull(), F.col(actual))
    mse = F.avg(error * error)
    scores = {
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "r2": F.when(
            F.min(scored_actual) < F.max(scored_actual),
            1 - F.try_divide(mse, F.var_pop(scored_actual)),
        ),
    }
    return [
        F.count(error).alias("n"),
        *(F.round(score, SCORE_DECIMALS).alias(name) for name, score in scores.items()),
    ]


def regression_metrics(
    df: DataFrame,
    actual: str = "actual",
    predicted: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``mse``, ``rmse``, ``mae`` and ``r2`` over rows with non-null actual and predicted values.

    Only the final metrics are rounded, to four decimal places. R² uses the mean of the scored rows
    as its baseline and is null if their actual values are constant.
    """
    return df.groupBy(*by).agg(*_regression_scores(actual, predicted))


def add_residuals(
    df: DataFrame, actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """Add ``residual``: actual minus predicted."""
    return df.withColumn("residual", F.col(actual) - F.col(predicted))


def prediction_diagnostics(
    df: DataFrame,
    by: Sequence[str],
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Add each group's RMSE, R² and shared axis bounds to its rows, for a predicted vs. actual plot.

    Metrics are aggregated and joined back, because a window would put a whole group in one task.
    """
    metrics_df = df.groupBy(*by).agg(
        *_regression_scores(actual, predicted),
        (F.min(F.least(actual, predicted)) - 1).alias("axis_lo"),
        (F.max(F.greatest(actual, predicted)) + 1).alias("axis_hi"),
    )
    return df.join(
        broadcast_if_small(metrics_df.select(*by, "rmse", "r2", "axis_lo", "axis_hi")),
        list(by),
    )


def _score_for_split(split: str, score: str) -> Column:
    return F.max(F.when(F.col("split") == split, F.col(score)))


def fit_report(predictions: DataFrame) -> DataFrame:
    """Compute a model's metrics per ``split`` and add ``gap``: validation RMSE minus training RMSE."""
    global_window = Window.partitionBy()
    gap = _score_for_split(VAL, "rmse").over(global_window) - _score_for_split(
        TRAIN, "rmse"
    ).over(global_window)
    metrics_df = regression_metrics(predictions, by=["split"])
    return metrics_df.select(
        "split", "n", "rmse", "mae", "r2", F.round(gap, SCORE_DECIMALS).alias("gap")
    )


def validation_curve(predictions: DataFrame, param_cols: Sequence[str]) -> DataFrame:
    """Return one row of training and validation metrics per hyperparameter combination.

    ``best`` marks the lowest validation RMSE, breaking ties by the lowest hyperparameter values.
    """
    metrics_df = regression_metrics(predictions, by=[*param_cols, "split"])
    curve_df = metrics_df.groupBy(*param_cols).agg(
        *(
            _score_for_split(split, score).alias(f"{split}_{score}")
            for score in ("rmse", "r2")
            for split in (TRAIN, VAL)
        )
    )
    curve_df = curve_df.withColumn(
        "gap", F.round(F.col("val_rmse") - F.col("train_rmse"), SCORE_DECIMALS)
    )
    return mark_best(curve_df, "val_rmse", param_cols, maximize=False)


def accuracy(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``correct``, ``total`` and micro-averaged ``accuracy``. Null predictions count as incorrect."""
    counts_df = df.groupBy(*by).agg(
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
        F.count("*").alias("total"),
    )
    return counts_df.withColumn("accuracy", F.try_divide("correct", "total"))


def confusion_matrix(
    df: DataFrame,
    classes: int,
    groups: DataFrame | None = None,
    label: str = "label",
    prediction: str = "prediction",
    weight: str | None = None,
) -> DataFrame:
    """Count rows as ``n`` per ``actual`` and ``predicted`` class, including pairs with a zero count.

    One matrix is built per row of ``groups``, whose columns must also exist in ``df``. Rows whose
    label or prediction is outside 0 to ``classes - 1`` are excluded. ``weight`` names a count
    column if the rows are already aggregated.
    """
    groups = (
        df.sparkSession.range(1, numPartitions=1).select() if groups is None else groups
    )
    class_ids = F.explode(F.sequence(F.lit(0), F.lit(classes - 1)))
    zeros_df = (
        groups.withColumn("actual", class_ids)
        .withColumn("predicted", class_ids)
        .withColumn("n", F.lit(0))
    )
    count = F.col(weight) if weight else F.lit(1)
    observed_df = df.select(
        *groups.columns,
        F.col(label).alias("actual"),
        F.col(prediction).alias("predicted"),
        count.alias("n"),
    ).filter(
        F.col("actual").between(0, classes - 1)
        & F.col("predicted").between(0, classes - 1)
    )
    return (
        observed_df.unionByName(zeros_df)
        .groupBy(*groups.columns, "actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )


def split_sizes(df: DataFrame) -> DataFrame:
    """Count the rows of each split as ``n``."""
    return df.groupBy("split").agg(F.count("*").alias("n"))


def class_balance(df: DataFrame, classes: int, label: str = "label") -> DataFrame:
    """Compute the row count ``n``, ``split_size`` and class proportion ``share`` for every split and class."""
    zero_rows = [
        (split, class_id, 0) for split in SPLITS for class_id in range(classes)
    ]
    zeros_df = create_local_df(
        df.sparkSession, zero_rows, "split string, label int, n bigint"
    )
    observed_df = df.select("split", F.col(label).alias("label"), F.lit(1).alias("n"))
    counts_df = (
        observed_df.unionByName(zeros_df)
        .groupBy("split", "label")
        .agg(F.sum("n").alias("n"))
    )
    with_totals_df = counts_df.withColumn(
        "split_size", F.sum("n").over(Window.partitionBy("split"))
    )
    return with_totals_df.withColumn("share", F.try_divide("n", "split_size"))
