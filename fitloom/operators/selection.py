"""Rank results and select the best. Inputs have one row per model, hyperparameter value or feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CORRELATION_DECIMALS = 9


def _build_sort_order(
    metric: str | Column, tie_breakers: Sequence[str | Column], maximize: bool
) -> list:
    metric_col = F.col(metric) if isinstance(metric, str) else metric
    return [
        metric_col.desc_nulls_last() if maximize else metric_col.asc_nulls_last(),
        *tie_breakers,
    ]


def leaderboard(
    results_df: DataFrame,
    metric: str | Column,
    tie_breakers: Sequence[str | Column],
    maximize: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank`` within each ``by`` group. Ties get distinct ranks; nulls sort last."""
    window = Window.partitionBy(*by).orderBy(
        *_build_sort_order(metric, tie_breakers, maximize)
    )
    return results_df.withColumn("rank", F.row_number().over(window))


def mark_best(
    results_df: DataFrame,
    metric: str | Column,
    tie_breakers: Sequence[str | Column],
    maximize: bool = True,
    by: Sequence[str] = (),
    output: str = "best",
) -> DataFrame:
    """Add a boolean column that flags the top-ranked row of each ``by`` group."""
    return (
        leaderboard(results_df, metric, tie_breakers, maximize, by)
        .withColumn(output, F.col("rank") == 1)
        .drop("rank")
    )


def select_best(
    results_df: DataFrame,
    metric: str | Column,
    tie_breakers: Sequence[str | Column],
    maximize: bool = True,
) -> DataFrame:
    """Keep only the top-ranked row."""
    return results_df.orderBy(*_build_sort_order(metric, tie_breakers, maximize)).limit(
        1
    )


def rank_features(correlations_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank features by signed correlation ``r``, rounded so that floating-point error does not decide ties."""
    return leaderboard(
        correlations_df, F.round("r", CORRELATION_DECIMALS), ["feature"], by=by
    )


def preference_order(column: str, values: Sequence[str]) -> Column:
    """Build a tie-breaker expression that orders ``column`` by its position in ``values``."""
    return F.array_position(F.lit(list(values)), F.col(column))
