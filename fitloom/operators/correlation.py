"""Pairwise column statistics: Pearson correlations and linear trend lines.

Missing values are handled by pairwise deletion, and all pairs are computed in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import finite_or_null


def pair_statistics(
    df: DataFrame, pairs: Sequence[tuple[str, str]], groups: DataFrame | None = None
) -> DataFrame:
    """Compute statistics for each (x, y) column pair, per group if ``groups`` lists the expected group keys.

    Returns ``x_name``, ``y_name``, ``n_rows`` (all rows), ``n`` (complete rows), ``r``, the least-squares
    ``slope`` and ``intercept``, and ``x_min`` and ``x_max`` over all rows. Statistics that are undefined for
    a constant column are null, whereas Spark's built-in ``corr`` raises an error.
    """
    group_cols = [] if groups is None else groups.columns
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    numeric_cols = [
        finite_or_null(F.col(name).cast("double")).alias(f"_{i}")
        for i, name in enumerate(names)
    ]
    # Add a null placeholder row per group so empty groups appear in the output without affecting the aggregates.
    placeholder_df = (
        df.sparkSession.range(1, numPartitions=1).select() if groups is None else groups
    )
    padded_df = df.select(
        *group_cols, F.lit(True).alias("real"), *numeric_cols
    ).unionByName(placeholder_df, allowMissingColumns=True)
    pair_structs = ", ".join(
        f"struct({pair_index} AS pair, _{names.index(x)} AS any_x, _{names.index(y)} AS any_y)"
        for pair_index, (x, y) in enumerate(pairs)
    )
    moments_df = (
        padded_df.select(*group_cols, "real", F.expr(f"inline(array({pair_structs}))"))
        .selectExpr(
            "*", "nvl2(any_y, any_x, NULL) AS x", "nvl2(any_x, any_y, NULL) AS y"
        )
        .groupBy(*group_cols, "pair")
        .agg(
            F.count("real").alias("n_rows"),
            F.count("x").alias("n"),
            F.avg("x").alias("x_mean"),
            F.avg("y").alias("y_mean"),
            F.when(F.min("x") < F.max("x"), F.stddev_pop("x")).alias("x_std"),
            F.when(F.min("y") < F.max("y"), F.stddev_pop("y")).alias("y_std"),
            F.covar_pop("x", "y").alias("covariance"),
            F.min("any_x").alias("x_min"),
            F.max("any_x").alias("x_max"),
        )
        .withColumn(
            "slope", F.expr("try_divide(nvl2(y_std, covariance, 0), x_std * x_std)")
        )
    )
    return moments_df.select(
        *group_cols,
        F.get(F.lit([x for x, _ in pairs]), "pair").alias("x_name"),
        F.get(F.lit([y for _, y in pairs]), "pair").alias("y_name"),
        "n_rows",
        "n",
        F.expr("try_divide(covariance, x_std * y_std)").alias("r"),
        "slope",
        F.expr("y_mean - slope * x_mean").alias("intercept"),
        "x_min",
        "x_max",
    )


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Correlate each feature with the target."""
    pairs = [(feature, target) for feature in features]
    return pair_statistics(df, pairs).selectExpr("x_name AS feature", "n", "r")


def grouped_correlations(
    df: DataFrame, features: Sequence[str], target: str, groups: DataFrame
) -> DataFrame:
    """Correlate each feature with the target within each group, including empty groups listed in ``groups``."""
    pairs = [(feature, target) for feature in features]
    return pair_statistics(df, pairs, groups).select(
        *groups.columns, F.col("x_name").alias("feature"), "n_rows", "r"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the strict lower triangle of the correlation matrix, one row per column pair."""
    pairs = [(col_a, col_b) for i, col_a in enumerate(columns) for col_b in columns[:i]]
    return pair_statistics(df, pairs).selectExpr(
        "x_name AS feature_a", "y_name AS feature_b", "n", "r"
    )


def trend_lines(
    df: DataFrame, features: Sequence[str], target: str, points: int = 200
) -> DataFrame:
    """Fit a simple linear regression per feature and evaluate it at evenly spaced points over the feature's range."""
    lines_df = pair_statistics(df, [(feature, target) for feature in features]).filter(
        "slope IS NOT NULL"
    )
    last_idx = points - 1
    return (
        lines_df.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(last_idx))))
        .withColumn(
            "x",
            F.expr(
                f"IF(point = {last_idx}, x_max, x_min + point * ((x_max - x_min) / {last_idx}))"
            ),
        )
        .selectExpr(
            "x_name AS feature",
            "point",
            "x",
            "intercept + slope * x AS y",
            "slope",
            "intercept",
            "r",
        )
    )
