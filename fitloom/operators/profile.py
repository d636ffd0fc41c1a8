"""Univariate profiling: summary statistics, quantiles, histograms and kernel density estimates."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import finite_or_null, is_finite
from fitloom.operators.ordering import ValueRange, compute_order_statistics
from fitloom.sizing import create_local_df

QUARTILES = (0.25, 0.5, 0.75)

# Beyond this many bandwidths the normal density underflows to exactly zero.
KERNEL_CUTOFF = 39.0


class ColumnSummary(NamedTuple):
    """Count, mean, sample standard deviation, min and max of a column's finite values."""

    n: int = 0
    mean: float | None = None
    std: float | None = None
    low: float | None = None
    high: float | None = None


def summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnSummary]:
    """Compute summary statistics in one scan, ignoring null and non-finite values per column."""
    agg_exprs = [
        agg_fn("value") for agg_fn in (F.count, F.avg, F.stddev_samp, F.min, F.max)
    ]
    summaries = {
        row[0]: ColumnSummary(*row[1:])
        for row in _unpivot_finite_values(df, columns)
        .groupBy("group")
        .agg(*agg_exprs)
        .collect()
    }
    return {
        name: summaries.get(group, ColumnSummary())
        for group, name in enumerate(columns)
    }


def exact_quantiles(
    df: DataFrame,
    summaries: Mapping[str, ColumnSummary],
    probabilities: Sequence[float],
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of each column in ``summaries``, interpolating at sorted position ``p * (n - 1)``.

    Unlike Spark's ``percentile``, this does not collect all distinct values of a column in one task.
    """
    value_ranges = {
        group: ValueRange(s.n, s.low, s.high)
        for group, s in enumerate(summaries.values())
        if s.n
    }
    positions = {
        group: [p * (value_range.count - 1) for p in probabilities]
        for group, value_range in value_ranges.items()
    }
    ranks = {
        group: {*map(math.floor, positions[group]), *map(math.ceil, positions[group])}
        for group in value_ranges
    }
    order_stats = compute_order_statistics(
        _unpivot_finite_values(df, list(summaries)), value_ranges, ranks
    )

    def interpolate(group: int, position: float) -> float:
        lower = order_stats[group, math.floor(position)]
        upper = order_stats[group, math.ceil(position)]
        return (
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )

    return {
        name: (
            [interpolate(group, position) for position in positions[group]]
            if group in value_ranges
            else [None] * len(probabilities)
        )
        for group, name in enumerate(summaries)
    }


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    summaries = summarize(df, columns)
    quartiles = exact_quantiles(df, summaries, QUARTILES)
    return create_local_df(
        df.sparkSession,
        [
            (name, s.n, s.mean, s.std, s.low, *quartiles[name], s.high)
            for name, s in summaries.items()
        ],
        "column_name string, n bigint, mean double, std double, min double, q25 double, median double, "
        "q75 double, max double",
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles in one scan, with a rank error of at most ``relative_error`` times the column's count."""
    probabilities_col = F.lit(list(probabilities))
    # Target half the error to allow for the extra error from merging per-task sketches.
    accuracy = math.ceil(2 / relative_error)
    numeric_df = df.select(
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in columns)
    )
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.percentile_approx(name, probabilities_col, accuracy).alias("estimates"),
        )
        for name in columns
    ]
    estimates_df = numeric_df.agg(F.array(*sketches).alias("sketches")).select(
        F.inline("sketches")
    )
    return estimates_df.select(
        "*", F.posexplode(probabilities_col).alias("level", "p")
    ).select("column_name", "p", "n", F.get("estimates", "level").alias("estimate"))


def histogram(
    df: DataFrame, column: str, bins: int, summary: ColumnSummary | None = None
) -> DataFrame:
    """Count values in equal-width bins from min to max. Empty bins are kept and the last bin is right-inclusive."""
    summary = summary or summarize(df, [column])[column]
    if not summary.n:
        return create_local_df(
            df.sparkSession, [], "bin int, lo double, hi double, n bigint"
        )
    margin = 0.5 if summary.low == summary.high else 0.0
    low = summary.low - margin
    range_width = summary.high - summary.low + 2 * margin
    bin_expr = F.least(
        F.floor((F.col("value") - low) / range_width * bins), F.lit(bins - 1)
    )
    counts_df = _sum_by_bin(
        _unpivot_finite_values(df, [column]).select(
            bin_expr.alias("slot"), F.lit(1).alias("amount")
        ),
        bins,
    )
    bin_index = F.col("slot")
    return counts_df.select(
        bin_index.alias("bin"),
        (low + bin_index * range_width / bins).alias("lo"),
        (low + (bin_index + 1) * range_width / bins).alias("hi"),
        F.col("amount").alias("n"),
    )


def density(
    df: DataFrame,
    column: str,
    bins: int,
    num_points: int = 200,
    summary: ColumnSummary | None = None,
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on an evenly spaced grid from min to max.

    ``height`` is the density scaled to match a histogram with ``bins`` bins. Each value contributes only to
    grid points where its kernel is nonzero (fewer as n grows), and only the per-point sums are shuffled.
    """
    summary = summary or summarize(df, [column])[column]
    if not summary.n or summary.low == summary.high:
        return create_local_df(
            df.sparkSession, [], "point int, x double, density double, height double"
        )
    bandwidth = summary.std * summary.n**-0.2
    step = (summary.high - summary.low) / (num_points - 1)
    radius = min(KERNEL_CUTOFF * bandwidth / step, num_points)

    grid_index, value = F.col("slot"), F.col("value")
    x = F.when(grid_index == num_points - 1, summary.high).otherwise(
        summary.low + grid_index * step
    )
    grid_position = (value - summary.low) / step
    support_indices = F.sequence(
        F.greatest(F.floor(grid_position - radius), F.lit(0)),
        F.least(F.ceil(grid_position + radius), F.lit(num_points - 1)),
    )
    distance = (x - value) / bandwidth
    exploded_df = _unpivot_finite_values(df, [column]).withColumn(
        "slot", F.explode(support_indices)
    )
    kernels_df = exploded_df.select(
        "slot", F.exp(-0.5 * distance * distance).alias("amount")
    )
    kernel_sum = F.col("amount") / (bandwidth * math.sqrt(2 * math.pi))
    return _sum_by_bin(kernels_df, num_points).select(
        grid_index.alias("point"),
        x.alias("x"),
        (kernel_sum / summary.n).alias("density"),
        (kernel_sum * (summary.high - summary.low) / bins).alias("height"),
    )


def distribution(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Return a histogram and its density curve as two series of (x, height) points on the same scale."""
    summary = summarize(df, [column])[column]
    histogram_df = histogram(df, column, bins, summary).selectExpr(
        "'histogram' AS series",
        "bin AS point",
        "(lo + hi) / 2 AS x",
        "CAST(n AS double) AS height",
    )
    density_df = density(df, column, bins, summary=summary).selectExpr(
        "'curve' AS series", "point", "x", "height"
    )
    return histogram_df.unionByName(density_df)


def _unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot finite values into (group, value) rows, where ``group`` is the index in ``columns``."""
    values = F.array(*columns).cast("array<double>")
    return df.select(F.posexplode(values).alias("group", "value")).filter(
        is_finite(F.col("value"))
    )


def _sum_by_bin(amounts_df: DataFrame, num_bins: int) -> DataFrame:
    """Sum ``amount`` for each bin from 0 to ``num_bins - 1``, filling empty bins with zero."""
    zeros_df = amounts_df.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        "id AS slot", "0 AS amount"
    )
    bin_index = F.col("slot").cast("int").alias("slot")
    return (
        amounts_df.unionByName(zeros_df)
        .groupBy(bin_index)
        .agg(F.sum("amount").alias("amount"))
    )
