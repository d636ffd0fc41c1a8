"""Exact order statistics and row indices without a single-partition sort."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Hashable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.constants import constant_map
from fitloom.runtime import materialize
from fitloom.sizing import broadcast_if_small

# Approximate cap on the buckets returned by one histogram pass, regardless of table size.
BUCKETS_PER_PASS = 1 << 18
BUCKETS_PER_RANGE = 1 << 16
MAX_RANKS = 50_000


class ValueRange(NamedTuple):
    """An inclusive range from ``low`` to ``high`` that contains ``count`` values."""

    count: int
    low: float
    high: float


def compute_order_statistics(
    df: DataFrame,
    ranges: Mapping[Hashable, ValueRange],
    ranks: Mapping[Hashable, Collection[int]],
    uniform: bool = False,
    buckets: int = BUCKETS_PER_RANGE,
) -> dict[tuple[Hashable, int], float]:
    """Return the exact values at the given zero-based ranks of each group.

    ``df`` has the columns ``group`` and ``value`` (a long or a finite double), and ``ranges``
    bounds each group's values. Every pass builds an equal-width histogram and narrows each search
    to the bucket that contains its rank. Only bucket counts are shuffled, so skewed groups or
    values cost nothing extra, and a trillion uniformly distributed values take three passes.

    If integer values are ``uniform`` over their range, the first pass buckets only the interval likely
    to contain the ranks. A wrong estimate costs an extra pass but does not change the result.
    """
    searches = {
        (group, rank): (ranges[group], rank) for group in ranks for rank in ranks[group]
    }
    if len(searches) > MAX_RANKS:
        raise ValueError(f"Cannot search for more than {MAX_RANKS:,} ranks at once.")
    results = {}
    windows = (
        {group: _estimate_search_window(ranges[group], ranks[group]) for group in ranks}
        if uniform
        else {}
    )
    while searches:
        active_ranges = list(
            {
                (group, bounds): None
                for (group, _), (bounds, _) in searches.items()
                if bounds.low < bounds.high
            }
        )
        histograms = (
            _compute_histograms(df, active_ranges, windows, buckets)
            if active_ranges
            else {}
        )
        next_searches, windows = {}, {}
        for (group, rank), (bounds, local_rank) in searches.items():
            if bounds.low == bounds.high:
                results[group, rank] = bounds.low
                continue
            counts, lows, highs = histograms[group, bounds]
            cumulative_counts = np.cumsum(counts)
            index = int(np.searchsorted(cumulative_counts, local_rank, side="right"))
            bucket = ValueRange(
                counts[index].item(), lows[index].item(), highs[index].item()
            )
            local_rank -= cumulative_counts[index].item() - bucket.count
            if local_rank in (0, bucket.count - 1):
                results[group, rank] = bucket.high if local_rank else bucket.low
            else:
                next_searches[group, rank] = (bucket, local_rank)
        searches = next_searches
    return results


def _estimate_search_window(
    bounds: ValueRange, ranks: Collection[int]
) -> tuple[int, int]:
    """Return the expected interval of these ranks for uniform values, plus six standard deviations either side."""
    margin = 3 * math.isqrt(bounds.count) + 3
    first = max(min(ranks) - margin, 0)
    last = min(max(ranks) + margin, bounds.count)
    return tuple(
        bounds.low + (bounds.high - bounds.low) * rank // bounds.count
        for rank in (first, last)
    )


def _compute_histograms(
    df: DataFrame,
    ranges: Sequence[tuple[Hashable, ValueRange]],
    windows: Mapping,
    buckets: int,
) -> dict:
    """Return the count, minimum and maximum of each range's non-empty buckets, in ascending order.

    The buckets divide the group's search window if it has one; values outside it are clamped to the edge buckets.
    """
    dtypes = dict(df.dtypes)
    is_integral = dtypes["value"] != "double"
    buckets = max(4, min(buckets, BUCKETS_PER_PASS // len(ranges)))
    ranges_by_group = defaultdict(list)
    for slot, (group, bounds) in enumerate(ranges):
        start, end = windows.get(group, (bounds.low, bounds.high))
        # Bucket integers by dropping their low bits. Scale doubles down only if their range would overflow.
        shift = (
            ((end - start) // buckets).bit_length()
            if is_integral
            else 64 * (end - start > 1e300)
        )
        ranges_by_group[group].append(
            {
                "slot": slot,
                **bounds._asdict(),
                "start": start,
                "end": end,
                "shift": shift,
            }
        )
    bounds_schema = ", ".join(
        f"{name} {dtypes['value']}" for name in ("low", "high", "start", "end")
    )
    range_lookup = constant_map(
        ranges_by_group,
        dtypes["group"],
        f"array<struct<slot int, {bounds_schema}, shift int>>",
    )
    if is_integral:
        bucket_expr = "shiftright(least(greatest(value, start), end), shift)"
    else:
        scale_expr = "IF(shift = 0, 1D, pow(2, -shift))"
        bucket_expr = f"width_bucket(value * {scale_expr}, start * {scale_expr}, end * {scale_expr}, {buckets})"
    bucket_stats = (
        df.select("value", F.inline(F.try_element_at(range_lookup, "group")))
        .filter("value BETWEEN low AND high")
        .groupBy("slot", F.expr(bucket_expr).alias("bucket"))
        .agg(
            F.count("*").alias("count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .sort_by([("slot", "ascending"), ("low", "ascending")])
    )
    offsets = np.searchsorted(
        bucket_stats["slot"].to_numpy(), np.arange(1, len(ranges))
    )
    columns = [
        np.split(bucket_stats[name].to_numpy(), offsets) for name in ValueRange._fields
    ]
    return dict(zip(ranges, zip(*columns), strict=True))


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    output: str = "position",
    weight: str | None = None,
) -> DataFrame:
    """Add a consecutive zero-based row index, ordered by a unique key, for each non-null ``within`` group.

    Rows are range-partitioned, so even a single group is spread over all tasks. Each partition indexes
    its own rows and is then offset by the row count of the preceding partitions. Range partitioning
    scans ``df`` twice; pass a narrow, materialised DataFrame. With a ``weight`` column, a row occupies
    that many indices and is assigned the first.
    """
    sort_keys = [*within, *order_by]
    partitioned_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    row_weight = F.col(weight) if weight else F.lit(1)
    if weight:
        partition_window = Window.partitionBy(*within, "_range").orderBy("_serial")
        partitioned_df = partitioned_df.withColumn(
            "_serial", F.sum(row_weight).over(partition_window) - row_weight
        )
    sizes_df = partitioned_df.groupBy(*within, "_range").agg(
        F.sum(row_weight).alias("_rows"), F.min("_serial").alias("_first")
    )
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_range"))
    offsets_df = sizes_df.select(
        *within,
        "_range",
        (cumulative_rows - F.col("_rows") - F.col("_first")).alias("_shift"),
    )
    return partitioned_df.join(
        broadcast_if_small(offsets_df), [*within, "_range"]
    ).select(*df.columns, (F.col("_serial") + F.col("_shift")).alias(output))
