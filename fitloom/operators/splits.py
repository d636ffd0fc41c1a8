"""Deterministic, exact-size dataset splits and shuffled batches.

Each split computes its cutoff on a narrow projection of ids, then labels rows by comparing against it,
so the full table is never shuffled. Results do not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.constants import constant_map
from fitloom.functions.draws import MAX_RANDOM_VALUE, draw
from fitloom.operators.ordering import (
    ValueRange,
    compute_order_statistics,
    with_row_index,
)
from fitloom.runtime import materialize
from fitloom.sizing import collect_at_most

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")

MAX_STRATA = 10_000
ID_RANGE = (-(2**63), 2**63 - 1)


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Keep the rows in the given splits."""
    return df.filter(F.col("split").isin(*split_names))


def holdout_split(
    df: DataFrame, fraction: float = 0.2, seed: int = 1, id_col: str = "row_id"
) -> DataFrame:
    """Add ``split``: 'test' for the ``ceil(fraction * n)`` rows with the lowest random values, else 'train'."""
    return _assign_holdout_splits(df, {TEST: fraction}, seed, id_col)


def train_val_test_split(
    df: DataFrame,
    test: float = 0.2,
    val: float = 0.2,
    seed: int = 1,
    id_col: str = "row_id",
) -> DataFrame:
    """Add ``split``: hold out a fraction for 'test', then a fraction of the remaining rows for 'val'."""
    return _assign_holdout_splits(df, {TEST: test, VAL: val}, seed, id_col)


def stratified_split(
    df: DataFrame,
    label_col: str = "label",
    fraction: float = 0.1,
    seed: int = 42,
    is_test: Column | None = None,
    id_col: str = "row_id",
) -> DataFrame:
    """Add ``split``: 'val' for exactly ``ceil(fraction * n)`` rows, preserving class proportions.

    Rows that satisfy ``is_test`` are labelled 'test' and excluded from sampling.
    """
    is_test = F.lit(False) if is_test is None else is_test
    row_id = F.col(id_col)
    random_value = draw(row_id, seed, VAL)
    keys_df = materialize(
        df.filter(~is_test).select(
            F.col(label_col).alias("group"),
            random_value.alias("value"),
            row_id.alias("id"),
        )
    )
    class_counts = dict(
        collect_at_most(keys_df.groupBy("group").count(), MAX_STRATA, "classes")
    )
    if None in class_counts:
        raise ValueError(f"Cannot stratify by {label_col!r}: it holds nulls.")
    cutoffs = find_cutoffs(
        keys_df,
        class_counts,
        allocate_quotas(
            _holdout_size(sum(class_counts.values()), fraction), class_counts
        ),
    )
    entries = {
        group: {"draw": cutoff_value, "id": cutoff_id}
        for group, (cutoff_value, cutoff_id) in cutoffs.items()
    }
    cutoff_by_label = constant_map(
        entries, dict(keys_df.dtypes)["group"], "struct<draw long, id long>"
    )
    is_val = _sort_key(random_value, row_id) <= F.try_element_at(
        cutoff_by_label, label_col
    )
    return df.withColumn(
        "split", F.when(is_test, TEST).when(is_val, VAL).otherwise(TRAIN)
    )


def range_split(
    df: DataFrame,
    train: float | int = 0.98,
    is_test: Column | None = None,
    id_col: str = "row_id",
) -> DataFrame:
    """Add ``split``: 'train' for the rows with the lowest ids, else 'val'.

    ``train`` is a row count if it is an int, otherwise a fraction of the rows, rounded down. Rows that
    satisfy ``is_test`` are labelled 'test' and excluded from the count.
    """
    is_test = F.lit(False) if is_test is None else is_test
    ids_df = materialize(
        df.filter(~is_test).select(
            F.lit(0).alias("group"), F.col(id_col).cast("long").alias("value")
        )
    )
    id_range = ValueRange(
        *ids_df.agg(F.count("*"), F.min("value"), F.max("value")).first()
    )
    train_size = (
        train
        if isinstance(train, int)
        else math.floor(_to_exact_fraction(train) * id_range.count)
    )
    is_val = F.lit(False)
    if train_size < id_range.count:
        is_val = (
            F.col(id_col)
            >= compute_order_statistics(ids_df, {0: id_range}, {0: [train_size]})[
                0, train_size
            ]
        )
    return df.withColumn(
        "split", F.when(is_test, TEST).when(is_val, VAL).otherwise(TRAIN)
    )


def shuffled_batches(
    ids_df: DataFrame,
    epochs: Sequence[int],
    batch_size: int = 64,
    seed: int = 42,
    id_col: str = "row_id",
) -> DataFrame:
    """Assign each row a ``position`` and ``batch_id``, reshuffling for each ``epoch``.

    An epoch's order does not depend on which other epochs are requested. The final partial batch is kept.
    """
    randomized_df = ids_df.withColumn(
        "epoch", F.explode(F.lit(list(epochs)))
    ).withColumn("_draw", draw(F.col(id_col), seed, "order", F.col("epoch")))
    return assign_batch_ids(
        with_row_index(randomized_df, ["_draw", id_col], within=["epoch"]).drop(
            "_draw"
        ),
        batch_size,
    )


def with_epoch_positions(
    df: DataFrame, epochs: Sequence[int], seed: int = 42, id_col: str = "row_id"
) -> DataFrame:
    """Add ``positions``, a map from each epoch to the row's position in ``shuffled_batches``.

    Only the ids are sorted, and the wide rows are joined to them once for all epochs.
    """
    position_by_epoch = F.map_from_entries(
        F.collect_list(F.struct("epoch", "position"))
    ).alias("positions")
    positions_df = (
        shuffled_batches(df.select(id_col), epochs, seed=seed, id_col=id_col)
        .groupBy(id_col)
        .agg(position_by_epoch)
    )
    return df.join(positions_df, id_col, "left")


def ordered_batches(
    ids_df: DataFrame, batch_size: int = 64, id_col: str = "row_id"
) -> DataFrame:
    """Assign each row a ``position`` and ``batch_id`` in ascending id order."""
    return assign_batch_ids(with_row_index(ids_df, [id_col]), batch_size)


def assign_batch_ids(indexed_df: DataFrame, batch_size: int) -> DataFrame:
    """Add a ``batch_id`` column derived from ``position``."""
    return indexed_df.withColumn("batch_id", F.expr(f"position DIV {batch_size:d}"))


def allocate_quotas(
    sample_size: int, group_sizes: Mapping[Hashable, int]
) -> dict[Hashable, int]:
    """Allocate ``sample_size`` proportionally by the largest remainder method, breaking ties by lowest group key."""
    total = sum(group_sizes.values())
    quotas = {group: sample_size * size // total for group, size in group_sizes.items()}
    groups_by_remainder = sorted(
        group_sizes,
        key=lambda group: (-(sample_size * group_sizes[group] % total), group),
    )
    for group in groups_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[group] += 1
    return quotas


def find_cutoffs(
    keys_df: DataFrame,
    group_sizes: Mapping[Hashable, int],
    quotas: Mapping[Hashable, int],
) -> dict[Hashable, tuple[int, int]]:
    """Find the inclusive (random value, id) cutoff that selects exactly each group's quota, skipping zero quotas.

    ``keys_df`` has the columns ``group``, ``value`` (the random value) and ``id``.
    """
    quotas = {group: quota for group, quota in quotas.items() if quota}
    value_ranges = {
        group: ValueRange(group_sizes[group], 0, MAX_RANDOM_VALUE) for group in quotas
    }
    boundary_ranks = {
        group: range(quota - 1, min(quota + 1, group_sizes[group]))
        for group, quota in quotas.items()
    }
    order_stats = compute_order_statistics(
        keys_df, value_ranges, boundary_ranks, uniform=True
    )
    cutoffs = {}
    for group, quota in quotas.items():
        cutoff_value = order_stats[group, quota - 1]
        cutoff_id = ID_RANGE[1]
        if order_stats.get((group, quota)) == cutoff_value:
            cutoff_id = _find_tie_break_id(
                keys_df.filter(F.col("group") == group), cutoff_value, quota
            )
        cutoffs[group] = (cutoff_value, cutoff_id)
    return cutoffs


def _find_tie_break_id(keys_df: DataFrame, cutoff_value: int, quota: int) -> int:
    """Return the cutoff id among rows tied at ``cutoff_value``, filling the remaining quota with the lowest ids."""
    num_below, num_tied = keys_df.agg(
        F.count_if(F.col("value") < cutoff_value),
        F.count_if(F.col("value") == cutoff_value),
    ).first()
    tied_ids_df = keys_df.filter(F.col("value") == cutoff_value).selectExpr(
        "0 AS group", "CAST(id AS bigint) AS value"
    )
    rank = quota - num_below - 1
    return compute_order_statistics(
        tied_ids_df, {0: ValueRange(num_tied, *ID_RANGE)}, {0: [rank]}
    )[0, rank]


def _assign_holdout_splits(
    df: DataFrame, split_fractions: Mapping[str, float], seed: int, id_col: str
) -> DataFrame:
    """Assign each split, in order, its fraction of the remaining rows.

    Each split takes the rows with the lowest random values, which are salted with the split name.
    """
    row_id = F.col(id_col)
    random_values = {split: draw(row_id, seed, split) for split in split_fractions}
    remaining_df = materialize(
        df.select(
            row_id.alias("id"),
            *(value.alias(split) for split, value in random_values.items()),
        )
    )
    num_remaining = remaining_df.count()
    split_exprs = []
    for split, fraction in split_fractions.items():
        if quota := _holdout_size(num_remaining, fraction):
            keys_df = remaining_df.select(
                F.lit(0).alias("group"), F.col(split).alias("value"), "id"
            )
            cutoff = _sort_key(
                *find_cutoffs(keys_df, {0: num_remaining}, {0: quota})[0]
            )
            split_exprs.append(
                F.when(_sort_key(random_values[split], row_id) <= cutoff, split)
            )
            remaining_df = remaining_df.filter(
                _sort_key(F.col(split), F.col("id")) > cutoff
            )
            num_remaining = num_remaining - quota
    return df.withColumn("split", F.coalesce(*split_exprs, F.lit(TRAIN)))


def _sort_key(random_value: Column | int, row_id: Column | int) -> Column:
    return F.struct(
        F.lit(random_value).cast("long").alias("draw"),
        F.lit(row_id).cast("long").alias("id"),
    )


def _holdout_size(num_rows: int, fraction: float) -> int:
    return math.ceil(_to_exact_fraction(fraction) * num_rows)


def _to_exact_fraction(fraction: float) -> Fraction:
    """Parse a fraction from its decimal string to avoid floating-point error, so 0.1 of 30 is exactly 3."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}.")
    return Fraction(str(fraction))
