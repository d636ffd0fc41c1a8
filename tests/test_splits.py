from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitloom.functions.draws import draw
from fitloom.operators.metrics import class_balance, split_sizes
from fitloom.operators.ordering import (
    ValueRange,
    compute_order_statistics,
    with_row_index,
)
from fitloom.operators.splits import (
    allocate_quotas,
    find_cutoffs,
    holdout_split,
    range_split,
    shuffled_batches,
    stratified_split,
    train_val_test_split,
)
from fitloom.sizing import create_local_df
from tests.helpers import columns, rows, session_settings

RNG = np.random.default_rng(0)
EDGE_CASE_VALUES = {
    "a third alike": np.concatenate([RNG.normal(size=2000), np.full(1000, 0.25)]),
    "extreme doubles": np.array(
        [-1.7e308, -1.0, 0.0, 5e-324, 1e-323, 1.0, np.nextafter(1, 2), 1e300, 1.7e308]
    ),
    "extreme longs": np.concatenate(
        [RNG.integers(-(2**63), 2**63 - 1, 500), [-(2**63), 2**63 - 2, 2**63 - 1]]
    ),
}


def ids(spark, count):
    return spark.range(count).toDF("row_id")


def test_draw_matches_md5_prefix(spark):
    assert (
        ids(spark, 1).select(draw(F.col("row_id"), 1, "test")).first()[0]
        == 258227621306636093
    )


@pytest.mark.parametrize("name", EDGE_CASE_VALUES)
def test_order_statistics_are_exact_over_multiple_passes(spark, name):
    values = np.sort(EDGE_CASE_VALUES[name])
    df = spark.createDataFrame(
        pa.table({"group": ["g"] * len(values), "value": values})
    )
    ranks = np.linspace(0, len(values) - 1, 9).astype(int).tolist()
    bounds = ValueRange(len(values), values[0].item(), values[-1].item())
    assert compute_order_statistics(df, {"g": bounds}, {"g": ranks}, buckets=8) == {
        ("g", r): values[r] for r in ranks
    }


def test_order_statistics_are_exact_when_uniform_hint_is_wrong(spark):
    squares_df = spark.range(5000).selectExpr("0 AS group", "id * id AS value")
    assert compute_order_statistics(
        squares_df, {0: ValueRange(5000, 0, 2**60)}, {0: [2500]}, uniform=True
    ) == {(0, 2500): 2500**2}


def test_row_index_is_contiguous_across_range_partitions(spark):
    keys = [
        ("hot" if key % 3 else f"g{key % 7}", key * 1_000_003 % 9973)
        for key in range(3000)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = with_row_index(
            create_local_df(spark, keys, "g string, key long"), ["key"], within=["g"]
        )
        assert (
            indexed_df.filter("g = 'hot'")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 3
        )
    group_counts = Counter()
    for group, _, position in rows(indexed_df, "g", "key"):
        assert position == group_counts[group]
        group_counts[group] += 1
    assert group_counts.total() == len(keys)


def test_row_index_advances_by_row_weight(spark):
    files_df = spark.range(200).selectExpr("id", "id % 7 AS images")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed = columns(with_row_index(files_df, ["id"], weight="images"))
    assert (indexed["position"] == indexed["images"].cumsum() - indexed["images"]).all()


@pytest.mark.parametrize(
    ("count", "sizes"),
    [
        (398, {"train": 254, "val": 64, "test": 80}),
        (2, {"val": 1, "test": 1}),
        (1, {"test": 1}),
        (0, {}),
    ],
)
def test_split_sizes_are_exact(spark, count, sizes):
    assert dict(split_sizes(train_val_test_split(ids(spark, count))).collect()) == sizes


def test_holdout_split_depends_on_seed_but_not_partitioning(spark):
    split = rows(holdout_split(ids(spark, 100), 0.07))
    assert Counter(name for _, name in split) == {"train": 93, "test": 7}
    assert rows(holdout_split(ids(spark, 100).repartition(13), 0.07)) == split
    assert rows(holdout_split(ids(spark, 100), 0.07, seed=2)) != split


def test_find_cutoffs_breaks_ties_by_lower_id(spark):
    keys_df = create_local_df(
        spark,
        [(0, 5, 9), (0, 7, 4), (0, 7, -2), (0, 7, 3), (0, 8, 1)],
        "group int, value long, id long",
    )
    assert find_cutoffs(keys_df, {0: 5}, {0: 3}) == {0: (7, 3)}


@settings(database=None)
@given(st.lists(st.integers(1, 10**15), min_size=1, max_size=12), st.fractions(0, 1))
def test_quotas_sum_to_total_and_are_within_one_of_exact_share(sizes, fraction):
    total = int(fraction * sum(sizes))
    quotas = allocate_quotas(total, dict(enumerate(sizes)))
    assert sum(quotas.values()) == total
    assert all(
        abs(quotas[group] - Fraction(total * size, sum(sizes))) < 1
        for group, size in enumerate(sizes)
    )


def test_stratified_split_assigns_remainder_to_lower_label(spark):
    labelled_df = ids(spark, 44).withColumn("label", (F.col("row_id") % 4).cast("int"))
    balance_df = class_balance(stratified_split(labelled_df), classes=4)
    assert rows(balance_df.filter("split = 'val'").select("label", "n")) == [
        (0, 2),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert rows(
        balance_df.filter("split = 'test'").select("split_size", "share").distinct()
    ) == [(0, None)]


def test_range_split_accepts_fraction_or_count(spark):
    sparse_df = ids(spark, 50_000).select(
        (F.col("row_id") * F.col("row_id")).alias("row_id")
    )
    for train_size in (0.98, 49_000):
        stats_df = (
            range_split(sparse_df, train_size)
            .groupBy("split")
            .agg(F.count("*"), F.min("row_id"))
        )
        assert rows(stats_df) == [("train", 49_000, 0), ("val", 1_000, 49_000**2)]
    assert rows(range_split(ids(spark, 1))) == [(0, "val")]
    assert range_split(ids(spark, 0)).isEmpty()


def test_epochs_are_shuffled_independently_with_partial_last_batch(spark):
    batches = columns(shuffled_batches(ids(spark, 49_000), [1, 2]), "epoch", "row_id")
    permutations = batches["position"].reshape(2, -1)
    assert (np.sort(permutations) == np.arange(49_000)).all()
    assert np.bincount(batches["batch_id"][:49_000]).tolist() == [64] * 765 + [40]
    correlations = np.corrcoef([np.arange(49_000), *permutations])[
        np.triu_indices(3, 1)
    ]
    assert np.abs(correlations).max() < 5 / 49_000**0.5
