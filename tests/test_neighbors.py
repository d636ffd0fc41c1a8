from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from fitloom.operators.neighbors import (
    NeighborRegressor,
    cells,
    exact,
    majority_vote,
    models,
    neighbor_mean,
    neighbor_means,
    neighbor_rows,
    with_approximate_neighbors,
    with_neighbors,
)
from fitloom.operators.neighbors.blocks import CandidateBlock, NeighborRanking
from fitloom.operators.neighbors.cells import Candidates, Limits, sample_vectors
from fitloom.operators.neighbors.regions import KDPartition
from fitloom.sizing import create_local_df
from tests import brute_force
from tests.helpers import columns, rows, make_vector_df

# Small enough that a few hundred rows span many cells, and skewed cells need several blocks and salt buckets.
TINY_LIMITS = Limits(block_values=240, cell_rows=60)


@pytest.fixture(params=["broadcast", "by cell", "in tiles"])
def limits(request, monkeypatch):
    monkeypatch.setattr(
        exact, "MAX_VISITED_SHARE", 1 if request.param == "by cell" else 0
    )
    return Limits() if request.param == "broadcast" else TINY_LIMITS


def make_edge_case_points(seed, count=600, dim=4):
    """Generate equal numbers of duplicate, grid (tied-distance) and Gaussian points, plus one outlier."""
    rng = np.random.default_rng(seed)
    group_size = count // 3
    points = [
        np.full((group_size, dim), 0.1),
        rng.integers(-2, 3, (group_size, dim)) / 10,
        rng.normal(size=(group_size, dim)),
    ]
    return rng.permutation(np.vstack([*points, np.full((1, dim), 1e7)]))


def collect_neighbors(df, k):
    neighbors = columns(neighbor_rows(df), "query_id", "rank")
    return neighbors["neighbor_id"].reshape(-1, k), neighbors["distance"].reshape(-1, k)


@pytest.mark.parametrize("k", [1, 70])
def test_knn_join_is_exact_with_duplicates_and_ties(spark, monkeypatch, limits, k):
    monkeypatch.setattr(cells, "LISTS_PER_MERGE", 4)
    queries = make_edge_case_points(1)
    candidates = make_edge_case_points(2)
    ids, distances = collect_neighbors(
        with_neighbors(
            make_vector_df(spark, queries),
            make_vector_df(spark, candidates),
            "vector",
            k,
            limits=limits,
        ),
        k,
    )
    expected_ids, expected_distances = brute_force.neighbors(queries, candidates, k)
    assert_array_equal(ids, expected_ids)
    assert_allclose(distances, expected_distances, rtol=1e-12)


def test_returns_all_duplicate_candidates_when_k_exceeds_count(spark, limits):
    df = make_vector_df(spark, np.ones((50, 4)))
    ids, distances = collect_neighbors(
        with_neighbors(df, df, "vector", 80, limits=limits), 50
    )
    assert (ids == np.arange(50)).all()
    assert not distances.any()
    assert with_neighbors(df.limit(0), df, "vector", 3, limits=limits).isEmpty()


@pytest.mark.parametrize(("width", "by_cell"), [(3, True), (40, False)])
def test_cell_partitioning_is_used_only_when_pruning_is_effective(
    spark, width, by_cell
):
    candidates = Candidates.of(
        make_vector_df(spark, np.random.default_rng(0).random((3000, width))),
        "vector",
        "row_id",
        None,
    )
    assert (exact._plan_cells(candidates, Limits(cell_rows=100)) is not None) == by_cell


@pytest.mark.parametrize("k", [1, 30])
def test_cell_join_does_not_shuffle_neighbor_lists(spark, k):
    points = np.random.default_rng(0).random((3000, 3))
    df = make_vector_df(spark, points, name=[None, "a", "b"] * 1000)
    joined_df = with_neighbors(
        df, df, "vector", k, limits=Limits(block_values=10_000, cell_rows=200)
    )
    assert_array_equal(
        collect_neighbors(joined_df, k)[0], brute_force.neighbors(points, points, k)[0]
    )
    assert rows(joined_df.drop("neighbors")) == rows(df)
    downstream_plan, _, _ = (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("FlatMapCoGroupsInArrow")
    )
    assert "Exchange" not in downstream_plan
    assert "Join" not in downstream_plan


def test_field_projection_returns_neighbor_labels(spark, limits):
    points = make_edge_case_points(1, 300)
    labels = np.arange(len(points)) / 2
    df = make_vector_df(spark, points, y=labels)
    joined_df = with_neighbors(df, df, "vector", 5, "y", limits=limits, field="label")
    assert_array_equal(
        columns(joined_df)["neighbors"],
        labels[brute_force.neighbors(points, points, 5)[0]],
    )


def test_regressor_pushes_label_projection_into_search(spark):
    df = create_local_df(
        spark, [(1, 2.0, 3.0), (2, 4.0, None)], "row_id long, x double, y double"
    )
    labeled_df = NeighborRegressor(["x"], "y").neighbor_labels(df, df)
    assert rows(labeled_df) == [(1, 2, 3, [3, None]), (2, 4, None, [None, 3])]
    assert (
        ".label AS labels"
        not in labeled_df._jdf.queryExecution().executedPlan().toString()
    )


def test_cell_search_does_not_shuffle_redundant_feature_columns(spark, monkeypatch):
    small_limits = Limits(block_values=5_000, cell_rows=200)
    schemas = []
    map_cells = cells.map_cells
    monkeypatch.setattr(
        models, "with_neighbors", partial(with_neighbors, limits=small_limits)
    )
    monkeypatch.setattr(
        cells,
        "map_cells",
        lambda query_df, *args: schemas.append(query_df.dtypes)
        or map_cells(query_df, *args),
    )
    points = np.random.default_rng(0).integers(0, 1000, (2000, 3))
    records = [
        (float(a), row_id, b, float(c), row_id / 2, "x")
        for row_id, (a, b, c) in enumerate(points.tolist())
    ]
    df = create_local_df(
        spark,
        records,
        "a double, row_id long, b int, c double, y double, `a.note` string",
    )
    labeled_df = NeighborRegressor(["a", "b", "c"], "y", 3).neighbor_labels(df, df)
    expected = (brute_force.neighbors(points, points, 3)[0] / 2).tolist()
    assert labeled_df.dtypes == [*df.dtypes, ("labels", "array<double>")]
    assert rows(labeled_df, "row_id") == [
        (*record, labels) for record, labels in zip(records, expected, strict=True)
    ]
    row_type = (
        "struct<row_id:bigint,b:int,y:double,a.note:string,_vector:array<double>>"
    )
    assert schemas == [[("row", row_type), ("id", "bigint"), ("cell", "int")]]


def test_hash_count_prefilter_drops_same_duplicates(spark):
    df = Candidates.of(
        make_vector_df(spark, make_edge_case_points(1, 900, 2)),
        "vector",
        "row_id",
        None,
    ).rows
    assert rows(cells.limit_frequent_duplicate_vectors(df, 12)) == rows(
        cells.limit_duplicate_vectors(df, 12)
    )


def test_sampling_raises_on_duplicate_ids_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="ids must be unique"):
        sample_vectors(
            spark.range(500).selectExpr("0 AS id", "array(1D) AS vector"), 10, 10
        )


def test_prediction_is_null_without_candidates(spark):
    df = create_local_df(spark, [(1, 2.0, 3.0)], "row_id long, x double, y double")
    assert rows(NeighborRegressor(["x"], "y").fit(df.limit(0)).transform(df)) == [
        (1, 2, 3, None)
    ]


@pytest.mark.parametrize(
    ("vector", "problem"),
    [([1.0], "same length"), ([1.0, None], "null"), ([1.0, float("nan")], "finite")],
)
def test_rejects_invalid_vectors(spark, vector, problem):
    df = create_local_df(
        spark, [(0, [0.0, 0.0]), (1, vector)], "row_id long, vector array<double>"
    )
    with pytest.raises(ValueError, match=problem):
        with_neighbors(df, df, "vector", 1)


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10_000),
    st.integers(1, 9),
    st.integers(1, 40),
    st.sampled_from([0, 1e4]),
)
def test_block_pruning_preserves_true_neighbors(seed, dim, k, shift):
    queries = make_edge_case_points(seed, 90, dim) + shift
    candidates = make_edge_case_points(seed + 1, 3000, dim) + shift
    block = CandidateBlock(
        pa.table(
            {"id": np.arange(3001), "vector": list(candidates), "label": np.zeros(3001)}
        ),
        NeighborRanking(k, 9),
    )
    ids = block.nearest(queries).flatten().field("id").to_numpy().reshape(-1, k)
    inlier_mask = np.abs(queries - shift).max(axis=1) < 1e6
    assert_array_equal(
        ids[inlier_mask], brute_force.neighbors(queries[inlier_mask], candidates, k)[0]
    )


@pytest.mark.parametrize(
    ("scale", "shift", "kind"),
    [(1, 0, "f4"), (1e3, 0, "f4"), (1, 1e4, "f8"), (1e20, 0, "f8")],
)
def test_high_dimensional_vectors_are_prefiltered_in_float32_but_ranked_exactly(
    scale, shift, kind
):
    rng = np.random.default_rng(0)
    # Distances within a cluster are far below float32 resolution.
    points = (
        rng.normal(size=(30, 64)).repeat(50, axis=0) + rng.normal(0, 1e-4, (1500, 64))
    ) * scale + shift
    block = CandidateBlock(
        pa.table(
            {"id": np.arange(1500), "vector": list(points), "label": np.zeros(1500)}
        ),
        NeighborRanking(20, 9),
    )
    assert block.rough.dtype == kind
    ids = block.nearest(points[::15]).flatten().field("id").to_numpy().reshape(-1, 20)
    assert_array_equal(ids, brute_force.neighbors(points[::15], points, 20)[0])


def test_small_search_radius_intersects_few_regions():
    points = np.random.default_rng(0).random((50_000, 3))
    regions = KDPartition.fit(points, 100)
    query_ids, region_ids = regions.within_reach(points[:1000], np.full(1000, 0.02**2))
    assert len(np.unique(regions.home(points))) >= 500
    assert len(region_ids) < 4 * 1000
    assert set(zip(range(1000), regions.home(points[:1000]), strict=True)) <= set(
        zip(query_ids, region_ids, strict=True)
    )


def test_neighbor_means_matches_neighbor_mean_for_each_k(spark):
    df = create_local_df(
        spark, [([0.1, 0.2, 0.7],), ([1.0, None],), ([],)], "labels array<double>"
    )
    labels, ks = F.col("labels"), [2, 1, 5]
    means_df = df.select(
        neighbor_means(labels, ks), *(neighbor_mean(labels, k) for k in ks)
    )
    for batched_means, *individual_means in means_df.collect():
        assert batched_means == list(zip(ks, individual_means, strict=True))


def test_majority_vote_breaks_ties_by_lowest_label(spark):
    vote = spark.range(1).select(majority_vote(F.lit([7, 7, 2, 5, 2, 7]), 5)).first()[0]
    assert (vote.label, vote.votes) == (2, 2)


@pytest.mark.parametrize(
    "limits", [Limits(), Limits(block_values=1300)], ids=["whole cells", "salted cells"]
)
def test_approximate_search_meets_recall_target_with_exact_distances(spark, limits):
    queries = make_edge_case_points(3, 600, 24)
    candidates = make_edge_case_points(4, 3000, 24)

    def search(num_partitions):
        input_dfs = (
            make_vector_df(spark, points, num_partitions)
            for points in (queries, candidates)
        )
        return collect_neighbors(
            with_approximate_neighbors(*input_dfs, "vector", 20, limits=limits), 20
        )

    ids, distances = search(4)
    assert_allclose(
        distances,
        np.linalg.norm(candidates[ids] - queries[:, None], axis=2),
        rtol=1e-12,
    )
    assert (np.diff(np.sort(ids)) > 0).all()
    assert (
        distances <= brute_force.neighbors(queries, candidates, 20)[1][:, -1:] + 1e-6
    ).mean() >= 0.9
    assert_array_equal(search(7)[0], ids)
