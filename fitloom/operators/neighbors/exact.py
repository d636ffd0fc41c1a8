"""Exact nearest-neighbour join. Each block emits only its top ``k`` candidates per query."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.matrices import map_matrix
from fitloom.operators.neighbors.blocks import (
    CandidateBlock,
    NeighborRanking,
    to_finite_matrix,
)
from fitloom.operators.neighbors.cells import (
    Candidates,
    Limits,
    split_queries,
    map_cells,
    project_neighbor_lists,
    select_neighbor_field,
    sample_vectors,
    search_cells,
    search_home_cell,
    select_query_vectors,
    limit_frequent_duplicate_vectors,
    limit_duplicate_vectors,
)
from fitloom.operators.neighbors.regions import KDPartition
from fitloom.runtime import materialize
from fitloom.sizing import broadcast_model, repartition_to_cores

SAMPLE_ROWS_PER_CELL = 32
PROBE_BATCH_SIZE = 1 << 22
CALIBRATION_POINTS = 64
# Partitioning by cell requires a second search, which only pays off if queries can prune most cells.
MAX_VISITED_SHARE = 0.5


def with_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    vector: str,
    k: int,
    label: str | None = None,
    id_col: str = "row_id",
    places: int = 9,
    limits: Limits = Limits(),
    field: str | None = None,
) -> DataFrame:
    """Add ``neighbors``: each query's ``k`` nearest candidates as (squared, id, distance, label), nearest first.

    Candidates are ordered by squared distance rounded to ``places`` decimals, then by id. A row present in
    both inputs is its own neighbour. Candidates that fit in one block are broadcast. Larger tables are joined
    by cell, or with a block nested-loop join when pruning is ineffective, as with most high-dimensional vectors.
    All three strategies return the same rows. Both inputs are read more than once and should be scans or checkpoints.

    If ``field`` is set, e.g. to 'label', the lists contain only that field. Spark cannot prune fields from the
    search output, so this uses a quarter of the memory of selecting the field afterwards.
    """
    ranking = NeighborRanking(k, places)
    candidate_set = Candidates.of(candidates, vector, id_col, label)
    if candidate_set.count > limits.block_rows(candidate_set.width):
        return _knn_join(queries, vector, id_col, candidate_set, ranking, limits, field)

    block_bc = broadcast_model(
        queries.sparkSession,
        CandidateBlock(
            limit_duplicate_vectors(candidate_set.rows, k).toArrow(), ranking
        ),
    )

    @F.arrow_udf(candidate_set.narrow_type(field))
    def find_neighbors(vectors: pa.Array) -> pa.Array:
        return project_neighbor_lists(
            block_bc.value.nearest(to_finite_matrix(vectors)), field
        )

    # Mark the UDF as nondeterministic; otherwise a filter on the result would be pushed down and repeat the search.
    return repartition_to_cores(queries).withColumn(
        "neighbors", find_neighbors.asNondeterministic()(vector)
    )


def neighbor_rows(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Explode ``neighbors`` into rows of ``query_id``, ``rank`` (1-based), ``neighbor_id`` and ``distance``."""
    exploded_df = df.select(
        F.col(id_col).alias("query_id"),
        F.posexplode("neighbors").alias("place", "neighbor"),
    )
    return exploded_df.selectExpr(
        "query_id",
        "place + 1 AS rank",
        "neighbor.id AS neighbor_id",
        "neighbor.distance",
    )


def _knn_join(
    queries: DataFrame,
    vector: str,
    id_col: str,
    candidate_set: Candidates,
    ranking: NeighborRanking,
    limits: Limits,
    field: str | None,
) -> DataFrame:
    pruned_df = materialize(
        limit_frequent_duplicate_vectors(candidate_set.rows, ranking.k)
    )
    candidate_set = replace(candidate_set, rows=pruned_df, count=pruned_df.count())
    if regions := _plan_cells(candidate_set, limits):
        vector_field = vector if vector in queries.columns else "_query_vector"
        input_df = (
            queries
            if vector_field == vector
            else queries.select("*", F.col(vector).alias(vector_field))
        )
        neighbors_df = _join_by_cell(
            input_df.select(F.struct("*").alias("row")),
            vector_field,
            candidate_set,
            regions,
            ranking,
            limits,
            field,
        )
        return neighbors_df.select("row.*", "neighbors").drop(
            *input_df.columns[len(queries.columns) :]
        )
    # Fall back to a block nested-loop join over a single cell. Each bounded-size block emits its top k per query.
    input_df = queries.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    probes_df = input_df.withColumns({"cells": F.lit([0]), "reach": F.lit(math.inf)})
    neighbors_df = search_cells(
        probes_df,
        replace(candidate_set, rows=pruned_df.withColumn("cell", F.lit(0))),
        ranking,
        limits,
    )
    projected_df = select_neighbor_field(neighbors_df, field).withColumnRenamed(
        "id", id_col
    )
    return queries.join(projected_df, id_col).select(*queries.columns, "neighbors")


def _join_by_cell(
    queries: DataFrame,
    vector: str,
    candidate_set: Candidates,
    regions: KDPartition,
    ranking: NeighborRanking,
    limits: Limits,
    field: str | None,
) -> DataFrame:
    """Replicate halo candidates into each cell, then search each query within its own cell.

    A cell's halo is the set of candidates from other cells that its queries need. A list of k neighbours
    is many times larger than its query, so input rows are shuffled instead of neighbour lists.
    """
    regions_bc = broadcast_model(queries.sparkSession, regions)

    def assign_cells(vectors: np.ndarray) -> np.ndarray:
        return regions_bc.value.home(vectors)[:, None]

    def get_cell_id(vectors: Column) -> Column:
        return map_matrix(assign_cells, "int", vectors, rows=8192)[0]

    unique_id = F.monotonically_increasing_id()
    members = replace(
        candidate_set,
        rows=materialize(
            candidate_set.rows.withColumns(
                {"serial": unique_id, "cell": get_cell_id(F.col("vector"))}
            )
        ),
    )
    assigned_df = materialize(
        queries.withColumns(
            {"id": unique_id, "cell": get_cell_id(F.col("row")[vector])}
        )
    )
    probes_df = materialize(
        _find_cross_cell_probes(
            select_query_vectors(assigned_df, vector),
            members,
            regions_bc,
            ranking,
            limits,
        )
    )
    halo_df = materialize(_find_halo_candidates(probes_df, members, ranking, limits))
    with_halo_df = members.rows.unionByName(halo_df).drop("serial")
    return search_home_cell(
        assigned_df, vector, replace(members, rows=with_halo_df), ranking, limits, field
    )


def _find_cross_cell_probes(
    queries: DataFrame,
    members: Candidates,
    regions_bc: Broadcast,
    ranking: NeighborRanking,
    limits: Limits,
) -> DataFrame:
    """Pair each query with every other ``cell`` within the k-th neighbour distance found in its ``home`` cell."""

    def plan_probes(group_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        block = CandidateBlock(candidates, ranking)
        probe_batches = []
        reach = pa.chunked_array(
            [
                block.reach(to_finite_matrix(batch["vector"]))
                for batch in split_queries(group_queries)
            ]
        )
        group_queries = group_queries.select(["id", "vector", "home"]).append_column(
            "reach", reach
        )
        for batch in split_queries(
            group_queries, max(1, PROBE_BATCH_SIZE // len(regions_bc.value.child))
        ):
            query_idx, cells = regions_bc.value.within_reach(
                to_finite_matrix(batch["vector"]), batch["reach"].to_numpy()
            )
            is_other_cell = cells != batch["home"].to_numpy()[query_idx]
            probe_batches.append(
                batch.take(query_idx[is_other_cell]).append_column(
                    "cell", [cells[is_other_cell].astype(np.int32)]
                )
            )
        return pa.concat_tables(probe_batches)

    home_probes_df = queries.withColumns(
        {"vector": F.col("vector").cast("array<double>"), "home": F.col("cell")}
    )
    schema = "id long, vector array<double>, home int, reach double, cell int"
    unlabelled = replace(
        members,
        rows=members.rows.select("id", "vector", F.lit(0).alias("label"), "cell"),
    )
    return map_cells(home_probes_df, unlabelled, limits, plan_probes, schema)[0]


def _find_halo_candidates(
    probes_df: DataFrame, members: Candidates, ranking: NeighborRanking, limits: Limits
) -> DataFrame:
    """Return the nearest candidates of cross-cell probes, assigned to each query's home ``cell`` and deduplicated."""

    def select_halo(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        block = CandidateBlock(candidates, ranking)
        encoded_pairs = []
        for batch in split_queries(queries):
            query_idx, candidate_idx = block.nearest_rows(
                to_finite_matrix(batch["vector"]), batch["reach"].to_numpy()
            )
            encoded_pairs.append(
                np.unique(
                    batch["home"].to_numpy().astype(np.int64)[query_idx]
                    * len(candidates)
                    + candidate_idx
                )
            )
        home_cells, candidate_idx = np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(candidates)
        )
        return (
            candidates.drop_columns("group")
            .take(candidate_idx)
            .append_column("cell", [home_cells.astype(np.int32)])
        )

    return map_cells(probes_df, members, limits, select_halo, members.rows.schema)[
        0
    ].dropDuplicates(["cell", "serial"])


def _plan_cells(candidate_set: Candidates, limits: Limits) -> KDPartition | None:
    """Fit cell boundaries on a bounded sample, or return None if sampled queries would probe most cells.

    Neither the boundaries nor this choice affect the join result.
    """
    num_cells = math.ceil(
        candidate_set.count
        / min(limits.cell_rows, limits.block_rows(candidate_set.width))
    )
    sample_size = min(
        max(num_cells * SAMPLE_ROWS_PER_CELL, 4096),
        limits.sample_values // max(candidate_set.width, 1),
    )
    sample = sample_vectors(candidate_set.rows, candidate_set.count, sample_size)
    regions = KDPartition.fit(
        sample,
        max(
            math.ceil(len(sample) / num_cells),
            min(SAMPLE_ROWS_PER_CELL, limits.cell_rows),
        ),
    )

    query_sample = sample[:: math.ceil(len(sample) / CALIBRATION_POINTS)]
    sq_dists_per_query = (
        np.square(sample - point).sum(axis=1) for point in query_sample
    )
    reach = np.array(
        [
            sq_dists[sq_dists > 0].min(initial=math.inf)
            for sq_dists in sq_dists_per_query
        ]
    )
    probes, _ = regions.within_reach(query_sample, reach)
    return (
        regions
        if len(probes)
        <= MAX_VISITED_SHARE * len(query_sample) * np.count_nonzero(regions.child == 0)
        else None
    )
