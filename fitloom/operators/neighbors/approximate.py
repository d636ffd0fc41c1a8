"""Approximate nearest-neighbour join for high-dimensional vectors, where exact search can prune few cells.

Candidates are clustered around O(sqrt(n)) centroids, and each query probes only the cells of its
nearest centroids (Jégou et al., "Product quantization for nearest neighbor search", 2011). The required
probe count depends on the data, so it is calibrated with an exact search on a sample of queries.
The smallest count that reaches the target recall on that sample is used for all queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.matrices import map_matrix, to_matrix
from fitloom.operators.neighbors.blocks import (
    CandidateBlock,
    NeighborRanking,
    to_finite_matrix,
)
from fitloom.operators.neighbors.cells import (
    Candidates,
    Limits,
    sample_by_hash,
    merge_neighbor_lists,
    sample_vectors,
    search_cells,
    limit_duplicate_vectors,
)
from fitloom.operators.reduction import aggregate_rows
from fitloom.runtime import materialize
from fitloom.sizing import broadcast_model, repartition_to_cores, task_count

SAMPLE_ROWS_PER_CENTRE = 24
CENTRE_ITERATIONS = 4
CALIBRATION_QUERIES = 512
_POINT_BATCH_SIZE = 512


def with_approximate_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    vector: str,
    k: int,
    recall: float = 0.96,
    label: str | None = None,
    id_col: str = "row_id",
    seed: int = 42,
    limits: Limits = Limits(),
) -> DataFrame:
    """Add ``neighbors`` as ``with_neighbors`` does, using an approximate search that targets the given ``recall``.

    Every query gets ``k`` neighbours if there are enough candidates, and the returned distances are exact.
    """
    ranking = NeighborRanking(k, places=9)
    candidate_set = Candidates.of(candidates, vector, id_col, label)
    query_set = Candidates.of(queries, vector, id_col, None)
    if not candidate_set.count or not query_set.count:
        return queries.withColumn("neighbors", F.array().cast(candidate_set.list_type))

    centroids = _fit_centres(candidate_set, seed)
    centroids_bc = broadcast_model(queries.sparkSession, centroids)

    def find_nearest_centroid(vectors: np.ndarray) -> np.ndarray:
        return _relative_distances(vectors, centroids_bc.value).argmin(axis=1)[:, None]

    cell = map_matrix(
        find_nearest_centroid, "int", F.col("vector"), rows=_POINT_BATCH_SIZE
    )[0]
    members = replace(
        candidate_set,
        rows=materialize(
            limit_duplicate_vectors(candidate_set.rows, k).withColumn("cell", cell)
        ),
    )
    cell_counts = members.rows.groupBy("cell").count().toArrow()
    cell_sizes = np.bincount(
        cell_counts["cell"], cell_counts["count"], minlength=len(centroids)
    )
    num_probes = _estimate_probe_count(query_set, members, centroids, ranking, recall)
    max_probes = min(
        max(num_probes, k + np.count_nonzero(cell_sizes == 0)), len(centroids)
    )

    @F.arrow_udf("array<int>")
    def select_probe_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Select the ``num_probes`` nearest cells, adding more if needed to cover at least k candidates."""
        for batch in batches:
            for start in range(0, len(batch), _POINT_BATCH_SIZE):
                vectors = to_finite_matrix(batch.slice(start, _POINT_BATCH_SIZE))
                order = _top_k_indices(
                    _relative_distances(vectors, centroids_bc.value), max_probes
                )
                probe_mask = cell_sizes[order].cumsum(axis=1) - cell_sizes[order] < k
                probe_mask[:, :num_probes] = True
                offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
                yield pa.ListArray.from_arrays(offsets, order[probe_mask])

    probe_cols = {"cells": select_probe_cells("vector"), "reach": F.lit(math.inf)}
    probes_df = repartition_to_cores(query_set.rows.drop("label")).withColumns(
        probe_cols
    )
    neighbors_df = search_cells(
        materialize(probes_df), members, ranking, limits
    ).withColumnRenamed("id", id_col)
    return queries.join(neighbors_df, id_col).select(*queries.columns, "neighbors")


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids minus each point's squared norm, which does not affect ranking."""
    return np.einsum("cd,cd->c", centroids, centroids) - 2 * points @ centroids.T


def _top_k_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest distances, nearest first, without a full sort."""
    indices = np.sort(distances.argpartition(k - 1, axis=1)[:, :k])
    order = np.take_along_axis(distances, indices, axis=1).argsort(
        axis=1, kind="stable"
    )
    return np.take_along_axis(indices, order, axis=1).astype(np.int32)


def _fit_centres(candidate_set: Candidates, seed: int) -> np.ndarray:
    """Fit centroids with a few distributed k-means iterations on a sample; a rough fit is sufficient."""
    num_cells = math.ceil(2 * math.sqrt(candidate_set.count))
    sample_df = materialize(
        sample_by_hash(
            candidate_set.rows,
            candidate_set.count,
            num_cells * SAMPLE_ROWS_PER_CENTRE,
            seed,
        )
    )
    unique_vectors = np.unique(
        sample_vectors(
            sample_df, candidate_set.count, num_cells + SAMPLE_ROWS_PER_CENTRE, seed
        ),
        axis=0,
    )
    centroids = np.random.default_rng(seed).permutation(unique_vectors)[:num_cells]
    for _ in range(CENTRE_ITERATIONS):
        centroids = _update_centres(centroids, sample_df.select("vector"))
    return centroids


def _update_centres(centroids: np.ndarray, vectors_df: DataFrame) -> np.ndarray:
    """Recompute each centroid as the mean of its assigned vectors, dropping empty clusters."""
    centroids_bc = broadcast_model(vectors_df.sparkSession, centroids)
    shape = (len(centroids), centroids.shape[1] + 1)

    def sum_by_centroid(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape)
        points = to_finite_matrix(batch.column(0))
        for chunk in np.array_split(points, math.ceil(len(points) / _POINT_BATCH_SIZE)):
            assignments = _relative_distances(chunk, centroids_bc.value).argmin(axis=1)
            np.add.at(sums, assignments, np.column_stack([chunk, np.ones(len(chunk))]))
        return sums

    sums = aggregate_rows(
        vectors_df, sum_by_centroid, math.prod(shape), rows=8192, use_idle_cores=False
    ).reshape(shape)
    centroids_bc.destroy()
    sums = sums[sums[:, -1] > 0]
    # Round to float32 to remove summation-order noise, so the centroids do not depend on partitioning.
    return (sums[:, :-1] / sums[:, -1:]).astype(np.float32).astype(np.float64)


def _estimate_probe_count(
    query_set: Candidates,
    members: Candidates,
    centroids: np.ndarray,
    ranking: NeighborRanking,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach ``recall``, using a single-scan exact search on sampled queries."""
    query_sample = sample_vectors(query_set.rows, query_set.count, CALIBRATION_QUERIES)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source = pa.repeat(batch["id"][0], len(query_sample))
            neighbor_lists = CandidateBlock(batch, ranking).nearest(query_sample)
            yield pa.record_batch(
                {
                    "id": np.arange(len(query_sample)),
                    "source": source,
                    "neighbors": neighbor_lists,
                }
            )

    cell_labelled = replace(
        members, rows=members.rows.selectExpr("id", "vector", "cell AS label")
    )
    partial_df = cell_labelled.rows.mapInArrow(
        search_batches, f"id long, source long, neighbors {cell_labelled.list_type}"
    )
    expected_batches = task_count(members.rows) + members.count // _POINT_BATCH_SIZE
    merged_df = merge_neighbor_lists(partial_df, expected_batches, ranking.k)
    ground_truth = (
        merged_df.selectExpr("id", "neighbors.label AS cells").toArrow().sort_by("id")
    )
    cell_ranks = (
        _relative_distances(query_sample, centroids)
        .argsort(axis=1, kind="stable")
        .argsort(axis=1)
    )
    neighbor_cell_ranks = np.take_along_axis(
        cell_ranks, to_matrix(ground_truth["cells"], np.int64), axis=1
    )
    return int(np.quantile(neighbor_cell_ranks, recall, method="higher")) + 1
