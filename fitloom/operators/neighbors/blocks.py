"""Nearest-neighbour search within a block: a set of candidates that fits in one task's memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fitloom.functions.matrices import to_matrix
from fitloom.operators.neighbors.regions import KDPartition

ROWS_PER_REGION = 512
ESTIMATE_BATCH_BYTES = 1 << 19
MAX_SHORTLIST = 1 << 22
_PAIRS_AT_ONCE = 2_048
# Tolerance for rounding error in a squared distance, relative to the squared norms it is computed from.
RELATIVE_SLACK = 1e-11
# float32 halves the time spent estimating distances. It is used for vectors with at least this many dimensions,
# unless their squared norms could overflow, or exceed their variance so much that pruning would be ineffective.
MIN_SINGLE_WIDTH = 32
MAX_SINGLE_LENGTH = 1e30
MAX_SINGLE_OFFSET = 10


@dataclass(frozen=True)
class NeighborRanking:
    """Top-``k`` ranking by squared distance rounded to ``places`` decimals, with ties broken by lowest id.

    Rounding prevents floating-point noise from breaking ties between equidistant candidates.
    """

    k: int
    places: int

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("The number of neighbours must be at least 1.")

    def widen(self, squared_distance):
        """Return an upper bound on the squared distances that could tie with the given one."""
        return squared_distance * (1 + RELATIVE_SLACK) + 2 * 10.0**-self.places


class CandidateBlock:
    """An in-memory index of candidates (``id``, ``vector``, ``label``), sorted by k-d tree region."""

    def __init__(self, candidates: pa.Table | pa.RecordBatch, ranking: NeighborRanking):
        vectors = to_finite_matrix(candidates["vector"])
        self.ranking = ranking
        self.regions = KDPartition.fit(vectors, max(ROWS_PER_REGION, 4 * ranking.k))
        region_ids = self.regions.home(vectors)
        order = self.input_rows = np.argsort(region_ids, kind="stable")
        self.starts = np.searchsorted(
            region_ids[order], np.arange(len(self.regions.child) + 1)
        )
        self.ids = np.asarray(candidates["id"])[order]
        self.labels = pa.chunked_array(candidates["label"]).take(order).combine_chunks()
        # The dot product of (c, |c|², 1) and (-2q, 1, |q|²) is the squared distance between c and q.
        self.extended = np.column_stack(
            [vectors, np.einsum("rd,rd->r", vectors, vectors), np.ones(len(order))]
        )[order]
        self.rough = (
            self.extended.astype(np.float32)
            if _can_use_float32(self.extended)
            else self.extended
        )

    def nearest(
        self, queries: np.ndarray, reach: np.ndarray | None = None
    ) -> pa.ListArray:
        """Return each query's top k candidates within the squared search radius ``reach``, nearest first."""
        query_idx, candidate_idx, sq_dists = self._search(queries, reach).settle()
        entries = pa.StructArray.from_arrays(
            [
                sq_dists.round(self.ranking.places),
                self.ids[candidate_idx],
                np.sqrt(sq_dists),
                self.labels.take(candidate_idx),
            ],
            ["squared", "id", "distance", "label"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(np.int32),
            entries,
        )

    def nearest_rows(
        self, queries: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the same matches as ``nearest``, as parallel arrays of query and candidate row indices."""
        query_idx, candidate_idx, _ = self._search(queries, reach).settle()
        return query_idx, self.input_rows[candidate_idx]

    def reach(self, queries: np.ndarray) -> np.ndarray:
        """Return a squared search radius per query that bounds its k nearest candidates across all blocks."""
        return self._search(queries, None).reach

    def _search(self, queries: np.ndarray, reach: np.ndarray | None) -> _BlockSearch:
        search = _BlockSearch(
            self, queries, np.full(len(queries), np.inf) if reach is None else reach
        )
        if len(self.ids) and len(queries):
            home_regions = self.regions.home(queries)
            search.visit(np.arange(len(queries)), home_regions)
            query_idx, region_ids = self.regions.within_reach(queries, search.reach)
            is_other_region = region_ids != home_regions[query_idx]
            search.visit(query_idx[is_other_region], region_ids[is_other_region])
        return search


class _BlockSearch:
    """Search state for a batch of queries over a block's regions.

    A matrix product estimates squared distances quickly. Each query's squared search radius (``reach``) shrinks
    to its k-th smallest estimate, and only candidates within it are shortlisted for exact re-ranking.
    """

    def __init__(self, block: CandidateBlock, queries: np.ndarray, reach: np.ndarray):
        self.block = block
        self.queries = queries
        self.k = block.ranking.k
        sq_norms = np.einsum("rd,rd->r", queries, queries)
        self.members = (
            block.rough
            if sq_norms.max(initial=0) < MAX_SINGLE_LENGTH
            else block.extended
        )
        self.extended = np.column_stack(
            [-2 * queries, np.ones(len(queries)), sq_norms]
        ).astype(self.members.dtype)
        # An estimate is off by at most error * (|q| + |c|)², which is at most error * (8|q|² + 2|q - c|²). The bound
        # applies twice: to the k-th smallest estimate, and to the estimate compared with it.
        error = (queries.shape[1] + 4) * float(np.finfo(self.members.dtype).eps) / 2
        self.stretch = 1 + 5 * error
        self.slack = (RELATIVE_SLACK + 20 * error) * sq_norms
        self.reach = reach * self.stretch + self.slack
        self.best = np.full((len(queries), self.k), np.inf, self.members.dtype)
        self.shortlist = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.added = 0

    def visit(self, query_idx: np.ndarray, region_ids: np.ndarray) -> None:
        """Compare each query ``query_idx[i]`` with the candidates in ``region_ids[i]``, batched by region."""
        order = np.argsort(region_ids, kind="stable")
        unique_regions, offsets = np.unique(region_ids[order], return_index=True)
        for region, region_query_idx in zip(
            unique_regions, np.split(query_idx[order], offsets)[1:], strict=True
        ):
            region_start, region_end = self.block.starts[region : region + 2]
            batch_size = max(
                1,
                ESTIMATE_BATCH_BYTES
                // (self.members.itemsize * (region_end - region_start)),
            )
            for start in range(0, len(region_query_idx), batch_size):
                self._compare(
                    region_query_idx[start : start + batch_size],
                    region_start,
                    region_end,
                )

    def _compare(
        self, query_idx: np.ndarray, region_start: int, region_end: int
    ) -> None:
        estimates = self.extended[query_idx] @ self.members[region_start:region_end].T
        has_match = estimates.min(axis=1) <= self.reach[query_idx]
        query_idx = query_idx[has_match]
        estimates = estimates[has_match]
        merged = np.concatenate([self.best[query_idx], estimates], axis=1)
        merged.partition(self.k - 1, axis=1)
        self.best[query_idx] = merged[:, : self.k]
        kth_bound = (
            self.block.ranking.widen(merged[:, self.k - 1].astype(np.float64))
            * self.stretch
            + self.slack[query_idx]
        )
        reach = self.reach[query_idx] = np.minimum(self.reach[query_idx], kth_bound)
        rows, cols = np.divmod(
            np.flatnonzero(estimates <= reach[:, None]), region_end - region_start
        )
        self.shortlist.append(
            (query_idx[rows], region_start + cols, estimates[rows, cols])
        )
        self.added += len(rows)
        if self.added > MAX_SHORTLIST:
            self.shortlist, self.added = [self.settle()], 0

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Re-rank the shortlist by exact squared distance and return each query's top k.

        Distances are computed from coordinate differences, so they are exactly zero for identical vectors.
        """
        query_idx, candidate_idx, estimates = map(
            np.concatenate, zip(*self.shortlist, strict=True)
        )
        in_radius_idx = np.flatnonzero(estimates <= self.reach[query_idx])
        query_idx = query_idx[in_radius_idx]
        candidate_idx = candidate_idx[in_radius_idx]
        sq_dists = np.empty(len(in_radius_idx))
        for start in range(0, len(in_radius_idx), _PAIRS_AT_ONCE):
            batch = slice(start, start + _PAIRS_AT_ONCE)
            differences = (
                self.queries[query_idx[batch]]
                - self.block.extended[candidate_idx[batch], :-2]
            )
            sq_dists[batch] = np.einsum("pd,pd->p", differences, differences)
        order = np.lexsort(
            (
                self.block.ids[candidate_idx],
                sq_dists.round(self.block.ranking.places),
                query_idx,
            )
        )
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self.k
        ]
        return query_idx[top_k_idx], candidate_idx[top_k_idx], sq_dists[top_k_idx]


def _can_use_float32(augmented: np.ndarray) -> bool:
    vectors = augmented[:, :-2]
    sq_norms = augmented[:, -2]
    if vectors.shape[1] < MIN_SINGLE_WIDTH or not sq_norms.max() < MAX_SINGLE_LENGTH:
        return False
    return sq_norms.mean() <= MAX_SINGLE_OFFSET * (
        sq_norms.mean() - np.square(vectors.mean(axis=0)).sum()
    )


def to_finite_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = to_matrix(column, np.float64)
    if not np.isfinite(vectors).all():
        raise ValueError("Distances need vectors whose entries are all finite.")
    return vectors
