"""Cogroup queries and candidates by cell, in groups of bounded size.

A *cell* is a spatial partition. Every candidate is a member of one cell, and a query probes one or more cells.
To handle skew, a cell's members are salted into *blocks* and its probes into *shares*, so neither
side of any group grows with the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from fitloom.operators.neighbors.blocks import (
    CandidateBlock,
    NeighborRanking,
    to_finite_matrix,
)
from fitloom.runtime import materialize
from fitloom.sizing import broadcast_if_small

QUERY_BATCH_SIZE = 8_192
LISTS_PER_MERGE = 256
MAX_TASKS = 100_000


@dataclass(frozen=True)
class Limits:
    """Size limits that bound per-task memory. They affect performance only, never the results."""

    # Maximum number of scalar values in a candidate block. Candidate tables within this limit are broadcast.
    block_values: int = 4 << 20
    cell_rows: int = 32_768
    # Limit on the number of scalar values sampled to fit cell boundaries.
    sample_values: int = 16 << 20

    def block_rows(self, dim: int) -> int:
        return max(1, self.block_values // (dim + 2))


@dataclass(frozen=True)
class Candidates:
    """A DataFrame of ``id``, ``vector`` and a numeric ``label``, with its row count and vector dimension."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, vector: str, id_col: str, label: str | None
    ) -> Candidates:
        rows = df.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector).cast("array<double>").alias("vector"),
            (F.col(label) if label else F.lit(None).cast("int")).alias("label"),
        )
        count, dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        return cls(rows, count, dim or 0)

    @property
    def list_type(self) -> str:
        return f"array<struct<squared double, id long, distance double, label {dict(self.rows.dtypes)['label']}>>"

    def narrow_type(self, field: str | None) -> ArrayType:
        full_type = DataType.fromDDL(self.list_type)
        return ArrayType(full_type.elementType[field].dataType) if field else full_type


def sample_by_hash(rows: DataFrame, count: int, size: int, seed: int = 0) -> DataFrame:
    """Sample about ``size`` of ``count`` rows by hashing ``id``, so the result is independent of partitioning."""
    scale = 1 << 62
    sample_df = rows.filter(
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(scale))
        < min(scale, scale * size // count)
    )
    return sample_df.select("id", "vector")


def sample_vectors(rows: DataFrame, count: int, size: int, seed: int = 0) -> np.ndarray:
    """Collect the vectors selected by ``sample_by_hash`` to the driver.

    Raises ``ValueError`` if the sample is far larger than expected, which only duplicate ids can cause.
    """
    max_rows = 2 * size + 100
    sample = sample_by_hash(rows, count, size, seed).limit(max_rows + 1).toArrow()
    if sample.num_rows > max_rows:
        raise ValueError(
            f"A sample of about {size:,} rows drew more than {max_rows:,}; ids must be unique."
        )
    return to_finite_matrix(sample.sort_by("id")["vector"])


def limit_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per distinct vector, since further duplicates can never rank in the top k.

    Spark also applies this limit map-side before the shuffle, so heavily duplicated vectors do not cause skew.
    """
    row_number = F.expr("row_number() OVER (PARTITION BY vector ORDER BY id)")
    return (
        candidates.withColumn("_copy", row_number)
        .filter(F.col("_copy") <= k)
        .drop("_copy")
    )


def limit_frequent_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Apply ``limit_duplicate_vectors`` to a large table, shuffling only vectors whose hash count exceeds ``k``.

    Hash collisions cause extra shuffling, but distinct vectors are never treated as duplicates.
    """
    hashed_df = candidates.withColumn("_hash", F.hash("vector"))
    hot_keys_df = broadcast_if_small(
        materialize(hashed_df.groupBy("_hash").count().filter(F.col("count") > k))
    )
    rare_df, frequent_df = (
        hashed_df.join(hot_keys_df, "_hash", how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return rare_df.unionByName(limit_duplicate_vectors(frequent_df, k))


def search_cells(
    probes_df: DataFrame, members: Candidates, ranking: NeighborRanking, limits: Limits
) -> DataFrame:
    """Find the ``neighbors`` of each query ``id`` among the members of the cells it probes.

    ``probes_df`` has ``id``, ``vector``, a squared search radius ``reach`` and an array ``cells``; ``members``
    has a ``cell`` column. Both are read twice and should be checkpointed.
    """

    def search_group(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        block = CandidateBlock(candidates, ranking)
        neighbors = [
            block.nearest(to_finite_matrix(batch["vector"]), batch["reach"].to_numpy())
            for batch in split_queries(queries)
        ]
        return pa.table(
            {
                "id": queries["id"],
                "source": queries["group"],
                "neighbors": pa.chunked_array(neighbors),
            }
        )

    cell_probes_df = probes_df.withColumn("cell", F.explode("cells")).drop("cells")
    schema = f"id long, source int, neighbors {members.list_type}"
    partial_df, num_blocks = map_cells(
        cell_probes_df, members, limits, search_group, schema
    )
    return merge_neighbor_lists(
        partial_df.filter("size(neighbors) > 0"), num_blocks, ranking.k
    )


def search_home_cell(
    queries: DataFrame,
    vector: str,
    members: Candidates,
    ranking: NeighborRanking,
    limits: Limits,
    field: str | None = None,
) -> DataFrame:
    """Return each query's ``row`` and its ``neighbors`` within its own ``cell``, optionally projected to ``field``.

    Queries need a unique ``id``, with ``vector`` nested in the ``row`` struct. Neighbour lists are shuffled and merged
    only for cells that span multiple blocks. Both inputs are read repeatedly and should be checkpointed.
    """

    def search_group(group_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        block = CandidateBlock(candidates, ranking)
        matrices = (
            to_finite_matrix(pc.struct_field(batch["row"], [vector]))
            for batch in split_queries(group_queries)
        )
        neighbors = [
            project_neighbor_lists(block.nearest(matrix), field) for matrix in matrices
        ]
        return pa.table(
            {"row": group_queries["row"], "neighbors": pa.chunked_array(neighbors)}
        )

    counts_df = members.rows.groupBy("cell").count()
    skewed_cells = [
        cell
        for cell, _ in counts_df.filter(
            F.col("count") > limits.block_rows(members.width)
        ).collect()
    ]
    is_skewed = F.col("cell").isin(skewed_cells)
    schema = queries.select("row").schema.add("neighbors", members.narrow_type(field))
    neighbors_df, _ = map_cells(
        queries.filter(~is_skewed), members, limits, search_group, schema
    )
    if not skewed_cells:
        return neighbors_df
    skewed_df = queries.filter(is_skewed)
    probes_df = (
        select_query_vectors(skewed_df, vector)
        .withColumns({"reach": F.lit(math.inf), "cells": F.array("cell")})
        .drop("cell")
    )
    merged_df = select_neighbor_field(
        search_cells(probes_df, members, ranking, limits), field
    )
    return neighbors_df.unionByName(
        skewed_df.join(merged_df, "id").select(*neighbors_df.columns)
    )


def select_query_vectors(queries: DataFrame, vector: str) -> DataFrame:
    """Select each query's ``id``, ``vector`` and ``cell``, dropping the rest of the ``row`` struct."""
    return queries.select("id", F.col("row")[vector].alias("vector"), "cell")


def project_neighbor_lists(neighbors: pa.ListArray, field: str | None) -> pa.ListArray:
    """Project each neighbour struct to ``field``, if given."""
    return (
        pa.ListArray.from_arrays(neighbors.offsets, neighbors.values.field(field))
        if field
        else neighbors
    )


def select_neighbor_field(df: DataFrame, field: str | None) -> DataFrame:
    """Project ``neighbors`` as ``project_neighbor_lists`` does, for lists that needed full structs for merging."""
    return df.withColumn("neighbors", F.col("neighbors")[field]) if field else df


def split_queries(queries: pa.Table, rows: int = QUERY_BATCH_SIZE) -> list[pa.Table]:
    """Split a group's queries into batches to bound search memory. Always returns at least one batch."""
    return [queries.slice(start, rows) for start in range(0, len(queries) or 1, rows)]


def map_cells(
    visits: DataFrame,
    members: Candidates,
    limits: Limits,
    routine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> tuple[DataFrame, int]:
    """Apply ``routine`` to each (query share, candidate block) pair per ``cell``; return the result and block count."""
    spark = visits.sparkSession
    plan = _plan_cell_partitions(visits, members, limits)
    block_counts, share_counts, row_counts = (
        plan[name].to_numpy() for name in ("blocks", "shares", "rows")
    )
    group_counts = block_counts * share_counts
    plan_df = broadcast_if_small(
        spark.createDataFrame(
            plan.append_column("first", [np.cumsum(group_counts) - group_counts])
        )
    )
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(row_counts.sum()) // limits.block_rows(members.width),
    )
    num_tasks = max(1, min(target_tasks, int(group_counts.sum()), MAX_TASKS))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        """Salt rows by id hash, replicate them across the other side's salt values and repartition by group."""
        salted_df = df.join(plan_df, "cell").selectExpr(
            "*",
            f"pmod(xxhash64(id), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0, {other_salt_col}s - 1)) AS {other_salt_col}",
        )
        keyed_df = salted_df.select(
            *df.columns, F.expr("CAST(first + share * blocks + block AS int) AS group")
        )
        return keyed_df.drop("cell").repartitionById(num_tasks, "group")

    queries = salt_and_replicate(visits, "share", "block")
    candidates = salt_and_replicate(members.rows, "block", "share")
    return queries.groupBy("group").cogroup(candidates.groupBy("group")).applyInArrow(
        routine, schema
    ), int(block_counts.sum())


def _plan_cell_partitions(
    visits: DataFrame, members: Candidates, limits: Limits
) -> pa.Table:
    """Return one row of block, share and shuffled-row counts for each cell that has both members and probes."""
    block_rows = limits.block_rows(members.width)
    return (
        members.rows.selectExpr("cell", "true AS member")
        .unionByName(visits.selectExpr("cell", "false AS member"))
        .groupBy("cell")
        .agg(
            F.count_if("member").alias("members"),
            F.count_if(~F.col("member")).alias("visits"),
        )
        .filter("members > 0 AND visits > 0")
        .withColumn("blocks", F.expr(f"ceil(members / {block_rows})"))
        .withColumn(
            "shares",
            F.expr(
                f"ceil(visits / least(greatest(members, {limits.cell_rows}), {block_rows}))"
            ),
        )
        .selectExpr(
            "cell", "blocks", "shares", "members * shares + visits * blocks AS rows"
        )
        .toArrow()
        .sort_by("cell")
    )


def merge_neighbor_lists(df: DataFrame, lists_per_query: int, k: int) -> DataFrame:
    """Tree-aggregate (``id``, ``source``, ``neighbors``) rows into one top-k list per query, with bounded fan-in."""
    merge_expr = top_k_neighbors(F.flatten(F.collect_list("neighbors")), k).alias(
        "neighbors"
    )
    while lists_per_query > LISTS_PER_MERGE:
        lists_per_query = math.ceil(lists_per_query / LISTS_PER_MERGE)
        df = df.groupBy(
            "id", F.pmod(F.hash("source"), F.lit(lists_per_query)).alias("source")
        ).agg(merge_expr)
    return df.groupBy("id").agg(merge_expr)


def top_k_neighbors(neighbors: Column, k: int) -> Column:
    return F.slice(F.sort_array(neighbors), 1, k)
