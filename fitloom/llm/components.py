"""Distributed connected components for graphs too large for one machine (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.frames import join_group_aggregates, store


def connected_components(pairs: DataFrame) -> DataFrame:
    """Convert a two-column edge list to ``node, root`` rows, where ``root`` is the smallest reachable node.

    Root nodes have no row of their own. Large-star and small-star steps alternate until every component is a star;
    the iteration count is logarithmic in component size. No step collects a node's neighbours in a single task.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = store(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("center", "other").unionByName(edges.toDF("other", "center"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("center")
        .agg(
            F.count("*").alias("all"),
            F.count_if(F.col("other") < F.col("center")).alias("smaller"),
        )
    )
    return degrees.filter((F.col("smaller") > 0) & (F.col("all") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = join_group_aggregates(
        _symmetrize_edges(edges),
        ["center"],
        ["other"],
        lowest=F.min(F.least("center", "other")),
    )
    return (
        neighbours.filter(F.col("other") > F.col("center"))
        .select("other", "lowest")
        .toDF("node", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = join_group_aggregates(edges, ["node"], ["root"], lowest=F.min("root"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbours.select(source_node, "lowest").toDF("node", "root").distinct()
