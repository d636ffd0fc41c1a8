"""Self-join a corpus on the Jaccard similarity of word shingles and cluster the near duplicates.

Let A be the document-shingle incidence matrix. The pairwise intersection sizes are the product of A and its
transpose. Only blocks of the product that can contain a link (a pair that meets the similarity threshold) are
computed, with no false negatives:

1. Deduplication: documents with identical shingle sets collapse into one row of A.
2. Prefix filtering: a set's size bounds how many of its shingles can be missing from a match, so two linked rows
   must share one of their rarest shingles. A row whose rarest shingles are all unique to it is pruned.
3. Blocking: columns with the same first row form a candidate group, whose rows are split into bounded-size blocks.
4. Verification: each task multiplies a pair of blocks (a tile) and drops overlaps below the threshold for the two
   set sizes. Tasks emit a spanning forest and link counts rather than every matching pair.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.components import connected_components
from fitloom.llm.frames import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    join_group_aggregates,
    select_keyed_texts,
    let,
    row_key,
    store,
    unused_column_name,
)
from fitloom.llm.repeated_keys import KeyOccurrences, find_repeated_keys
from fitloom.llm.words import (
    Words,
    to_list_array,
    to_struct_array,
    map_texts,
    mix64,
    concat_ranges,
    run_starts,
    window_hashes,
)
from fitloom.runtime import ship_package

BLOCK_ENTRIES = 1 << 18
# Per-row overhead, in entries, which limits a block to about a thousand rows.
_ROW_WEIGHT = 256
_PANEL_CELLS = 1 << 21
_ROW_KEY_TYPE = "struct<doc_id long, text_hash long>"


@dataclass(frozen=True)
class _Shingling:
    """Builds shingle sets and derives overlap bounds from their sizes."""

    length: int
    similarity: Fraction

    @property
    def skipped(self) -> Fraction:
        """The fraction of each set, highest hashes first, that candidate generation can safely skip.

        Linked sets overlap in at least ``similarity`` of the larger one. Only the set with the lower hash cutoff
        removes shared shingles, so the remaining overlap is at least ``similarity - skipped`` of either set's size.
        """
        return max(
            Fraction(0), 1 - Fraction(5, 2) * (1 - self.similarity) - Fraction(1, 50)
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each text's distinct shingles, sorted by index and then hash."""
        words = Words(texts, fold_case=True)
        hashes = words.hashes()
        sizes = np.where(
            words.counts > 0, np.maximum(words.counts - self.length + 1, 1), 0
        )
        ngram_hashes = np.append(
            window_hashes(hashes, self.length), np.zeros(self.length, np.uint64)
        )
        for length in np.unique(
            words.counts[(words.counts > 0) & (words.counts < self.length)]
        ).tolist():
            starts = words.firsts[:-1][words.counts == length]
            short_text_hashes = hashes[
                concat_ranges(starts, np.full_like(starts, length))
            ]
            ngram_hashes[starts] = mix64(
                window_hashes(short_text_hashes, length)[::length] + length
            )
        text_indices = np.repeat(np.arange(len(texts)), sizes)
        shingles = ngram_hashes[concat_ranges(words.firsts[:-1], sizes)]
        for text_shingles in np.split(shingles, np.cumsum(sizes)):
            text_shingles.sort()
        distinct = run_starts(text_indices, shingles)
        return text_indices[distinct], shingles[distinct]

    def list_sets(self, texts: pa.Array) -> pa.Array:
        text_indices, shingles = self.sets(texts)
        return to_list_array(text_indices, shingles.view(np.int64), len(texts))

    def digest_sets(self, texts: pa.Array) -> pa.Array:
        """Return the size and a 128-bit digest of each shingle set."""
        text_indices, shingles = self.sets(texts)
        digests = np.zeros((2, len(texts)), np.uint64)
        np.add.at(digests[0], text_indices, shingles)
        np.add.at(digests[1], text_indices, mix64(shingles))
        low, high = digests.view(np.int64)
        return to_struct_array(
            {
                "n_shingles": np.bincount(text_indices, minlength=len(texts)),
                "low": low,
                "high": high,
            }
        )

    def searched_shingles(self, batch: pa.RecordBatch) -> KeyOccurrences:
        text_indices, shingles = self.sets(batch["text"])
        sizes = np.bincount(text_indices, minlength=len(batch))
        selected = concat_ranges(
            np.cumsum(sizes) - sizes,
            sizes - sizes * self.skipped.numerator // self.skipped.denominator,
        )
        return KeyOccurrences(
            text_indices[selected],
            shingles[selected],
            shingles[selected],
            np.zeros(len(selected), np.int64),
        )

    def least_shared(self, size: Column) -> Column:
        """Return the minimum number of searched shingles that a set must share with any set it links to."""
        ratio = self.similarity - self.skipped
        return F.call_function(
            "div",
            size * ratio.numerator + ratio.denominator - 1,
            F.lit(ratio.denominator),
        )


def link_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity greater than or equal to ``similarity``.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. A shingle set contains the text's distinct
    n-grams of ``shingle_words`` words. A shorter text yields a single shingle of all its words.

    Returns one row per row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and, with ``count_links``, ``n_links`` (the number of other rows it links to directly).
    Counting requires multiplying every pair of blocks in a large group of distinct near duplicates. Without it, rows
    already known to be connected are not compared, so the cost for such a group is roughly linear.

    A null text or one without words has an empty set and no links. Duplicate rows link to each other.
    A row with a null id links like any other, and a component with only null ids has a null ``component_id``. Other
    columns are dropped. Empty input returns an empty result.
    """
    clustered = _cluster_documents(
        documents, shingle_words, similarity, count_links, block_entries
    )
    doc_id, component_id = (
        F.nullif(F.col(f"{name}.doc_id"), F.lit(NULL_ID_SENTINEL))
        for name in ("row", "root")
    )
    result = clustered.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        "n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the row with the smallest id in each component of ``link_near_duplicates``, unchanged.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    clustered = _cluster_documents(
        documents, shingle_words, similarity, False, BLOCK_ENTRIES
    )
    key_col = unused_column_name(documents)
    keyed = documents.withColumn(key_col, F.struct(*row_key()))
    row_number_col = unused_column_name(keyed)
    duplicate_keys = store(
        clustered.filter(F.col("row") != F.col("root")).select(
            F.col("row").alias(key_col)
        )
    )
    representatives = keyed.join(
        duplicate_keys.hint("shuffle_hash"), key_col, "left_anti"
    )
    numbered = representatives.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return numbered.filter(F.col(row_number_col) == 1).drop(key_col, row_number_col)


def _cluster_documents(
    documents: DataFrame,
    shingle_words: int,
    similarity: float,
    count_links: bool,
    block_entries: int,
) -> DataFrame:
    """Return each document's key (``row``), its component's key (``root``), ``n_shingles`` and ``n_links``."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be above 0 and at most 1."
        )
    ship_package(documents.sparkSession)
    shingling = _Shingling(shingle_words, Fraction(similarity).limit_denominator(10**6))
    texts = select_keyed_texts(documents)
    key_struct = F.struct(*ROW_KEY).alias("row")

    digest = map_texts(shingling.digest_sets, "n_shingles long, low long, high long")
    digests = store(texts.select(key_struct, digest.alias("digest")))
    members = join_group_aggregates(
        digests, ["digest"], ["row"], first=F.min("row"), copies=F.count("*")
    )
    members = store(members.select("row", "digest.n_shingles", "first", "copies"))
    non_empty = members.filter(F.col("n_shingles") > 0)
    representatives = (
        non_empty.filter(F.col("row") == F.col("first"))
        .select("row.*", "n_shingles", "copies")
        .distinct()
    )

    candidates = texts.join(
        _assign_candidate_groups(texts, representatives, members, shingling).hint(
            "shuffle_hash"
        ),
        ROW_KEY,
    )
    shingles = map_texts(shingling.list_sets, "array<long>").alias("shingles")
    matrix = store(
        candidates.select(key_struct, "n_shingles", "copies", "groups", shingles)
    )
    link_results = store(
        _link_within_groups(matrix, shingling.similarity, count_links, block_entries)
    )

    # Union the link results with the duplicates so that the salted aggregation handles skew from large groups.
    combined = non_empty.unionByName(
        link_results.withColumnRenamed("row", "first"), allowMissingColumns=True
    )
    aggregated = join_group_aggregates(
        combined, ["first"], ["row"], lowest=F.min("root"), further=F.sum("links")
    )
    clustered = aggregated.filter(F.col("row").isNotNull()).select(
        "row",
        "n_shingles",
        F.coalesce("lowest", "first").alias("root"),
        (F.col("copies") - 1 + F.coalesce("further", F.lit(0))).alias("n_links"),
    )
    return clustered.union(
        members.filter(F.col("n_shingles") == 0).select(
            "row", "n_shingles", "row", F.lit(0)
        )
    )


def _assign_candidate_groups(
    texts: DataFrame,
    representatives: DataFrame,
    members: DataFrame,
    shingling: _Shingling,
) -> DataFrame:
    """Return the candidate rows with a ``groups`` column, such that any two linked rows share a group."""
    estimated_keys = (members.agg(F.sum("n_shingles")).first()[0] or 0) * (
        1 - shingling.skipped
    )
    repeats = find_repeated_keys(
        texts, shingling.searched_shingles, int(estimated_keys), ["counts", "keys"]
    )
    suffix_length = shingling.least_shared(F.col("n_shingles")) - 1
    candidates = repeats.join(representatives.hint("shuffle_hash"), ROW_KEY).filter(
        F.size("keys") > suffix_length
    )
    shared_shingles = F.filter(
        F.arrays_zip("counts", "keys"), lambda entry: entry["counts"] > F.col("copies")
    )
    rarest_first = F.array_distinct(F.sort_array(shared_shingles)["keys"])
    prefix = let(
        rarest_first,
        lambda keys: F.slice(
            keys, 1, F.greatest(F.size(keys) - suffix_length, F.lit(0))
        ),
    )
    postings = store(
        candidates.select(*representatives.columns, F.explode(prefix).alias("shingle"))
    )

    grouped_postings = join_group_aggregates(
        postings,
        ["shingle"],
        ROW_KEY,
        group=F.min(F.xxhash64(*ROW_KEY)),
        height=F.count("*"),
    )
    shared_postings = grouped_postings.filter(F.col("height") > 1)
    return store(
        shared_postings.groupBy(*representatives.columns).agg(
            F.collect_set("group").alias("groups")
        )
    )


def _link_within_groups(
    matrix: DataFrame, similarity: Fraction, count_links: bool, block_entries: int
) -> DataFrame:
    """Return ``row, root, links`` records. Each ``row`` has partial ``links`` counts to sum and at most one ``root``."""

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_entries)

    def link_blocks(assignments: DataFrame) -> DataFrame:
        tiles = _replicate_to_tiles(matrix, assignments).groupBy(
            "group", "left", "right"
        )
        forest_schema = f"row {_ROW_KEY_TYPE}, neighbor {_ROW_KEY_TYPE}, links long"
        return store(
            tiles.applyInArrow(lambda tile: _link_tile(tile, similarity), forest_schema)
        )

    weight = (F.col("n_shingles") + _ROW_WEIGHT).alias("weight")
    memberships = matrix.select("row", weight, F.explode("groups").alias("group"))
    memberships = store(
        join_group_aggregates(memberships, ["group"], ["row"], total=F.sum("weight"))
    )
    row_hash = F.xxhash64("row", "group")
    n_blocks = count_blocks(F.col("total"))
    first_pass = {
        "block": F.pmod(row_hash, n_blocks),
        "blocks": n_blocks,
        "open": n_blocks if count_links else F.lit(1),
    }
    links = link_blocks(memberships.withColumns(first_pass))
    components = connected_components(links.select("row", "neighbor"))

    large_groups = memberships.filter(n_blocks > 1)
    if not count_links and not large_groups.isEmpty():
        # The first pass compared one block with all others. Only rows outside their group's largest component need more.
        with_roots = large_groups.join(
            components.withColumnRenamed("node", "row"), "row", "left"
        )
        with_roots = store(with_roots.withColumn("root", F.coalesce("root", "row")))
        with_weights = store(
            join_group_aggregates(
                with_roots, ["group", "root"], ["row"], share=F.sum("weight")
            )
        )
        with_largest = join_group_aggregates(
            with_weights, ["group"], ["row"], main=F.max(F.struct("share", "root"))
        )
        n_resolved = count_blocks(F.col("main.share"))
        n_pending = count_blocks(F.col("total") - F.col("main.share"))
        in_largest = F.col("root") == F.col("main.root")
        block = F.when(in_largest, n_pending + F.pmod(row_hash, n_resolved)).otherwise(
            F.pmod(row_hash, n_pending)
        )
        second_pass = {
            "block": block,
            "blocks": n_pending + n_resolved,
            "open": n_pending,
        }
        extra_links = link_blocks(
            with_largest.filter(n_pending > 0).withColumns(second_pass)
        )
        components = connected_components(
            components.union(extra_links.select("row", "neighbor"))
        )
    return components.toDF("row", "root").unionByName(
        links.drop("neighbor"), allowMissingColumns=True
    )


def _replicate_to_tiles(matrix: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replicate each row to every tile that includes its block and whose left block index is below ``open``."""
    block = F.col("block")
    n_partners = (
        F.when(block < F.col("open"), F.col("blocks"))
        .otherwise(F.col("open"))
        .alias("partners")
    )
    per_row = assignments.groupBy("row").agg(
        F.collect_list(F.struct("group", "block", n_partners)).alias("seats")
    )
    assigned = matrix.join(per_row.hint("shuffle_hash"), "row").select(
        *matrix.columns, F.inline("seats")
    )
    return assigned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    ).select(
        "group",
        F.least("block", "partner").alias("left"),
        F.greatest("block", "partner").alias("right"),
        "block",
        "row",
        "copies",
        "shingles",
        F.filter("groups", lambda group_id: group_id < F.col("group")).alias(
            "earlier_groups"
        ),
    )


def _link_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Link the rows of two blocks. Return each linked row with its link count and its component's root in the tile."""
    keys = tile["row"].combine_chunks()
    order = np.lexsort([keys.field(name).to_numpy() for name in reversed(ROW_KEY)])
    batch = tile.take(order).combine_chunks().to_batches()[0]
    blocks = batch["block"].to_numpy()
    copies = batch["copies"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == batch[side][0].as_py()) for side in ("left", "right")
    )

    sizes = batch["shingles"].value_lengths().to_numpy().astype(np.int64)
    thresholds = similarity.numerator * np.add.outer(sizes[left], sizes[right])
    is_linked = (
        overlap_counts(batch["shingles"], left, right)
        * (similarity.numerator + similarity.denominator)
        >= thresholds
    )
    if batch["left"][0] == batch["right"][0]:
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        # Count each pair only in the first group that contains both rows.
        is_linked &= overlap_counts(batch["earlier_groups"], left, right) == 0
    left_matches, right_matches = np.nonzero(is_linked)
    src = left[left_matches]
    dst = right[right_matches]

    link_counts = np.bincount(src, copies[dst], len(batch)) + np.bincount(
        dst, copies[src], len(batch)
    )
    roots = np.arange(len(batch))
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    linked_indices = np.flatnonzero(link_counts)
    edges = {
        "row": batch["row"].take(linked_indices),
        "neighbor": batch["row"].take(roots[linked_indices]),
    }
    return pa.table(edges | {"links": link_counts[linked_indices].astype(np.int64)})


def overlap_counts(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the pairwise intersection sizes of the ``left`` and ``right`` sets as a sparse matrix product."""
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for panel in _iter_shared_column_panels(sets):
        overlaps += (panel[left] @ panel[right].T).astype(np.int64)
    return overlaps


def _iter_shared_column_panels(sets: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield columns with two or more entries as dense, bounded-size panels. Other columns affect no pair's overlap."""
    values = sets.flatten().to_numpy()
    order = np.argsort(values)
    counts = np.diff(run_starts(values[order]), append=len(values))
    rows = sets.value_parent_indices().to_numpy()[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    width = max(1, _PANEL_CELLS // len(sets))
    for start in range(0, len(counts), width):
        panel_slice = slice(*np.searchsorted(columns, [start, start + width]))
        panel = np.zeros((len(sets), min(width, len(counts) - start)), np.float32)
        panel[rows[panel_slice], columns[panel_slice] - start] = 1
        yield panel
