"""Detect benchmark text in a corpus to prevent test data from leaking into training data.

Each task splits its documents into shards and builds a word-level FM-index per shard. Benchmark n-grams are
matched by backward search, located using the sampled suffix array, and merged into spans to remove.
Words are compared as strings, not by hash.

The benchmark is broadcast one size-limited block at a time, with one corpus scan per block. A single block needs
no corpus shuffle. Earlier blocks persist only their hits, which are joined to the corpus once for the final scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.fm_index import FMIndex
from fitloom.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    store,
    unused_column_name,
    join_annotations,
    with_derived_columns,
)
from fitloom.llm.words import (
    NOT_ALPHANUMERIC,
    REMOVAL_FIELDS,
    SLICE_BYTES,
    Words,
    to_struct_array,
    map_texts,
    concat_ranges,
)
from fitloom.runtime import ship_package

_END_OF_TEXT, _FIRST_WORD = 1, 2
_HIT_COLUMNS = ("hit_spans", "item_ids")


@dataclass(frozen=True)
class _BenchmarkPhrases:
    """The n-grams of one benchmark block, stored as ranges over the items' concatenated words."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, df: DataFrame, window: int) -> _BenchmarkPhrases:
        block = df.toArrow()
        words = Words(block["text"].combine_chunks(), NOT_ALPHANUMERIC, fold_case=True)
        lengths = np.clip(words.counts, 1, window)
        starts = concat_ranges(words.firsts[:-1], words.counts - lengths + 1)
        item_indices = words.owners(starts)
        int32_arrays = (
            values.astype(np.int32)
            for values in (starts, lengths[item_indices], item_indices)
        )
        return cls(*words.vocabulary(), *int32_arrays, block["item_id"].to_pylist())


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SLICE_BYTES,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Mark the spans in ``documents`` that match any ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. A word is a run of ASCII letters, digits and non-ASCII characters,
    with A to Z lower-cased. An item shorter than ``window`` is matched whole; an item with no words is ignored.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (merged word index ranges, ``stop`` exclusive),
    ``item_ids`` (matched item ids, as sorted strings) and ``clean_text`` (the text with the spans removed).

    Null or empty text has no words and is copied to ``clean_text``. A text longer than ``shard_bytes`` gets its
    own shard. Rows are processed independently, so ids may be null or duplicated. Benchmark rows that share an id
    count as one item; items with a null id are matched but not listed. An empty benchmark produces no matches.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    ship_package(documents.sparkSession)
    broadcast = documents.sparkSession.sparkContext.broadcast
    *first_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    no_hits = F.lit(None).cast(
        "struct<hit_spans array<struct<start long, stop long>>, item_ids array<string>>"
    )
    hit_dfs = []
    for block in first_blocks:
        phrases = broadcast(_BenchmarkPhrases.of(block, window))
        marked_df = _mark_block(
            select_keyed_texts(documents), phrases, no_hits, shard_bytes
        )
        hit_dfs.append(
            store(marked_df.filter(F.col("n_hit") > 0).select(*ROW_KEY, *_HIT_COLUMNS))
        )
        phrases.destroy()

    phrases = broadcast(_BenchmarkPhrases.of(last_block, window))
    if not hit_dfs:
        return _mark_block(documents, phrases, no_hits, shard_bytes)
    agg_exprs = [F.flatten(F.collect_set(name)).alias(name) for name in _HIT_COLUMNS]
    prior_hits = reduce(DataFrame.union, hit_dfs).groupBy(*ROW_KEY).agg(*agg_exprs)
    name = unused_column_name(documents)
    return _mark_block(
        join_annotations(documents, prior_hits, name), phrases, F.col(name), shard_bytes
    ).drop(name)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents in which ``mark_contamination`` finds a match, returning the rest unchanged."""
    marked_df = mark_contamination(
        documents.select("text", F.struct("*").alias("document")), benchmark, window
    )
    return marked_df.filter(F.col("n_hit") == 0).select("document.*")


def _mark_block(
    documents: DataFrame, phrases: Broadcast, prior_hits: Column, shard_bytes: int
) -> DataFrame:
    """Search for one block's phrases and merge their hits with ``prior_hits``, which may be null."""

    def build_output_columns(hits: Column) -> dict[str, Column]:
        return {
            "n_words": hits["n_words"],
            "n_hit": hits["n_removed"],
            "hit_spans": hits["spans"],
            "item_ids": F.sort_array(
                F.array_union(
                    F.coalesce(prior_hits["item_ids"], F.array()), hits["item_ids"]
                )
            ),
            "clean_text": F.coalesce(hits["kept_text"], "text"),
        }

    spans = prior_hits["hit_spans"]
    fields = f"{REMOVAL_FIELDS}, item_ids array<string>"
    search = map_texts(
        partial(_search_shard, phrases),
        fields,
        spans["start"],
        spans["stop"],
        slice_bytes=shard_bytes,
    )
    return with_derived_columns(documents, search, build_output_columns)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into blocks of at most ``block_bytes``, not counting each block's largest item."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    size = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_blocks = max(1, math.ceil((items.agg(F.sum(size)).first()[0] or 0) / block_bytes))
    item_hash = F.xxhash64("item_id", "text")
    while n_blocks > 1:
        block_sizes = items.groupBy(F.pmod(item_hash, F.lit(n_blocks))).agg(
            (F.sum(size) - F.max(size)).alias("bytes")
        )
        if block_sizes.filter(F.col("bytes") > block_bytes).isEmpty():
            break
        n_blocks += math.ceil(n_blocks / 4)
    return [
        items.filter(F.pmod(item_hash, F.lit(n_blocks)) == block_idx)
        for block_idx in range(n_blocks)
    ]


def _search_shard(
    block: Broadcast, texts: pa.Array, earlier_starts: pa.Array, earlier_stops: pa.Array
) -> pa.Array:
    phrases: _BenchmarkPhrases = block.value
    words = Words(texts, NOT_ALPHANUMERIC, fold_case=True)
    vocabulary, symbols = words.vocabulary()
    index = FMIndex(np.insert(symbols + _FIRST_WORD, words.firsts[1:], _END_OF_TEXT))

    symbol_map = (
        pc.index_in(phrases.vocabulary, vocabulary).fill_null(-_FIRST_WORD).to_numpy()
        + _FIRST_WORD
    )
    low, high = index.search(symbol_map[phrases.words], phrases.starts, phrases.lengths)
    matched = np.flatnonzero(low < high)
    # Identical phrases have the same index range, so deduplicate them and locate each only once.
    (low, high, lengths), inverse_indices = np.unique(
        [low[matched], high[matched], phrases.lengths[matched]],
        axis=1,
        return_inverse=True,
    )
    positions = index.locate(concat_ranges(low, high - low))
    phrase_indices = np.repeat(np.arange(len(low)), high - low)
    doc_indices = np.searchsorted(words.firsts[1:] + np.arange(len(texts)), positions)
    starts = positions - doc_indices

    item_ids_by_phrase: list[set[str | None]] = [set() for _ in low]
    for phrase_idx, item_idx in zip(
        inverse_indices.ravel().tolist(), phrases.items[matched].tolist()
    ):
        item_ids_by_phrase[phrase_idx].add(phrases.item_ids[item_idx])
    item_ids_by_doc: list[set[str | None]] = [set() for _ in range(len(texts))]
    for phrase_idx, doc_idx in zip(
        *np.divmod(np.unique(phrase_indices * len(texts) + doc_indices), len(texts))
    ):
        item_ids_by_doc[doc_idx] |= item_ids_by_phrase[phrase_idx]

    removal_fields = words.remove(
        np.concatenate([starts, words.positions(earlier_starts)]),
        np.concatenate(
            [starts + lengths[phrase_indices], words.positions(earlier_stops)]
        ),
    )
    item_ids = pa.array(
        [sorted(ids - {None}) for ids in item_ids_by_doc], pa.list_(pa.string())
    )
    return to_struct_array(removal_fields | {"item_ids": item_ids})
