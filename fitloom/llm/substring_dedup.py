"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

1. Recompress all texts using globally consistent symbol IDs for runs and pairs. Each word window is anchored at
   its longest interior symbol; adjacent windows usually share an anchor, so there are far fewer anchors than words.
2. Shuffle to find the anchor symbols that occur more than once. Identical windows have identical anchors, so the
   windows of all other anchors are guaranteed to be unique.
3. Shuffle again to verify the candidate windows using fingerprints of all their words.

Occurrences are counted, never joined pairwise, so a passage in a third of all documents costs no more than other text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    store,
    total_text_bytes,
    unused_column_name,
    join_annotations,
    with_derived_columns,
)
from fitloom.llm.recompression import select_anchors
from fitloom.llm.repeated_keys import BLOCK_KEYS, KeyOccurrences, find_repeated_keys
from fitloom.llm.words import (
    REMOVAL_FIELDS,
    Words,
    to_struct_array,
    map_texts,
    mix64,
    concat_ranges,
    run_starts,
    window_hashes,
)
from fitloom.runtime import ship_package


def mark_repeated_passages(
    documents: DataFrame, window: int = 35, block_keys: int = BLOCK_KEYS
) -> DataFrame:
    """Mark every sequence of ``window`` consecutive words that also occurs elsewhere in the input.

    Repeats within a document count, and the first occurrence is marked too. Words are split on ASCII whitespace
    and compared without normalization. Two windows match if one hash assigns them to the same block of about
    ``block_keys`` keys and a second 64-bit hash is equal, so the false positive rate does not grow with the corpus.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (merged ranges of word indices, ``stop`` exclusive) and
    ``clean_text`` (the text with the spans removed and the surrounding whitespace preserved).

    Texts that are null, empty or shorter than a window are unchanged. Long texts are never split or truncated.
    IDs may be null or non-unique, and duplicate rows count as repeats. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    ship_package(documents.sparkSession)
    texts = select_keyed_texts(documents)
    # For prose, the anchor count is roughly the size in bytes divided by the window size.
    estimated_keys = total_text_bytes(texts) // window
    candidates = store(
        find_repeated_keys(
            texts,
            partial(_extract_anchor_keys, window),
            estimated_keys,
            ["notes"],
            block_keys,
        )
    )

    windows_per_row = F.aggregate(
        "notes",
        F.lit(0).cast("long"),
        lambda acc, packed_range: acc + packed_range % window + 1,
    )
    estimated_keys = candidates.agg(F.sum(windows_per_row)).first()[0] or 0
    candidate_texts = texts.join(candidates.hint("shuffle_hash"), ROW_KEY)
    verified = store(
        find_repeated_keys(
            candidate_texts,
            partial(_extract_window_keys, window),
            estimated_keys,
            ["notes"],
            block_keys,
        )
    )

    matches_col = unused_column_name(documents)
    removal = map_texts(
        partial(_remove_windows, window), REMOVAL_FIELDS, F.col(matches_col)["notes"]
    )
    return with_derived_columns(
        join_annotations(documents, verified, matches_col), removal, _result_columns
    ).drop(matches_col)


def _result_columns(removal: Column) -> dict[str, Column]:
    return {
        "n_words": removal["n_words"],
        "n_removed": removal["n_removed"],
        "removed_spans": removal["spans"],
        "clean_text": F.coalesce(removal["kept_text"], "text"),
    }


def _extract_anchor_keys(window: int, rows: pa.RecordBatch) -> KeyOccurrences:
    """Emit one key per anchor, packing its range of window offsets into ``notes`` as ``first * window + (last - first)``."""
    words = Words(rows["text"])
    starts = words.window_starts(window)
    symbol_ids, anchor_indices = select_anchors(words.hashes(), window)
    window_anchors = anchor_indices[starts]
    first = np.full(len(symbol_ids), len(symbol_ids))
    last = np.zeros(len(symbol_ids), np.int64)
    np.minimum.at(first, window_anchors, starts)
    np.maximum.at(last, window_anchors, starts)
    run_offsets = run_starts(window_anchors)
    anchors = window_anchors[
        run_offsets[first[window_anchors[run_offsets]] == starts[run_offsets]]
    ]
    text_indices = words.owners(first[anchors])
    packed_ranges = (
        (first[anchors] - words.firsts[text_indices]) * window
        + last[anchors]
        - first[anchors]
    )
    return KeyOccurrences(
        text_indices, symbol_ids[anchors], symbol_ids[anchors], packed_ranges
    )


def _extract_window_keys(window: int, rows: pa.RecordBatch) -> KeyOccurrences:
    """Emit one key per window of the candidate anchors, with its word offset within the text in ``notes``."""
    words = Words(rows["text"])
    offsets, distances = np.divmod(rows["notes"].flatten().to_numpy(), window)
    is_candidate = np.zeros(len(words.starts), bool)
    is_candidate[
        concat_ranges(
            np.repeat(words.firsts[:-1], rows["notes"].value_lengths()) + offsets,
            distances + 1,
        )
    ] = True
    starts = np.flatnonzero(is_candidate)
    hashes = words.hashes()
    text_indices = words.owners(starts)
    fingerprints = (
        window_hashes(symbols, window)[starts] for symbols in (hashes, mix64(hashes))
    )
    return KeyOccurrences(
        text_indices, *fingerprints, starts - words.firsts[text_indices]
    )


def _remove_windows(window: int, texts: pa.Array, places: pa.Array) -> pa.Array:
    words = Words(texts)
    starts = words.positions(places)
    return to_struct_array(words.remove(starts, starts + window))
