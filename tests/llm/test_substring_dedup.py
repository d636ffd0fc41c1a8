from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.frames import select_keyed_texts
from fitloom.llm.recompression import select_anchors
from fitloom.llm.repeated_keys import FREQUENT, KeyOccurrences, find_repeated_keys
from fitloom.llm.substring_dedup import mark_repeated_passages
from fitloom.llm.words import Words, mix64
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    edge_case_rows,
    make_corpus_df,
    sorted_rows,
    spans_to_positions,
    random_words,
    with_conflicting_columns,
)


def assert_matches_reference(marked_df, rows, window):
    texts = [plain.words(text) for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            len(removed),
            sorted(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
        for (doc_id, _), words, removed in zip(
            rows, texts, plain.repeated_positions(texts, window)
        )
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            spans_to_positions(row.removed_spans),
            plain.words(row.clean_text),
        )
        for row in marked_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.one_of(st.none(), st.text("aaab\0é \n", max_size=60)), max_size=5))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in plain.words(text)]
    vocabulary, indices = words.vocabulary()
    assert [word.decode() for word in vocabulary.take(indices).to_pylist()] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 40), st.sampled_from([1, 2, 3, 50]))
def test_duplicate_windows_share_anchor_key_at_distinct_positions(
    seed, window, vocab_size
):
    rng = np.random.default_rng(seed)
    passage = rng.integers(0, vocab_size, 50).repeat(rng.choice([1, 1, 1, 2, 9], 50))
    text = np.concatenate(
        [
            part
            for _ in range(3)
            for part in (rng.integers(0, vocab_size, seed % 20), passage)
        ]
    )
    anchor_keys, anchor_indices = select_anchors(
        mix64(text.astype(np.uint64) + seed), window
    )
    anchors_by_window = {}
    for start, content in enumerate(plain.sliding_windows(text.tolist(), window)):
        anchors_by_window.setdefault(content, []).append(anchor_indices[start])
    assert all(
        len(set(idx)) == len(idx) and len(set(anchor_keys[idx])) == 1
        for idx in anchors_by_window.values()
    )


def test_anchors_are_sparse():
    _, anchor_indices = select_anchors(mix64(np.arange(100_000, dtype=np.uint64)), 35)
    assert len(set(anchor_indices)) < len(anchor_indices) / 6


def test_key_counts_are_consistent_with_hot_keys(spark):
    rng = Random(0)
    rows = [
        (doc_id, " ".join(["0", *(str(rng.randrange(1, 3000)) for _ in range(6))]))
        for doc_id in range(600)
    ]

    def extract_keys(batch):
        row_idx, keys = np.array(
            [
                (i, int(n))
                for i, t in enumerate(batch["text"].to_pylist())
                for n in t.split()
            ]
        ).T
        return KeyOccurrences(row_idx, keys, keys, keys)

    result = find_repeated_keys(
        select_keyed_texts(make_corpus_df(spark, rows)),
        extract_keys,
        4200,
        ["notes", "counts"],
        1000,
    ).collect()
    counts = Counter(int(word) for _, text in rows for word in text.split()) | Counter(
        {0: FREQUENT}
    )
    expected = [
        (doc_id, key, counts[key])
        for doc_id, text in rows
        for key in map(int, text.split())
    ]
    actual = [
        (row.doc_id, *entry) for row in result for entry in zip(row.notes, row.counts)
    ]
    assert sorted(actual) == sorted(entry for entry in expected if entry[2] > 1)


@pytest.mark.parametrize(
    ("window", "block_keys"), [(1, 1 << 20), (6, 200), (35, 500), (35, 1 << 20)]
)
def test_removed_spans_match_brute_force(spark, window, block_keys):
    rng = Random(window)
    hot_passage = random_words(rng, window + 5)
    source = random_words(rng, 2000)
    texts = [
        ["a"] * window,
        ["b"] * (window + 1),
        ["c", "d"] * window,
        random_words(rng, 300, 2),
    ]
    for i in range(150):
        start = rng.randrange(len(source))
        passage = (
            hot_passage
            if i % 3 == 0
            else source[start : start + window + rng.randrange(-1, 9)]
        )
        texts.append(
            random_words(rng, rng.randrange(20))
            + passage
            + random_words(rng, rng.randrange(20))
        )
    rows = [
        (doc_id, rng.choice([" ", " \n"]).join(words))
        for doc_id, words in enumerate(texts)
    ]
    assert_matches_reference(
        mark_repeated_passages(make_corpus_df(spark, rows), window, block_keys),
        rows,
        window,
    )


def test_handles_edge_case_rows(spark):
    marked_df = mark_repeated_passages(
        with_conflicting_columns(make_corpus_df(spark, edge_case_rows()))
    )
    assert_matches_reference(marked_df, edge_case_rows(), 35)
    assert_extra_columns_preserved(marked_df, "n_words", "clean_text")


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    assert_matches_reference(
        mark_repeated_passages(make_corpus_df(spark, rows)), rows, 35
    )
