from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.decontamination import drop_contaminated, mark_contamination
from fitloom.llm.fm_index import FMIndex, build_suffix_array
from fitloom.runtime import get_shared_dir
from fitloom.sizing import create_local_df
from fitloom.sources.files import Folder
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


def items(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def collect_contamination(marked_df):
    rows = marked_df.collect()
    for row in rows:
        hit_positions = set(spans_to_positions(row.hit_spans))
        clean_words = [
            word
            for pos, word in enumerate(plain.alphanumeric_words(row.text))
            if pos not in hit_positions
        ]
        assert (row.n_hit, plain.alphanumeric_words(row.clean_text)) == (
            len(hit_positions),
            clean_words,
        )
        assert all(
            span.stop < next_span.start
            for span, next_span in zip(row.hit_spans, row.hit_spans[1:])
        )
        assert hit_positions or row.clean_text == row.text
    return sorted_rows(
        (row.doc_id, row.n_words, spans_to_positions(row.hit_spans), row.item_ids)
        for row in rows
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
)
def test_fm_index_finds_all_occurrences(text, phrase):
    terminated = [*text, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FMIndex(np.array(text, int), sample_every=5)
    (low,), (high,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 700, "block_bytes": 400}],
    ids=["whole", "in shards and blocks"],
)
def test_hits_match_reference_implementation(spark, sizes):
    random = Random(1)
    documents = [
        (doc_id, ", ".join(random_words(random, random.randrange(80), 4)).title())
        for doc_id in range(60)
    ]
    benchmark = [
        (i % 25, " ".join(random_words(random, random.randrange(3, 12), 4)))
        for i in range(40)
    ]
    marked_df = mark_contamination(
        make_corpus_df(spark, documents), items(spark, benchmark), window=5, **sizes
    )
    assert collect_contamination(marked_df) == sorted_rows(
        plain.contamination(documents, benchmark, 5)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = make_corpus_df(
        spark, [(1, "red green"), (1, "blue red"), (1, "green blue")], 1
    )
    clean_df = drop_contaminated(docs_df, items(spark, [(1, "green blue")]))
    assert sorted_rows(clean_df.collect()) == [(1, "blue red"), (1, "red green")]


def test_additional_blocks_store_hits_without_copying_corpus(spark):
    random = Random(3)
    documents = [
        (doc_id, " ".join(random_words(random, 2000))) for doc_id in range(100)
    ]
    benchmark = [
        (doc_id, " ".join(text.split()[:12])) for doc_id, text in documents[:6]
    ]
    shared_dir = Folder(spark, get_shared_dir(spark))
    before = set(shared_dir.names())
    marked_df = mark_contamination(
        make_corpus_df(spark, documents), items(spark, benchmark), block_bytes=200
    )
    assert collect_contamination(marked_df) == sorted_rows(
        plain.contamination(documents, benchmark)
    )
    assert (
        0
        < sum(map(shared_dir.size, set(shared_dir.names()) - before))
        < sum(len(text) for _, text in documents) / 20
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"block_bytes": 100}], ids=["whole", "in blocks"]
)
def test_handles_edge_case_rows(spark, sizes):
    rows = edge_case_rows()
    benchmark = [(1, None), (2, "?!"), (None, "One"), (10, rows[6][1][-200:])]
    benchmark += [
        (9, "é 字字"),
        (9, "é 字字"),
        (11, "É"),
        (12, " ".join(rows[8][1].split()[:3])),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    marked_df = mark_contamination(docs_df, items(spark, benchmark), **sizes)
    assert collect_contamination(marked_df) == sorted_rows(
        plain.contamination(rows, benchmark)
    )
    assert_extra_columns_preserved(marked_df, "n_words", "clean_text", "item_ids")
    assert_extra_columns_preserved(drop_contaminated(docs_df, items(spark, benchmark)))


def test_handles_empty_tables(spark):
    assert mark_contamination(
        make_corpus_df(spark, []), items(spark, [(1, "a")])
    ).isEmpty()
    assert collect_contamination(
        mark_contamination(
            make_corpus_df(spark, [(1, "a"), (2, None)]), items(spark, [])
        )
    ) == [
        (1, 1, [], []),
        (2, 0, [], []),
    ]
