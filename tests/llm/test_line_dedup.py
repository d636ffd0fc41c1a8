from random import Random

import pytest

from fitloom.llm.line_dedup import mark_repeated_lines
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    edge_case_rows,
    make_corpus_df,
    sorted_rows,
    random_words,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("min_run", "min_words"), [(1, 50), (2, 50), (3, 50), (5, 50), (3, 4), (5, 6)]
)
def test_removed_lines_match_reference_implementation(spark, min_run, min_words):
    random = Random(min_run)
    choices = [
        "menu",
        "menu",
        "menu",
        " menu\r",
        "",
        " ",
        "home",
        "about",
        "news",
        "é",
        "log  in",
        "a b\tc\u00a0d e",
    ]
    documents = [
        (doc_id, "\n".join(random.choices(choices, k=random.randrange(25))))
        for doc_id in range(150)
    ]
    expected = plain.duplicate_line_numbers(documents, min_run, min_words)
    marked_rows = mark_repeated_lines(
        make_corpus_df(spark, documents), min_run, min_words
    ).collect()
    assert {row.doc_id: row.removed_lines for row in marked_rows} == expected
    for row in marked_rows:
        clean_lines = [
            line
            for i, line in enumerate(row.text.split("\n"))
            if i not in expected[row.doc_id]
        ]
        assert (row.clean_text, row.n_lines) == (
            "\n".join(clean_lines),
            row.text.count("\n") + 1,
        )


def test_removes_duplicate_paragraphs_of_at_least_fifty_words(spark):
    random = Random(0)
    long, short, first_half, second_half = (
        " ".join(random_words(random, count)) for count in (50, 49, 25, 25)
    )
    documents = [
        (doc_id, f"{long}\n{doc_id}\n{short}\n{doc_id}\n{first_half}\n\n{second_half}")
        for doc_id in (1, 2)
    ]
    clean_texts = dict(
        mark_repeated_lines(make_corpus_df(spark, documents))
        .select("doc_id", "clean_text")
        .collect()
    )
    assert clean_texts == {1: documents[0][1], 2: f"2\n{short}\n2"}


def test_deduplicates_lines_within_very_long_document(spark):
    text = "\n".join(map(str, range(60_000)))
    marked_df = mark_repeated_lines(
        make_corpus_df(spark, [(1, f"{text}\nmiddle\n{text}\nend")])
    )
    assert marked_df.first().clean_text == f"{text}\nmiddle\nend"


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    marked_df = mark_repeated_lines(
        with_conflicting_columns(make_corpus_df(spark, rows))
    )
    duplicate_row = (None, rows[8][1])
    expected = [(*row, "" if row == duplicate_row else row[1]) for row in rows]
    assert sorted_rows(
        marked_df.select("doc_id", "text", "clean_text").collect()
    ) == sorted_rows(expected)
    assert_extra_columns_preserved(marked_df, "clean_text")
    assert mark_repeated_lines(make_corpus_df(spark, [])).isEmpty()
