import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from fitloom.llm.language_id import (
    estimate_shares,
    fit_language_model,
    select_languages,
)
from fitloom.llm.queries import document_languages
from fitloom.llm.tables import read_documents
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    edge_case_rows,
    make_corpus_df,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return fit_language_model(read_documents(spark, tiny_dir))


def test_estimated_shares_maximize_likelihood():
    random = np.random.default_rng(0)
    likelihoods = random.random((50, 2)) ** 6
    counts = random.integers(1, 5, 50)
    grid = np.linspace(0, 1, 1001)
    grid_scores = counts @ np.log(likelihoods @ [grid, 1 - grid])
    shares, log_likelihood = estimate_shares(likelihoods, counts)
    assert (shares[0], log_likelihood) == approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=0.005
    )


def test_selection_requires_gain_above_penalty_and_breaks_ties_by_index():
    likelihoods = np.eye(3) + 1e-4
    counts = np.array([2, 90, 8])
    selected = [
        [lang for lang, _ in select_languages(likelihoods, counts, penalty)]
        for penalty in (1, 20, 100)
    ]
    assert selected == [[1, 2, 0], [1, 2], [1]]
    assert select_languages(np.ones((1, 3)), np.array([5]), 1) == [(0, 1.0)]


def test_identifies_language_of_held_out_documents(spark, small_dir):
    true_labels = dict(read_rows(small_dir, "documents", "doc_id", "lang"))
    result = document_languages(spark, small_dir).collect()
    assert len(result) == len(true_labels)
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )


def test_recovers_language_mixture_shares(spark, small_dir, model):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_rows(small_dir, "labels", "doc_id", "quality")
        if quality
    }
    rows = [
        row
        for row in read_rows(small_dir, "documents", "doc_id", "lang", "text")
        if row[0] in high_quality_ids
    ]
    words = {
        lang: " ".join(text for _, label, text in rows if label == lang).split()[::9]
        for lang in model.languages
    }
    mixtures = [{"en": 1.0}, {"de": 0.7, "fr": 0.3}, {"es": 0.5, "en": 0.3, "de": 0.2}]
    texts = [
        " ".join(
            w for lang, share in mix.items() for w in words[lang][: int(600 * share)]
        )
        for mix in mixtures
    ]
    for row in model.identify(make_corpus_df(spark, enumerate(texts))).collect():
        assert dict(row.languages) == approx(mixtures[row.doc_id], abs=0.05)
        assert (row.lang_pred, row.score) == tuple(row.languages[0])


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(make_corpus_df(spark, edge_case_rows()))
    predictions_df = model.identify(docs_df)
    rows = predictions_df.collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in model.languages and row.score > 0)
            if has_letter
            else row.lang_pred == "und"
        )
    assert_extra_columns_preserved(predictions_df, "score")
    assert model.identify(make_corpus_df(spark, [])).isEmpty()

    lang = F.when(F.col("doc_id") <= 3, "wordless").when(
        F.col("doc_id") < 10, "made-up"
    )
    assert fit_language_model(docs_df.withColumn("lang", lang)).languages == ["made-up"]
    untrained_model = fit_language_model(docs_df.limit(0).withColumn("lang", lang))
    assert set(
        untrained_model.identify(docs_df).select("lang_pred", "score").collect()
    ) == {("und", 0.0)}
