"""Tests for the quality rules and the quality classifier."""

import math
import zlib
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pytest import approx

from fitloom.llm.quality_classifier import (
    SparseFeatures,
    fit_quality_model,
    logits,
    loss_gradient,
)
from fitloom.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from fitloom.llm.queries import quality_rule_verdicts, quality_scores
from fitloom.sizing import create_local_df
from tests.helpers import assert_same_rows, make_data_dir
from tests.llm import plain
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    edge_case_rows,
    make_corpus_df,
    sorted_rows,
    random_words,
    read_rows,
    with_conflicting_columns,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_rule_statistics_match_reference_for_edge_case_and_repetitive_texts(spark):
    random = Random(0)
    fragments = [
        "a",
        "a",
        "b",
        "#|",
        "🙂",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "a b a b a b a b ",
    ]
    rows = edge_case_rows() + [
        (100 + size, "".join(random.choices(fragments, k=size))) for size in range(200)
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    ratio = fit_likelihood_ratio(
        docs_df, make_labels_df(spark, [(7, 1), (7, 1), (None, 1)])
    )
    result_df = apply_quality_rules(docs_df, ratio)
    expected = [(doc_id, *plain.text_statistics(text)) for doc_id, text in rows]
    assert sorted_rows(
        result_df.select("doc_id", *STATISTICS).collect()
    ) == sorted_rows(expected)
    assert_extra_columns_preserved(
        result_df.filter("doc_id = 1 AND NOT kept AND log_ratio = 0"), "n_words"
    )


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    docs_df = make_corpus_df(spark, [(1, "good " * 3000), (2, "bad " * 1000)])
    n_buckets = 1024
    ratio = fit_likelihood_ratio(docs_df, make_labels_df(spark, [(1, 1)]), n_buckets)
    expected = [
        math.log((8000 + n_buckets) / (6000 + n_buckets)),
        math.log(n_buckets / (6000 + n_buckets)),
    ]
    assert [
        row.log_ratio for row in sorted(apply_quality_rules(docs_df, ratio).collect())
    ] == approx(expected, 1e-5)


def test_falls_back_to_base_rules_without_trusted_text_and_threshold_is_inclusive(
    spark,
):
    empty_df = make_corpus_df(spark, [])
    ratio = fit_likelihood_ratio(empty_df, make_labels_df(spark, []))
    docs_df = make_corpus_df(
        spark, [(size, " ".join(random_words(Random(0), size))) for size in (19, 20)]
    )
    assert dict(
        apply_quality_rules(docs_df, ratio, 0.0).select("doc_id", "kept").collect()
    ) == {19: False, 20: True}
    assert apply_quality_rules(empty_df, ratio).isEmpty()


def test_likelihood_ratio_separates_unlabeled_documents_by_quality(
    spark, small_dir, tmp_path
):
    labels = pq.read_table(f"{small_dir}/labels.parquet")
    half = labels.num_rows // 2
    held_out = {row["doc_id"]: row["quality"] for row in labels[half:].to_pylist()}
    results = quality_rule_verdicts(
        spark, make_data_dir(small_dir, tmp_path, labels=labels[:half])
    ).collect()
    assert not any(row.kept and row.base_failed for row in results)
    kept_flags = [
        [
            row.kept
            for row in results
            if held_out.get(row.doc_id) == q and not row.base_failed
        ]
        for q in (0, 1)
    ]
    assert np.mean(kept_flags[0]) < 0.2
    assert np.mean(kept_flags[1]) > 0.98


def test_logits_match_pairwise_sum_and_gradient_matches_finite_difference():
    random = np.random.default_rng(0)
    dense = random.normal(size=(4, 7)) * (random.random((4, 7)) < 0.7)
    features = SparseFeatures(*np.nonzero(dense), dense[dense != 0], len(dense))
    parameters = random.normal(size=(4, 7))
    targets = np.array([0, 1, 1, 0])
    weights, factors = parameters[0], parameters[1:].T
    interactions = sum(
        factors[a] @ factors[b] * dense[:, a] * dense[:, b]
        for a, b in combinations(range(7), 2)
    )
    assert logits(parameters, features)[0] == approx(dense @ weights + interactions)

    def loss(params):
        return np.logaddexp(0, (1 - 2 * targets) * logits(params, features)[0]).mean()

    perturbation = random.normal(0, 1e-6, parameters.shape)
    finite_difference = (
        loss(parameters + perturbation) - loss(parameters - perturbation)
    ) / 2
    assert (
        loss_gradient(parameters, features, targets) * perturbation
    ).sum() == approx(finite_difference, rel=1e-5)


def test_learns_word_metadata_interaction_across_shards(spark):
    rows = [(n, ["cat", "dog"][n % 2], [None, "blog"][n // 2 % 2]) for n in range(4000)]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, site string")
    true_labels = {n: (n + n // 2) % 2 for n in range(4000)}
    model = fit_quality_model(
        docs_df, make_labels_df(spark, true_labels.items()), ["site"], max_examples=3000
    )
    assert (
        dict(model.score(docs_df).select("doc_id", "predicted").collect())
        == true_labels
    )
    assert model.keep_accepted(docs_df).count() == 2000


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    true_labels = dict(read_rows(small_dir, "labels", "doc_id", "quality"))
    scores = quality_scores(spark, small_dir).toArrow()
    held_out = [
        row
        for row in scores.to_pylist()
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean([row["predicted"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.97
    )

    flipped = [
        quality ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, quality in true_labels.items()
    ]
    labels = pa.table(
        {"doc_id": list(true_labels), "quality": pa.array(flipped, pa.int32())}
    )
    assert_same_rows(
        quality_scores(spark, make_data_dir(small_dir, tmp_path, labels=labels)), scores
    )


def test_classifier_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_corpus_df(spark, edge_case_rows()))
    labels_df = make_labels_df(
        spark, [(1, 0), (8, 0), (9, 1), (9, 1), (10, 1), (4, None), (None, 1), (99, 0)]
    )
    model = fit_quality_model(docs_df, labels_df, passes=1)
    scored_df = model.score(docs_df)
    rows = scored_df.collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert_extra_columns_preserved(scored_df, "score")
    assert_extra_columns_preserved(model.keep_accepted(docs_df))
    assert model.score(make_corpus_df(spark, [])).isEmpty()
    assert fit_quality_model(docs_df, labels_df.limit(0)).keep_accepted(
        docs_df
    ).count() == len(rows)
