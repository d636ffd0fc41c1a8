"""Identify the languages of documents, including multilingual ones.

Each language is modelled as a multinomial over hashed byte n-grams, which assigns a likelihood to every word. A
document is a mixture of languages, with proportions estimated by expectation-maximisation (EM). Languages are
then selected greedily, largest share first, while the log-likelihood gain exceeds a penalty (after Lui,
Lau and Baldwin, 2014). Training shuffles only counts, and prediction needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.frames import with_derived_columns
from fitloom.llm.words import Words, read_uint64, map_texts, mix64, split_text_batches
from fitloom.runtime import ship_package
from fitloom.sizing import collect_at_most

UNDETERMINED = "und"

# With 2 ** 15 four-byte buckets per language, this caps the model at 32 MB.
MAX_LANGUAGES = 256
_BUCKETS = 1 << 15
_ORDERS = (1, 2, 3, 4)
_NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_SMOOTHING = 0.1
# Likelihood floor: no single word should rule out a language, since names and loanwords occur in all of them.
_MIN_LIKELIHOOD = 1e-4
_MAX_STEPS, _SETTLED = 100, 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Stores the log-probability of every n-gram bucket for each language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(
        self, documents: DataFrame, penalty: float = 8.0, penalty_per_word: float = 0.02
    ) -> DataFrame:
        """Add ``languages`` (the detected languages and their shares, largest first), ``lang_pred`` and ``score``.

        ``lang_pred`` is the top language and ``score`` is its share of the words. Each additional language must raise
        the log-likelihood by ``penalty``, plus ``penalty_per_word`` for each word of the text.

        Prediction uses the full text and nothing else, so ids may be null or duplicated. The result is ``und`` with
        score 0 if the text is null or has no letters, or if the model has no languages. Ties are broken by language name.
        """
        ship_package(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        mixtures = map_texts(
            partial(_infer_mixtures, broadcast_model, penalty, penalty_per_word),
            "array<struct<lang string, share double>>",
            F.col("text").rlike(r"\p{L}"),
        )
        return with_derived_columns(documents, mixtures, _result_columns)


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of ``examples``, grouped by ``lang``.

    Rows with a null ``lang`` or no words are ignored. Duplicate rows are counted each time.
    """
    ship_package(examples.sparkSession)
    labelled = examples.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    names = sorted(
        row.lang
        for row in collect_at_most(
            labelled.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, names), "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()

    counts = np.zeros((len(names), _BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    has_counts = counts.any(axis=1)
    smoothed = counts[has_counts] + _SMOOTHING
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        [name for name, has_words in zip(names, has_counts) if has_words],
        log_probabilities,
    )


def _result_columns(mixture: Column) -> dict[str, Column]:
    top_language = F.get(mixture, 0)
    return {
        "lang_pred": F.coalesce(top_language["lang"], F.lit(UNDETERMINED)),
        "score": F.coalesce(top_language["share"], F.lit(0.0)),
        "languages": mixture,
    }


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hash buckets for each n-gram order. Words are lowercased and space-padded on both sides."""
    padded = (
        b"  ".join([b"", *vocabulary.to_pylist(), b""])[1:-1]
        .decode(errors="replace")
        .lower()
        .encode()
    )
    is_space = np.frombuffer(padded, np.uint8) == ord(" ")
    word_ids = (np.cumsum(is_space) - 1) // 2
    byte_windows = read_uint64(padded + bytes(8), np.arange(len(padded)), max(_ORDERS))
    for order in _ORDERS:
        starts = np.flatnonzero(
            word_ids[order - 1 :] == word_ids[: len(word_ids) - order + 1]
        )
        ngrams = byte_windows[starts] & ((1 << 8 * order) - 1)
        yield word_ids[starts], mix64(ngrams).view(np.int64) & (_BUCKETS - 1)


def _count_ngrams(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(names), _BUCKETS))
    for batch in split_text_batches(batches):
        for name in batch["lang"].unique().to_pylist():
            vocabulary, word_ids = Words(
                batch["text"].filter(pc.equal(batch["lang"], name)), _NOT_LETTERS
            ).vocabulary()
            word_counts = np.bincount(word_ids).astype(float)
            for ngram_word_ids, buckets in _hash_ngrams(vocabulary):
                counts[names.index(name)] += np.bincount(
                    buckets, word_counts[ngram_word_ids], _BUCKETS
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "uses": counts.flat[cells]})


def _infer_mixtures(
    shared: Broadcast,
    penalty: float,
    penalty_per_word: float,
    texts: pa.Array,
    has_letter: pa.Array,
) -> pa.Array:
    model: LanguageModel = shared.value
    mixtures: list[list[tuple[str, float]]] = [[] for _ in range(len(texts))]
    if model.languages:
        words = Words(texts, _NOT_LETTERS, fold_case=True)
        vocabulary, word_ids = words.vocabulary()
        likelihoods = _word_likelihoods(model, vocabulary)
        for row in pc.indices_nonzero(has_letter).to_pylist():
            unique_ids, word_counts = np.unique(
                word_ids[words.firsts[row] : words.firsts[row + 1]], return_counts=True
            )
            language_penalty = penalty + penalty_per_word * words.counts[row]
            selected = select_languages(
                likelihoods[unique_ids], word_counts, language_penalty
            )
            mixtures[row] = [
                (model.languages[lang_index], share) for lang_index, share in selected
            ]
    return pa.array(
        mixtures, pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
    )


def _word_likelihoods(model: LanguageModel, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's likelihood per language, relative to its maximum. N-gram orders overlap, so they are averaged."""
    scores = np.zeros((len(model.languages), len(vocabulary)))
    for word_ids, buckets in _hash_ngrams(vocabulary):
        for language_scores, log_probabilities in zip(scores, model.log_probabilities):
            language_scores += np.bincount(
                word_ids, log_probabilities[buckets], len(vocabulary)
            )
    return np.ascontiguousarray(
        (np.exp((scores - scores.max(axis=0)) / len(_ORDERS)) + _MIN_LIKELIHOOD).T
    )


def estimate_shares(
    likelihoods: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate the maximum-likelihood mixture proportions by EM, and return them with the log-likelihood."""
    weights = word_counts / word_counts.sum()
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_MAX_STEPS):
        previous = shares
        shares = shares * (weights / likelihoods.dot(shares)).dot(likelihoods)
        if math.dist(shares.tolist(), previous.tolist()) < _SETTLED:
            break
    return shares, word_counts.dot(np.log(likelihoods.dot(shares)))


def select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, language_penalty: float
) -> list[tuple[int, float]]:
    """Return the indices and shares of the top-ranked languages that maximise the penalised log-likelihood."""
    all_shares, upper_bound = estimate_shares(likelihoods, word_counts)
    ranked = np.argsort(-all_shares, kind="stable")
    best_score = word_counts.dot(np.log(likelihoods[:, ranked[0]])) - language_penalty
    best_shares = [1.0]
    for n_languages in range(2, len(ranked) + 1):
        if upper_bound - n_languages * language_penalty <= best_score:
            break
        shares, log_likelihood = estimate_shares(
            likelihoods[:, ranked[:n_languages]], word_counts
        )
        if log_likelihood - n_languages * language_penalty > best_score:
            best_score = log_likelihood - n_languages * language_penalty
            best_shares = shares.round(6).tolist()
    return sorted(zip(ranked.tolist(), best_shares), key=lambda pair: -pair[1])
