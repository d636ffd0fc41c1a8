"""Assess document quality by heuristic rules and similarity to trusted documents, using only Spark SQL functions.

The trusted documents and the full raw corpus each define a multinomial over hashed unigrams and bigrams (as in Xie
et al., 2023). A document's score is its log-likelihood ratio between the two, divided by its number of n-grams.
Fitting is a single pass that shuffles only bucket counts; scoring is a single projection.

Spark interprets array lambdas element by element, so they are kept few and small by shifting and zipping whole arrays.
"""

from __future__ import annotations

import json
import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.frames import let, with_derived_columns

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SYMBOL = r"[#*$%&|<>]"
# For n-grams, a run of ASCII punctuation is a separate token, so that "free!!" shares "!!" with "now!!".
# Java regexes match a class of explicitly listed characters several times faster than a class of ranges.
_TOKEN = f"[^{re.escape(string.whitespace + string.punctuation)}]+|[{re.escape(string.punctuation)}]+"
_MAX_BUCKETS = 1 << 20
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log ratio of each n-gram bucket's probability in trusted documents to its probability in the raw corpus."""

    log_ratios: list[float]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's n-grams, or 0 if it has none."""
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")

        def score_token(token: Column, prev_token: Column) -> Column:
            unigram_bucket, bigram_bucket = _ngram_buckets(
                token, prev_token, len(self.log_ratios)
            )
            return lookup[unigram_bucket] + lookup[bigram_bucket]

        def average_log_ratios(tokens: Column) -> Column:
            ratios = F.zip_with(tokens, _preceding(tokens), score_token)
            return F.aggregate(ratios, F.lit(0.0), _add) / F.greatest(
                2.0 * F.size(tokens), F.lit(1.0)
            )

        return let(_tokenize(text), average_log_ratios)


def fit_likelihood_ratio(
    documents: DataFrame, trusted_ids: DataFrame, buckets: int = 1 << 14
) -> LikelihoodRatio:
    """Fit log ratios from the n-gram counts of all ``documents`` and of those whose ``doc_id`` is in ``trusted_ids``.

    Trusted counts are smoothed towards the raw distribution with a total pseudocount of ``buckets``, so all ratios
    are 1 if there is no trusted text. Null ids are never trusted. Duplicate documents are each counted, while
    ``trusted_ids`` is deduplicated.
    """
    if not 0 < buckets <= _MAX_BUCKETS or buckets.bit_count() != 1:
        raise ValueError(
            f"The number of buckets must be a power of two up to {_MAX_BUCKETS:,}."
        )
    ids = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    ids = (
        F.broadcast(ids)
        if trusted_ids.count() <= _MAX_BROADCAST_IDS
        else ids.hint("shuffle_hash")
    )
    flagged = documents.select("doc_id", "text").join(ids, "doc_id", "left")
    tokenized = flagged.select("trusted", _tokenize(F.col("text")).alias("token"))
    bigrams = tokenized.select(
        "trusted",
        F.inline(F.arrays_zip("token", _preceding(F.col("token")).alias("before"))),
    )
    bucket_cols = _ngram_buckets(F.col("token"), F.col("before"), buckets)
    ngrams = bigrams.select("trusted", F.explode(F.array(*bucket_cols)).alias("bucket"))
    counts = (
        ngrams.groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted"))
        .collect()
    )

    total_raw = sum(row.raw for row in counts)
    total_trusted = sum(row.trusted for row in counts)
    log_ratios = [0.0] * buckets
    for row in counts:
        raw_prob = row.raw / total_raw
        trusted_prob = (row.trusted + buckets * raw_prob) / (total_trusted + buckets)
        log_ratios[row.bucket] = round(math.log(trusted_prob / raw_prob), 6)
    return LikelihoodRatio(log_ratios)


def apply_quality_rules(
    documents: DataFrame, model: LikelihoodRatio, min_log_ratio: float = -0.2
) -> DataFrame:
    """Add quality metrics and a keep flag, computed on each full text. Words are split on ASCII whitespace.

    ``n_words``, ``word_chars``  number of words and their total length in code points
    ``n_symbols``                number of ``# * $ % & | < >`` characters
    ``n_dup_lines``              number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``           number of words covered by an 8-gram that occurs more than once in the text
    ``base_failed``              fewer than 20 words, or more than 30% of words repeated
    ``log_ratio``                the score from ``model``; near 0 for text that is typical of both corpora
    ``kept``                     not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``

    Null text is treated as empty: all its metrics are 0 and it is not kept. The score threshold is inclusive.
    Rows are evaluated independently, so ids may be null or duplicated. Empty input returns an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_metrics(words: Column) -> Column:
        windows = _window_hashes(
            F.transform(words, lambda word: F.xxhash64(word)), REPEAT_WINDOW
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": let(windows, _count_repeated_words),
        }
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(*count_cols, model.score(text).alias("log_ratio"))

    def evaluate_rules(metrics: Column) -> dict[str, Column]:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        n_words = metrics["n_words"]
        log_ratio = metrics["log_ratio"]
        failed = (n_words < MIN_WORDS) | (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        results = {
            "base_failed": failed,
            "kept": ~failed & (log_ratio >= min_log_ratio),
            "log_ratio": log_ratio,
        }
        return {name: metrics[name] for name in names} | results

    return with_derived_columns(
        documents,
        let(F.array_remove(F.split(text, r"\s"), ""), compute_metrics),
        evaluate_rules,
    )


def _add(total: Column, value: Column) -> Column:
    return total + value


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), 0)


def _preceding(tokens: Column) -> Column:
    return F.slice(F.concat(F.array(F.lit("")), tokens), 1, F.size(tokens))


def _ngram_buckets(
    token: Column, prev_token: Column, buckets: int
) -> tuple[Column, Column]:
    """Return the hash buckets of the unigram ``token`` and the bigram ``(prev_token, token)``."""
    return F.hash(token).bitwiseAND(buckets - 1), F.hash(prev_token, token).bitwiseAND(
        buckets - 1
    )


def _window_hashes(hashes: Column, length: int) -> Column:
    """Hash every sliding window of ``length`` elements by recursively combining the hashes of its two halves."""
    if length == 1:
        return hashes

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = F.greatest(F.size(half_hashes) - length // 2, F.lit(0))
        left = F.slice(half_hashes, 1, n_windows)
        right = F.slice(half_hashes, 1 + length // 2, n_windows)
        return F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))

    return let(_window_hashes(hashes, length - length // 2), combine_halves)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, which are found by sorting the window hashes."""

    def find_duplicate_starts(by_hash: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["content"].isin(
                F.get(by_hash, i - 1)["content"], F.get(by_hash, i + 1)["content"]
            )

        return F.sort_array(F.filter(by_hash, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), _add)

    indexed = F.arrays_zip(
        windows.alias("content"), F.sequence(F.lit(1), F.size(windows)).alias("start")
    )
    all_unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_unique, 0).otherwise(
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
    )
