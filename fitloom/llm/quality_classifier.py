"""Score document quality with a factorisation machine (Rendle, 2010) trained on labelled documents.

The features are hashed words, text statistics and hashed metadata. Each feature has a linear weight and a
latent vector, and every pair of features contributes the dot product of their vectors. The sum of these pairwise
interactions equals (square of the sum - sum of the squares) / 2, so it can be computed in linear time.

Training runs on the executors: each shard runs mini-batch Adam, and the parameters are averaged after every pass.
Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.frames import store, with_derived_columns
from fitloom.llm.words import (
    Words,
    to_list_array,
    to_struct_array,
    map_texts,
    run_starts,
    window_hashes,
)
from fitloom.operators.reduction import PARTIAL_SCHEMA, encode_partial, merge_partials
from fitloom.runtime import ship_package

# Character classes whose frequencies are features: uppercase, digits, newlines, punctuation, "!?", other symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
_WORD_BUCKETS = 1 << 14
_METADATA_BUCKETS = 1 << 10
_STATISTICS = len(_CHARACTER_CLASSES) + 7
_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS + _STATISTICS

_MAX_RANK = 64
_SHARD_EXAMPLES = 2500
_BATCH_EXAMPLES = 50
_STEPS_PER_PASS = 60
_RATE, _DECAY, _FIRST_SPREAD = 0.02, 1e-4, 0.01


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per document."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. Row 0 of ``parameters`` holds the linear weights, and the other rows the latent factors."""

    parameters: np.ndarray | None
    metadata: Sequence[Column | str]

    def score(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``, else 0.

        Only the full text and the metadata are read, so ids may be null or duplicated. Null text is treated as
        empty, and null metadata is its own category. A model fitted on no examples gives every document a score
        of 1. Empty input returns an empty result.
        """
        ship_package(documents.sparkSession)
        scores = F.lit(1.0)
        if self.parameters is not None:
            parameters = documents.sparkSession.sparkContext.broadcast(self.parameters)
            scores = map_texts(
                partial(_score, parameters), "double", _metadata_buckets(self.metadata)
            )
        return with_derived_columns(
            documents,
            scores,
            lambda score: {
                "score": score,
                "predicted": (score >= threshold).cast("int"),
            },
        )

    def keep_accepted(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to the documents that score at least ``threshold``, leaving their columns unchanged."""
        metadata_cols = [f"metadata{i}" for i in range(len(self.metadata))]
        inputs = documents.select("text", F.struct("*"), *self.metadata).toDF(
            "text", "document", *metadata_cols
        )
        scored = QualityModel(self.parameters, metadata_cols).score(inputs, threshold)
        return scored.filter(F.col("predicted") == 1).select("document.*")


def text_metadata() -> list[Column]:
    """Return metadata derived from the text alone: a log2 size bucket and an ASCII-only flag."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return [
        F.floor(F.log2(F.octet_length(text) + 1)),
        F.octet_length(text) == F.length(text),
    ]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] | None = None,
    max_examples: int = 20_000,
    rank: int = 8,
    passes: int = 4,
    seed: int = 1,
) -> QualityModel:
    """Fit a model of ``labels.quality`` (0 or 1) on up to ``max_examples`` labelled documents, sampled by id hash.

    ``metadata`` lists categorical columns of ``documents`` and defaults to ``text_metadata()``. Null labels and
    labels with a null or unmatched ``doc_id`` are ignored. Multiple labels for the same id are averaged, and
    documents that share an id are deduplicated to a single example.
    """
    if not 0 < rank <= _MAX_RANK:
        raise ValueError(f"The rank must be from 1 to {_MAX_RANK}.")
    spark = documents.sparkSession
    ship_package(spark)
    metadata = text_metadata() if metadata is None else metadata
    examples = store(
        _build_training_examples(documents, labels, metadata, max_examples, seed)
    )
    n_examples = examples.count()
    if not n_examples:
        return QualityModel(None, metadata)

    n_shards = math.ceil(n_examples / _SHARD_EXAMPLES)
    shards = examples.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(n_shards))
    ).groupBy("shard")
    parameters = np.random.default_rng(seed).normal(
        0, _FIRST_SPREAD, (1 + rank, _FEATURES)
    )
    for epoch in range(passes):
        params_bc = spark.sparkContext.broadcast(parameters)
        partials = shards.applyInArrow(
            _make_shard_trainer(
                params_bc, n_examples, _RATE / (1 + epoch), [seed, epoch]
            ),
            PARTIAL_SCHEMA,
        )
        parameters = merge_partials(partials, n_shards, parameters.nbytes)[0].reshape(
            parameters.shape
        )
        params_bc.destroy()
    return QualityModel(parameters, metadata)


def logits(
    parameters: np.ndarray, features: SparseFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's log-odds and the weighted sum of its features' latent vectors."""
    rows, columns, values, n_docs = features
    sums = np.array(
        [np.bincount(rows, weights[columns] * values, n_docs) for weights in parameters]
    )
    sum_of_squares = np.bincount(
        rows, np.square(parameters[1:]).sum(axis=0)[columns] * values**2, n_docs
    )
    return sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2, sums[1:]


def loss_gradient(
    parameters: np.ndarray, features: SparseFeatures, targets: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean cross-entropy loss."""
    rows, columns, values, n_docs = features
    log_odds, vector_sums = logits(parameters, features)
    linear_grads = ((_sigmoid(log_odds) - targets) / n_docs)[rows] * values
    factors = [np.ones(n_docs), *vector_sums]
    gradient = np.array(
        [
            np.bincount(columns, linear_grads * factor[rows], parameters.shape[1])
            for factor in factors
        ]
    )
    gradient[1:] -= parameters[1:] * np.bincount(
        columns, linear_grads * values, parameters.shape[1]
    )
    return gradient


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _metadata_buckets(metadata: Sequence[Column | str]) -> Column:
    hashes = [F.xxhash64(F.lit(i), value) for i, value in enumerate(metadata)]
    return F.array(*[F.pmod(value, F.lit(_METADATA_BUCKETS)) for value in hashes]).cast(
        "array<long>"
    )


def _build_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str],
    max_examples: int,
    seed: int,
) -> DataFrame:
    targets = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    matched = targets.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = matched.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(
        max_examples
    )
    inputs = documents.select(
        "doc_id", "text", _metadata_buckets(metadata).alias("metadata")
    )
    features = map_texts(
        _extract_feature_lists,
        "columns array<int>, values array<float>",
        F.col("metadata"),
    )
    examples = inputs.join(F.broadcast(sampled), "doc_id").select(
        "doc_id", "target", features.alias("features")
    )
    deduplicated = examples.groupBy("doc_id", "target").agg(
        F.min("features").alias("features")
    )
    return deduplicated.select("doc_id", "target", "features.*")


def _make_shard_trainer(
    params_bc: Broadcast, total_examples: int, learning_rate: float, seed: list[int]
):
    def train_shard(examples: pa.Table) -> pa.Table:
        shard = examples["shard"][0].as_py()
        examples = examples.sort_by("doc_id").combine_chunks().to_batches()[0]
        order = np.random.default_rng([*seed, shard]).permutation(len(examples))
        parameters = params_bc.value.copy()
        moment1 = np.zeros_like(parameters)
        moment2 = np.zeros_like(parameters)
        n_steps = max(_STEPS_PER_PASS, math.ceil(len(examples) / _BATCH_EXAMPLES))
        for step, batch_indices in enumerate(
            np.resize(order, (n_steps, _BATCH_EXAMPLES)), 1
        ):
            batch = examples.take(batch_indices)
            rows = batch["columns"].value_parent_indices().to_numpy()
            columns, values = (
                batch[name].flatten().to_numpy() for name in ("columns", "values")
            )
            features = SparseFeatures(
                rows, columns.astype(np.int64), values, len(batch)
            )
            gradient = (
                loss_gradient(parameters, features, batch["target"].to_numpy())
                + _DECAY * parameters
            )
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (gradient**2 - moment2)
            parameters -= (
                learning_rate
                / (1 - 0.9**step)
                * moment1
                / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-3)
            )
        return pa.Table.from_batches(
            encode_partial(parameters * len(examples) / total_examples, shard)
        )

    return train_shard


def _score(parameters: Broadcast, texts: pa.Array, metadata: pa.Array) -> pa.Array:
    return pa.array(
        _sigmoid(logits(parameters.value, _extract_features(texts, metadata))[0])
    )


def _extract_feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows, columns, values, n_docs = _extract_features(texts, metadata)
    order = np.argsort(rows, kind="stable")
    fields = {"columns": columns.astype(np.int32), "values": values.astype(np.float32)}
    return to_struct_array(
        {
            name: to_list_array(rows[order], field[order], n_docs)
            for name, field in fields.items()
        }
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseFeatures:
    """Build the feature matrix: square-root term frequencies (unit L2 norm), one-hot metadata and text statistics."""
    words = Words(texts)
    doc_indices = np.arange(len(texts))
    hashes = words.hashes()
    word_rows, buckets, counts = _count_buckets(words.owners(), hashes, _WORD_BUCKETS)
    metadata_buckets = metadata.flatten().to_numpy()
    rows = [
        word_rows,
        np.repeat(doc_indices, metadata.value_lengths()),
        np.tile(doc_indices, _STATISTICS),
    ]
    statistic_columns = np.repeat(
        np.arange(_FEATURES - _STATISTICS, _FEATURES), len(texts)
    )
    columns = [buckets, _WORD_BUCKETS + metadata_buckets, statistic_columns]
    values = [
        np.sqrt(counts / words.counts[word_rows]),
        np.ones(len(metadata_buckets)),
        *_compute_text_statistics(words, hashes),
    ]
    return SparseFeatures(
        np.concatenate(rows),
        np.concatenate(columns),
        np.concatenate(values),
        len(texts),
    )


def _count_buckets(
    rows: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, bucket) pairs and their counts. ``n_buckets`` must be a power of two."""
    keys = np.sort(rows * n_buckets + (hashes.view(np.int64) & (n_buckets - 1)))
    starts = run_starts(keys)
    return *np.divmod(keys[starts], n_buckets), np.diff(starts, append=len(keys))


def _compute_text_statistics(words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    """Return a bias term, two length features, and scaled square roots of the character-class and repetition ratios."""
    n_docs = len(words.counts)
    word_rows = words.owners()
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.text_starts)

    class_ids = np.frombuffer(words.content.translate(_BYTE_TO_CLASS), np.uint8)
    offsets = np.flatnonzero(class_ids != 0)
    bins = (
        (class_ids[offsets] - 1).astype(np.int64) * n_docs
        + np.searchsorted(words.text_starts, offsets, "right")
        - 1
    )
    char_ratios = (
        np.bincount(bins, minlength=len(_CHARACTER_CLASSES) * n_docs).reshape(
            -1, n_docs
        )
        / n_bytes
    )

    dup_ratios = []
    for ngram_size in (1, 2, 5):
        starts = words.window_starts(ngram_size)
        rows, _, counts = _count_buckets(
            word_rows[starts], window_hashes(hashes, ngram_size)[starts], 1 << 36
        )
        dup_ratios.append(np.bincount(rows, counts - 1, n_docs) / n_words)
    pairs = words.window_starts(2)
    adjacent_dup_ratio = (
        np.bincount(
            word_rows[pairs[hashes[pairs] == hashes[pairs + 1]]], minlength=n_docs
        )
        / n_words
    )

    sizes = [np.log(n_words) / 4, np.log1p(n_bytes / n_words) / 2]
    return [
        np.ones(n_docs),
        *sizes,
        *(
            4 * np.sqrt(ratio)
            for ratio in (*char_ratios, *dup_ratios, adjacent_dup_ratio)
        ),
    ]
