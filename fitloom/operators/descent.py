"""Loss curves of a linear model trained by gradient descent from zero weights.

A job per update, or even per epoch, would be all overhead. Squared error allows better:

* With the state written as ``(bias, weights, -1)`` and a row as ``(1, features, target)``, both the
  loss and the full-batch gradient follow from the mean products of the columns: one aggregation.
* A mini-batch update is a linear map of that state. A shard can therefore multiply up the maps of
  its own batches without knowing the weights it will start from, for every epoch at once. Applying
  the shards' maps one after another then gives exactly the trajectory of sequential descent over all
  rows (Maleki et al., "Parallel stochastic gradient descent with sound combiners", 2017).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.draws import random_int_below
from fitloom.functions.matrices import to_matrix
from fitloom.operators.ordering import with_row_index
from fitloom.operators.reduction import (
    MAX_SOURCES,
    PARTIAL_SCHEMA,
    encode_partial,
    merge_partials,
)
from fitloom.operators.splits import TRAIN, VAL, filter_splits
from fitloom.sizing import create_local_df

SHARD_ROWS = 2_048


def batch_gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    rate: float = 0.07,
    epochs: int = 500,
) -> DataFrame:
    """Update once per epoch on all 'train' rows; give ``train_mse`` and ``val_mse`` after each ``epoch``."""
    rows = _build_state_rows(df, features, target)
    _, products = _compute_second_moments(rows, len(features) + 2)
    step = np.eye(len(features) + 2)
    step[:-1] -= 2 * rate * products[TRAIN][:-1]
    return _loss_curve(df, [step] * epochs, products)


def minibatch_gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    rate: float = 0.03,
    batch_size: int = 32,
    epochs: int = 500,
    seed: int = 42,
    id_col: str = "row_id",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Update once per batch of 'train' rows; give ``train_mse`` and ``val_mse`` after each ``epoch``.

    Rows are dealt at random into shards of about ``shard_rows`` rows. Every epoch takes the shards in a fresh
    order and each shard's rows in a fresh order. Only one batch of an epoch can be short.
    """
    width = len(features) + 2
    rows = _build_state_rows(df, features, target, id_col)
    counts, products = _compute_second_moments(rows, width)
    train = filter_splits(rows, TRAIN).select(id_col, "row")
    dealt, shards = assign_random_shards(
        train, counts[TRAIN], batch_size, shard_rows, seed, id_col
    )

    def map_shard(key: tuple, shard: pa.Table) -> pa.Table:
        values = to_matrix(shard.sort_by(id_col)["row"])
        orders = epoch_permutations(len(values), epochs, seed, key[0].as_py())
        maps = (
            _sgd_transition_matrices(values, orders, rate)
            if batch_size == 1
            else _minibatch_transition_matrices(values, orders, rate, batch_size)
        )
        return pa.Table.from_batches(
            encode_partial(maps, key[0].as_py(), divisible=False)
        )

    partials = dealt.repartitionById(min(shards, MAX_SOURCES), "shard").groupBy("shard")
    compose = partial(_compose_shuffled, shape=(epochs, width, width), seed=seed)
    maps = merge_partials(
        partials.applyInArrow(map_shard, PARTIAL_SCHEMA),
        shards,
        8 * epochs * width**2,
        compose,
    )[0]
    return _loss_curve(df, maps.reshape(epochs, width, width), products)


def assign_random_shards(
    rows: DataFrame,
    count: int,
    batch_size: int,
    shard_rows: int,
    seed: int,
    id_col: str = "row_id",
) -> tuple[DataFrame, int]:
    """Add a random ``shard`` to ``count`` rows, such that all but the last shard hold whole batches."""
    size = math.ceil(shard_rows / batch_size) * batch_size
    shards = math.ceil(count / size)
    if batch_size == 1:
        # Any number of rows makes whole batches of one, so the rows need no numbering.
        return (
            rows.withColumn(
                "shard", random_int_below(shards, F.col(id_col), seed, "shard")
            ),
            shards,
        )
    numbered = with_row_index(
        rows.withColumn("_draw", F.xxhash64(id_col, F.lit(seed))), ["_draw", id_col]
    )
    return (
        numbered.select(
            *rows.columns, F.expr(f"CAST(position DIV {size} AS int) AS shard")
        ),
        shards,
    )


def epoch_permutations(count: int, epochs: int, *seeds: int) -> np.ndarray:
    """An independent permutation of ``count`` places for each epoch."""
    places = np.tile(np.arange(count, dtype=np.int32), (epochs, 1))
    return np.random.default_rng([*seeds, count]).permuted(places, axis=1, out=places)


def _minibatch_transition_matrices(
    values: np.ndarray, orders: np.ndarray, rate: float, batch_size: int
) -> np.ndarray:
    """For each epoch's order, the matrix that takes any state through all of the shard's updates."""
    maps = np.tile(np.eye(values.shape[1]), (len(orders), 1, 1))
    for start in range(0, len(values), batch_size):
        batches = values[orders[:, start : start + batch_size]]
        errors = batches @ maps
        errors *= 2 * rate / batches.shape[1]
        maps[:, :-1] -= batches[:, :, :-1].transpose(0, 2, 1) @ errors
    return maps


def _sgd_transition_matrices(
    values: np.ndarray, orders: np.ndarray, rate: float
) -> np.ndarray:
    """``_batch_maps`` for batches of one row. With epochs as the last axis it runs five times faster."""
    maps = np.repeat(np.eye(values.shape[1])[:, :, None], len(orders), axis=2)
    for places in orders.T:
        rows = np.ascontiguousarray(values[places].T)
        errors = np.einsum("ie,ije->je", rows, maps)
        maps[:-1] -= np.einsum("ie,je->ije", rows[:-1], 2 * rate * errors)
    return maps.transpose(2, 0, 1)


def _compose_shuffled(
    maps: Sequence[np.ndarray], shape: tuple[int, int, int], seed: int
) -> np.ndarray:
    stacked = np.stack(maps).reshape(len(maps), *shape)
    composed = np.eye(shape[1])
    for turn in epoch_permutations(len(maps), shape[0], seed).T:
        composed = stacked[turn, np.arange(shape[0])] @ composed
    return composed


def _build_state_rows(
    df: DataFrame, features: Sequence[str], target: str, *keep: str
) -> DataFrame:
    row = F.array(F.lit(1.0), *features, target).cast("array<double>")
    return filter_splits(df, TRAIN, VAL).select(*keep, "split", row.alias("row"))


def _compute_second_moments(
    rows: DataFrame, width: int
) -> tuple[dict[str, int], dict[str, np.ndarray]]:
    """Per split, the row count and the mean product of every two entries of a row."""
    upper = np.triu_indices(width)
    means = ", ".join(f"avg(row[{a}] * row[{b}])" for a, b in zip(*upper, strict=True))
    counts, products = {}, {}
    for split, count, values in (
        rows.groupBy("split").agg(F.count("*"), F.expr(f"array({means})")).collect()
    ):
        counts[split], products[split] = count, np.empty((width, width))
        products[split][upper] = products[split].T[upper] = values
    if TRAIN not in counts:
        raise ValueError("Cannot run gradient descent without training rows.")
    return counts, products


def _loss_curve(
    df: DataFrame, epoch_maps: Sequence[np.ndarray], products: dict[str, np.ndarray]
) -> DataFrame:
    state = np.append(np.zeros(len(products[TRAIN]) - 1), -1.0)
    curve = []
    for epoch, epoch_map in enumerate(epoch_maps, start=1):
        state = epoch_map @ state
        losses = {
            split: float(np.maximum(state @ matrix @ state, 0.0))
            for split, matrix in products.items()
        }
        curve.append((epoch, losses[TRAIN], losses.get(VAL)))
    return create_local_df(
        df.sparkSession, curve, "epoch int, train_mse double, val_mse double"
    )
