"""Aggregate training run logs: one loss per batch and one prediction per validation image.

Log rows may be delivered more than once. Deduplicating on the full key avoids skew even for a
single very large run, and every later step aggregates before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import is_finite
from fitloom.operators.metrics import accuracy

PREDICTION_KEY = ("run_id", "epoch", "row_id")
STEP_KEY = ("run_id", "epoch", "step")
LOSS_DECIMALS = 4


def label_predictions(predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Deduplicate predictions and join each to its image's ``label``. Unmatched predictions are dropped."""
    return (
        predictions_df.select(*PREDICTION_KEY, "guess")
        .distinct()
        .join(labels_df, "row_id")
    )


def epoch_accuracy(labelled_df: DataFrame) -> DataFrame:
    """Compute ``correct``, ``total`` and ``accuracy`` per run and epoch."""
    return accuracy(labelled_df, prediction="guess", by=["run_id", "epoch"])


def summarize_run_accuracy(epoch_accuracy_df: DataFrame) -> DataFrame:
    """Return each run's evaluated epoch count, best epoch (earliest on ties), best accuracy and last accuracy."""
    return epoch_accuracy_df.groupBy("run_id").agg(
        F.count("*").alias("n_epochs"),
        F.min(F.struct(-F.col("accuracy"), "epoch"))["epoch"].alias("best_epoch"),
        F.max("accuracy").alias("best_accuracy"),
        F.max_by("accuracy", "epoch").alias("last_accuracy"),
    )


def epoch_losses(steps_df: DataFrame) -> DataFrame:
    """Compute the batch count, divergence flag and unweighted mean loss per run and epoch.

    An epoch with any non-finite loss is flagged as diverged and its mean loss is null.
    """
    diverged = F.count_if(~is_finite(F.col("loss"))) > 0
    deduplicated_df = steps_df.select(*STEP_KEY, "loss").distinct()
    return deduplicated_df.groupBy("run_id", "epoch").agg(
        F.count("*").alias("n_batches"),
        diverged.alias("diverged"),
        F.when(~diverged, F.round(F.avg("loss"), LOSS_DECIMALS)).alias("train_loss"),
    )


def cosine_learning_rate(
    initial_lr: Column, epoch: Column, num_epochs: Column
) -> Column:
    """Return the cosine-decayed learning rate at ``epoch`` (1-based), or null if ``num_epochs`` is null or below 1."""
    return F.when(
        num_epochs >= 1,
        initial_lr * (1 + F.cos(F.pi() * (epoch - 1.0) / num_epochs)) / 2,
    )
