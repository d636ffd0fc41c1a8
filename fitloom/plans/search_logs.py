"""Reports on past neural network hyperparameter searches, rebuilt from run configurations and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import percentage
from fitloom.operators.cleaning import lookup_code_names
from fitloom.operators.metrics import confusion_matrix
from fitloom.operators.networks.search import FINE_CHANGES, RATE_PLACES
from fitloom.operators.ordering import with_row_index
from fitloom.operators.run_logs import (
    cosine_learning_rate,
    epoch_accuracy,
    epoch_losses,
    label_predictions,
)
from fitloom.plans.photos import NUM_CLASSES, class_name_read, has_valid_label
from fitloom.runtime import materialize
from fitloom.sizing import broadcast_if_small
from fitloom.sources.tables import read_table

RUN_CONFIG_COLUMNS = (
    "run_id",
    "study_id",
    "stage",
    "config_no",
    "arch",
    "opt",
    "lr",
    "wd",
    "dropout",
)


def load_photo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid photo labels without reading the pixel data."""
    return (
        read_table(spark, data_dir, "photos")
        .filter(has_valid_label())
        .select("row_id", "label")
    )


def _load_runs(spark: SparkSession, data_dir: str, *stages: str) -> DataFrame:
    return read_table(spark, data_dir, "search_runs").filter(
        F.col("stage").isin(*stages)
    )


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, *stages: str
) -> DataFrame:
    """Load predictions with their true labels. If ``stages`` are given, filter to their runs before any shuffle."""
    predictions = read_table(spark, data_dir, "val_guesses")
    if stages:
        runs = broadcast_if_small(_load_runs(spark, data_dir, *stages).select("run_id"))
        predictions = predictions.join(runs, "run_id", "left_semi")
    return label_predictions(predictions, load_photo_labels(spark, data_dir))


def _load_scored_runs(spark: SparkSession, data_dir: str, *stages: str) -> DataFrame:
    """Load the runs in ``stages`` with their scored epoch count and best accuracy (%), both 0 for unscored runs."""
    best_accuracy = F.max(percentage(F.col("correct"), F.col("total"))).alias(
        "best_val_acc"
    )
    epochs = epoch_accuracy(_load_labelled_predictions(spark, data_dir, *stages))
    scores = epochs.groupBy("run_id").agg(F.count("*").alias("n_epochs"), best_accuracy)
    runs = _load_runs(spark, data_dir, *stages).select(*RUN_CONFIG_COLUMNS)
    return runs.join(scores, "run_id", "left").fillna(
        {"n_epochs": 0, "best_val_acc": 0.0}
    )


def run_epoch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's validation accuracy per epoch from its logged predictions."""
    return epoch_accuracy(_load_labelled_predictions(spark, data_dir))


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix, with class names, for each final run's last validated epoch."""
    valid_prediction = F.when(
        F.col("guess").between(0, NUM_CLASSES - 1), F.col("guess")
    ).alias("guess")
    counts = (
        _load_labelled_predictions(spark, data_dir, "final")
        .groupBy("run_id", "epoch", "label", valid_prediction)
        .count()
    )
    epoch_rank = F.expr("rank() OVER (PARTITION BY run_id ORDER BY epoch DESC)")
    latest_counts = materialize(
        counts.withColumn("recency", epoch_rank).filter("recency = 1")
    )
    matrix_keys = latest_counts.select("run_id", "epoch").distinct()
    cells = confusion_matrix(
        latest_counts, NUM_CLASSES, matrix_keys, prediction="guess", weight="count"
    )
    with_names = lookup_code_names(
        cells,
        class_name_read(spark, data_dir),
        actual_name="actual",
        predicted_name="predicted",
    )
    return with_names.select(
        "run_id", "actual", "predicted", "epoch", "actual_name", "predicted_name", "n"
    )


def run_epoch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batch losses and predictions per epoch for runs in ``search_runs``, with each epoch's learning rate."""
    epochs = (
        epoch_losses(read_table(spark, data_dir, "step_losses"))
        .join(run_epoch_accuracy(spark, data_dir), ["run_id", "epoch"], "left")
        .join(read_table(spark, data_dir, "search_runs"), "run_id")
    )
    decayed_lr = cosine_learning_rate(F.col("lr"), F.col("epoch"), F.col("epochs"))
    return epochs.select(
        *("run_id", "epoch", "n_batches", "diverged", "train_loss"),
        percentage(F.col("correct"), F.col("total")).alias("val_acc"),
        F.when(F.col("stage") == "final", decayed_lr)
        .otherwise(F.col("lr"))
        .alias("lr"),
    )


def search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs within each study's coarse and fine search stages by best validation accuracy.

    Ranking uses range partitioning rather than a window, so a very large study is not processed by a single task.
    """
    runs = _load_scored_runs(spark, data_dir, "coarse", "fine").withColumn(
        "behind", 100 - F.col("best_val_acc")
    )
    ranked = with_row_index(
        materialize(runs),
        ["behind", "config_no", "run_id"],
        within=["study_id", "stage"],
    )
    return ranked.selectExpr(
        *RUN_CONFIG_COLUMNS,
        "n_epochs",
        "best_val_acc",
        "CAST(position + 1 AS int) AS rank",
    )


def fine_grid_from_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's best coarse run from the logs and derive its five fine search configurations."""
    sort_key = F.struct(
        -F.col("best_val_acc"),
        "config_no",
        "run_id",
        "arch",
        "opt",
        "lr",
        "wd",
        "dropout",
    )
    best_runs = (
        _load_scored_runs(spark, data_dir, "coarse")
        .groupBy("study_id")
        .agg(F.min(sort_key).alias("winner"))
    )
    rows = [
        F.struct(*map(F.lit, (config_no, *change)))
        for config_no, change in enumerate(FINE_CHANGES, start=1)
    ]
    changes = F.array(*rows).cast(
        "array<struct<config_no int, factor double, share double>>"
    )
    return best_runs.select("*", F.inline(changes)).selectExpr(
        *(
            "study_id",
            "config_no",
            "winner.run_id AS winner_run_id",
            "winner.arch",
            "winner.opt",
        ),
        f"round(winner.lr * factor, {RATE_PLACES}) AS lr",
        "winner.wd",
        "coalesce(share, winner.dropout) AS dropout",
    )


def logged_ablation_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per study, the best accuracy with and without batch normalisation and their difference."""
    epochs = epoch_accuracy(_load_labelled_predictions(spark, data_dir, "ablation"))
    best_scores = epochs.groupBy("run_id").agg(
        F.max(100 * F.col("correct") / F.col("total")).alias("best")
    )
    runs = _load_runs(spark, data_dir, "ablation").join(best_scores, "run_id", "left")
    study_scores = runs.groupBy("study_id").agg(
        F.max(F.when(F.col("use_bn"), F.col("best"))).alias("with_bn"),
        F.max(F.when(~F.col("use_bn"), F.col("best"))).alias("without_bn"),
    )
    return study_scores.withColumn("gain", F.col("with_bn") - F.col("without_bn"))


JOBS = (
    run_epoch_accuracy,
    run_confusion_matrix,
    run_epoch_log,
    search_leaderboard,
    fine_grid_from_winner,
    logged_ablation_gains,
)
