"""Logistic regression, linear SVM and k-NN classifiers trained on PCA-reduced images.

Neighbour search is exact unless a job is given a target ``recall``, the fraction of true neighbours to retrieve.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.classifier_tuning import (
    build_classifier,
    compare_classifiers,
    predict_linear_grid,
    predict_knn_grid,
    refit_and_test,
    tuning_curves,
)
from fitloom.operators.cleaning import lookup_code_names
from fitloom.operators.linear_classifiers import LOGISTIC, SVM
from fitloom.operators.metrics import split_sizes
from fitloom.operators.neighbors import Limits, NeighborClassifier
from fitloom.operators.pca import PCAModel
from fitloom.operators.splits import SPLITS, TRAIN, VAL, filter_splits
from fitloom.plans.image_ingest import decode_for_study, load_class_names
from fitloom.plans.photo_vectors import (
    fit_pca,
    load_reduced_photos,
    load_split_photos,
    project,
)
from fitloom.plans.photos import NUM_CLASSES, class_name_read, split_by_class
from fitloom.runtime import materialize, resolve_output_dir, run_concurrently
from fitloom.sources.results import write_reports

DEFAULT_PENALTY = 0.01


def _classify_validation(
    spark: SparkSession, data_dir: str, estimator: Estimator, detail: str
) -> DataFrame:
    photos = load_reduced_photos(spark, data_dir)
    model = estimator.fit(filter_splits(photos, TRAIN))
    return model.transform(filter_splits(photos, VAL)).select(
        "row_id", "label", "prediction", detail
    )


def _reduce_dimensions(
    images: DataFrame, *fit_splits: str
) -> tuple[PCAModel, DataFrame]:
    pca_model = fit_pca(images, *fit_splits)
    return pca_model, materialize(project(images, pca_model))


def _add_class_names(confusion: DataFrame, names: DataFrame) -> DataFrame:
    return lookup_code_names(
        confusion, names, actual_name="actual", predicted_name="predicted"
    ).select(
        "model",
        "actual",
        "predicted",
        "actual_name",
        "predicted_name",
        "n",
        "setting",
        "val_accuracy",
        "selected",
    )


def logistic_fit(
    spark: SparkSession, data_dir: str, c: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit multinomial logistic regression and return class probabilities for each validation photo."""
    return _classify_validation(
        spark,
        data_dir,
        build_classifier(LOGISTIC, c, "coords", NUM_CLASSES),
        "probabilities",
    )


def linear_svm_fit(
    spark: SparkSession, data_dir: str, c: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit a one-vs-rest linear SVM with squared hinge loss and return class scores for each validation photo."""
    return _classify_validation(
        spark, data_dir, build_classifier(SVM, c, "coords", NUM_CLASSES), "scores"
    )


def knn_classify(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    recall: float | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Classify each validation photo by majority vote of its ``k`` nearest training photos."""
    classifier = NeighborClassifier("coords", k=k, recall=recall, limits=limits)
    return _classify_validation(spark, data_dir, classifier, "votes")


def regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the regularisation parameter C for logistic regression and the linear SVM on the validation set."""
    predictions = predict_linear_grid(
        load_reduced_photos(spark, data_dir), "coords", classes=NUM_CLASSES
    )
    return tuning_curves(predictions).withColumnRenamed("setting", "c")


def knn_classifier_sweep(
    spark: SparkSession, data_dir: str, recall: float | None = None
) -> DataFrame:
    """Tune ``k`` for the k-NN classifier on the validation set."""
    curve = tuning_curves(
        predict_knn_grid(load_reduced_photos(spark, data_dir), "coords", recall=recall)
    )
    return curve.select(
        F.col("setting").cast("int").alias("k"),
        "correct",
        "total",
        "val_accuracy",
        "best",
    )


def classifier_confusion(
    spark: SparkSession, data_dir: str, recall: float | None = None
) -> DataFrame:
    """Compare the three tuned classifiers on the validation set and return their confusion matrices."""
    comparison = compare_classifiers(
        load_reduced_photos(spark, data_dir),
        "coords",
        classes=NUM_CLASSES,
        recall=recall,
    )
    return _add_class_names(comparison.confusion, class_name_read(spark, data_dir))


def classifier_refit_test(
    spark: SparkSession,
    data_dir: str,
    family: str = LOGISTIC,
    setting: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Refit the scaler, PCA and classifier on the training and validation sets, then evaluate on the test set."""
    pca_model, photos = _reduce_dimensions(
        load_split_photos(spark, data_dir), TRAIN, VAL
    )
    _, test_metrics = refit_and_test(
        build_classifier(family, setting, "coords", NUM_CLASSES), photos
    )
    return test_metrics.select(
        F.lit(filter_splits(photos, TRAIN, VAL).count()).cast("long").alias("n_fit"),
        F.lit(len(pca_model.ratios)).alias("n_axes"),
        F.lit(float(pca_model.ratios.sum())).alias("explained_variance"),
        F.col("total").alias("n_test"),
        "correct",
        F.col("accuracy").alias("test_accuracy"),
    )


def image_classifier_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_folder: str | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Decode raw batch files, split, apply PCA, tune three classifier families, then refit and test the best once.

    Writes ``quarantine``, ``tuning_variance``, ``final_variance``, ``tuning_curves``, ``confusion_matrices``
    and ``model_comparison`` (which includes the test accuracy) to the report directory.
    """
    output_dir = resolve_output_dir(spark, out_dir, "image_classifier_study")
    images = split_by_class(decode_for_study(spark, data_dir, output_dir, batch_folder))
    tuning_pca, tuning_df = _reduce_dimensions(images, TRAIN)
    results = run_concurrently(
        spark,
        {
            "comparison": lambda: compare_classifiers(
                tuning_df, "coords", classes=NUM_CLASSES, recall=recall
            ),
            "final": lambda: _reduce_dimensions(images, TRAIN, VAL),
            "sizes": lambda: dict(split_sizes(tuning_df).collect()),
        },
    )
    comparison, (final_pca, final_df) = results["comparison"], results["final"]
    best = comparison.winners.filter("selected").first()
    _, test_metrics = refit_and_test(
        build_classifier(best["model"], best["setting"], "coords", NUM_CLASSES, recall),
        final_df,
    )
    summary = comparison.winners.select(
        "model",
        "setting",
        *(
            F.lit(results["sizes"].get(split, 0)).cast("long").alias(f"n_{split}")
            for split in SPLITS
        ),
        "val_accuracy",
        "selected",
        F.when(F.col("selected"), test_metrics.select("accuracy").scalar()).alias(
            "test_accuracy"
        ),
    )
    class_names = load_class_names(spark, data_dir, batch_folder)
    reports = {
        "tuning_variance": lambda: tuning_pca.explained_variance(spark),
        "final_variance": lambda: final_pca.explained_variance(spark),
        "tuning_curves": lambda: comparison.curves,
        "confusion_matrices": lambda: _add_class_names(
            comparison.confusion, class_names
        ),
        "model_comparison": lambda: summary,
    }
    return write_reports(spark, output_dir, reports)["model_comparison"]


JOBS = (
    logistic_fit,
    linear_svm_fit,
    knn_classify,
    regularization_sweep,
    knn_classifier_sweep,
    classifier_confusion,
    classifier_refit_test,
    image_classifier_study,
)
