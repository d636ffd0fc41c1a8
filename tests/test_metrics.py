from fitloom.operators.metrics import (
    accuracy,
    confusion_matrix,
    regression_metrics,
    validation_curve,
)
from fitloom.operators.selection import leaderboard, preference_order, select_best
from fitloom.sizing import create_local_df
from tests.helpers import rows


def test_regression_metrics_exclude_null_pairs_from_errors_and_mean(spark):
    data = [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 3),
        ("a", 4, 6),
        ("a", 99, None),
        ("flat", 0.1, 1.1),
        ("none", 1, None),
    ]
    metrics_df = regression_metrics(
        create_local_df(spark, data, "model string, actual double, predicted double"),
        by=["model"],
    )
    assert rows(metrics_df) == [
        ("a", 4, 1, 1, 0.5, 0.2),
        ("flat", 1, 1, 1, 1, None),
        ("none", 0, None, None, None, None),
    ]


def test_validation_curve_breaks_rounded_ties_by_lowest_hyperparameter(spark):
    errors = {1: 2.0, 2: 1.00004, 3: 1.0}
    data = [
        (k, split, 0.0, error if split == "val" else 0.25)
        for k, error in errors.items()
        for split in ("train", "val")
    ]
    curve_df = validation_curve(
        create_local_df(
            spark, data, "k int, split string, actual double, predicted double"
        ),
        ["k"],
    )
    assert rows(curve_df.select("k", "gap", "best")) == [
        (1, 1.75, False),
        (2, 0.75, True),
        (3, 0.75, False),
    ]


def test_invalid_predictions_count_as_incorrect_and_are_excluded_from_confusion_matrix(
    spark,
):
    predictions_df = create_local_df(
        spark, [(0, 0), (0, 1), (0, 1), (1, None), (1, -1)], "label int, prediction int"
    )
    assert rows(accuracy(predictions_df)) == [(1, 5, 0.2)]
    assert rows(accuracy(predictions_df.limit(0))) == [(0, 0, None)]
    assert rows(confusion_matrix(predictions_df, 2), "actual", "predicted") == [
        (0, 0, 1),
        (0, 1, 2),
        (1, 0, 0),
        (1, 1, 0),
    ]


def test_ties_get_distinct_ranks_and_nulls_come_last(spark):
    results_df = create_local_df(
        spark,
        [("knn", 0.5), ("logistic", None), ("svm", 0.5)],
        "model string, score double",
    )
    tie_breakers = [preference_order("model", ["logistic", "svm", "knn"])]
    for maximize in (True, False):
        ranked_df = leaderboard(results_df, "score", tie_breakers, maximize)
        assert [model for model, *_ in rows(ranked_df, "rank")] == [
            "svm",
            "knn",
            "logistic",
        ]
        assert rows(select_best(results_df, "score", tie_breakers, maximize)) == [
            ("svm", 0.5)
        ]
