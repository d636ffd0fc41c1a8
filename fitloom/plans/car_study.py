"""End-to-end fuel economy study, from raw tables to written reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.least_squares import LeastSquares
from fitloom.operators.metrics import fit_report, prediction_diagnostics, split_sizes
from fitloom.operators.neighbors import NeighborRegressor
from fitloom.operators.polynomial import QR, PolynomialRegression, count_terms
from fitloom.operators.profile import distribution
from fitloom.operators.regression_tuning import (
    select_best_param,
    compare_regressors,
    degree_sweep,
    neighbor_count_sweep,
    refit_and_predict,
    stack_predictions,
)
from fitloom.operators.splits import TRAIN, VAL, filter_splits
from fitloom.plans.car_design import INPUT_COLUMNS, CarDesignMatrix, split_labelled
from fitloom.plans.car_profile import write_profile
from fitloom.plans.car_regression import (
    SOLVER_BY_DEGREE,
    DESCENT_VARIANTS,
    NEIGHBOR_COUNTS,
    RESIDUAL_BINS,
    baseline_residuals,
    descent_curve,
    build_tuning_plot_data,
)
from fitloom.plans.cars import TARGET, load_cars
from fitloom.runtime import materialize, resolve_output_dir, run_concurrently
from fitloom.sources.results import write_report, write_reports


def fuel_economy_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load, profile and split the data, then tune and refit three models and select the best on the test set.

    Writes the reports ``profile/*``, ``split_sizes``, ``baseline_metrics``, ``baseline_residuals``,
    ``residual_distribution``, ``degree_curve``, ``neighbor_curve``, one ``*_descent_curve`` per
    variant, ``tuning_predictions``, ``model_comparison`` and the best model's ``test_predictions``.
    """
    folder = resolve_output_dir(spark, out_dir, "fuel_economy_study")
    cars = materialize(load_cars(spark, data_dir))
    tasks = {
        "profile": partial(write_profile, cars, f"{folder}/profile"),
        "models": partial(_train_and_evaluate, cars, folder),
    }
    return run_concurrently(spark, tasks)["models"]


def _train_and_evaluate(cars: DataFrame, folder: str) -> DataFrame:
    design = CarDesignMatrix(materialize(split_labelled(cars.drop("car_name"))))
    degree, k = _tune(design, folder)
    tasks = {
        "plots": lambda: write_report(
            build_tuning_plot_data(design.tuning, degree, k),
            f"{folder}/tuning_predictions",
        ),
        "test": partial(_compare_on_test, design, degree, k, folder),
    }
    return run_concurrently(cars.sparkSession, tasks)["test"]


def _tune(design: CarDesignMatrix, folder: str) -> tuple[int, int]:
    """Write the baseline and tuning reports and return the best degree and k, with the test set held out."""
    tuning = design.tuning
    residuals = baseline_residuals(tuning)
    report_builders = {
        "degree_curve": partial(
            degree_sweep, tuning, INPUT_COLUMNS, TARGET, SOLVER_BY_DEGREE
        ),
        "neighbor_curve": partial(
            neighbor_count_sweep, tuning, INPUT_COLUMNS, TARGET, NEIGHBOR_COUNTS
        ),
        "split_sizes": partial(split_sizes, design.cars),
        "baseline_metrics": partial(fit_report, residuals),
        "baseline_residuals": lambda: residuals,
        "residual_distribution": partial(
            distribution, residuals, "residual", RESIDUAL_BINS
        ),
        **{
            f"{variant}_descent_curve": partial(descent_curve, tuning, variant)
            for variant in DESCENT_VARIANTS
        },
    }
    reports = write_reports(tuning.sparkSession, folder, report_builders)
    return select_best_param(reports["degree_curve"], "degree"), select_best_param(
        reports["neighbor_curve"], "k"
    )


def _build_final_polynomial(
    design: CarDesignMatrix, degree: int
) -> PolynomialRegression:
    """Build the polynomial estimator for the final refit, using the same solver as the sweep.

    Large datasets favour high degrees, for which QR factors need gigabytes of memory per task.
    Fall back to QR when there are too few rows for a unique solution, because only QR finds the
    minimum-norm solution in the unscaled terms.
    """
    solver = SOLVER_BY_DEGREE[degree]
    if solver != QR and filter_splits(design.cars, TRAIN, VAL).count() <= count_terms(
        len(INPUT_COLUMNS), degree
    ):
        solver = QR
    return PolynomialRegression(INPUT_COLUMNS, TARGET, degree, solver)


def _compare_on_test(
    design: CarDesignMatrix, degree: int, k: int, folder: str
) -> DataFrame:
    refit_tasks = {
        "linear": partial(
            refit_and_predict, LeastSquares(INPUT_COLUMNS, TARGET), design.final
        ),
        "polynomial": partial(
            refit_and_predict, _build_final_polynomial(design, degree), design.unscaled
        ),
        "knn": partial(
            refit_and_predict, NeighborRegressor(INPUT_COLUMNS, TARGET, k), design.final
        ),
    }
    predictions = materialize(
        stack_predictions(
            run_concurrently(design.cars.sparkSession, refit_tasks), TARGET
        )
    )
    model_col = F.col("model")
    ranked_df = compare_regressors(predictions, preference=list(refit_tasks)).select(
        "model",
        F.when(model_col == "polynomial", degree)
        .when(model_col == "knn", k)
        .alias("setting"),
        F.col("n").alias("n_test"),
        *("mse", "rmse", "mae", "r2"),
        (F.col("rank") == 1).alias("selected"),
    )
    comparison_df = write_report(ranked_df, f"{folder}/model_comparison")
    best_model_name = comparison_df.filter("selected").first()["model"]
    write_report(
        prediction_diagnostics(
            predictions.filter(model_col == best_model_name), by=["model"]
        ),
        f"{folder}/test_predictions",
    )
    return comparison_df


JOBS = (fuel_economy_study,)
