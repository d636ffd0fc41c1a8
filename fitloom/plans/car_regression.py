"""Fit, tune and evaluate fuel economy regression models."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator, Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions import monomials
from fitloom.operators.descent import batch_gradient_descent, minibatch_gradient_descent
from fitloom.operators.features import MedianImputer, StandardScaler, assemble_vector
from fitloom.operators.least_squares import LeastSquares
from fitloom.operators.metrics import prediction_diagnostics, add_residuals
from fitloom.operators.neighbors import NeighborRegressor, neighbor_rows, with_neighbors
from fitloom.operators.polynomial import MOMENTS, QR, PolynomialRegression, count_terms
from fitloom.operators.profile import distribution
from fitloom.operators.regression_tuning import (
    select_best_param,
    degree_sweep,
    fit_and_predict,
    fit_evaluate,
    neighbor_count_sweep,
    refit_and_predict,
    stack_predictions,
)
from fitloom.operators.splits import TRAIN, VAL, filter_splits
from fitloom.operators.stages import FitOnSplits, make_pipeline, load_model, save_model
from fitloom.plans.car_design import (
    INPUT_COLUMNS,
    CarDesignMatrix,
    load_split_cars,
    origin_indicators,
)
from fitloom.plans.cars import NUMERIC_FEATURES, TARGET, accepted, load_feed
from fitloom.runtime import materialize, resolve_output_dir, run_concurrently
from fitloom.sizing import repartition_to_cores

# Solver for each candidate degree. Both solvers give the same results on the standardised tuning inputs.
SOLVER_BY_DEGREE = {1: QR, 2: QR, 3: QR, 4: QR, 5: MOMENTS, 6: MOMENTS, 7: MOMENTS}
NEIGHBOR_COUNTS = range(1, 31)
RESIDUAL_BINS = 20
DESCENT_EPOCHS = 500

# (learning rate, batch size) per variant. Variants with noisier gradients use lower learning rates.
DESCENT_VARIANTS = {
    "batch": (0.07, None),
    "minibatch": (0.03, 32),
    "stochastic": (0.005, 1),
}


def tuning_predictions(estimator: Estimator, tuning: DataFrame) -> DataFrame:
    """Fit on the training set and return ``actual`` and ``predicted`` for each training and validation row."""
    return fit_and_predict(estimator, tuning).select(
        "row_id", "split", F.col(TARGET).alias("actual"), "predicted"
    )


def baseline_residuals(tuning: DataFrame) -> DataFrame:
    return add_residuals(
        tuning_predictions(LeastSquares(INPUT_COLUMNS, TARGET), tuning)
    )


def descent_curve(tuning: DataFrame, variant: str) -> DataFrame:
    learning_rate, batch_size = DESCENT_VARIANTS[variant]
    if batch_size is None:
        return batch_gradient_descent(
            tuning, INPUT_COLUMNS, TARGET, learning_rate, DESCENT_EPOCHS
        )
    return minibatch_gradient_descent(
        tuning,
        INPUT_COLUMNS,
        TARGET,
        learning_rate,
        batch_size,
        DESCENT_EPOCHS,
        seed=42,
    )


def build_tuning_plot_data(tuning: DataFrame, degree: int, k: int) -> DataFrame:
    """Build predicted vs. actual plot data for each model on the training and validation sets."""
    estimators = {
        "linear": LeastSquares(INPUT_COLUMNS, TARGET),
        "polynomial": PolynomialRegression(
            INPUT_COLUMNS, TARGET, degree, SOLVER_BY_DEGREE.get(degree, MOMENTS)
        ),
        "knn": NeighborRegressor(INPUT_COLUMNS, TARGET, k),
    }
    fit_tasks = {
        name: partial(fit_and_predict, estimator, tuning)
        for name, estimator in estimators.items()
    }
    predictions = materialize(
        stack_predictions(run_concurrently(tuning.sparkSession, fit_tasks), TARGET)
    )
    return prediction_diagnostics(predictions, by=["model", "split"])


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the least-squares baseline on the training set and return its coefficients."""
    train_df = filter_splits(CarDesignMatrix.load(spark, data_dir).tuning, TRAIN)
    return LeastSquares(INPUT_COLUMNS, TARGET).fit(train_df).coefficients(spark)


def linear_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline's training and validation errors to detect overfitting or underfitting."""
    return fit_evaluate(
        LeastSquares(INPUT_COLUMNS, TARGET),
        CarDesignMatrix.load(spark, data_dir).tuning,
        TARGET,
    )


def linear_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's prediction and residual for each training and validation row."""
    return baseline_residuals(CarDesignMatrix.load(spark, data_dir).tuning)


def residual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram and density estimate of the baseline's pooled residuals."""
    return distribution(linear_residuals(spark, data_dir), "residual", RESIDUAL_BINS)


def polynomial_terms(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    """Expand the scaled training and validation features into polynomial terms up to ``degree``."""
    return repartition_to_cores(CarDesignMatrix.load(spark, data_dir).tuning).select(
        "row_id",
        F.lit(count_terms(len(INPUT_COLUMNS), degree)).alias("n_terms"),
        monomials.polynomial_terms(assemble_vector(INPUT_COLUMNS), degree).alias(
            "terms"
        ),
    )


def polynomial_fit(
    spark: SparkSession, data_dir: str, degree: int = 2, solver: str = QR
) -> DataFrame:
    """Fit a polynomial regression on the training set and predict on the training and validation sets."""
    estimator = PolynomialRegression(INPUT_COLUMNS, TARGET, degree, solver)
    return tuning_predictions(estimator, CarDesignMatrix.load(spark, data_dir).tuning)


def wide_polynomial_fit(
    spark: SparkSession, data_dir: str, degree: int = 7
) -> DataFrame:
    """Fit and apply a polynomial with thousands of linearly dependent terms, without materialising them."""
    predictions = add_residuals(polynomial_fit(spark, data_dir, degree, MOMENTS))
    return predictions.withColumn(
        "n_terms", F.lit(count_terms(len(INPUT_COLUMNS), degree))
    )


def polynomial_degree_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation error for degrees 1 to 7 and flag the best degree."""
    return degree_sweep(
        CarDesignMatrix.load(spark, data_dir).tuning,
        INPUT_COLUMNS,
        TARGET,
        SOLVER_BY_DEGREE,
    )


def car_nearest_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest neighbours in the training set for each training and validation row."""
    cars = CarDesignMatrix.load(spark, data_dir).tuning.select(
        "row_id", "split", assemble_vector(INPUT_COLUMNS).alias("vector")
    )
    return neighbor_rows(with_neighbors(cars, filter_splits(cars, TRAIN), "vector", k))


def knn_regression(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predict each test row's mpg as the mean of its ``k`` nearest neighbours in the training and validation sets."""
    predictions = refit_and_predict(
        NeighborRegressor(INPUT_COLUMNS, TARGET, k),
        CarDesignMatrix.load(spark, data_dir).final,
    )
    return predictions.select("row_id", F.col(TARGET).alias("actual"), "predicted")


def knn_regression_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation error for k from 1 to 30 and flag the best k."""
    return neighbor_count_sweep(
        CarDesignMatrix.load(spark, data_dir).tuning,
        INPUT_COLUMNS,
        TARGET,
        NEIGHBOR_COUNTS,
    )


def tuned_model_diagnostics(
    spark: SparkSession, data_dir: str, degree: int | None = None, k: int | None = None
) -> DataFrame:
    """Return predicted vs. actual values and metrics for the three regressors on the training and validation sets.

    If ``degree`` or ``k`` is omitted, use the best value from its hyperparameter sweep.
    """
    tuning = CarDesignMatrix.load(spark, data_dir).tuning
    tuning_tasks = {
        "degree": lambda: degree
        or select_best_param(
            degree_sweep(tuning, INPUT_COLUMNS, TARGET, SOLVER_BY_DEGREE), "degree"
        ),
        "k": lambda: k
        or select_best_param(
            neighbor_count_sweep(tuning, INPUT_COLUMNS, TARGET, NEIGHBOR_COUNTS), "k"
        ),
    }
    return build_tuning_plot_data(tuning, **run_concurrently(spark, tuning_tasks))


def batch_descent_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch losses for full-batch gradient descent."""
    return descent_curve(CarDesignMatrix.load(spark, data_dir).tuning, "batch")


def minibatch_descent_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch losses for mini-batch gradient descent with shuffled batches of 32 rows."""
    return descent_curve(CarDesignMatrix.load(spark, data_dir).tuning, "minibatch")


def stochastic_descent_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-epoch losses for stochastic gradient descent (batch size 1)."""
    return descent_curve(CarDesignMatrix.load(spark, data_dir).tuning, "stochastic")


def build_car_pipeline(regressor: Estimator) -> Pipeline:
    """Build a pipeline of imputation, encoding, scaling and ``regressor``. Fitting requires a ``split`` column."""
    return make_pipeline(
        FitOnSplits((TRAIN, VAL), MedianImputer(NUMERIC_FEATURES)),
        origin_indicators(),
        FitOnSplits((TRAIN,), StandardScaler(INPUT_COLUMNS)),
        FitOnSplits((TRAIN,), regressor),
    )


def score_feed_with_saved_model(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    """Predict mpg for each accepted message using a saved pipeline model. The feed is the only table read."""
    predictions = load_model(spark, model_path).transform(
        accepted(load_feed(spark, data_dir))
    )
    return predictions.select("message_id", "row_id", "predicted")


def saved_model_reuse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regressor: Estimator | None = None,
) -> DataFrame:
    """Fit the pipeline, save it as ``model``, then reload it and score the car feed."""
    model_path = f"{resolve_output_dir(spark, out_dir, 'saved_model_reuse')}/model"
    pipeline = build_car_pipeline(
        regressor or PolynomialRegression(INPUT_COLUMNS, TARGET, degree=2)
    )
    save_model(spark, pipeline.fit(load_split_cars(spark, data_dir)), model_path)
    return score_feed_with_saved_model(spark, data_dir, model_path)


JOBS = (
    linear_fit,
    linear_baseline_report,
    linear_residuals,
    residual_distribution,
    polynomial_terms,
    polynomial_fit,
    wide_polynomial_fit,
    polynomial_degree_sweep,
    car_nearest_neighbors,
    knn_regression,
    knn_regression_sweep,
    tuned_model_diagnostics,
    batch_descent_curve,
    minibatch_descent_curve,
    stochastic_descent_curve,
    saved_model_reuse,
)
