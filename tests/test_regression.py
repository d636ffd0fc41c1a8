"""Test least squares, polynomial regression and gradient descent against NumPy reference implementations."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pytest import approx

from fitloom.operators import polynomial
from fitloom.operators.descent import (
    batch_gradient_descent,
    assign_random_shards,
    epoch_permutations,
    minibatch_gradient_descent,
)
from fitloom.operators.least_squares import LeastSquares
from fitloom.plans import car_regression as jobs
from fitloom.plans.car_design import INPUT_COLUMNS, CarDesignMatrix
from fitloom.plans.car_design_sql import DESIGN_MATRIX
from fitloom.plans.car_study import fuel_economy_study
from fitloom.plans.cars import NUMERIC_FEATURES, accepted, load_feed
from fitloom.sizing import create_local_df
from fitloom.sources.results import read_report
from tests import brute_force
from tests.helpers import assert_same_rows, columns, make_data_dir, rows, run_sql


def load_regression_data(data_dir, scaling="tuning"):
    table = run_sql(
        f"SELECT * FROM ({DESIGN_MATRIX}) WHERE scaling = '{scaling}' ORDER BY row_id",
        data_dir,
    )
    split = table["split"].to_numpy()
    x = np.column_stack([table[name] for name in INPUT_COLUMNS])
    return SimpleNamespace(
        x=x,
        y=table["mpg"].to_numpy(),
        train=split == "train",
        val=split == "val",
        test=split == "test",
    )


@pytest.fixture(scope="module")
def cars(odd_dir):
    design = load_regression_data(odd_dir)
    design.intercept, design.weights = brute_force.least_squares(
        design.x[design.train], design.y[design.train]
    )
    design.predicted = design.intercept + design.x @ design.weights
    return design


def create_features_df(spark, x, y):
    feature_columns = {f"x{index}": column for index, column in enumerate(x.T)}
    table = pa.table(
        {
            "row_id": np.arange(len(y)),
            "split": ["train"] * len(y),
            "y": y,
            **feature_columns,
        }
    )
    return spark.createDataFrame(table), list(feature_columns)


def test_linear_fit_and_residuals(spark, odd_dir, cars):
    expected = dict(
        zip(["intercept", *INPUT_COLUMNS], [cars.intercept, *cars.weights], strict=True)
    )
    assert dict(jobs.linear_fit(spark, odd_dir).collect()) == approx(
        expected, abs=1e-10
    )
    assert_allclose(
        columns(jobs.linear_residuals(spark, odd_dir))["residual"],
        cars.y - cars.predicted,
        atol=1e-10,
    )


def test_baseline_report(spark, odd_dir, cars):
    train, val = (
        brute_force.scores(cars.y[mask], cars.predicted[mask])
        for mask in (cars.train, cars.val)
    )
    gap = approx(round(val["rmse"], 4) - round(train["rmse"], 4))
    assert rows(jobs.linear_baseline_report(spark, odd_dir)) == [
        (
            split,
            count,
            *(approx(round(metrics[name], 4)) for name in ("rmse", "mae", "r2")),
            gap,
        )
        for split, count, metrics in [
            ("train", cars.train.sum(), train),
            ("val", cars.val.sum(), val),
        ]
    ]


def test_residual_distribution(spark, odd_dir, cars):
    distribution = columns(
        jobs.residual_distribution(spark, odd_dir), "series", "point"
    )
    residuals = cars.y - cars.predicted
    counts, edges = np.histogram(residuals, 20)
    bandwidth = residuals.std(ddof=1) * len(residuals) ** -0.2
    grid = np.linspace(edges[0], edges[-1], 200)
    kernel_sum = np.exp(-0.5 * ((grid[:, None] - residuals) / bandwidth) ** 2).sum(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    assert_allclose(
        distribution["x"], [*grid, *(edges[:-1] + edges[1:]) / 2], atol=1e-9
    )
    assert_allclose(
        distribution["height"],
        [*kernel_sum * (edges[1] - edges[0]), *counts],
        atol=1e-9,
    )


def test_collinear_features_share_weight_and_constants_get_zero_weight(spark):
    a = np.random.default_rng(0).normal(size=50)
    df, features = create_features_df(
        spark, np.column_stack([a, 2 * a, np.full(50, 0.1), np.zeros(50)]), 3 + 5 * a
    )
    model = LeastSquares(features, "y").fit(df)
    assert (model.intercept, *model.weights.values()) == approx((3, 1, 2, 0, 0))
    with pytest.raises(ValueError, match="without training rows"):
        LeastSquares(features, "y").fit(df.limit(0))


def test_polynomial_terms_and_fit(spark, odd_dir, cars):
    terms = columns(jobs.polynomial_terms(spark, odd_dir))
    assert set(terms["n_terms"]) == {164}
    assert_allclose(
        terms["terms"], brute_force.expand_polynomial(cars.x, 3), atol=1e-10
    )
    expected = brute_force.polynomial_predictions(cars.x, cars.y, cars.train, 2)
    assert_allclose(
        columns(jobs.polynomial_fit(spark, odd_dir))["predicted"], expected, atol=1e-9
    )


@pytest.mark.parametrize(
    "folder", ["tiny_dir", "small_dir"], ids=["more terms than cars", "more cars"]
)
def test_degree_sweep(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    design = load_regression_data(data_dir)
    curve = columns(jobs.polynomial_degree_sweep(spark, data_dir))
    assert curve["n_terms"].tolist() == [8, 44, 164, 494, 1286, 3002, 6434]
    for degree in range(1, 5):
        predicted = brute_force.polynomial_predictions(
            design.x, design.y, design.train, degree
        )
        for split, mask in [("train", design.train), ("val", design.val)]:
            expected = brute_force.scores(design.y[mask], predicted[mask])
            for metric in ("rmse", "r2"):
                assert curve[f"{split}_{metric}"][degree - 1] == approx(
                    expected[metric], rel=1e-6, abs=1e-4
                )
    assert np.isfinite([curve["val_rmse"], curve["val_r2"]]).all()
    assert (
        curve["train_rmse"][1:]
        <= 1.01 * np.minimum.accumulate(curve["train_rmse"])[:-1]
    ).all()
    assert np.flatnonzero(curve["best"]).tolist() == [curve["val_rmse"].argmin()]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_moment_solver_matches_exact_solution(spark, width):
    rng = np.random.default_rng(width)
    x = np.column_stack(
        [rng.normal(80, 5, (400, width)), rng.integers(0, 2, 400), np.full(400, 7.0)]
    )
    x, y = (x if width > 1 else x[:, :1]), rng.normal(size=400) + np.sin(x[:, 0] / 4)
    df, features = create_features_df(spark, x, y)
    predictions_df = (
        polynomial.PolynomialRegression(features, "y", 3, "moments")
        .fit(df)
        .transform(df)
    )
    expected = brute_force.polynomial_predictions(x, y, np.full(400, True), 3)
    assert_allclose(columns(predictions_df)["predicted"], expected, atol=1e-6)


@pytest.mark.parametrize(("solver", "shift"), [("qr", 3), ("qr", 0), ("moments", 0)])
def test_underdetermined_fit_matches_minimum_norm_solution_on_held_out_rows(
    spark, solver, shift
):
    rng = np.random.default_rng(0)
    train_mask = np.arange(150) < 100
    x = rng.normal(size=(150, 7))
    y = rng.normal(size=150)
    x = (x - x[train_mask].mean(axis=0)) / x[train_mask].std(axis=0) + shift
    df, features = create_features_df(spark, x, y)
    model = polynomial.PolynomialRegression(features, "y", 5, solver).fit(
        df.filter("row_id < 100")
    )
    expected = brute_force.polynomial_predictions(x, y, train_mask, 5)
    # The moment solver's small ridge penalty amplifies rounding error in the design matrix's null space.
    assert_allclose(
        columns(model.transform(df))["predicted"],
        expected,
        atol=1e-6 if solver == "qr" else 1e-3,
    )


def test_underdetermined_fit_interpolates_distinct_training_rows(spark, odd_dir, cars):
    result = columns(jobs.wide_polynomial_fit(spark, odd_dir))
    _, group_ids = np.unique(cars.x[cars.train], axis=0, return_inverse=True)
    group_means = (np.bincount(group_ids, cars.y[cars.train]) / np.bincount(group_ids))[
        group_ids
    ]
    assert set(result["n_terms"]) == {6434}
    assert np.isfinite(result["predicted"]).all()
    assert_allclose(result["predicted"][cars.train], group_means, atol=1e-5)


def test_tuning_diagnostics_compute_metrics_and_axis_bounds_per_panel(
    spark, odd_dir, cars
):
    neighbor_ids, _ = brute_force.neighbors(cars.x, cars.x[cars.train], 5)
    expected = {
        "knn": cars.y[cars.train][neighbor_ids].mean(axis=1),
        "linear": cars.predicted,
        "polynomial": brute_force.polynomial_predictions(cars.x, cars.y, cars.train, 2),
    }
    points = columns(
        jobs.tuned_model_diagnostics(spark, odd_dir, degree=2, k=5), "model", "row_id"
    )
    assert_allclose(points["predicted"], np.concatenate(list(expected.values())))
    for model, predicted in expected.items():
        panel_mask = (points["model"] == model) & (points["split"] == "val")
        values = [cars.y[cars.val], predicted[cars.val]]
        assert_allclose(
            points["rmse"][panel_mask], round(brute_force.scores(*values)["rmse"], 4)
        )
        assert_allclose(points["axis_lo"][panel_mask], np.min(values) - 1)


def test_tuning_diagnostics_use_best_hyperparameters_from_sweeps(spark, small_dir):
    diagnostics_df = jobs.tuned_model_diagnostics(spark, small_dir)
    rmse_by_model = dict(
        diagnostics_df.filter("split = 'val'").select("model", "rmse").collect()
    )
    for model, sweep in [
        ("polynomial", jobs.polynomial_degree_sweep),
        ("knn", jobs.knn_regression_sweep),
    ]:
        assert (
            rmse_by_model[model] == columns(sweep(spark, small_dir))["val_rmse"].min()
        )


def test_one_full_batch_step(spark):
    df = create_local_df(
        spark,
        [("train", -1, 0), ("train", 1, 2), ("test", 9, 9)],
        "split string, x int, y int",
    )
    assert rows(batch_gradient_descent(df, ["x"], "y", rate=0.25, epochs=1)) == [
        (1, 0.5, None)
    ]


def test_batch_descent_curve(spark, odd_dir, cars):
    inputs = np.column_stack([np.ones(len(cars.y)), cars.x])
    weights = np.zeros(9)
    expected = []
    for _ in range(500):
        weights -= (
            0.07
            * 2
            * ((inputs @ weights - cars.y)[:, None] * inputs)[cars.train].mean(axis=0)
        )
        squared_errors = (inputs @ weights - cars.y) ** 2
        expected.append(
            [squared_errors[cars.train].mean(), squared_errors[cars.val].mean()]
        )
    curve = columns(jobs.batch_descent_curve(spark, odd_dir))
    assert_allclose(
        np.column_stack([curve["train_mse"], curve["val_mse"]]), expected, rtol=1e-10
    )


@pytest.mark.parametrize("batch_size", [1, 32])
def test_sharded_sgd_matches_sequential_sgd(spark, batch_size):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(700, 3))
    y = x @ [1, -2, 0.5] + 4 + rng.normal(size=700)
    df, features = create_features_df(spark, x, y)
    epochs, lr, seed, num_updates = 4, 0.002, 7, 0
    assignments, num_shards = assign_random_shards(df, 700, batch_size, 120, seed)
    assignments = columns(assignments)["shard"]

    inputs = np.column_stack([np.ones(700), x])
    weights = np.zeros(4)
    expected = []
    for epoch, shard_order in enumerate(epoch_permutations(num_shards, epochs, seed)):
        for shard in shard_order.tolist():
            row_indices = np.flatnonzero(assignments == shard)
            row_indices = row_indices[
                epoch_permutations(len(row_indices), epochs, seed, shard)[epoch]
            ]
            for batch in np.split(
                row_indices, range(batch_size, len(row_indices), batch_size)
            ):
                weights -= (
                    lr
                    * 2
                    / len(batch)
                    * inputs[batch].T
                    @ (inputs[batch] @ weights - y[batch])
                )
                num_updates += 1
        expected.append(np.mean((inputs @ weights - y) ** 2))
    curve_df = minibatch_gradient_descent(
        df.repartition(5), features, "y", lr, batch_size, epochs, seed, shard_rows=120
    )
    assert num_shards > 1
    assert num_updates == epochs * np.ceil(700 / batch_size)
    assert_allclose(columns(curve_df)["train_mse"], expected, rtol=1e-10)


@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "large_dir"])
def test_sgd_converges_near_least_squares_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    design = load_regression_data(data_dir)
    squared_errors = (
        design.y
        - brute_force.polynomial_predictions(design.x, design.y, design.train, 1)
    ) ** 2
    ols_train_mse = squared_errors[design.train].mean()
    ols_val_mse = squared_errors[design.val].mean()
    for job, train_tolerance, val_tolerance in [
        (jobs.minibatch_descent_curve, 0.05, 0.1),
        (jobs.stochastic_descent_curve, 0.1, 0.15),
    ]:
        curve = columns(job(spark, data_dir))
        assert curve["epoch"].tolist() == list(range(1, 501))
        assert curve["train_mse"].min() >= ols_train_mse
        assert np.median(curve["train_mse"][-100:]) == approx(
            ols_train_mse, rel=train_tolerance
        )
        assert np.median(curve["val_mse"][-100:]) == approx(
            ols_val_mse, rel=val_tolerance
        )


def test_saved_pipeline_scores_feed_without_training_tables(
    spark, odd_dir, tmp_path, cars
):
    scored_df = jobs.saved_model_reuse(spark, odd_dir, str(tmp_path / "out"))
    design = CarDesignMatrix.load(spark, odd_dir)
    feed = columns(accepted(load_feed(spark, odd_dir)))
    imputed = [
        np.nan_to_num(feed[name], nan=design.fill.medians[name])
        for name in NUMERIC_FEATURES
    ]
    x_feed = np.column_stack([*imputed, feed["origin"] == 2, feed["origin"] == 3])
    x_feed = (x_feed - [*design.tuning_scaling.means.values()]) / [
        *design.tuning_scaling.deviations.values()
    ]
    padded = [np.pad(array, (0, len(x_feed))) for array in (cars.y, cars.train)]
    expected = brute_force.polynomial_predictions(
        np.vstack([cars.x, x_feed]), *padded, 2
    )[len(cars.y) :]
    assert_allclose(columns(scored_df)["predicted"], expected, rtol=1e-8)
    feed_only_dir = make_data_dir(
        odd_dir, tmp_path / "data", car_features=[], car_targets=[]
    )
    assert_same_rows(
        jobs.score_feed_with_saved_model(spark, feed_only_dir, f"{tmp_path}/out/model"),
        scored_df,
    )


def test_study_refits_best_models_and_writes_reports(spark, small_dir, tmp_path):
    result = {
        row.model: row.asDict()
        for row in fuel_economy_study(spark, small_dir, str(tmp_path)).collect()
    }
    (degree,), (k,) = (
        read_report(spark, f"{tmp_path}/{name}_curve").filter("best").first()[:1]
        for name in ("degree", "neighbor")
    )
    final = load_regression_data(small_dir, "final")
    raw = columns(CarDesignMatrix.load(spark, small_dir).unscaled)
    neighbor_ids, _ = brute_force.neighbors(final.x, final.x[~final.test], k)
    unscaled = np.column_stack([raw[name] for name in INPUT_COLUMNS])
    expected = {
        "linear": (
            None,
            brute_force.polynomial_predictions(final.x, final.y, ~final.test, 1),
        ),
        "polynomial": (
            degree,
            brute_force.polynomial_predictions(unscaled, final.y, ~final.test, degree),
        ),
        "knn": (k, final.y[~final.test][neighbor_ids].mean(axis=1)),
    }
    best_model = min(expected, key=lambda model: result[model]["rmse"])
    for model, (setting, predicted) in expected.items():
        metrics = brute_force.scores(final.y[final.test], predicted[final.test])
        metadata = {
            "model": model,
            "setting": setting,
            "n_test": final.test.sum(),
            "selected": model == best_model,
        }
        assert result[model] == approx(metrics | metadata, abs=1e-4)
    saved_predictions = columns(
        read_report(spark, f"{tmp_path}/test_predictions"), "row_id"
    )
    assert_allclose(
        saved_predictions["predicted"], expected[best_model][1][final.test], atol=1e-5
    )
    row_counts = {
        "split_sizes": 3,
        "baseline_metrics": 2,
        "stochastic_descent_curve": 500,
        "profile/mpg_histogram": 15,
    }
    assert {
        name: read_report(spark, f"{tmp_path}/{name}").count() for name in row_counts
    } == row_counts
