import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from fitloom.operators.correlation import (
    grouped_correlations,
    target_correlations,
    trend_lines,
)
from fitloom.operators.profile import (
    approximate_quantiles,
    density,
    describe,
    histogram,
)
from fitloom.operators.selection import rank_features
from fitloom.plans.car_profile import approx_quartiles, car_describe, car_profile_report
from fitloom.plans.cars import load_cars
from fitloom.sizing import create_local_df
from fitloom.sources.results import read_report
from tests.helpers import assert_same_rows, columns, make_data_dir, rows


def values(spark, *numbers):
    return create_local_df(spark, [(number,) for number in numbers], "x double")


def assert_within_rank_error(estimate, p, sample):
    assert (sample < estimate).sum() <= (p + 0.001) * len(sample) + 1
    assert (sample <= estimate).sum() >= (p - 0.001) * len(sample) - 1


def test_describe_interpolates_quartiles_and_skips_nulls_per_column(spark):
    df = create_local_df(
        spark,
        [(1, 7, None), (2, None, None), (3, None, None), (4, None, None)],
        "a int, b int, c int",
    )
    assert rows(describe(df, ["a", "b", "c"])) == [
        ("a", 4, 2.5, approx(1.2909944), 1, 1.75, 2.5, 3.25, 4),
        ("b", 1, 7, None, 7, 7, 7, 7, 7),
        ("c", 0, *[None] * 7),
    ]


def test_histogram_includes_upper_edge_and_widens_constant_range(spark):
    assert rows(histogram(values(spark, 0, 5, 10, None), "x", 2)) == [
        (0, 0, 5, 1),
        (1, 5, 10, 2),
    ]
    assert rows(histogram(values(spark, 3, 3), "x", 2)) == [
        (0, 2.5, 3, 0),
        (1, 3, 3.5, 2),
    ]
    assert histogram(values(spark, None), "x", 2).isEmpty()


def test_density_matches_exact_kde_when_most_kernels_are_negligible(spark):
    sample = np.append(np.random.default_rng(0).normal(size=20_000), 200)
    curve = columns(
        density(spark.createDataFrame(pa.table({"x": sample})), "x", bins=15)
    )
    bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
    kernels = np.exp(-0.5 * ((curve["x"][:, None] - sample) / bandwidth) ** 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(
        curve["density"], kernels.mean(axis=1), rtol=1e-9, atol=1e-300
    )
    assert density(values(spark, 3, 3), "x", bins=15).isEmpty()


def test_correlations_drop_nulls_per_pair_and_are_null_for_constants(spark):
    df = create_local_df(
        spark,
        [(1, 0.1, 1), (2, 0.1, 3), (4, 0.1, 4), (None, 0.1, 90)],
        "x int, flat double, y int",
    )
    ranked_df = rank_features(
        target_correlations(df.repartition(3), ["flat", "x"], "y")
    )
    assert rows(ranked_df, "rank") == [
        ("x", 3, approx(0.928571), 1),
        ("flat", 4, None, 2),
    ]
    assert rows(trend_lines(df, ["x"], "flat", points=2), "point") == [
        ("x", 0, 1, approx(0.1), 0, approx(0.1), None),
        ("x", 1, 4, approx(0.1), 0, approx(0.1), None),
    ]
    assert trend_lines(df, ["flat"], "y").isEmpty()


def test_grouped_correlations_include_empty_groups(spark):
    df = create_local_df(
        spark, [(1, 1, 2), (1, 2, 1), (1, None, 1)], "g int, x int, y int"
    )
    groups_df = create_local_df(spark, [(1,), (2,)], "g int")
    assert rows(grouped_correlations(df, ["x"], "y", groups_df)) == [
        (1, "x", 3, approx(-1)),
        (2, "x", 0, None),
    ]


def test_approximate_quantiles_stay_within_rank_error_on_large_input(spark):
    sample = np.random.default_rng(1).lognormal(size=200_000)
    df = spark.createDataFrame(
        pa.table({"x": sample, "none": pa.nulls(len(sample), pa.float64())})
    ).repartition(16)
    for name, p, n, estimate in approximate_quantiles(df, ["x", "none"]).collect():
        if name == "none":
            assert (n, estimate) == (0, None)
        else:
            assert_within_rank_error(estimate, p, sample)


def test_approximate_car_quartiles_cover_every_column(spark, odd_dir):
    cars = columns(load_cars(spark, odd_dir))
    estimates = approx_quartiles(spark, odd_dir).collect()
    assert len(estimates) == 24
    for name, p, n, estimate in estimates:
        non_null_values = cars[name][~np.isnan(cars[name])]
        assert n == len(non_null_values)
        assert_within_rank_error(estimate, p, non_null_values)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_profile_rerun_overwrites_output_even_with_empty_reports(
    spark, tiny_dir, tmp_path, file_format
):
    output_dir = str(tmp_path / "out")
    car_profile_report(spark, tiny_dir, output_dir, file_format)
    assert_same_rows(
        read_report(spark, f"{output_dir}/car_describe", file_format),
        car_describe(spark, tiny_dir),
    )
    empty_cars_dir = make_data_dir(
        tiny_dir, tmp_path / "data", car_names=[], car_features=[], car_targets=[]
    )
    assert rows(car_profile_report(spark, empty_cars_dir, output_dir, file_format)) == [
        ("car_describe", 8, 9),
        ("car_missing_rows", 0, 4),
        ("feature_correlations", 21, 4),
        ("feature_trend_lines", 0, 7),
        ("mpg_correlations", 7, 4),
        ("mpg_density", 0, 4),
        ("mpg_histogram", 0, 4),
        ("origin_correlations", 18, 6),
    ]
