"""Profiling reports for exploratory analysis of the car dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.cleaning import lookup_code_names, concat_rows, subset
from fitloom.operators.correlation import (
    correlation_matrix,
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
from fitloom.plans.cars import (
    FEATURES,
    NUMERIC_FEATURES,
    ORIGIN_NAMES,
    TARGET,
    get_incomplete_cars,
    load_cars,
    load_features,
    load_features_with_target,
    load_targets,
    build_origin_lookup,
)
from fitloom.runtime import materialize, resolve_output_dir
from fitloom.sources.results import write_reports

TARGET_BINS = 15
NUMERIC_COLUMNS = (TARGET, *FEATURES)


def _load_unjoined_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union targets and features. Per-column statistics do not need aligned rows, so this avoids a join."""
    return concat_rows(
        [load_targets(spark, data_dir), load_features(spark, data_dir)],
        fill_absent=True,
    )


def _rank_features_overall(cars: DataFrame) -> DataFrame:
    return rank_features(target_correlations(cars, FEATURES, TARGET))


def _rank_features_by_origin(cars: DataFrame) -> DataFrame:
    origin_lookup = build_origin_lookup(cars.sparkSession)
    valid_origin_df = subset(cars, F.col("origin").isin(*ORIGIN_NAMES))
    ranked_df = rank_features(
        grouped_correlations(
            valid_origin_df, NUMERIC_FEATURES, TARGET, origin_lookup.select("origin")
        ),
        by=["origin"],
    )
    enriched_df = lookup_code_names(ranked_df, origin_lookup, origin_name="origin")
    return enriched_df.selectExpr(
        "origin", "origin_name", "feature", "n_rows AS n_cars", "r", "rank"
    )


def car_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for mpg and each feature."""
    return describe(_load_unjoined_columns(spark, data_dir), NUMERIC_COLUMNS)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each numeric column in one scan, with a relative rank error of 0.001."""
    return approximate_quantiles(
        _load_unjoined_columns(spark, data_dir), NUMERIC_COLUMNS
    )


def mpg_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of mpg with 15 equal-width bins."""
    return histogram(load_targets(spark, data_dir), TARGET, TARGET_BINS)


def mpg_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate to overlay on the mpg histogram."""
    return density(load_targets(spark, data_dir), TARGET, TARGET_BINS)


def mpg_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their signed correlation with mpg."""
    return _rank_features_overall(load_features_with_target(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify collinear features."""
    return correlation_matrix(load_features(spark, data_dir), FEATURES)


def origin_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their correlation with mpg within each origin."""
    return _rank_features_by_origin(load_features_with_target(spark, data_dir))


def feature_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of mpg on each feature and return 200 plot points per line."""
    return trend_lines(load_features_with_target(spark, data_dir), FEATURES, TARGET)


def write_profile(
    cars: DataFrame, folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write all eight profiling reports for a typed car table and return them as read back from storage."""
    report_builders = {
        "car_missing_rows": lambda: get_incomplete_cars(cars),
        "car_describe": lambda: describe(cars, NUMERIC_COLUMNS),
        "mpg_histogram": lambda: histogram(cars, TARGET, TARGET_BINS),
        "mpg_density": lambda: density(cars, TARGET, TARGET_BINS),
        "mpg_correlations": lambda: _rank_features_overall(cars),
        "feature_correlations": lambda: correlation_matrix(cars, FEATURES),
        "origin_correlations": lambda: _rank_features_by_origin(cars),
        "feature_trend_lines": lambda: trend_lines(cars, FEATURES, TARGET),
    }
    return write_reports(cars.sparkSession, folder, report_builders, file_format)


def car_profile_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write all profiling reports and return the row and column counts of each written report."""
    cars = materialize(load_cars(spark, data_dir))
    reports = write_profile(
        cars, resolve_output_dir(spark, out_dir, "car_profile_report"), file_format
    )
    return concat_rows(
        report_df.selectExpr(
            f"'{name}' AS report",
            "count(*) AS n_rows",
            f"{len(report_df.columns)} AS n_columns",
        )
        for name, report_df in reports.items()
    )


JOBS = (
    car_describe,
    approx_quartiles,
    mpg_histogram,
    mpg_density,
    mpg_correlations,
    feature_correlations,
    origin_correlations,
    feature_trend_lines,
    car_profile_report,
)
