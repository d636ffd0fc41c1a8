"""Check that every job expressible in SQL matches its reference query on edge-case data."""

import pytest

from fitloom.plans import (
    car_design,
    car_design_sql,
    car_profile,
    car_profile_sql,
    car_regression,
    car_regression_sql,
    car_scoring,
    car_scoring_sql,
    cars,
    cars_sql,
    photo_vectors,
    photo_vectors_sql,
    photos,
    photos_sql,
    search_logs,
    search_logs_sql,
)
from fitloom.streaming import car_feed, car_feed_sql, training_logs, training_logs_sql
from tests.helpers import assert_same_rows, run_sql

EQUIVALENT_SQL = {
    cars.car_table_load: cars_sql.TYPED_CARS,
    cars.car_csv_roundtrip: cars_sql.TYPED_CARS,
    cars.car_cell_audit: cars_sql.CELL_COUNTS,
    cars.car_missing_rows: cars_sql.INCOMPLETE_CARS,
    cars.origin_subsets: cars_sql.REGIONAL_CARS,
    cars.car_feed_parse: cars_sql.PARSED_FEED,
    cars.car_feed_upsert: cars_sql.MERGED_CARS,
    car_profile.car_describe: car_profile_sql.COLUMN_SUMMARIES,
    car_profile.mpg_histogram: car_profile_sql.TARGET_HISTOGRAM,
    car_profile.mpg_density: car_profile_sql.TARGET_DENSITY,
    car_profile.mpg_correlations: car_profile_sql.TARGET_CORRELATIONS,
    car_profile.feature_correlations: car_profile_sql.FEATURE_CORRELATIONS,
    car_profile.origin_correlations: car_profile_sql.REGIONAL_CORRELATIONS,
    car_profile.feature_trend_lines: car_profile_sql.TREND_LINES,
    car_profile.car_profile_report: car_profile_sql.REPORT_SIZES,
    car_design.car_split: car_design_sql.CAR_SPLITS,
    car_design.car_split_sizes: car_design_sql.SPLIT_SIZES,
    car_design.origin_one_hot: car_design_sql.ORIGIN_INDICATORS,
    car_design.car_median_impute: car_design_sql.MEDIAN_IMPUTED_CARS,
    car_design.car_design_matrix: car_design_sql.DESIGN_MATRIX,
    car_regression.car_nearest_neighbors: car_regression_sql.NEAREST_TRAINING_CARS,
    car_regression.knn_regression: car_regression_sql.NEIGHBOR_PREDICTIONS,
    car_regression.knn_regression_sweep: car_regression_sql.NEIGHBOR_COUNT_CURVE,
    car_scoring.linear_score: car_scoring_sql.LINEAR_PREDICTIONS,
    car_scoring.regression_metrics: car_scoring_sql.MODEL_SCORES,
    car_scoring.prediction_diagnostics: car_scoring_sql.DIAGNOSTIC_POINTS,
    photos.photo_validation: photos_sql.PHOTO_STATUSES,
    photos.channel_statistics: photos_sql.CHANNEL_MOMENTS,
    photos.photo_stratified_split: photos_sql.SPLITS_BY_CLASS,
    photos.photo_range_split: photos_sql.SPLITS_BY_POSITION,
    photos.epoch_batches: photos_sql.EPOCH_BATCHES,
    photos.augmented_batch_export: photos_sql.EXPORT_MANIFEST,
    photos.photo_unit_range: photos_sql.UNIT_RANGE_PHOTOS,
    photos.photo_normalize: photos_sql.NORMALIZED_PHOTOS,
    photo_vectors.embedding_nearest_neighbors: photo_vectors_sql.NEAREST_EMBEDDINGS,
    search_logs.run_epoch_accuracy: search_logs_sql.EPOCH_ACCURACY,
    search_logs.run_epoch_log: search_logs_sql.EPOCH_LOG,
    search_logs.search_leaderboard: search_logs_sql.LEADERBOARD,
    search_logs.fine_grid_from_winner: search_logs_sql.FINE_GRIDS,
    search_logs.logged_ablation_gains: search_logs_sql.ABLATION_GAINS,
    car_feed.stream_feed_scoring: car_feed_sql.CURRENT_PREDICTIONS,
    training_logs.stream_best_accuracy: training_logs_sql.BEST_AND_LAST_ACCURACY,
    training_logs.stream_loss_windows: training_logs_sql.HOURLY_LOSSES,
}


@pytest.mark.parametrize("job", EQUIVALENT_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, odd_dir, job):
    expected = run_sql(EQUIVALENT_SQL[job], odd_dir)
    assert expected.num_rows
    assert_same_rows(job(spark, odd_dir), expected)


def test_run_confusion_matrix_matches_reference_sql_and_includes_class_names(
    spark, odd_dir
):
    confusion_df = search_logs.run_confusion_matrix(spark, odd_dir)
    counts_df = confusion_df.drop("actual_name", "predicted_name")
    assert_same_rows(
        counts_df, run_sql(search_logs_sql.UNNAMED_CONFUSION_CELLS, odd_dir)
    )
    names = dict(photos.class_name_read(spark, odd_dir).collect())
    assert all(
        (c.actual_name, c.predicted_name) == (names[c.actual], names[c.predicted])
        for c in confusion_df.collect()
    )
