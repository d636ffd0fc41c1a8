"""Test the physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest

from fitloom.plans import (
    car_design,
    car_regression,
    car_scoring,
    photo_vectors,
    photos,
    search_logs,
)


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job):
        job(spark, tiny_dir).explain()
        return capsys.readouterr().out

    return explain


def test_split_avoids_shuffles_windows_and_python_udfs(plan_of):
    assert not re.search("Exchange|Window|Python", plan_of(car_design.car_split))


def test_log_reports_never_read_pixels(plan_of):
    plan = plan_of(search_logs.run_epoch_log)
    assert "pixels" not in plan
    assert "GreaterThanOrEqual(label,0)" in plan


@pytest.mark.parametrize(
    "job", [search_logs.logged_ablation_gains, search_logs.fine_grid_from_winner]
)
def test_predictions_are_filtered_by_search_stage_before_shuffle(plan_of, job):
    pre_shuffle_plan = (
        plan_of(job)
        .split("val_guesses.parquet")[0]
        .rsplit("Exchange hashpartitioning", 1)[1]
    )
    assert re.search(
        r"HashAggregate.*BroadcastHashJoin \[run_id.*LeftSemi",
        pre_shuffle_plan,
        re.DOTALL,
    )


@pytest.mark.parametrize(
    "job",
    [
        car_scoring.prediction_diagnostics,
        photos.epoch_batches,
        search_logs.search_leaderboard,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_avoids_cross_joins_windows_and_single_partitions(plan_of, job):
    assert not re.search("NestedLoop|Cartesian|Window|SinglePartition", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [car_regression.knn_regression_sweep, photo_vectors.embedding_nearest_neighbors],
)
def test_neighbor_search_runs_once(plan_of, job):
    assert plan_of(job).count("ArrowEvalPython") == 1
