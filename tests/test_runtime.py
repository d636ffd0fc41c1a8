"""Tests for shared directory resolution, matrix aggregation and the CLI."""

from unittest.mock import Mock

import numpy as np
import pytest

from fitloom.__main__ import discover_jobs, main
from fitloom.operators.reduction import (
    PARTIAL_SCHEMA,
    aggregate_rows,
    encode_partial,
    merge_partials,
)
from fitloom.runtime import resolve_output_dir, get_shared_dir
from fitloom.sources.results import read_report


def make_cluster_session(**settings):
    spark = Mock(conf=settings)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session())
    spark = make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
    assert resolve_output_dir(spark, None, "job").startswith("hdfs:///shared/job-")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


@pytest.mark.parametrize(
    "collect_bytes", [10**9, 1], ids=["collected", "merged in a tree"]
)
def test_merge_partials_preserves_source_order(spark, collect_bytes):
    def encode_source_ids(batches):
        for batch in batches:
            for source in batch["id"].to_pylist():
                yield from encode_partial(
                    np.array([float(source)]), source, result=source % 2
                )

    partials_df = (
        spark.range(100).repartition(4).mapInArrow(encode_source_ids, PARTIAL_SCHEMA)
    )
    merged = merge_partials(
        partials_df, 100, 8, np.concatenate, collect_bytes=collect_bytes
    )
    assert {result: values.tolist() for result, values in merged.items()} == {
        r: list(range(r, 100, 2)) for r in (0, 1)
    }


def test_aggregate_rows_reassembles_chunked_sum(spark, monkeypatch):
    monkeypatch.setattr("fitloom.operators.reduction.PORTION_BYTES", 1_500_000)

    def sum_chunk(chunk):
        return chunk["id"].to_numpy().sum() * np.arange(500_000.0)

    assert (
        aggregate_rows(spark.range(1000), sum_chunk, 500_000, rows=100)
        == 499_500 * np.arange(500_000.0)
    ).all()
    assert not aggregate_rows(spark.range(0), sum_chunk, 500_000).any()


def test_cli_lists_and_runs_jobs(spark, tiny_dir, tmp_path, capsys):
    main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    main(["car_feed_parse", tiny_dir, "--out", str(tmp_path)])
    assert "message_id" in capsys.readouterr().out
    assert "csv_line" in read_report(spark, f"{tmp_path}/quarantine").columns
    main(["polynomial_terms", tiny_dir, "--set", "degree=2", "--show", "1"])
    assert " 44|" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["car_split", tiny_dir, "--set", "degree=2"])
    assert "does not take degree" in capsys.readouterr().err
