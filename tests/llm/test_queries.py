"""Tests for report parity with reference SQL, query plans, and the corpus pipeline."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import corpus_pipeline
from fitloom.llm import queries, queries_sql
from fitloom.llm.__main__ import main
from fitloom.llm.frames import join_group_aggregates, store, materialize_with_cleanup
from fitloom.llm.tables import read_documents
from fitloom.runtime import get_shared_dir
from fitloom.sources.files import Folder
from fitloom.sources.results import read_report
from tests.helpers import assert_same_rows, make_data_dir, run_sql, session_settings
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    edge_case_rows,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def gappy_dir(small_dir, tmp_path_factory):
    """The sf0.01 tables with some texts replaced by null, empty or duplicate values."""
    tables = {}
    for table, column in [("documents", "text"), ("pages", "html")]:
        rows = pq.read_table(f"{small_dir}/{table}.parquet").to_pylist()
        for row, replacement in zip(
            rows[::20], [None, "", " \n", "Two words", rows[1][column]] * 2
        ):
            row[column] = replacement
        tables[table] = [tuple(row.values()) for row in rows]
    return make_data_dir(small_dir, tmp_path_factory.mktemp("gappy"), **tables)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_HITS),
        (queries.repeated_lines, queries_sql.TEXTS_WITHOUT_LATER_RUNS),
        (queries.near_duplicate_groups, queries_sql.SHINGLE_COMPONENTS),
        (queries.archived_pages, queries_sql.PAYLOAD_RECORDS),
        (queries.repeated_passages, queries_sql.WORDS_OUTSIDE_REPEATS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, gappy_dir, query, sql):
    assert_same_rows(query(spark, gappy_dir), run_sql(sql, gappy_dir))


@pytest.mark.parametrize(
    ("query", "python_passes"),
    [
        (queries.repeated_lines, 0),
        (queries.quality_rule_verdicts, 0),
        (queries.benchmark_contamination, 1),
        (queries.document_token_counts, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_filtering_report_does_not_duplicate_udf_evaluation(
    spark, tiny_dir, capsys, query, python_passes
):
    report_df = query(spark, tiny_dir)
    report_df.where(F.col(report_df.columns[2]) > 0).explain()
    assert (
        len(re.findall("EvalPython|InArrow|InPandas", capsys.readouterr().out))
        == python_passes
    )


def test_cli_lists_and_saves_reports(spark, tiny_dir, tmp_path, capsys):
    main([])
    assert len(capsys.readouterr().out.splitlines()) == 10
    main(
        [
            "document_token_counts",
            tiny_dir,
            "--set",
            "limit=100",
            "--save",
            str(tmp_path),
        ]
    )
    expected = queries.document_token_counts(spark, tiny_dir, limit=100).collect()
    assert sorted(read_report(spark, str(tmp_path)).collect()) == sorted(expected)


def test_join_group_aggregates_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings | {"spark.sql.shuffle.partitions": "40"}):
        hot_key_df = join_group_aggregates(
            skewed_df, ["key"], ["id"], size=F.count("*")
        ).where("size = 3000")
        partition_sizes = [
            row["count"]
            for row in hot_key_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 500


def test_each_stage_removes_expected_documents(spark, tiny_dir):
    random = Random(0)
    texts = dict(read_rows(tiny_dir, "documents", "doc_id", "text"))
    high_quality = [
        texts[doc_id]
        for doc_id, quality in read_rows(tiny_dir, "labels", "doc_id", "quality")
        if quality
    ]
    vocabulary = " ".join(high_quality).split()

    def make_paragraphs(count):
        return "\n".join(" ".join(random.sample(vocabulary, 120)) for _ in range(count))

    # Generate synthetic documents from the table's own vocabulary.
    original = make_paragraphs(1)
    footer = make_paragraphs(3)
    unique_body = make_paragraphs(2)
    injected = {
        1001: "BUY!! $$$ NOW!! " * 60,
        1002: original,
        1003: original,
        1004: f"{original} again",
        1005: f"{make_paragraphs(2)}\n{footer}",
        1006: f"{unique_body}\n{footer}",
        1007: footer,
        1008: f"{make_paragraphs(1)} {read_rows(tiny_dir, 'benchmark', 'text')[0][0]}",
        1009: original.replace(" ", "  ", 1),
    }
    edge_cases = [(doc_id and doc_id + 2000, text) for doc_id, text in edge_case_rows()]
    extra_df = spark.createDataFrame(
        [*injected.items(), *edge_cases], "doc_id long, text string"
    )
    docs_df = with_conflicting_columns(
        read_documents(spark, tiny_dir).unionByName(extra_df, allowMissingColumns=True)
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(injected)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{1001}, {1003, 1007}, {1004, 1009}, {1008}]
    ):
        docs_df = store(stage(spark, docs_df, tiny_dir))
        by_id = {row.doc_id: row for row in docs_df.collect()}
        remaining_ids -= removed_ids
        assert (docs_df.dtypes, by_id.keys() & injected.keys()) == (
            expected_dtypes,
            remaining_ids,
        )
    assert (by_id[1005].text, by_id[1006].text, by_id[1006].n_chars) == (
        injected[1005],
        unique_body,
        len(unique_body),
    )
    assert_extra_columns_preserved(docs_df)
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, tiny_dir).collect()
    } == set(by_id)


def test_pipeline_handles_empty_input_and_cleans_up_intermediate_tables(
    spark, tiny_dir, tmp_path
):
    shared_dir = Folder(spark, get_shared_dir(spark))
    before = set(shared_dir.names())
    assert corpus_pipeline.run(
        spark, make_data_dir(tiny_dir, tmp_path, documents=[])
    ).isEmpty()
    assert len(set(shared_dir.names()) - before) == 1


def test_cleanup_runs_on_success_and_failure_and_preserves_existing_tables(spark):
    existing_df = store(spark.range(5))
    shared_dir = Folder(spark, get_shared_dir(spark))
    before = set(shared_dir.names())
    with pytest.raises(AnalysisException):
        materialize_with_cleanup(lambda: store(existing_df).select("absent"))
    assert set(shared_dir.names()) <= before
    result_df = materialize_with_cleanup(
        lambda: store(
            materialize_with_cleanup(lambda: store(existing_df).where("id > 0"))
        ).where("id < 4")
    )
    assert (
        len(set(shared_dir.names()) - before),
        result_df.count(),
        existing_df.count(),
    ) == (1, 3, 5)
