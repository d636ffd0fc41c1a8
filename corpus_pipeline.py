"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the other
tables. Every stage except the last preserves the input schema, including any extra columns.

Null, empty and duplicate rows are handled as documented by each operator. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.decontamination import drop_contaminated
from fitloom.llm.frames import materialize_with_cleanup
from fitloom.llm.jaccard_join import drop_near_duplicates
from fitloom.llm.line_dedup import mark_repeated_lines
from fitloom.llm.packing import pack_documents
from fitloom.llm.quality_classifier import fit_quality_model
from fitloom.llm.tables import (
    END_OF_DOCUMENT,
    read_documents,
    read_table,
    tokenizer_path,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents, and drop those that it rejects."""
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep_accepted(
        docs
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first copy. Update ``n_chars`` and drop documents that become blank."""
    marked_df = mark_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    is_unchanged = F.size("removed_lines") == 0
    text = F.col("clean_text")
    document = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
            F.length(text)
        )
        document = document.withField("n_chars", n_chars)
    return (
        marked_df.filter(is_unchanged | text.rlike(r"\S"))
        .select(document.alias("document"))
        .select("document.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop entire documents that quote a benchmark item, since the surrounding text may leak the answer."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into 4,096-token sequences, returning one row per document chunk."""
    return pack_documents(docs, tokenizer_path(), END_OF_DOCUMENT)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Once a stage's output is written, its intermediate tables and the previous output are deleted. Shared storage
    therefore holds at most two copies of the corpus plus one stage's intermediate tables.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
