"""Jobs that run each corpus operator on the full tables in a data directory and return a per-document report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.decontamination import mark_contamination
from fitloom.llm.jaccard_join import link_near_duplicates
from fitloom.llm.language_id import fit_language_model
from fitloom.llm.line_dedup import mark_repeated_lines
from fitloom.llm.packing import pack_documents
from fitloom.llm.quality_classifier import fit_quality_model
from fitloom.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from fitloom.llm.substring_dedup import mark_repeated_passages
from fitloom.llm.tables import (
    END_OF_DOCUMENT,
    read_documents,
    read_table,
    tokenizer_path,
)
from fitloom.llm.token_counts import count_tokens
from fitloom.llm.warc import read_warc, write_warc
from fitloom.runtime import resolve_output_dir


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and report the matched items."""
    marked = mark_contamination(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines that span at least three lines or 50 words, keeping the first occurrence."""
    return mark_repeated_lines(
        read_documents(spark, data_dir), min_run=3, min_words=50
    ).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.col("clean_text").alias("text"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and report each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_documents(spark, data_dir),
        tokenizer_path(tokenizer_dir),
        END_OF_DOCUMENT,
        4096,
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 80% of the documents and predict every document's primary language."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = fit_language_model(documents.filter(~held_out)).identify(documents)
    n_languages = F.size("languages").alias("n_languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_languages
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 over three-word shingles."""
    return link_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, similarity=0.9
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(tokenizer_dir)
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document by the heuristic rules and its similarity to documents labelled high quality."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    trusted = read_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    return apply_quality_rules(
        documents, fit_likelihood_ratio(documents, trusted)
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labels of 75% of the documents and score every document."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents, threshold=0.7).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, using revisit records for duplicate payloads, and read the records back."""
    warc_dir = resolve_output_dir(spark, out_dir, "archived_pages")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a duplicated 35-word window, and hash the remaining words."""
    marked = mark_repeated_passages(read_documents(spark, data_dir), window=35)
    # Nearly all separators are already single spaces, so the pattern skips them.
    normalized = F.regexp_replace(
        F.coalesce("clean_text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized), 256).alias("kept_sha256"),
    )


JOBS = (
    quality_rule_verdicts,
    quality_scores,
    document_languages,
    repeated_lines,
    repeated_passages,
    near_duplicate_groups,
    benchmark_contamination,
    document_token_counts,
    packed_sequences,
    archived_pages,
)
