"""Read the corpus tables, stored as ``<name>.parquet`` in a data directory, and locate the default tokenizer.

``documents``  doc_id, text, and lang when training language identification; other columns are passed through
``labels``     doc_id and quality (0 or 1), for a subset of the documents
``benchmark``  item_id and text of the test items that must not leak into training data
``pages``      page_id, url and html
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.files import Folder

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

_SMALL_FILE_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. A single small file is repartitioned across all cores to avoid running in one task."""
    documents = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_single_file = len(documents.inputFiles()) == 1
    if (
        is_single_file
        and Folder(spark, data_dir).size("documents.parquet")
        <= cores * _SMALL_FILE_BYTES_PER_CORE
    ):
        return documents.repartition(cores, "doc_id")
    return documents


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
