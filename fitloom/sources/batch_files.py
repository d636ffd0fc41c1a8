"""Readers for image batch files: pickled dictionaries with a byte matrix ``data`` and a list of ``labels``.

The input is a DataFrame of ``file_id``, ``folder``, ``file_name`` and ``file_bytes``, which may contain
duplicate deliveries of a file. Files are decoded on the executors, and an invalid file never fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.matrices import to_binary_array, from_matrix
from fitloom.operators.ordering import with_row_index
from fitloom.runtime import materialize, ship_package
from fitloom.sizing import broadcast_if_small
from fitloom.sources.pickles import PickledArray, load_dictionary

TRAIN_PREFIX = "data_batch"
TEST_PREFIX = "test_batch"
META_FILE = "batches.meta"

IMAGES_PER_BATCH = 512
MAX_ARROW_BATCH_BYTES = 4 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class BatchContents(NamedTuple):
    status: str
    images: np.ndarray | None = None
    labels: list[int] = []


@dataclass(frozen=True)
class BatchFormat:
    """Expected file layout: rows of ``width`` bytes, each with a label in ``range(classes)``."""

    width: int = 3072
    classes: int = 10

    def open(self, file_name: str, content: bytes | None) -> BatchContents:
        """Decode a file, or return the status of the first validation check it fails."""
        if not file_name.startswith((TRAIN_PREFIX, TEST_PREFIX)):
            return BatchContents("ignored")
        if (entries := load_dictionary(content)) is None:
            return BatchContents("unreadable")
        data = entries.get(b"data")
        labels = entries.get(b"labels")
        if (
            not isinstance(data, PickledArray)
            or data.matrix is None
            or data.matrix.shape[1] != self.width
        ):
            return BatchContents("bad_data")
        if (
            not isinstance(labels, list)
            or len(labels) != len(data.matrix)
            or not all(map(self._is_class, labels))
        ):
            return BatchContents("bad_labels")
        return BatchContents("ok", data.matrix, labels)

    def open_all(self, files: pa.RecordBatch) -> Iterator[BatchContents]:
        for name, content in zip(files["file_name"], files["file_bytes"], strict=True):
            yield self.open(name.as_py(), content.as_py())

    def _is_class(self, label: object) -> bool:
        return type(label) is int and 0 <= label < self.classes


@contextmanager
def few_files_at_once(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes, unless the session already sets a limit.

    By default a Python worker receives thousands of files per batch and keeps them in memory while reading the next.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES_KEY, MAX_ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)


def infer_subset(name: Column) -> Column:
    """Return 'test' if the name has the test batch prefix, otherwise 'train'."""
    return F.when(name.startswith(TEST_PREFIX), "test").otherwise("train")


def read_batch_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory recursively into a DataFrame with one row per file.

    ``file_id`` is assigned in order of folder, name length and name, so batch 2 precedes batch 10.
    """
    ship_package(spark)
    raw_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    files = raw_df.select(
        "path",
        F.regexp_replace("path", "/[^/]*$", "").alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )
    listing = files.drop("file_bytes").withColumn("_length", F.length("file_name"))
    file_ids = with_row_index(
        listing, ["folder", "_length", "file_name"], output="file_id"
    ).select("path", "file_id")
    return files.join(broadcast_if_small(file_ids), "path").select(
        "file_id", "folder", "file_name", "file_bytes"
    )


def inspect_files(
    files: DataFrame, batch_format: BatchFormat = BatchFormat()
) -> DataFrame:
    """Validate each file, replacing ``file_bytes`` with ``status``, ``n_bytes`` and ``n_images``."""

    def inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                (contents.status, len(contents.labels))
                for contents in batch_format.open_all(batch)
            ]
            inspected = batch.drop_columns("file_bytes")
            inspected = inspected.append_column(
                "status", pa.array([status for status, _ in results], pa.string())
            )
            yield inspected.append_column(
                "n_images", pa.array([count for _, count in results], pa.int64())
            )

    size = F.length("file_bytes").cast("long").alias("n_bytes")
    schema = "file_id long, folder string, file_name string, n_bytes long, status string, n_images long"
    inspected_df = files.select(
        "file_id", "folder", "file_name", size, "file_bytes"
    ).mapInArrow(inspect, schema)
    return inspected_df.select(
        "file_id", "folder", "file_name", "status", "n_bytes", "n_images"
    )


def audit_files(
    files: DataFrame, batch_format: BatchFormat = BatchFormat()
) -> DataFrame:
    """Return one row per file with its validation status and ``deliveries`` count. File bytes are not shuffled."""
    inspected_df = inspect_files(files, batch_format)
    counts_df = inspected_df.groupBy(*inspected_df.columns).agg(
        F.count("*").alias("deliveries")
    )
    return counts_df.select(
        "file_id", "folder", "file_name", "deliveries", "status", "n_bytes", "n_images"
    )


def decode_files(
    files: DataFrame,
    batch_format: BatchFormat = BatchFormat(),
    packed: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode valid files into one row per image: ``file_id``, ``subset``, ``position``, ``label`` and ``pixels``.

    ``pixels`` is ``array<smallint>``, or ``binary`` if ``packed`` is true.
    """
    passthrough_cols = ["file_id", *keep, "subset"]

    def decode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        metadata = batch.select(passthrough_cols)
        for row_index, (_, images, labels) in enumerate(batch_format.open_all(batch)):
            for start in range(0, len(labels), IMAGES_PER_BATCH):
                chunk = slice(start, min(start + IMAGES_PER_BATCH, len(labels)))
                positions = np.arange(chunk.start, chunk.stop, dtype=np.int32)
                pixels = (
                    to_binary_array(images[chunk])
                    if packed
                    else from_matrix(images[chunk].astype(np.int16))
                )
                image_cols = [positions, pa.array(labels[chunk], pa.int32()), pixels]
                file_cols = metadata.take(np.full(len(positions), row_index)).columns
                yield pa.record_batch(
                    [*file_cols, *image_cols],
                    names=[*passthrough_cols, "position", "label", "pixels"],
                )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from decode_batch(batch)

    input_df = files.withColumn("subset", infer_subset(F.col("file_name"))).select(
        *passthrough_cols, "file_name", "file_bytes"
    )
    pixel_type = "binary" if packed else "array<smallint>"
    schema = f"{input_df.select(*passthrough_cols).schema.toDDL()}, position int, label int, pixels {pixel_type}"
    return input_df.mapInArrow(decode, schema).select(
        "file_id", *keep, "position", "subset", "label", "pixels"
    )


class IngestResult(NamedTuple):
    images: DataFrame
    rejected: DataFrame


def read_image_batches(
    files: DataFrame, batch_format: BatchFormat = BatchFormat(), packed: bool = False
) -> IngestResult:
    """Deduplicate and decode the valid files, and report the rejected files with their status.

    ``row_id`` is a consecutive image index, ordered by subset (train before test), file and position.
    It is derived from the audit, so only valid files are shuffled, and only once, for deduplication.
    """
    with few_files_at_once(files.sparkSession):
        audit_df = materialize(audit_files(files, batch_format))
    valid_audit_df = audit_df.filter("n_images > 0").withColumn(
        "is_test", F.col("file_name").startswith(TEST_PREFIX)
    )
    indexed_df = with_row_index(
        valid_audit_df, ["is_test", "file_id"], output="first_id", weight="n_images"
    )
    offsets = indexed_df.select("file_id", "first_id")
    excluded_ids = broadcast_if_small(audit_df.filter("n_images = 0").select("file_id"))
    valid_files = files.select("file_id", "file_name", "file_bytes").join(
        excluded_ids, "file_id", "left_anti"
    )
    deduped_files = valid_files.dropDuplicates(["file_id"])
    decoded_df = decode_files(
        deduped_files.join(offsets, "file_id", "left"),
        batch_format,
        packed,
        keep=("first_id",),
    )
    images = decoded_df.selectExpr(
        "first_id + position AS row_id", "* EXCEPT (first_id)"
    )
    return IngestResult(images, audit_df.filter("status != 'ok'").drop("n_images"))


def read_label_names(files: DataFrame) -> DataFrame:
    """Decode the metadata file in ``files`` into rows of ``label`` and ``class_name``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0).to_pylist():
                names = _decode_label_names(content)
                labels = np.arange(len(names), dtype=np.int32)
                yield pa.record_batch(
                    {"label": labels, "class_name": pa.array(names, pa.string())}
                )

    # A global aggregate returns one null row if the file is missing, so the decoder still runs and raises.
    content_df = files.filter(F.col("file_name") == META_FILE).agg(F.min("file_bytes"))
    return content_df.mapInArrow(decode, "label int, class_name string")


def _decode_label_names(content: bytes | None) -> list[str]:
    if content is None:
        raise ValueError(f"The metadata file {META_FILE} is absent.")
    names = (load_dictionary(content) or {}).get(b"label_names")
    error_message = f"{META_FILE} is not a pickled dictionary whose label_names lists UTF-8 byte strings."
    if not isinstance(names, list) or not all(
        isinstance(name, bytes) for name in names
    ):
        raise ValueError(error_message)
    try:
        return [name.decode() for name in names]
    except UnicodeDecodeError as error:
        raise ValueError(error_message) from error
