"""Write web pages to byte-for-byte reproducible WARC archives, and read them back.

Pages are range-partitioned and sorted by ID into shards of roughly equal size; this is the only shuffle of the
payloads. Each task streams its shards into files that roll over at a compressed size limit. Files are written to a
temporary path and then renamed to include their digest, so retried and speculative tasks cannot conflict. Writing
the manifest commits the archive: readers open only the files it lists, so an interrupted run leaves the previous
archive readable.

Tasks access the directory through ``pyarrow.fs``, so it may be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.llm.frames import join_group_aggregates, get_shuffle_partitions, store
from fitloom.llm.warc_records import Page, Record, compress_record, parse_records
from fitloom.runtime import ship_package
from fitloom.sources.files import Folder
from fitloom.sources.results import read_report, write_report

_MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "shard": pa.int32(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "file_name": pa.string(),
    }
)
# These cap the size of the ID sample used to compute shard boundaries. Past the shard limit, shards get larger.
_MAX_SHARDS, _SAMPLES_PER_SHARD = 1 << 16, 16
_HEADER_BYTES = 500
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveFormat:
    """Layout options for a WARC archive.

    ``shard_bytes``        target uncompressed size of a shard, an ID range written by one task
    ``file_bytes``         roll over to a new file if the next record would exceed this compressed file size
    ``min_revisit_bytes``  minimum size at which identical payloads are deduplicated
    ``date``               capture timestamp written to every record
    """

    shard_bytes: int = 32 << 20
    file_bytes: int = 128 << 20
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"
    gzip_level: int = 4


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveFormat = ArchiveFormat()
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), and return the file manifest.

    The payload is the UTF-8 encoded HTML. Among pages with identical payloads, the one with the largest ID is
    written as a response record and the others as revisit records that refer to it.

    Null HTML becomes an empty payload. A record over the file size limit gets its own file. Invalid URI characters
    are percent-encoded, and a null or empty ``url`` becomes ``urn:page:<id>``. Null IDs sort first.
    Among duplicate rows, only the first can be a response; the rest are revisits. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    records = records.withColumn("content", F.unhex(F.sha2("payload", 256)))
    index = store(
        records.select("page_id", "url", "content", F.length("payload").alias("size"))
    )

    boundaries = _compute_shard_boundaries(index, layout.shard_bytes)
    # Union the few duplicate markers with the pages to share one shuffle; a join would shuffle the pages again.
    combined = records.unionByName(
        _build_duplicate_markers(index, layout.min_revisit_bytes),
        allowMissingColumns=True,
    )
    n_partitions = min(len(boundaries) + 1, get_shuffle_partitions(pages))
    sharded = combined.withColumn(
        "shard", _assign_shard(spark, boundaries)
    ).repartitionById(n_partitions, "shard")
    write_partition = partial(_write_shards, Folder(spark, folder).uri(), layout)
    return write_report(
        _apply_duplicate_markers(sharded).mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        ),
        f"{folder}/manifest",
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive in ``folder`` into a DataFrame with the ``Record`` fields plus ``file_name``.

    Files are streamed. The job fails on a digest mismatch or a record count that differs from the manifest.
    """
    ship_package(spark)
    files = read_report(spark, f"{folder}/manifest").select("file_name", "n_records")
    partitioned_files = files.repartition(get_shuffle_partitions(files), "file_name")
    return partitioned_files.mapInArrow(
        partial(_read_files, Folder(spark, folder).uri()),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _build_duplicate_markers(index: DataFrame, min_bytes: int) -> DataFrame:
    """Build marker rows that map the page ID and content hash of each duplicated payload to its original page."""
    eligible = index.where(F.col("size") >= min_bytes)
    aggregates = {"original": F.max(F.struct("page_id", "url")), "copies": F.count("*")}
    duplicates = join_group_aggregates(
        eligible, ["content"], ["page_id"], **aggregates
    ).where(F.col("copies") > 1)
    return duplicates.select("page_id", "content", "original")


def _apply_duplicate_markers(sharded: DataFrame) -> DataFrame:
    """Sort each shard and forward-fill ``original`` from the marker rows to the matching pages."""
    keys = ["shard", "page_id", "content"]
    order = ["is_page", F.desc("url")]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    annotated = sharded.withColumn("is_page", F.col("payload").isNotNull()).withColumns(
        {
            "original": F.first("original").over(running_window),
            "copy": F.count_if("is_page").over(running_window) - 1,
        }
    )
    is_original = F.col("page_id").eqNullSafe(F.col("original.page_id")) & (
        F.col("copy") == 0
    )
    sorted_pages = annotated.where("is_page").sortWithinPartitions(*keys, *order)
    return sorted_pages.withColumn(
        "original", F.when(~is_original, F.col("original"))
    ).select("shard", *Page._fields)


def _compute_shard_boundaries(index: DataFrame, shard_bytes: int) -> np.ndarray:
    """Compute the starting ID of each shard after the first, using a hash-based sample weighted by page size.

    Spark's built-in range partitioning resamples on every run, which would make file boundaries nondeterministic.
    """
    weight = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 0
    n_shards = min(math.ceil(total_bytes / shard_bytes), _MAX_SHARDS)
    if n_shards < 2:
        return np.empty(0, np.int64)
    bytes_per_sample = max(1, total_bytes // (n_shards * _SAMPLES_PER_SHARD))
    sampled_pages = index.where(
        F.pmod(F.xxhash64("page_id"), F.lit(bytes_per_sample)) < weight
    )
    sampled_ids = np.sort(
        sampled_pages.select("page_id")
        .dropna()
        .distinct()
        .toArrow()["page_id"]
        .to_numpy()
    )
    return np.array(
        [part[0] for part in np.array_split(sampled_ids, n_shards)[1:] if len(part)],
        np.int64,
    )


def _assign_shard(spark: SparkSession, boundaries: np.ndarray) -> Column:
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)

    def lookup_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                broadcast_boundaries.value, page_ids.fill_null(-(2**63)), side="right"
            ),
            pa.int32(),
        )

    return F.arrow_udf(lookup_shard, "int")("page_id")


def _write_shards(
    uri: str, layout: ArchiveFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for (shard, file_index), group in groupby(
        _assign_records_to_files(batches, layout), key=lambda item: item[0]
    ):
        fs.create_dir(folder)
        entry = _commit_file(
            fs,
            folder,
            f"part-{shard:05d}-{file_index:05d}",
            (item[1:] for item in group),
        )
        yield pa.RecordBatch.from_pylist([entry | {"shard": shard}], _MANIFEST_SCHEMA)


def _assign_records_to_files(
    batches: Iterator[pa.RecordBatch], layout: ArchiveFormat
) -> Iterator[tuple[tuple[int, int], int | None, bytes]]:
    """Compress each page and yield ``((shard, file_index), page_id, record)``."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for shard, shard_rows in groupby(rows, key=lambda row: row[0]):
        file_index = file_size = 0
        for page in (Page(*row[1:]) for row in shard_rows):
            record = compress_record(page, layout.date, layout.gzip_level)
            if file_size and file_size + len(record) > layout.file_bytes:
                file_index, file_size = file_index + 1, 0
            file_size += len(record)
            yield (shard, file_index), page.page_id, record


def _commit_file(
    fs: FileSystem, folder: str, stem: str, records: Iterable[tuple[int | None, bytes]]
) -> dict:
    temp_path = f"{folder}/.{stem}-{uuid.uuid4().hex}.tmp"
    try:
        entry = _write_file(fs, temp_path, records)
        name = f"{stem}-{entry['sha256'][:16]}.warc.gz"
        if fs.get_file_info(f"{folder}/{name}").type == FileType.NotFound:
            fs.move(temp_path, f"{folder}/{name}")
        return entry | {"file_name": name}
    finally:
        if fs.get_file_info(temp_path).is_file:
            fs.delete_file(temp_path)


def _write_file(
    fs: FileSystem, path: str, records: Iterable[tuple[int | None, bytes]]
) -> dict:
    entry = {"n_records": 0, "n_bytes": 0}
    checksum = hashlib.sha256()
    with fs.open_output_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for page_id, record in records:
            stream.write(record)
            checksum.update(record)
            entry.setdefault("first_page_id", page_id)
            entry["last_page_id"] = page_id
            entry["n_records"] += 1
            entry["n_bytes"] += len(record)
    return entry | {"sha256": checksum.hexdigest()}


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for file in (file for batch in batches for file in batch.to_pylist()):
        name, count = file["file_name"], 0
        with fs.open_input_stream(
            f"{folder}/{name}", compression=None
        ) as raw, gzip.open(raw) as stream:
            for records in _batch_records(parse_records(stream)):
                count += len(records)
                yield pa.record_batch(
                    [*map(list, zip(*records)), [name] * len(records)], _RECORD_SCHEMA
                )
        if count != file["n_records"]:
            raise ValueError(
                f"{name} holds {count} records, but the manifest lists {file['n_records']}."
            )


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += _HEADER_BYTES + len(record.payload or b"")
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
