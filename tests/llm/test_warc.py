"""Test writing and reading WARC archives. All pages, URLs and corrupt data are synthetic."""

import base64
import gzip
import hashlib
import re
from random import Random

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fitloom.llm.warc import ArchiveFormat, _commit_file, read_warc, write_warc
from fitloom.sizing import create_local_df
from tests.helpers import session_settings
from tests.llm.corpora import sorted_rows, random_words, with_conflicting_columns

SMALL_FILES = ArchiveFormat(shard_bytes=40_000, file_bytes=6_000)


def make_pages_df(spark, rows, partitions=3):
    return create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(partitions)


def make_skewed_pages():
    """Return page rows, a third of which share the same error page body."""
    rng = Random(0)
    bodies = [
        "Not found" if page_id % 3 == 0 else " ".join(random_words(rng, 60))
        for page_id in range(240)
    ]
    return [
        (page_id, f"https://example.com/{page_id}", f"<p>{body}</p>")
        for page_id, body in enumerate(bodies)
    ]


def read_files(directory):
    return {
        path.name: path.read_bytes() for path in directory.iterdir() if path.is_file()
    }


def test_pages_round_trip_through_sorted_size_limited_files(spark, tmp_path):
    rows = make_skewed_pages()
    manifest = sorted(
        write_warc(make_pages_df(spark, rows), str(tmp_path), SMALL_FILES).collect()
    )
    expected = []
    for page_id, url, html in rows:
        payload = html.encode()
        is_revisit = page_id % 3 == 0 and page_id != 237
        type_fields = (
            ("revisit", 237, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                url,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_fields,
            )
        )
    records = sorted(read_warc(spark, str(tmp_path)).collect())
    fields = (
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert [tuple(record[field] for field in fields) for record in records] == expected
    assert {record.refers_to_record for record in records} == {
        None,
        records[237].record_id,
    }

    files = read_files(tmp_path)
    file_stats = {entry.file_name: (entry.n_bytes, entry.sha256) for entry in manifest}
    assert file_stats == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert 3 < len({entry.shard for entry in manifest}) < len(manifest)
    assert max(map(len, files.values())) <= SMALL_FILES.file_bytes
    archive = b"".join(gzip.decompress(files[name]) for name in sorted(files))
    assert list(map(int, re.findall(rb"\r\nWARC-Page-ID: (\d+)", archive))) == list(
        range(240)
    )


def test_write_is_idempotent_and_partition_independent(spark, tmp_path):
    write_warc(make_pages_df(spark, make_skewed_pages()), str(tmp_path), SMALL_FILES)
    first_run_files = read_files(tmp_path)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_warc(
            make_pages_df(spark, make_skewed_pages()[::-1], 7),
            str(tmp_path),
            SMALL_FILES,
        )
    assert read_files(tmp_path) == first_run_files
    assert read_warc(spark, str(tmp_path)).count() == 240


def test_failed_write_preserves_existing_archive_and_read_detects_corruption(
    spark, tmp_path
):
    pages_df = make_pages_df(spark, [(1, "https://example.com/", "hello")])
    file_name = write_warc(pages_df, str(tmp_path)).first().file_name
    with pytest.raises(Exception, match="compression level"):
        write_warc(
            pages_df.withColumn("html", F.lit("other")),
            str(tmp_path),
            ArchiveFormat(gzip_level=99),
        )
    assert set(read_files(tmp_path)) == {file_name}
    (tmp_path / "part-00000-00001-stray.warc.gz").write_bytes(b"left by a lost task")
    assert [record.payload for record in read_warc(spark, str(tmp_path)).collect()] == [
        b"hello"
    ]

    content = gzip.decompress((tmp_path / file_name).read_bytes())
    for corrupted, message in [
        (content.replace(b"hello", b"jello"), "is damaged"),
        (b"", "the manifest lists 1"),
    ]:
        (tmp_path / file_name).write_bytes(gzip.compress(corrupted))
        with pytest.raises(PythonException, match=message):
            read_warc(spark, str(tmp_path)).collect()


def test_task_failure_mid_write_leaves_no_temp_file(tmp_path):
    def failing_records():
        yield 1, b"first record"
        raise OSError("input lost")

    with pytest.raises(OSError, match="input lost"):
        _commit_file(
            LocalFileSystem(), str(tmp_path), "part-00000-00000", failing_records()
        )
    assert not read_files(tmp_path)


def test_handles_edge_case_rows(spark, tmp_path):
    long_html = "é字" * 2_000_000
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        *[
            (1, None, None),
            (2, "", ""),
            (3, "a b\r\nWARC-Type: x", fake_header),
            (4, "é", long_html),
        ],
        *[
            (5, "twice", "same"),
            (5, "twice", "same"),
            (None, None, "same"),
            (0, "zero", "é"),
            (-1, "below", "é"),
        ],
    ]
    output_dir = str(tmp_path / "with space")
    write_warc(
        with_conflicting_columns(make_pages_df(spark, rows)), output_dir, SMALL_FILES
    )
    records = read_warc(spark, output_dir).collect()
    assert sorted_rows(
        (r.page_id, r.url, r.refers_to, r.payload) for r in records
    ) == sorted_rows(
        [
            *[(1, "urn:page:1", 2, None), (2, "urn:page:2", None, b"")],
            *[
                (3, "a%20b%0D%0AWARC-Type:%20x", None, fake_header.encode()),
                (4, "%C3%A9", None, long_html.encode()),
            ],
            *[
                (5, "twice", None, b"same"),
                (5, "twice", 5, None),
                (None, "urn:page:unknown", 5, None),
            ],
            *[(0, "zero", None, "é".encode()), (-1, "below", 0, None)],
        ]
    )
    assert len({record.record_id for record in records}) == len(rows)

    write_warc(
        make_pages_df(spark, rows), output_dir, ArchiveFormat(min_revisit_bytes=4)
    )
    assert read_warc(spark, output_dir).filter("record_type = 'revisit'").count() == 2
    assert write_warc(make_pages_df(spark, []), output_dir).isEmpty()
    assert read_warc(spark, output_dir).isEmpty()
