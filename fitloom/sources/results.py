"""Result tables with atomic commits, so an interrupted job cannot corrupt them.

A table is a chain of commits (see ``versions``): each references its parent in ``below``, and an overwrite
has no parent. Commit metadata also stores the schema and, for a keyed table, the deduplication rules, so a
reader only needs the path.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.runtime import run_concurrently
from fitloom.sizing import create_local_df
from fitloom.sources.csv import read_csv, write_csv
from fitloom.sources.versions import CommitLog

FORMATS = ("parquet", "csv")


class ResultTable:
    """A Parquet or CSV table that supports atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        if file_format not in FORMATS:
            raise ValueError(
                f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}."
            )
        self._spark = spark
        self._format = file_format
        self._versions = CommitLog(spark, path)
        self._rules = {"keys": [], "newest_by": [], "hidden": []}

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        commits = self._writes()
        return self._resolve(commits).drop(*commits[-1]["hidden"])

    def read_or_empty(self, schema: str | StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it has no commits yet."""
        return (
            self.read() if self.exists() else create_local_df(self._spark, [], schema)
        )

    def locations(self) -> list[str]:
        """Return the data directories that contain exactly the table's rows, for external tools to read.

        A keyed table with unresolved rows or hidden columns is first exported to ``export``, once per version.
        """
        commits = self._writes()
        skip_export = not commits[-1]["keys"] or (
            len(commits) == 1 and commits[0]["resolved"] and not commits[0]["hidden"]
        )
        if skip_export:
            return [self._versions.location(commit) for commit in commits]
        export_log = CommitLog(self._spark, f"{self._versions.path}/export")
        version = commits[-1]["name"]
        if (export_log.latest() or {}).get("version") != version:
            export_log.add(
                self._resolve(commits).drop(*commits[-1]["hidden"]).write.parquet,
                {"version": version},
            )
        return [export_log.location(export_log.latest())]

    def superseded(self) -> list[str]:
        """List directories superseded by later commits or orphaned by interrupted writers, for a retention policy."""
        commits = self._writes()
        matches = filter(
            None,
            (
                re.fullmatch(r"(\d+)-[0-9a-f]+", name)
                for name in self._versions.folder.names()
            ),
        )
        candidates = {
            match.string for match in matches if int(match[1]) <= commits[-1]["number"]
        }
        return [
            f"{self._versions.path}/{name}"
            for name in sorted(candidates - {commit["name"] for commit in commits})
        ]

    def remove_superseded(self) -> None:
        """Delete the superseded directories that were written by this instance."""
        self._versions.remove_own(keep=[commit["name"] for commit in self._writes()])

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the result read back from storage."""
        self._write(
            df,
            {"below": None, "batches": {}, "merges": None, "resolved": True},
            partition_by,
        )
        return self.read()

    def append(
        self, df: DataFrame, batch_id: int | None, source: str = "stream"
    ) -> None:
        """Append a batch. Batch IDs must increase for each ``source``; replayed batches are skipped."""
        latest = self._versions.latest() or {"number": None, "batches": {}}
        if batch_id is None or batch_id > latest["batches"].get(source, -1):
            last_batch_ids = latest["batches"] | (
                {} if batch_id is None else {source: batch_id}
            )
            self._write(
                df,
                {
                    "below": latest["number"],
                    "batches": last_batch_ids,
                    "merges": 0,
                    "resolved": False,
                },
            )

    def _write(
        self, df: DataFrame, metadata: Mapping, partition_by: Sequence[str] = ()
    ) -> None:
        if self._format == "csv":
            write_fn = partial(write_csv, df, partition_by=partition_by)
        else:
            write_fn = df.write.partitionBy(*partition_by).parquet
        self._versions.add(
            write_fn, {**metadata, **self._rules, "schema": df.schema.jsonValue()}
        )

    def _writes(self) -> list[dict]:
        """Return the metadata of the commits in the current snapshot, oldest first."""
        commits = [self._versions.latest()]
        if commits[0] is None:
            raise FileNotFoundError(f"No complete table at {self._versions.path}.")
        while commits[-1]["below"]:
            commits.append(self._versions.note(commits[-1]["below"]))
        return commits[::-1]

    def _scan(self, commits: Sequence[dict]) -> DataFrame:
        schema = StructType.fromJson(commits[-1]["schema"])
        paths = [self._versions.location(commit) for commit in commits]
        if self._format == "csv":
            return read_csv(self._spark, paths, schema).select(*schema.names)
        return self._spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _resolve(self, commits: Sequence[dict]) -> DataFrame:
        keys = commits[-1]["keys"]
        newest_by = commits[-1]["newest_by"]
        if not keys or (len(commits) == 1 and commits[0]["resolved"]):
            return self._scan(commits)
        if not commits[0]["resolved"]:
            return get_latest_per_key(self._scan(commits), keys, newest_by)
        # Deduplicate only the keys changed by later commits; all other rows bypass the aggregation.
        base_df = self._scan(commits[:1])
        updates_df = self._scan(commits[1:])
        changed_keys = updates_df.select(*keys)
        affected_df = base_df.join(changed_keys, keys, "left_semi").unionByName(
            updates_df
        )
        unchanged_df = base_df.join(changed_keys, keys, "left_anti")
        return unchanged_df.unionByName(
            get_latest_per_key(affected_df, keys, newest_by)
        ).select(*base_df.columns)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``newest_by`` for each key, treating nulls as oldest.

    Uses an aggregation instead of a window so that partial aggregation reduces skewed keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*newest_by)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


class KeyedTable(ResultTable):
    """A table deduplicated by key, keeping the row with the highest ``newest_by``.

    Upserts write only the incoming rows, are idempotent and can be applied in any order. Every ``merge_width``
    commits at one level are compacted into one at the next level, so the number of active commits and the write
    amplification grow logarithmically with the table's history. ``hidden`` columns are dropped on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: Sequence[str],
        hidden: Sequence[str] = (),
        merge_width: int = 8,
    ):
        if merge_width < 2:
            raise ValueError("A merge needs at least two writes.")
        super().__init__(spark, path)
        self._rules = {
            "keys": list(keys),
            "newest_by": list(newest_by),
            "hidden": list(hidden),
        }
        self._merge_width = merge_width

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update rows. If ``batch_id`` is given, a batch replayed after a restart is skipped."""
        self.append(updates_df, batch_id)
        if self._due():
            # Cleanup lags one compaction behind, giving readers time to finish with the superseded files.
            self.remove_superseded()
        while commits_to_merge := self._due():
            self._merge(commits_to_merge, commits_to_merge[0]["merges"] + 1)

    def compact(self) -> DataFrame:
        """Compact all commits into one, so that reading the table is a plain scan."""
        self._merge(self._writes(), None)
        return self.read()

    def _due(self) -> list[dict]:
        recent = self._writes()[-self._merge_width :]
        eligible = [
            commit
            for commit in recent
            if commit["merges"] is not None and commit["merges"] <= recent[-1]["merges"]
        ]
        return eligible if len(eligible) == self._merge_width else []

    def _merge(self, commits: Sequence[dict], level: int | None) -> None:
        metadata = {
            "below": commits[0]["below"],
            "batches": commits[-1]["batches"],
            "merges": level,
            "resolved": True,
        }
        self._write(self._resolve(commits), metadata)


def write_report(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path``, overwriting any existing report, and return the result read back from storage."""
    return ResultTable(df.sparkSession, path, file_format).replace(df)


def read_report(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the current snapshot of the report or keyed table at ``path``."""
    return ResultTable(spark, path, file_format).read()


def write_reports(
    spark: SparkSession,
    output_dir: str,
    reports: Mapping[str, Callable[[], DataFrame]],
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Build and write independent reports concurrently to ``<output_dir>/<name>``, and return the stored results."""

    def build_and_write(name: str) -> DataFrame:
        return write_report(reports[name](), f"{output_dir}/{name}", file_format)

    return run_concurrently(
        spark, {name: partial(build_and_write, name) for name in reports}
    )
