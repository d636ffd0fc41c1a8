"""Atomic directory writes backed by a commit log.

Spark's overwrite mode deletes the old data before it writes the new. Here every write goes to a new
subdirectory and becomes visible only once it is recorded in the commit log::

    report/000001-5c1e07aa/
    report/000002-9b7d44e0/
    report/000003-e2f0c319/       uncommitted: the writer was interrupted, so readers never see it
    report/_commits/000001.json
    report/_commits/000002.json

Commit versions are consecutive, so the latest is found by binary search without listing the directory. Only
one writer per directory is supported at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import SparkSession

from fitloom.sources.files import Folder, UniqueFolder

COMMITS_DIR = "_commits"


class CommitLog:
    """A directory's commit log. Each commit's metadata includes its version ``number`` and subdirectory ``name``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self.folder = Folder(spark, self.path)
        self._spark = spark
        self._seen = 0
        self._own: list[UniqueFolder] = []

    def latest(self) -> dict | None:
        return self.note(version) if (version := self._last_number()) else None

    def note(self, version: int) -> dict:
        return json.loads(self.folder.read_bytes(_commit_path(version)))

    def location(self, commit: Mapping) -> str:
        return f"{self.path}/{commit['name']}"

    def add(self, write_fn: Callable[[str], None], metadata: Mapping) -> None:
        """Call ``write_fn`` with the path of a new subdirectory, then commit that subdirectory."""
        version = self._last_number() + 1
        subdir = UniqueFolder(self._spark, self.path, f"{version:06d}")
        write_fn(subdir.path)
        commit = {**metadata, "number": version, "name": subdir.name}
        self.folder.write_bytes(_commit_path(version), json.dumps(commit).encode())
        self._own.append(subdir)

    def remove_own(self, keep: Collection[str]) -> None:
        """Delete only the subdirectories written by this instance, except those named in ``keep``."""
        for subdir in [folder for folder in self._own if folder.name not in keep]:
            subdir.remove()
            self._own.remove(subdir)

    def _last_number(self) -> int:
        version, step = self._seen, 1
        while self.folder.has(_commit_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self.folder.has(_commit_path(version + step))
        self._seen = version
        return version


def _commit_path(version: int) -> str:
    return f"{COMMITS_DIR}/{version:06d}.json"
