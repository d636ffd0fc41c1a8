"""Spark session setup, the shared working directory, and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.files import TempFolder

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study runs hundreds of short stages, many repeatedly; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Compressed images take far longer to decode than to open, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A loopback TCP connection can stall while an executor and its Python worker both write large batches.
    "spark.python.unix.domain.socket.enabled": "true",
}

_lock = threading.RLock()
_applications_with_package: set[str] = set()


def build_session(
    name: str = "fitloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    ship_package(spark)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_checkpoint_dir(sc))
        return configured_dir or sc.getCheckpointDir()


def _get_local_checkpoint_dir(sc: SparkContext) -> str:
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="fitloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path for ``job_name`` under the shared directory."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    return f"{get_shared_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that later passes and retries do not recompute it."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that later reads benefit from column pruning."""
    return _round_trip_parquet(
        df, TempFolder(df.sparkSession, get_shared_dir(df.sparkSession))
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[TempFolder]:
    """Yield a temporary directory under the shared directory and remove it on exit."""
    temp_dir = TempFolder(spark, get_shared_dir(spark))
    try:
        yield temp_dir
    finally:
        temp_dir.remove()


@contextmanager
def partitioned_copy(df: DataFrame, *columns: str) -> Iterator[DataFrame]:
    """Yield a temporary copy of ``df`` in the shared directory, partitioned by ``columns`` for partition pruning."""
    with scratch_folder(df.sparkSession) as temp_dir:
        yield _round_trip_parquet(df, temp_dir, *columns)


def _round_trip_parquet(
    df: DataFrame, temp_dir: TempFolder, *partition_by: str
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(f"{temp_dir.path}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{temp_dir.path}/table")


def increase_parquet_dictionary_size(spark: SparkSession, max_distinct: int) -> None:
    """Size the session's Parquet pages to dictionary-encode ``max_distinct`` doubles, unless a size is already set.

    Parquet falls back to plain encoding (8 bytes each) if the dictionary fills up or saves no space on the first page.
    """
    page_sizes = {
        "parquet.dictionary.page.size": 8 * max_distinct,
        "parquet.page.size": 16 * max_distinct,
    }
    if not any(
        spark.conf.get(prefix + key, None)
        for key in page_sizes
        for prefix in ("", "spark.hadoop.")
    ):
        for key, size in page_sizes.items():
            spark.conf.set(key, size)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        if not package_dir.is_dir() or sc.applicationId in _applications_with_package:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        temp_dir = TempFolder(spark, get_shared_dir(spark))
        sc.addPyFile(
            temp_dir.write_bytes(
                f"{package_dir.name}-{uuid.uuid4().hex[:12]}.zip", archive.getvalue()
            )
        )
        _applications_with_package.add(sc.applicationId)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps concurrently so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
