"""Test helpers for comparing results and writing small input tables."""

from __future__ import annotations

import math
import pickle
import struct
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


@contextmanager
def session_settings(spark, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def _normalize_type(data_type: pa.DataType) -> object:
    return (
        [_normalize_type(data_type.value_type)]
        if pa.types.is_list(data_type)
        else data_type
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_cols = [
        f.name
        for f in actual.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    order = [(name, "ascending") for name in sort_cols]
    for left, right in zip(
        actual.sort_by(order).to_pylist(),
        expected.sort_by(order).to_pylist(),
        strict=True,
    ):
        assert _is_close(
            list(left.values()), list(right.values()), tolerance
        ), f"{left!s:.600} != {right!s:.600}"


def rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect a DataFrame as tuples, sorted by the given columns (the first column by default)."""
    return [
        tuple(row)
        for row in sorted(
            df.collect(), key=lambda row: [row[name] for name in order_by or (0,)]
        )
    ]


def columns(df: DataFrame, *order_by: str) -> dict[str, np.ndarray]:
    """Collect a DataFrame as one NumPy array per column, stacking array columns into matrices."""
    table = df.toArrow().sort_by(
        [(name, "ascending") for name in order_by or df.columns[:1]]
    )
    arrays = {name: table[name].to_numpy() for name in table.column_names}
    return {
        name: np.stack(a) if pa.types.is_list(table[name].type) else a
        for name, a in arrays.items()
    }


def make_vector_df(
    spark, vectors: np.ndarray, num_partitions: int = 4, **extra_columns: np.ndarray
) -> DataFrame:
    """Create a DataFrame with ``row_id``, ``vector`` and any extra columns."""
    table = pa.table(
        {"row_id": np.arange(len(vectors)), "vector": list(vectors), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(num_partitions, "row_id")


def write_part_files(
    table: pa.Table, output_dir: Path, pieces: int = 1, first: int = 0
) -> None:
    """Write a table as ``pieces`` Parquet part files, numbered from ``first``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for part_number, row_indices in enumerate(
        np.array_split(np.arange(table.num_rows), pieces), start=first
    ):
        pq.write_table(
            table.take(row_indices), output_dir / f"part-{part_number}.parquet"
        )


def make_data_dir(
    source: str, target: Path, **overrides: pa.Table | Sequence[tuple]
) -> str:
    """Create a data directory that overrides the given tables and symlinks the rest from ``source``."""
    target.mkdir(parents=True, exist_ok=True)
    for path in Path(source).glob("*.parquet"):
        if path.stem not in overrides:
            (target / path.name).symlink_to(path.resolve())
        elif isinstance(overrides[path.stem], pa.Table):
            write_part_files(overrides[path.stem], target / path.name)
        else:
            write_part_files(table_like(path, overrides[path.stem]), target / path.name)
    return str(target)


def table_like(path: Path | str, records: Sequence[tuple]) -> pa.Table:
    schema = pq.ParquetDataset(path).schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )


def legacy_pickle(value: object) -> bytes:
    """Pickle a value in the batch file format: protocol 2, with legacy byte strings and NumPy module names."""
    return pickle.PROTO + b"\x02" + _encode_opcodes(value) + pickle.STOP


def _encode_opcodes(value: object) -> bytes:
    if isinstance(value, bytes):
        return pickle.BINSTRING + struct.pack("<i", len(value)) + value
    if isinstance(value, dict):
        return (
            pickle.MARK
            + b"".join(
                _encode_opcodes(key) + _encode_opcodes(entry)
                for key, entry in value.items()
            )
            + pickle.DICT
        )
    if isinstance(value, (list, tuple)):
        return (
            pickle.MARK
            + b"".join(map(_encode_opcodes, value))
            + (pickle.LIST if isinstance(value, list) else pickle.TUPLE)
        )
    if not isinstance(value, np.ndarray):
        return pickle.dumps(value, 2)[2:-1]
    empty_array = (
        b"cnumpy.core.multiarray\n_reconstruct\n(cnumpy\nndarray\n"
        + _encode_opcodes((0,))
        + _encode_opcodes(b"b")
        + b"tR"
    )
    dtype = (
        b"cnumpy\ndtype\n"
        + _encode_opcodes((value.dtype.str[1:].encode(), 0, 1))
        + pickle.REDUCE
    )
    dtype += (
        _encode_opcodes((3, value.dtype.str[:1].encode(), None, None, None, -1, -1, 0))
        + pickle.BUILD
    )
    state = _encode_opcodes(1) + _encode_opcodes(value.shape) + dtype
    state += _encode_opcodes(bool(np.isfortran(value))) + _encode_opcodes(
        value.tobytes("A")
    )
    return empty_array + pickle.MARK + state + pickle.TUPLE + pickle.BUILD
