"""Deterministic, hash-based random values per row.

Each value depends only on the row id, a seed and a salt. Unlike ``rand()``, it is stable across repartitioning,
task retries and reruns. Different salts produce independent values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANDOM_HEX_DIGITS = 15
MAX_RANDOM_VALUE = 16**RANDOM_HEX_DIGITS - 1


def draw(row_id: Column, seed: int, *salt: str | int | Column) -> Column:
    """Return the first 15 hex digits of ``md5('<row_id>:<seed>:<salt>')`` as a long, reproducible in any engine."""
    parts = [F.lit(part).cast("string") for part in (row_id, seed, *salt)]
    return F.conv(
        F.substring(F.md5(F.concat_ws(":", *parts)), 1, RANDOM_HEX_DIGITS), 16, 10
    ).cast("long")


def random_int_below(
    bound: int, row_id: Column, seed: int, *salt: str | int | Column
) -> Column:
    """Return a uniform random int from 0 to ``bound - 1``, using a much cheaper hash than ``draw``."""
    hashed = F.xxhash64(row_id.cast("long"), *(F.lit(part) for part in (seed, *salt)))
    return F.pmod(hashed, F.lit(bound)).cast("int")
