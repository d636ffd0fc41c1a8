"""Complex-type literals for use in column expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_map(entries: Mapping, key_type: str, value_type: str) -> Column:
    """Build a map literal from a small lookup table, avoiding a join. Values may be lists or dictionaries.

    Spark parses the JSON once during query planning, which is much faster than building a column per value.
    """
    entries_json = json.dumps(
        [{"key": key, "value": value} for key, value in entries.items()], default=str
    )
    schema = f"array<struct<key {key_type}, value {value_type}>>"
    return F.map_from_entries(
        F.from_json(F.lit(entries_json), schema, {"mode": "FAILFAST"})
    )
