"""Strict parsing of CSV records that arrive one per message.

``from_csv`` accepts stray and unclosed quotes, which would let malformed records pass as valid data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.functions.numbers import parse_number, int_or_null
from fitloom.sources.csv import MISSING_MARKER

# Matches a quoted field with inner quotes doubled, or an unquoted field without commas or quotes.
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^,"]*+)'


def parse_records(df: DataFrame, line: Column, schema: str) -> DataFrame:
    """Parse ``line`` into the string, double and int columns of ``schema``, and add a ``well_formed`` flag.

    A line is well formed if it has exactly one field per column; otherwise all fields are null. Empty
    fields, the missing marker and invalid numbers become null without marking the line as malformed.
    """
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if unsupported := set(dtypes.values()) - {"string", "double", "int"}:
        raise ValueError(
            f"Cannot parse fields of type {', '.join(sorted(unsupported))}."
        )
    line_pattern = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(dtypes) - 1}}}\z"
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    unquoted_fields = {
        name: _unquote(F.col("_fields")[index]) for index, name in enumerate(dtypes)
    }
    return (
        df.withColumn("_fields", F.when(line.rlike(line_pattern), fields))
        .withColumns({"well_formed": F.col("_fields").isNotNull(), **unquoted_fields})
        .withColumns(
            {name: _parse_field(F.col(name), dtype) for name, dtype in dtypes.items()}
        )
        .withColumns(
            {
                name: int_or_null(F.col(name))
                for name, dtype in dtypes.items()
                if dtype == "int"
            }
        )
        .drop("_fields")
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _parse_field(text: Column, dtype: str) -> Column:
    return (
        F.when(~text.isin("", MISSING_MARKER), text)
        if dtype == "string"
        else parse_number(text)
    )
