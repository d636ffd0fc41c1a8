"""Assemble and clean labelled tables."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import finite_or_null, parse_number
from fitloom.sizing import broadcast_if_small
from fitloom.sources.csv import MISSING_MARKER


def join_on_key(dfs: Iterable[DataFrame], key: str = "row_id") -> DataFrame:
    """Full outer join DataFrames on a unique key, with nulls where a DataFrame has no matching row.

    Chained outer joins would reshuffle the growing result for every DataFrame; a union followed by
    a group-by shuffles each row only once.
    """
    unioned = concat_rows(dfs, fill_absent=True)
    aggregates = [
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name != key
    ]
    return unioned.repartition(key).groupBy(key).agg(*aggregates)


def concat_rows(dfs: Iterable[DataFrame], fill_absent: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_absent), dfs
    )


def select_features(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Select the key, target and feature columns, in that order."""
    if target in features:
        raise ValueError(f"The target {target!r} cannot also be a feature.")
    return df.select(*keys, target, *features)


def replace_sentinels_with_null(
    df: DataFrame, sentinel: str = MISSING_MARKER
) -> DataFrame:
    """Replace values that exactly match ``sentinel`` with null in every string column."""
    return df.withColumns(
        {
            name: F.nullif(name, F.lit(sentinel))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to double. Non-numeric and non-finite values become null instead of raising an error."""
    dtypes = dict(df.dtypes)

    def coerce(name: str) -> Column:
        column = F.col(name)
        return (
            parse_number(column)
            if dtypes[name] == "string"
            else finite_or_null(column.cast("double"))
        )

    return df.withColumns({name: coerce(name) for name in columns})


def profile_text_columns(
    df: DataFrame, columns: Sequence[str], sentinel: str = MISSING_MARKER
) -> DataFrame:
    """Count the null, sentinel, numeric and invalid values of each string column in a single scan."""

    def build_profile(name: str) -> Column:
        column = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(column.isNull()).alias("n_null"),
            F.count_if(column == sentinel).alias("n_marker"),
            F.count(parse_number(column)).alias("n_number"),
        )

    profiles = df.agg(F.array(*map(build_profile, columns)).alias("tallies")).select(
        F.inline("tallies")
    )
    return profiles.withColumn("n_bad", F.expr("n_rows - n_null - n_marker - n_number"))


def find_rows_with_nulls(df: DataFrame, show: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any column, selecting only the ``show`` columns."""
    return df.filter(
        reduce(operator.or_, (F.col(name).isNull() for name in df.columns))
    ).select(*show)


def subset(
    df: DataFrame, predicate: Column | str, known: Sequence[str] = ()
) -> DataFrame:
    """Filter to rows that satisfy ``predicate`` and are non-null in every ``known`` column."""
    return reduce(
        lambda acc, name: acc.filter(F.col(name).isNotNull()),
        known,
        df.filter(predicate),
    )


def lookup_code_names(
    df: DataFrame, code_names: DataFrame, **outputs: str
) -> DataFrame:
    """Left join to a (code, name) lookup table to add name columns. Unmatched codes get a null name.

    Each keyword argument maps an output column to the code column to look up, e.g. ``class_name="label"``.
    """
    lookup = broadcast_if_small(code_names)
    for output_col, code_col in outputs.items():
        df = df.join(lookup.toDF(code_col, output_col), code_col, "left").select(
            *df.columns, output_col
        )
    return df
