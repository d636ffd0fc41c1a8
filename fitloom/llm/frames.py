"""DataFrame utilities shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.runtime import materialize_parquet, partitioned_copy

# Composite join key for row annotations. Including the text hash allows null or duplicate ids.
ROW_KEY = ["doc_id", "text_hash"]
# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_intermediate_tables: ContextVar[ExitStack | None] = ContextVar(
    "working_tables", default=None
)


def row_key() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias(
            "doc_id"
        ),
        F.xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(*row_key(), "text")


def total_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up its shuffle files."""
    conf = df.sparkSession.conf
    cleanup_stack = _intermediate_tables.get()
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return (
            materialize_parquet(df)
            if cleanup_stack is None
            else cleanup_stack.enter_context(partitioned_copy(df))
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete its intermediate tables, even on failure."""
    with ExitStack() as cleanup_stack:
        token = _intermediate_tables.set(cleanup_stack)
        try:
            result_df = build_fn()
        finally:
            _intermediate_tables.reset(token)
        return store(result_df)


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for i in range(len(existing_names) + 1)
        if (name := f"_step{i}") not in existing_names
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. In an array lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), body)[0]


def index_range(stop: Column) -> Column:
    """Return the array 0 .. ``stop`` - 1, or an empty array if ``stop`` <= 0, where ``sequence`` would count down."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1)).otherwise(F.array())


def with_derived_columns(
    df: DataFrame, expr: Column, derive_fn: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add the columns from ``derive_fn(expr)``, evaluating ``expr`` once per row even with a downstream filter."""
    name = unused_column_name(df)
    return (
        df.withColumn(name, F.explode(F.array(expr)))
        .withColumns(dict(derive_fn(F.col(name))))
        .drop(name)
    )


def join_annotations(
    documents: DataFrame, annotations_df: DataFrame, name: str
) -> DataFrame:
    """Left-join ``annotations_df`` as the struct column ``name``. A shuffle hash join avoids sorting the texts."""
    struct_df = annotations_df.select(F.struct("*").alias(name)).hint("shuffle_hash")
    return documents.join(
        struct_df,
        [F.col(name)[key] == expr for key, expr in zip(ROW_KEY, row_key())],
        "left",
    )


def join_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to every row, like a window function but without sending a group to one task.

    Groups are partially aggregated before the shuffle, then joined back on the keys plus a salt hashed from
    ``salt_cols``. Each aggregate row is replicated only for the salts its group uses, so salting skewed keys
    adds no overhead for small groups. ``rows`` is scanned twice, and its keys must not be null.
    """
    salted_df = rows.withColumn(
        "salt",
        F.pmod(F.xxhash64(*salt_cols), F.lit(get_shuffle_partitions(rows))).cast("int"),
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    agg_df = salted_df.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("salt").alias("salt")
    )
    return salted_df.join(
        agg_df.withColumn("salt", F.explode("salt")), [*keys, "salt"]
    ).drop("salt")
