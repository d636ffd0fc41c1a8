"""Cross joins for results that need one row per input row and catalogue entry, such as per car and model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.sizing import MAX_BROADCAST_BYTES

ENTRIES_PER_CHUNK = 4_096
NUM_SALTS = 1_024


def cross_join_entries(
    df: DataFrame,
    entries_df: DataFrame,
    id_col: str = "row_id",
    sheet_size: int = ENTRIES_PER_CHUNK,
) -> DataFrame:
    """Return the cross join of ``df`` and ``entries_df``.

    A small ``entries_df`` is collected into one constant array and exploded per row without shuffling ``df``.
    A larger one is split into chunks of about ``sheet_size`` entries and joined through a salted
    equi-join, so that no task holds more than one chunk.
    """
    head = entries_df.limit(sheet_size + 1).toArrow()
    entries_agg = F.collect_list(F.struct(*entries_df.columns))
    if head.num_rows <= sheet_size and head.nbytes <= MAX_BROADCAST_BYTES:
        local_entries_df = df.sparkSession.createDataFrame(head, entries_df.schema)
        return df.select(
            "*", F.inline(local_entries_df.coalesce(1).agg(entries_agg).scalar())
        )

    num_chunks = math.ceil(entries_df.count() / sheet_size)
    chunk_id = F.pmod(F.hash(*entries_df.columns), F.lit(num_chunks))
    chunks_df = entries_df.groupBy(chunk_id.alias("_sheet")).agg(
        entries_agg.alias("_entries")
    )
    salted_chunks_df = chunks_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(id_col), F.lit(NUM_SALTS)))
    exploded_df = salted_df.withColumn(
        "_sheet", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1)))
    )
    return exploded_df.join(salted_chunks_df, ["_sheet", "_salt"]).select(
        *df.columns, F.inline("_entries")
    )
