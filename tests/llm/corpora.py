"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.sizing import create_local_df

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "_step0",
        "_STEP1",
        "text_hash",
        "salt",
        "row",
        "root",
        "group",
        "block",
        "shard",
        "notes",
        "lines",
        "keys",
    ),
    *(
        "document",
        "trusted",
        "content",
        "payload",
        "n_words",
        "score",
        "clean_text",
        "item_ids",
        "odd.name",
    ),
)


def random_words(random: Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{random.randrange(vocab_size)}" for _ in range(count)]


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank, non-ASCII and very long texts, null ids, and duplicate rows and ids."""
    random = Random(0)
    lines = "\n".join(" ".join(random_words(random, 12)) for _ in range(6))
    return [
        *[(1, None), (2, ""), (3, " \t\r\n\v\f"), (4, "one"), (5, "ONE")],
        (6, "\x00 \u00a0 É é 字字 🙂 a\u2028b"),
        *[
            (7, " ".join(random_words(random, 400_000))),
            (8, "x" * 70_000),
            (9, lines),
            (9, lines),
        ],
        *[
            (10, " ".join(random_words(random, 50))),
            (10, " ".join(random_words(random, 60))),
        ],
        *[
            (None, lines),
            (None, " ".join(random_words(random, 40))),
            (None, None),
            (-5, "12 + 34"),
        ],
    ]


def make_corpus_df(
    spark, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions, "doc_id"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that each conflicting column appears once and that exactly ``overwritten_columns`` changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "extra"} == set(
        overwritten_columns
    )


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def spans_to_positions(spans: Iterable[Sequence[int]]) -> list[int]:
    return [pos for start, stop in spans for pos in range(start, stop)]


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
