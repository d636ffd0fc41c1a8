import pytest
from pyspark.sql import functions as F

from fitloom.functions.arrays import argmax
from fitloom.functions.numbers import percentage
from fitloom.operators.cleaning import (
    join_on_key,
    lookup_code_names,
    profile_text_columns,
    coerce_numeric,
    concat_rows,
    find_rows_with_nulls,
    replace_sentinels_with_null,
    select_features,
    subset,
)
from fitloom.operators.pairing import cross_join_entries
from fitloom.sizing import broadcast_if_small, collect_at_most, create_local_df
from fitloom.sources.records import parse_records
from tests.helpers import rows


def test_coerce_numeric_parses_only_finite_decimals(spark):
    # The malformed values are synthetic.
    valid = [" 130 ", "+130", "0130", "1.3e2", "130.", ".13E+3"]
    invalid = [
        "",
        "?",
        "NaN",
        "inf",
        "1e999",
        "12,5",
        "95f",
        "0x5A",
        "１３０",
        "130\n",
        "\t130",
        ".",
        "9" * 400,
        None,
    ]
    df = create_local_df(spark, enumerate(valid + invalid), "id int, cell string")
    assert [value for _, value in rows(coerce_numeric(df, ["cell"]))] == [130.0] * len(
        valid
    ) + [None] * len(invalid)


def test_coerce_numeric_nulls_only_non_finite_floats(spark):
    df = create_local_df(
        spark, enumerate([1.5, float("nan"), float("-inf")]), "id int, cell float"
    )
    assert rows(coerce_numeric(df, ["cell"])) == [(0, 1.5), (1, None), (2, None)]


def test_only_exact_sentinel_becomes_null(spark):
    df = create_local_df(
        spark, [(1, "?", " ?"), (2, "", "?")], "id int, a string, b string"
    )
    assert rows(replace_sentinels_with_null(df)) == [(1, None, " ?"), (2, "", None)]


def test_join_on_key_keeps_unmatched_keys(spark):
    left_df = create_local_df(spark, [(1, "a"), (2, None)], "row_id long, name string")
    right_df = create_local_df(spark, [(2, 5.0), (3, 6.0)], "row_id long, value double")
    joined_df = join_on_key([left_df, right_df])
    assert rows(joined_df) == [(1, "a", None), (2, None, 5.0), (3, None, 6.0)]
    assert rows(find_rows_with_nulls(joined_df.drop("name"), ["row_id"])) == [(1,)]
    assert rows(subset(joined_df, "row_id < 3", known=["value"])) == [(2, None, 5.0)]
    assert concat_rows([left_df, left_df.select("name", "row_id")]).count() == 4


def test_select_features_rejects_target_as_feature(spark):
    df = create_local_df(spark, [], "x double, name string, y double, row_id long")
    assert select_features(df, ["x"], "y").columns == ["row_id", "y", "x"]
    with pytest.raises(ValueError, match="cannot also be a feature"):
        select_features(df, ["x", "y"], "y")


def test_profiling_empty_table_returns_zero_counts(spark):
    assert rows(
        profile_text_columns(create_local_df(spark, [], "cell string"), ["cell"])
    ) == [("cell", 0, 0, 0, 0, 0)]


def test_lookup_returns_null_for_unknown_codes(spark):
    codes_df = create_local_df(spark, [(0, 1), (1, 7)], "actual int, predicted int")
    lookup_df = create_local_df(
        spark, [(0, "disc"), (1, "ring")], "label int, name string"
    )
    assert rows(lookup_code_names(codes_df, lookup_df, a="actual", p="predicted")) == [
        (0, 1, "disc", "ring"),
        (1, 7, "ring", None),
    ]


@pytest.mark.parametrize(
    "sheet_size", [100, 2], ids=["constant catalogue", "joined catalogue"]
)
def test_cross_join_returns_cartesian_product(spark, sheet_size):
    entries_df = create_local_df(
        spark, [(code,) for code in [1, 2, 2, 3, 4, 5, 6]], "code int"
    )
    joined_df = cross_join_entries(
        spark.range(5).toDF("row_id"), entries_df, sheet_size=sheet_size
    )
    assert rows(joined_df, "row_id", "code") == [
        (row, code) for row in range(5) for code in [1, 2, 2, 3, 4, 5, 6]
    ]
    assert cross_join_entries(
        spark.range(5).toDF("row_id"), entries_df.limit(0), sheet_size=sheet_size
    ).isEmpty()


def test_size_checks_do_not_truncate_input(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10).count() == 10
    with pytest.raises(ValueError, match="more than 9 ids"):
        collect_at_most(df, 9, "ids")


def test_records_are_parsed_strictly(spark):
    # The malformed lines are synthetic.
    lines = ['8.0,"a,""b"""', "4.5, x ", "?,?", '1,"open', '1,a"b', "1,a,b", "1", None]
    parsed_df = parse_records(
        create_local_df(spark, enumerate(lines), "id int, line string"),
        F.col("line"),
        "n int, name string",
    )
    assert [row[2:] for row in rows(parsed_df)] == [
        (True, 8, 'a,"b"'),
        (True, None, " x "),
        (True, None, None),
        *[(False, None, None)] * 5,
    ]


def test_percentage_rounds_half_up(spark):
    df = create_local_df(
        spark, [(1, 32), (2, 3), (23, 160), (0, 0)], "part long, whole long"
    )
    result_df = df.select("part", percentage(F.col("part"), F.col("whole")))
    assert rows(result_df) == [(0, None), (1, 3.13), (2, 66.67), (23, 14.38)]


def test_argmax_returns_first_maximum_and_skips_nulls(spark):
    scores_df = create_local_df(
        spark, [(0, [None, 2.0, 2.0]), (1, [0.0, 0.0])], "id int, scores array<double>"
    )
    assert rows(scores_df.select("id", argmax(F.col("scores")))) == [(0, 1), (1, 0)]
