"""Delete later copies of runs of lines, such as menus, licences and quoted posts, with SQL functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the line with the lowest hash in every window of
lines, a window being the shortest run from a line on that is long enough to delete. Two equal windows select
the same line, so every repeated run is certain to hold a shared fingerprint.
The positions of shared fingerprints are joined and extended both ways into runs, and each run is compared
with its earliest copy alone. No step pairs up the occurrences of a frequent line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.frames import (
    ROW_KEY,
    join_group_aggregates,
    let,
    index_range,
    row_key,
    store,
    unused_column_name,
    join_annotations,
)

_TRIM_CHARS = " \t\v\f\r"


def mark_repeated_lines(
    documents: DataFrame, min_run: int = 3, min_words: int = 50
) -> DataFrame:
    """Mark every line in a long run of lines that also begins earlier in the corpus.

    A run is long if it has ``min_run`` lines or ``min_words`` words. So a copied paragraph goes even where it
    stands alone, while a heading or a closing bracket that many documents happen to share stays.

    Earlier means in a document with a lower ``doc_id``, or higher up in the same one. Lines end at ``\\n`` and
    are compared by 64-bit hashes, without the white space around them. Blank lines neither count towards a run
    nor break it, and go only from inside one. The first copy of every other line always stays.

    Adds ``n_lines``, ``removed_lines`` (their numbers, from 0) and ``clean_text``.

    A null text has no lines and stays null; an empty one has one blank line. Texts of any length are handled
    whole. A null id counts as the latest. Rows with equal id and text are one document and get the same result;
    other rows that share an id are ordered by a hash of their text. An empty table gives an empty result.
    """
    if min_run < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word.")
    if min_run == 1:
        # This selects the same lines, and also compares pairs, which take the blank lines between them along.
        min_run, min_words = 2, 1
    fingerprints = store(
        documents.select(
            *row_key(), F.inline(_fingerprints(F.col("text"), min_run, min_words))
        )
    )
    shared = join_group_aggregates(
        fingerprints, ["fingerprint"], [*ROW_KEY, "numbers"], uses=F.count("*")
    )
    runs = store(
        shared.filter(F.col("uses") > 1).select(
            *ROW_KEY, F.inline(_candidate_runs(min_run, min_words))
        )
    )

    place = [*ROW_KEY, "first_line"]
    dated = join_group_aggregates(
        runs, ["run"], place, earliest=F.min(F.struct(*place)), copies=F.count("*")
    )
    later = dated.filter((F.col("copies") > 1) & (F.struct(*place) > F.col("earliest")))
    covered = F.flatten(F.collect_list(F.sequence("first_line", "last_line")))
    removals = store(
        later.groupBy(*ROW_KEY).agg(
            F.sort_array(F.array_distinct(covered)).alias("lines")
        )
    )

    found = unused_column_name(documents)
    removed = F.col(found)["lines"]
    lines = F.split("text", "\n")
    shortened = let(lines, lambda all_lines: _remove_lines(all_lines, removed))
    results = {
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "removed_lines": F.coalesce(removed, F.array()),
        "clean_text": F.when(removed.isNull(), F.col("text")).otherwise(shortened),
    }
    return join_annotations(documents, removals, found).withColumns(results).drop(found)


def _fingerprints(text: Column, min_run: int, min_words: int) -> Column:
    """The lowest line hash of each window, once per line, with the ``min_run - 1`` lines above and below it."""

    def describe(line: Column, number: Column) -> Column:
        content = F.btrim(line, F.lit(_TRIM_CHARS))
        # Counting stops at the number that makes any run long.
        words = F.size(F.split(content, r"\s+", min_words)).alias("words")
        return F.when(
            content != "",
            F.struct(F.xxhash64(content).alias("hash"), number.alias("number"), words),
        )

    def select(lines: Column) -> Column:
        def lowest(start: Column) -> Column:
            """A window that the end of the text cuts short selects the place after the last line."""
            window, words = [], F.lit(0)
            for place in (start + step for step in range(min_run)):
                line = F.get(lines, place)
                window.append(
                    F.when(
                        words < min_words,
                        F.struct(line["hash"].alias("hash"), place.alias("place")),
                    )
                )
                words += line["words"]
            return F.array_min(F.array(*window))["place"]

        def with_surroundings(place: Column) -> Column:
            near = F.array(
                *[F.get(lines, place + step) for step in range(1 - min_run, min_run)]
            )
            return F.struct(
                lines[place]["hash"].alias("fingerprint"),
                near["hash"].alias("hashes"),
                near["number"].alias("numbers"),
                near["words"].alias("words"),
            )

        minima = F.array_distinct(F.transform(index_range(F.array_size(lines)), lowest))
        return F.transform(
            F.array_remove(minima, F.array_size(lines)), with_surroundings
        )

    return let(F.array_compact(F.transform(F.split(text, "\n"), describe)), select)


def _candidate_runs(min_run: int, min_words: int) -> Column:
    """Every long run of up to ``min_run`` lines through a fingerprint. Longer matches are chains of these."""
    own = F.lit(min_run - 1)

    def extend(first: Column, last: Column) -> Column:
        length = last - first + 1
        # Null where the run would leave the text.
        words = F.aggregate(
            F.slice("words", first + 1, length),
            F.lit(0),
            lambda total, count: total + count,
        )
        run = F.struct(
            F.slice("hashes", first + 1, length).alias("run"),
            F.col("numbers")[first].alias("first_line"),
            F.col("numbers")[last].alias("last_line"),
        )
        return F.when(words >= F.when(length < min_run, min_words).otherwise(0), run)

    def downwards(first: Column) -> Column:
        return F.transform(
            F.sequence(own, first + min_run - 1), lambda last: extend(first, last)
        )

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), own), downwards)))


def _remove_lines(lines: Column, removed: Column) -> Column:
    kept = F.array_except(index_range(F.size(lines)), removed)
    return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")
