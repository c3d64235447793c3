"""Removing passages of three or more lines that occurred before.

Every window of three consecutive lines is hashed.  The smallest place of
each hash is its first occurrence; the lines under all later occurrences are
removed, overlapping windows being merged.  A text with fewer lines is one
window of its own, which repeats other such texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.sources.tables import read_table

WINDOW_LINES = 3


def _windows(text: Column, window_lines: int) -> Column:
    """The windows of a text: two hashes of the lines, together 128 bits, and
    the numbers of the first and the last line.  Lines without anything but
    white space are passed over."""
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("i"), line.alias("line"))),
        lambda x: x["line"].rlike(r"\S"),
    )

    def window(i: Column, lines: Column) -> Column:
        part = [F.get(lines, i + k) for k in range(window_lines)]
        texts = [x["line"] for x in part]
        return F.struct(
            F.xxhash64(*texts).alias("h1"),
            F.xxhash64(F.lit(1), *reversed(texts)).alias("h2"),
            part[0]["i"].alias("first_line"),
            F.coalesce(*[x["i"] for x in reversed(part)]).alias("last_line"),
        )

    # The lines are bound once by a one-element transform, not computed per window.
    return F.flatten(
        F.transform(
            F.array(lines),
            lambda found: F.when(
                F.size(found) >= window_lines,
                F.transform(F.sequence(F.lit(0), F.size(found) - window_lines), lambda i: window(i, found)),
            )
            .when(F.size(found) > 0, F.array(window(F.lit(0), found)))
            .otherwise(F.array().cast("array<struct<h1: bigint, h2: bigint, first_line: int, last_line: int>>")),
        )
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove from each text the lines of repeated windows of ``window_lines`` lines,
    and all lines of a shorter text that repeats another one.

    Returns the columns of ``docs`` with the shortened text, and
    ``lines_removed``.  The first occurrence is the one in the document with
    the smallest id (NULL comes last), then the one higher up.  Exact repeats
    of a row, id included, are one document: they do not remove each other's
    lines.  A NULL text stays NULL; a text whose lines are all removed
    becomes empty.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"))
    places = rows.select(F.explode(_windows(F.col(f"row.{text_col}"), window_lines)).alias("w"), "id", "copy").select(
        "w.*", F.struct(F.isnull("id").alias("no_id"), "id", "copy", "w.first_line").alias("place")
    )
    first = places.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    later = places.join(first.where("first <> last"), ["h1", "h2"]).where("place <> first")
    covered = later.groupBy("place.id", "place.copy").agg(
        F.collect_set(F.struct("first_line", "last_line")).alias("covered")
    )
    gone = F.array_distinct(F.flatten(F.transform("covered", lambda c: F.sequence(c["first_line"], c["last_line"]))))
    lines = F.split(F.col(f"row.{text_col}"), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    same = rows["id"].eqNullSafe(covered["id"]) & (rows["copy"] == covered["copy"])
    shortened = (
        rows.join(covered, same, "left")
        .select("row", F.when(F.isnotnull("covered"), lines).alias("lines"), gone.alias("gone"))
        .select(
            "row",
            F.when(F.isnull("gone"), F.col(f"row.{text_col}"))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
            .alias("text"),
            F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("removed"),
        )
    )
    columns = [
        F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_removed"
    ]
    return shortened.select(*columns, F.col("removed").alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the lines of repeated passages removed."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "lines_removed", "text")
