"""Many tables of different shape, cleaned, typed and profiled side by side.

A collection of tables is one DataFrame of ``records``: the table's key
(``dataset``, a struct), the row's place in it (``row_no``), its cells as texts
and the table's ``header``.  A record whose ``cells`` are NULL only says that
its table exists.

Each step is grouped by table and column position, so thousands of small
tables cost no more jobs than one, and tables need no common schema.  Almost
everything a rule asks about a column follows from its distinct values and
their counts; texts are therefore parsed once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.parsing import (
    BOOLEAN_PATTERN,
    DATE_NAME_HINTS,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    looks_like_date,
    null_na_tokens,
    parse_date_loose,
)
from tablescope.functions.stats import corrected_skew
from tablescope.operators.cleaning import to_number
from tablescope.operators.profiling import role_expr
from tablescope.operators.quantiles import exact_quantiles
from tablescope.sources.tables import materialize

COLUMN = ["dataset", "position"]
SAMPLE = 10  # first rows or values of a column that decide whether it looks like dates


def table_columns(records: DataFrame) -> DataFrame:
    """``(dataset, position, column, n)``: every column with its table's row
    count, positions from 1."""
    tables = records.groupBy("dataset").agg(F.first("header").alias("header"), F.count("cells").alias("n"))
    return tables.select("dataset", "n", F.posexplode("header").alias("at", "column")).select(
        "dataset", (F.col("at") + 1).alias("position"), "column", "n"
    )


def filled_cells(records: DataFrame) -> DataFrame:
    """``(dataset, row_no, position, value)`` of the cells that hold a value
    and stand under a header."""
    cells = records.select("dataset", "row_no", F.size("header").alias("width"), F.posexplode("cells").alias("at", "value"))
    return cells.where(F.col("at") < F.col("width")).select(
        "dataset", "row_no", (F.col("at") + 1).alias("position"), null_na_tokens(F.col("value")).alias("value")
    ).where(F.col("value").isNotNull())


def day_columns(records: DataFrame) -> DataFrame:
    """``(dataset, position, days)`` of the columns in which some cells are
    marked as days (in the array ``days`` beside ``cells``): how many."""
    marked = records.where(F.exists("days", lambda day: day)).select("dataset", F.posexplode("days").alias("at", "day"))
    return marked.where("day").groupBy("dataset", (F.col("at") + 1).alias("position")).agg(F.count("*").alias("days"))


def value_counts(records: DataFrame) -> DataFrame:
    """``(dataset, position, value, count)`` of all columns."""
    return filled_cells(records).groupBy(*COLUMN, "value").agg(F.count("*").alias("count"))


def _date_like_starts(records: DataFrame) -> DataFrame:
    """How many values each column has in its first rows, how many first
    values, and how many of either have the shape of a date."""
    in_table = Window.partitionBy("dataset").orderBy("row_no")
    in_column = Window.partitionBy(*COLUMN).orderBy("row_no")
    rows = records.where(F.col("cells").isNotNull()).withColumn("rank", F.row_number().over(in_table)).where(F.col("rank") <= SAMPLE)
    values = filled_cells(records).withColumn("rank", F.row_number().over(in_column)).where(F.col("rank") <= SAMPLE)
    shaped = F.count_if(looks_like_date(F.col("value")))
    by_rows = filled_cells(rows).groupBy(*COLUMN).agg(F.count("*").alias("row_values"), shaped.alias("row_dates"))
    by_values = values.groupBy(*COLUMN).agg(F.count("*").alias("values"), shaped.alias("value_dates"))
    return by_values.join(by_rows, COLUMN, "left").na.fill(0)


def plan_cleaning(records: DataFrame, counts: DataFrame, max_missing_pct: float = 30.0) -> DataFrame:
    """How each column is to be cleaned: ``fill``, the text for its gaps (NULL
    to leave them), ``type`` (``time``, ``number`` or ``text``), and ``low`` and
    ``high``, the bounds of its numbers.

    Gaps under ``max_missing_pct`` take the most frequent text, the smallest
    on ties.  A column is a time if its name or its first values look like
    one and half of its values parse, else a number if over 70% of them are.
    Numbers are capped at 1.5 interquartile ranges beyond the quartiles.
    """
    value, count = F.col("value"), F.col("count")
    parsed = counts.withColumns({"is_time": parse_date_loose(value).isNotNull(), "number": to_number(value)})
    by_column = parsed.groupBy(*COLUMN).agg(
        F.sum("count").alias("present"),
        F.sum(F.when(F.col("is_time"), count)).alias("times"),
        F.sum(F.when(F.col("number").isNotNull(), count)).alias("numbers"),
        F.min_by(F.struct("value", "is_time", "number"), F.struct(-count, value)).alias("mode"),
    )
    columns = (
        table_columns(records)
        .join(by_column, COLUMN, "left")
        .join(_date_like_starts(records), COLUMN, "left")
        .na.fill(0)
        .withColumn("missing", F.col("n") - F.col("present"))
    )
    fills = (F.col("missing") > 0) & (F.lit(100.0) * F.col("missing") < max_missing_pct * F.col("n"))

    def with_fill(total: str, counts_too: Column) -> Column:
        return F.col(total) + F.when(fills & counts_too, F.col("missing")).otherwise(0)

    present = with_fill("present", F.lit(True))
    first = F.when(fills, F.least(F.col("n"), F.lit(SAMPLE))).otherwise(F.col("values"))
    gaps = F.when(looks_like_date(F.col("mode.value")), first - F.col("row_values")).otherwise(0)
    dates = F.when(fills, F.col("row_dates") + gaps).otherwise(F.col("value_dates"))
    named = F.lower("column").rlike("|".join(DATE_NAME_HINTS))
    hinted = F.coalesce(named, F.lit(False)) | (dates > 0.8 * first)
    is_time = (present > 0) & hinted & (with_fill("times", F.col("mode.is_time")) >= 0.5 * present)
    is_number = with_fill("numbers", F.col("mode.number").isNotNull()) > 0.7 * present
    typed = columns.select(
        *COLUMN, "column", "n", "missing",
        F.when(fills, F.col("mode.value")).alias("fill"),
        F.when(is_time, "time").when(is_number, "number").otherwise("text").alias("type"),
    )
    typed = materialize(typed, "column_types")
    numbers = counts.join(typed.where("type = 'number'"), COLUMN).select(
        *COLUMN, to_number(value).alias("v"), _filled_count().alias("w")
    )
    quartiles = exact_quantiles(numbers, COLUMN, [0.25, 0.75], weight="w")
    spread = 1.5 * (F.col("q1") - F.col("q0"))
    fences = quartiles.select(*COLUMN, (F.col("q0") - spread).alias("low"), (F.col("q1") + spread).alias("high"))
    return typed.join(fences, COLUMN, "left")


def _filled_count() -> Column:
    """How often a value stands in its column once the gaps are filled."""
    return F.col("count") + F.when(F.col("value") == F.col("fill"), F.col("missing")).otherwise(0)


def _cleaned(value: Column) -> dict[str, Column]:
    """A text as its planned column holds it: ``text``, ``number`` or ``time``."""
    number = to_number(value)
    number = F.when(number < F.col("low"), F.col("low")).when(number > F.col("high"), F.col("high")).otherwise(number)
    return {
        "text": F.when(F.col("type") == "text", value),
        "number": F.when(F.col("type") == "number", number),
        "time": F.when(F.col("type") == "time", parse_date_loose(value)),
    }


def every_cell(records: DataFrame) -> DataFrame:
    """One row for each record and header, with ``position`` and ``value``
    (NULL for a gap) in the place of ``cells`` and ``header``."""
    others = [c for c in records.columns if c in ("dataset", "part", "row_no")]
    rows = records.where(F.col("cells").isNotNull()).select(*others, "cells", F.posexplode("header").alias("at", "name"))
    return rows.select(*others, (F.col("at") + 1).alias("position"), null_na_tokens(F.get("cells", "at")).alias("value"))


def cleaned_cells(records: DataFrame, plan: DataFrame) -> DataFrame:
    """Every cell of every table after cleaning: ``(dataset, row_no, position,
    column, type, text, number, time)``."""
    cells = every_cell(records).join(plan, COLUMN).withColumns(_cleaned(F.coalesce("value", "fill")))
    return cells.select("dataset", "row_no", "position", "column", "type", "text", "number", "time")


def cleaned_value_counts(counts: DataFrame, plan: DataFrame) -> DataFrame:
    """The values of all columns after cleaning, as :func:`profile_columns`
    takes them."""
    cleaned = counts.join(plan, COLUMN).withColumns(_cleaned(F.col("value")) | {"count": _filled_count()})
    return cleaned.select(*COLUMN, F.coalesce("text", F.col("time").cast("string")).alias("text"), "number", "count")


def read_types(records: DataFrame, counts: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """``(dataset, position, column, n, type)`` with the type that a reader
    infers from all values of a column: ``bigint``, ``double``, ``boolean`` or
    ``string``; a column without values is ``double``.  With the counts of
    :func:`day_columns`, a column of nothing but days is ``timestamp``."""
    value, count = F.col("value"), F.col("count")
    patterns = {"bigint": INTEGER_PATTERN, "double": DECIMAL_PATTERN, "boolean": BOOLEAN_PATTERN}
    fits = counts.groupBy(*COLUMN).agg(
        F.sum("count").alias("present"), *[F.sum(F.when(value.rlike(p), count)).alias(t) for t, p in patterns.items()]
    )
    fitting = [F.when(F.col(t) == F.col("present"), t) for t in patterns]
    kind = F.when(F.col("present").isNull(), "double").otherwise(F.coalesce(*fitting, F.lit("string")))
    typed = table_columns(records).join(fits, COLUMN, "left")
    if days is not None:
        typed = typed.join(days, COLUMN, "left")
        kind = F.when(F.col("days") == F.col("present"), "timestamp").otherwise(kind)
    return typed.select(*COLUMN, "column", "n", kind.alias("type"))


def typed_number(value: Column) -> Column:
    """A text as a number where its column's ``type`` has numbers; booleans are
    1 and 0."""
    return (
        F.when(F.col("type").isin("bigint", "double"), value.try_cast("double"))
        .when(F.col("type") == "boolean", (F.lower(value) == "true").cast("double"))
    )


def typed_value_counts(counts: DataFrame, types: DataFrame) -> DataFrame:
    """The values of all columns as their types read them, as
    :func:`profile_columns` takes them."""
    whole = F.when(F.col("type") == "bigint", F.col("value").try_cast("bigint").cast("string"))
    text = whole.when(F.col("type") == "string", F.col("value"))  # a double cannot tell large integers apart
    return counts.join(types, COLUMN).select(*COLUMN, text.alias("text"), typed_number(F.col("value")).alias("number"), "count")


#: How the role rules see each type of a column.
KINDS = {
    "time": "datetime", "timestamp": "datetime", "number": "number", "bigint": "number", "double": "number",
    "boolean": "boolean", "text": "string", "string": "string",
}


def profile_columns(columns: DataFrame, values: DataFrame) -> DataFrame:
    """Role, missing and distinct values and, for numbers, the summary
    statistics of each column.

    ``columns`` has ``(dataset, position, column, n, type)``, ``values`` the
    distinct values of each as ``text`` or ``number`` with their ``count``;
    rows with neither are values lost in cleaning.
    """
    present = values.where(F.col("text").isNotNull() | F.col("number").isNotNull())
    distinct = materialize(present.groupBy(*COLUMN, "text", "number").agg(F.sum("count").alias("count")), "column_values")
    medians = exact_quantiles(distinct, COLUMN, [0.5], value="number", weight="count").select(*COLUMN, F.col("q0").alias("median"))
    count, number = F.col("count"), F.col("number")
    # Powers of the distance from the median: no cancellation far from zero.
    away = number - F.col("median")
    moments = distinct.join(medians, COLUMN, "left").groupBy(*COLUMN).agg(
        F.sum("count").alias("m"),
        F.count("*").alias("ndv"),
        F.count_if(~number.isin(0.0, 1.0)).alias("non_binary"),
        F.sum(F.when(number.isNull() & parse_date_loose(F.col("text")).isNotNull(), count)).alias("date_parsed"),
        F.min("number").alias("min"),
        F.max("number").alias("max"),
        F.first("median").alias("median"),
        *[(F.sum(count * F.pow(away, F.lit(k))) / F.sum("count")).alias(f"s{k}") for k in (1, 2, 3)],
    )
    m, s1, s2, s3 = (F.col(c) for c in ("m", "s1", "s2", "s3"))
    std_pop = F.when(F.col("min") == F.col("max"), 0.0).otherwise(F.sqrt(F.abs(s2 - s1 * s1)))
    skew_pop = F.try_divide(s3 - 3 * s1 * s2 + 2 * s1 * s1 * s1, F.pow(std_pop, F.lit(3)))
    kinds = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    return (
        columns.join(moments, COLUMN, "left")
        .na.fill(0, ["m", "ndv", "non_binary", "date_parsed"])
        .withColumn("kind", kinds[F.col("type")])
        .select(
            *COLUMN, "column", "n", "type",
            role_expr().alias("role"),
            (F.col("n") - m).alias("missing_count"),
            F.col("ndv").alias("unique_count"),
            "min", "max",
            (F.col("median") + s1).alias("mean"),
            "median",
            F.when(m > 1, std_pop * F.sqrt(F.try_divide(m, m - 1))).alias("std"),
            corrected_skew(m, skew_pop, std_pop).alias("skew"),
        )
    )

