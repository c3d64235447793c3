"""Per-column profiling: roles, counts, summaries, frequencies.

All per-column facts come from one aggregate over the table (one scan, one
partial + final aggregate); the result has one row per column, so later
rules (roles, targets, picks) work on a small table inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    col_ref,
    epoch_micros,
    is_boolean,
    is_datetime_type,
    is_numeric,
    is_string,
    nan_to_null,
    numeric_value,
    value_as_text,
)
from tablescope.functions.parsing import parse_date_loose
from tablescope.functions.stats import corrected_skew
from tablescope.operators.concurrent import run_together
from tablescope.operators.quantiles import approx_quantiles, exact_quantiles
from tablescope.operators.rows import dealt_rows

ROLES = ["datetime", "binary", "id", "numeric", "categorical", "text", "other"]


def _kind(dtype: T.DataType) -> str:
    if is_datetime_type(dtype):
        return "datetime"
    if is_boolean(dtype):
        return "boolean"
    if is_numeric(dtype):
        return "number"
    if is_string(dtype):
        return "string"
    return "other"


_STATS_SCHEMA = (
    "column string, position int, kind string, n bigint, missing_count bigint, ndv bigint, "
    "non_binary bigint, date_parsed bigint, m bigint, min double, max double, mean double, "
    "std double, std_pop double, skew_pop double"
)


def _distinct_key(name: str, dtype: T.DataType) -> tuple[Column, Column]:
    """A typed grouping key for distinct counting: (number, text)."""
    kind = _kind(dtype)
    if isinstance(dtype, (T.LongType, T.DecimalType)):  # a double holds 53 bits only
        return F.lit(None).cast("double"), col_ref(name).cast("string")
    if kind in ("number", "boolean"):
        return numeric_value(name, dtype), F.lit(None).cast("string")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return epoch_micros(col_ref(name), dtype).cast("double"), F.lit(None).cast("string")
    if isinstance(dtype, T.DateType):
        return F.unix_date(col_ref(name)).cast("double"), F.lit(None).cast("string")
    return F.lit(None).cast("double"), col_ref(name).cast("string")


def distinct_counts(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """``(position, ndv)`` for every column of a supported type.

    The table is unpivoted to typed ``(position, number, text)`` keys, so one
    small aggregate serves every column: an exact count groups the keys
    (partial aggregation first), a sketch counts them with HyperLogLog++.
    """
    fields = [(i, f) for i, f in enumerate(df.schema.fields) if _kind(f.dataType) != "other"]
    if not fields:
        return df.sparkSession.createDataFrame([], "position int, ndv bigint")
    parts = []
    for i, f in fields:
        n, t = _distinct_key(f.name, f.dataType)
        parts.append(F.struct(F.lit(i).alias("position"), n.alias("n"), t.alias("t")))
    rows = df if approx else dealt_rows(df)
    long = rows.select(F.inline(F.array(*parts))).where(F.col("n").isNotNull() | F.col("t").isNotNull())
    if approx:
        key = F.xxhash64(F.col("n"), F.col("t"))
        return long.groupBy("position").agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("ndv"))
    return (
        long.groupBy("position", "n", "t")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("position")
        .agg(F.count(F.lit(1)).cast("bigint").alias("ndv"))
    )


def moment_stats(df: DataFrame, shifts: dict[int, float] | None = None) -> DataFrame:
    """Count, extremes and moments of every numeric or boolean column, from
    an unpivoted ``(position, v)`` table so one small aggregate covers all.

    Moments are taken of values minus a per-column ``shift`` (any value
    inside the column's range, such as its minimum): the variance and skew
    are the same, without the cancellation that large offsets (ids,
    epoch-like numbers) cause in double precision.
    """
    fields = [(i, f) for i, f in enumerate(df.schema.fields) if _kind(f.dataType) in ("number", "boolean")]
    schema = (
        "position int, m bigint, min double, max double, mean double, std double, "
        "std_pop double, skew_pop double, non_binary bigint"
    )
    if not fields:
        return df.sparkSession.createDataFrame([], schema)
    shifts = shifts or {}
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        numeric_value(f.name, f.dataType).alias("v"),
                        F.lit(float(shifts.get(i) or 0.0)).alias("_shift"),
                    )
                    for i, f in fields
                ]
            )
        )
    )
    v, d = F.col("v"), F.col("v") - F.col("_shift")
    return long.groupBy("position").agg(
        F.count(v).alias("m"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        (F.first("_shift") + F.avg(d)).alias("mean"),
        F.stddev_samp(d).alias("std"),
        F.stddev_pop(d).alias("std_pop"),
        F.skewness(d).alias("skew_pop"),
        F.count_if(v.isNotNull() & ~v.isin(0.0, 1.0)).alias("non_binary"),
    )


def column_stats(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row per column with the facts every profiling rule needs.

    ``n`` rows; ``missing_count`` NULLs (NaN counts as NULL); ``ndv`` distinct
    non-null values (exact, or HyperLogLog++ with ``approx``); for numbers and
    booleans (as 0/1): ``non_binary`` values outside {0, 1}, ``m`` non-null
    values and their min, max, mean, sample and population std and population
    skewness; for strings: ``date_parsed`` values that parse as dates.

    Three narrow aggregates (NULL counts, moments, distinct keys) keep the
    generated code small; each reads only the columns it needs.
    """
    fields = df.schema.fields
    if not fields:
        return df.sparkSession.createDataFrame([], _STATS_SCHEMA)
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(nan_to_null(col_ref(f.name), f.dataType).isNull()).alias(f"miss_{i}"))
        if _kind(f.dataType) == "string":
            aggs.append(F.count_if(col_ref(f.name).rlike(DATE_PREFILTER)).alias(f"dp_{i}"))
        if _kind(f.dataType) in ("number", "boolean"):
            aggs.append(F.min(numeric_value(f.name, f.dataType)).alias(f"lo_{i}"))
    first_df = df.agg(*aggs)

    def counts_then_moments():
        first = first_df.collect()[0]
        shifts = {i: first[f"lo_{i}"] for i, f in enumerate(fields) if f"lo_{i}" in first.asDict()}
        return first, moment_stats(df, shifts).collect()

    distinct_df = distinct_counts(df, approx, rsd)
    (first_pass, moments), distinct = run_together(counts_then_moments, distinct_df.collect)
    spark = df.sparkSession
    counts = spark.createDataFrame([first_pass], first_df.schema).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column"),
                        F.lit(i).alias("position"),
                        F.lit(_kind(f.dataType)).alias("kind"),
                        F.col("n").alias("n"),
                        F.col(f"miss_{i}").alias("missing_count"),
                        (
                            F.col(f"dp_{i}") if _kind(f.dataType) == "string" else F.lit(None).cast("bigint")
                        ).alias("date_parsed"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )
    moment_df = spark.createDataFrame(moments, moment_stats(df.limit(0)).schema) if moments else None
    stats = counts.join(spark.createDataFrame(distinct, distinct_df.schema), "position", "left")
    if moment_df is not None:
        stats = stats.join(moment_df, "position", "left")
    else:
        for name, typ in (("m", "bigint"), ("min", "double"), ("max", "double"), ("mean", "double"),
                          ("std", "double"), ("std_pop", "double"), ("skew_pop", "double"), ("non_binary", "bigint")):
            stats = stats.withColumn(name, F.lit(None).cast(typ))
    stats = stats.select(
        "column", "position", "kind", "n", "missing_count", "ndv", "non_binary", "date_parsed", "m",
        "min", "max", "mean", "std", "std_pop", "skew_pop",
    ).orderBy("position")
    stats = _confirm_date_columns(df, stats)
    # One row per column: small enough to hold as a local table, so every
    # rule that reads it later does not rerun the aggregates.
    return df.sparkSession.createDataFrame(stats.collect(), _STATS_SCHEMA)


# A cheap shape test run in the main aggregate: values that cannot match it
# never parse as dates.  Only string columns that pass it on every row get
# the full parse, in a second narrow aggregate.
DATE_PREFILTER = r"^\d{1,4}[-/][A-Za-z0-9]{1,3}[-/]\d{1,4}( \d{2}:\d{2}:\d{2})?$"


def _confirm_date_columns(df: DataFrame, stats: DataFrame) -> DataFrame:
    candidates = [
        r["column"]
        for r in stats.where((F.col("kind") == "string") & (F.col("date_parsed") == F.col("n")))
        .select("column")
        .collect()
    ]
    if not candidates:
        return stats
    parsed = df.agg(
        *[F.count_if(parse_date_loose(col_ref(c)).isNotNull()).alias(f"p{i}") for i, c in enumerate(candidates)]
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"p{i}").alias("_parsed"))
                    for i, c in enumerate(candidates)
                ]
            )
        )
    )
    return (
        stats.join(parsed, "column", "left")
        .withColumn(
            "date_parsed",
            F.when(F.col("kind") == "string", F.coalesce(F.col("_parsed"), F.col("date_parsed"))).otherwise(
                F.col("date_parsed")
            ),
        )
        .drop("_parsed")
        .orderBy("position")
    )


def role_expr() -> Column:
    """The role of a column from its :func:`column_stats` row; first match wins."""
    n = F.col("n")
    name = F.lower(F.col("column"))
    is_num = F.col("kind").isin("number", "boolean")
    return (
        F.when(F.col("kind") == "datetime", "datetime")
        .when((F.col("kind") == "string") & (F.col("date_parsed") == n), "datetime")
        .when(is_num & (F.col("non_binary") == 0), "binary")
        .when(is_num & (name.contains("id") | name.contains("key")) & (F.col("ndv") > 0.9 * n), "id")
        .when(is_num, "numeric")
        .when((F.col("kind") == "string") & (F.col("ndv") < F.least(0.2 * n, F.lit(50.0))), "categorical")
        .when(F.col("kind") == "string", "text")
        .otherwise("other")
    )


def with_roles(stats: DataFrame) -> DataFrame:
    return stats.withColumn("role", role_expr())


def infer_roles(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Assign each column one of six roles (plus ``other`` for unhandled types).

    datetime (temporal type, or a string whose every row parses as a date),
    binary (numbers within {0, 1}), id (name holds ``id``/``key`` and over 90%
    distinct), numeric, categorical (ndv < min(0.2 n, 50)) or text.
    """
    stats = stats if stats is not None else column_stats(df)
    return with_roles(stats).select("column", "position", "role").orderBy("position")


def _pct(x: Column, n: Column) -> Column:
    return F.when(n > 0, F.lit(100.0) * x / n)


def column_counts(df: DataFrame, stats: DataFrame | None = None, approx: bool = False) -> DataFrame:
    """Missing and distinct counts and their shares of the row count."""
    stats = stats if stats is not None else column_stats(df, approx=approx)
    return stats.select(
        "column",
        "position",
        "missing_count",
        _pct(F.col("missing_count"), F.col("n")).alias("missing_pct"),
        F.col("ndv").alias("unique_count"),
        _pct(F.col("ndv"), F.col("n")).alias("unique_pct"),
    )


def column_counts_approx(df: DataFrame, exact_below: int = 100, rsd: float = 0.01) -> DataFrame:
    """As :func:`column_counts` with sketch distinct counts.

    Sketches are not exact for small counts, so columns whose estimate is
    below about twice ``exact_below`` get an exact distinct count in a
    second, narrow aggregate over just those columns.
    """
    stats = column_stats(df, approx=True, rsd=rsd)
    small = [
        r["column"]
        for r in stats.where(F.col("ndv") < 2 * exact_below).select("column").collect()
    ]
    if small:
        exact = _exact_ndv(df, small)
        stats = stats.join(exact, "column", "left").withColumn(
            "ndv", F.coalesce(F.col("_exact_ndv"), F.col("ndv"))
        ).drop("_exact_ndv")
    return column_counts(df, stats=stats)


def _exact_ndv(df: DataFrame, columns: list[str]) -> DataFrame:
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count_distinct(nan_to_null(col_ref(c), fields[c])).alias(f"d{i}") for i, c in enumerate(columns)]
    return df.agg(*aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"d{i}").cast("bigint").alias("_exact_ndv"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def numeric_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot numeric columns to ``(column, v)`` with NaN as NULL."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, v double")
    return df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column"), numeric_value(c, fields[c]).alias("v")) for c in columns]
            )
        )
    )


def medians(
    df: DataFrame, columns: list[str], approx: bool = False, max_distinct: int | None = None
) -> DataFrame:
    """``(column, median)`` for numeric columns; exact unless ``approx``."""
    long = numeric_long(df, columns)
    q = (
        approx_quantiles(long, ["column"], [0.5])
        if approx
        else exact_quantiles(long, ["column"], [0.5], max_distinct=max_distinct)
    )
    return q.select("column", F.col("q0").alias("median"))


def numeric_summary(df: DataFrame, stats: DataFrame | None = None, approx: bool = False) -> DataFrame:
    """Min, max, mean, median, sample std and bias-corrected skew per numeric
    (or boolean, as 0/1) column, over its non-null values."""
    cols = [f.name for f in df.schema.fields if _kind(f.dataType) in ("number", "boolean")]
    if stats is None:
        return _numeric_summary_alone(df, cols, approx)
    widest = None
    if not approx and cols:
        known = [r["ndv"] for r in stats.where(F.col("column").isin(cols)).select("ndv").collect()]
        widest = max([k for k in known if k is not None], default=0) if None not in known else None
    med = medians(df, cols, approx=approx, max_distinct=widest)
    s = stats.where(F.col("kind").isin("number", "boolean"))
    return (
        s.join(med, "column", "left")
        .select(
            "column",
            "position",
            F.col("m").alias("count"),
            "min",
            "max",
            "mean",
            "median",
            "std",
            corrected_skew(F.col("m"), F.col("skew_pop"), F.col("std_pop")).alias("skew"),
        )
    )


def _numeric_summary_alone(df: DataFrame, cols: list[str], approx: bool) -> DataFrame:
    """Numeric summary without the full column statistics: one pass for the
    minimum (the shift for stable moments) and a distinct-count sketch (to
    size the median buffers), then moments and medians side by side."""
    spark = df.sparkSession
    schema = (
        "column string, position int, count bigint, min double, max double, mean double, "
        "median double, std double, skew double"
    )
    if not cols:
        return spark.createDataFrame([], schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    positions = {f.name: i for i, f in enumerate(df.schema.fields)}
    first = df.agg(
        *[F.min(numeric_value(c, types[c])).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.approx_count_distinct(numeric_value(c, types[c]), 0.05).alias(f"d{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    sub = df.select(*[col_ref(c) for c in cols])
    shifts = {i: first[f"lo{i}"] for i in range(len(cols))}
    hint = int(max(first[f"d{i}"] for i in range(len(cols))) * 1.2) + 10
    moments, meds = run_together(
        moment_stats(sub, shifts).collect,
        medians(sub, cols, approx=approx, max_distinct=None if approx else hint).collect,
    )
    med = {r["column"]: r["median"] for r in meds}
    rows = []
    for r in sorted(moments, key=lambda r: r["position"]):
        c = cols[r["position"]]
        m = r["m"]
        skew = None
        if m is not None and m > 3:
            skew = 0.0 if r["std_pop"] == 0 else r["skew_pop"] * ((m * (m - 1)) ** 0.5) / (m - 2)
        rows.append((c, positions[c], m, r["min"], r["max"], r["mean"], med.get(c), r["std"], skew))
    return spark.createDataFrame(rows, schema)


def quartiles(df: DataFrame, columns: list[str], approx: bool = False) -> DataFrame:
    """Min, Q1, median, Q3 and max per column (linear interpolation)."""
    long = numeric_long(df, columns)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    if approx:
        q = approx_quantiles(long, ["column"], [0.25, 0.5, 0.75])
        mm = long.groupBy("column").agg(F.min("v").alias("min"), F.max("v").alias("max"))
        q = q.join(mm, "column").select(
            "column", "min", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"), "max"
        )
    else:
        q = exact_quantiles(long, ["column"], probs).select(
            "column",
            F.col("q0").alias("min"),
            F.col("q1").alias("q1"),
            F.col("q2").alias("median"),
            F.col("q3").alias("q3"),
            F.col("q4").alias("max"),
        )
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")
    return names.join(q, "column", "left").orderBy("_pos").drop("_pos")


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, value, count)`` of non-null values, values as text."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value string, count bigint")
    long = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column"), value_as_text(c, fields[c]).alias("value")) for c in columns]
            )
        )
    ).where(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def top_k_values(freqs: DataFrame, k: int) -> DataFrame:
    """First ``k`` values per column by count descending, then value."""
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    return (
        freqs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column", F.col("rank").cast("int").alias("rank"), "value", "count")
    )


def top_values(df: DataFrame, k: int = 5, max_ndv: int = 30, stats: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent values of each string or timestamp column with
    fewer than ``max_ndv`` distinct values."""
    stats = stats if stats is not None else column_stats(df)
    fields = {f.name: f.dataType for f in df.schema.fields}
    candidates = [
        c for c, t in fields.items() if is_string(t) or isinstance(t, (T.TimestampType, T.TimestampNTZType))
    ]
    chosen = [
        r["column"]
        for r in stats.where(F.col("column").isin(candidates) & (F.col("ndv") < max_ndv)).select("column").collect()
    ]
    return top_k_values(value_frequencies(df, chosen), k)


def frequency_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct count, most and least common value (ties: smallest value)."""
    freqs = value_frequencies(df, columns)
    agg = freqs.groupBy("column").agg(
        F.count(F.lit(1)).alias("ndv"),
        F.min_by(F.struct("value", "count"), F.struct((-F.col("count")).alias("nc"), F.col("value"))).alias("mc"),
        F.min_by(F.struct("value", "count"), F.struct(F.col("count"), F.col("value"))).alias("lc"),
    )
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")
    return (
        names.join(agg, "column", "left")
        .select(
            "column",
            F.coalesce(F.col("ndv"), F.lit(0)).cast("bigint").alias("ndv"),
            F.col("mc.value").alias("most_common"),
            F.col("mc.count").alias("most_common_count"),
            F.when(F.col("ndv") > 1, F.col("lc.value")).alias("least_common"),
            F.when(F.col("ndv") > 1, F.col("lc.count")).alias("least_common_count"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def date_range(df: DataFrame, columns: list[str]) -> DataFrame:
    """Earliest, latest and the whole elapsed days and seconds between them."""
    aggs = []
    for i, c in enumerate(columns):
        t = col_ref(c).cast("timestamp_ntz")
        aggs += [F.min(t).alias(f"lo{i}"), F.max(t).alias(f"hi{i}")]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"lo{i}").alias("earliest"),
            F.col(f"hi{i}").alias("latest"),
        )
        for i, c in enumerate(columns)
    ]
    secs = epoch_micros(F.col("latest")) - epoch_micros(F.col("earliest"))
    return row.select(F.inline(F.array(*structs))).select(
        "column",
        "earliest",
        "latest",
        F.floor(secs / F.lit(86_400_000_000)).cast("bigint").alias("span_days"),
        F.floor(secs / F.lit(1_000_000)).cast("bigint").alias("span_seconds"),
    )


def skew_label(skew: Column) -> Column:
    a = F.abs(skew)
    return (
        F.when(skew.isNull(), None)
        .when(a < 0.5, "approximately symmetric")
        .when(a < 1, "moderately skewed")
        .otherwise("highly skewed")
    )


def skew_report(df: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Skew label per numeric column and a flag for |skew| > 2."""
    summary = summary if summary is not None else numeric_summary(df)
    return summary.select(
        "column",
        "skew",
        skew_label(F.col("skew")).alias("label"),
        F.when(F.col("skew").isNotNull(), F.abs(F.col("skew")) > 2).alias("over_two"),
        "position",
    ).orderBy("position").drop("position")


def missing_report(
    df: DataFrame,
    columns: list[str] | None = None,
    min_pct: float = 0.0,
    k: int | None = None,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Columns whose missing share is above ``min_pct``, worst first."""
    stats = stats if stats is not None else column_stats(df)
    s = stats if columns is None else stats.where(F.col("column").isin(columns))
    pct = _pct(F.col("missing_count"), F.col("n"))
    ranked = s.select(
        "column",
        "position",
        "missing_count",
        pct.alias("missing_pct"),
        F.round(F.col("missing_count") / F.col("n"), 3).alias("fraction"),
    ).where(F.col("missing_pct") > min_pct)
    w = Window.orderBy(F.col("missing_pct").desc(), F.col("position").asc())
    out = ranked.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        out = out.where(F.col("rank") <= k)
    return out.select("column", "rank", "missing_count", "missing_pct", "fraction")


def dataset_overview(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Rows, columns, share of missing cells and number of columns per role."""
    stats = with_roles(stats if stats is not None else column_stats(df))
    ncols = len(df.columns)
    agg = stats.agg(
        F.max("n").alias("n"),
        F.sum("missing_count").alias("missing"),
        *[F.count_if(F.col("role") == r).cast("int").alias(f"n_{r}") for r in ROLES],
    )
    return agg.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(ncols).cast("int").alias("column_count"),
        F.when(F.col("n") > 0, F.lit(100.0) * F.col("missing") / (F.col("n") * F.lit(ncols))).alias("missing_pct"),
        *[F.coalesce(F.col(f"n_{r}"), F.lit(0)).alias(f"n_{r}") for r in ROLES],
    )


def health_score(
    df: DataFrame,
    uniqueness: int = 85,
    consistency: int = 92,
    validity: int = 90,
    stats: DataFrame | None = None,
) -> DataFrame:
    """A health score: completeness measured, the other parts as given."""
    ov = dataset_overview(df, stats=stats)
    completeness = F.lit(100.0) - F.col("missing_pct")
    raw = (completeness + F.lit(consistency) + F.lit(validity)) / 3
    return ov.select(
        completeness.alias("completeness"),
        F.when(F.col("n_datetime") > 0, 100).otherwise(0).cast("int").alias("timeliness"),
        F.lit(uniqueness).cast("int").alias("uniqueness"),
        F.lit(consistency).cast("int").alias("consistency"),
        F.lit(validity).cast("int").alias("validity"),
        F.floor(raw + 0.5).cast("bigint").alias("score"),
    )


def filter_domains(df: DataFrame) -> DataFrame:
    """What each column's filter can take: numeric bounds and mean, first and
    last timestamp, or the sorted distinct values as text."""
    fields = df.schema.fields
    aggs = []
    value_cols = []
    for i, f in enumerate(fields):
        if is_numeric(f.dataType):
            v = numeric_value(f.name, f.dataType)
            aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"), F.avg(v).alias(f"av{i}")]
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            t = col_ref(f.name).cast("timestamp_ntz")
            aggs += [F.min(t).alias(f"fi{i}"), F.max(t).alias(f"la{i}")]
        else:
            value_cols.append(f.name)
    spark = df.sparkSession
    schema = (
        "column string, kind string, min double, max double, mean double, "
        "first timestamp_ntz, last timestamp_ntz, values array<string>"
    )
    parts = []
    if aggs:
        structs = []
        for i, f in enumerate(fields):
            if is_numeric(f.dataType):
                structs.append(
                    F.struct(
                        F.lit(f.name).alias("column"),
                        F.lit("number").alias("kind"),
                        F.col(f"mn{i}").alias("min"),
                        F.col(f"mx{i}").alias("max"),
                        F.col(f"av{i}").alias("mean"),
                        F.lit(None).cast("timestamp_ntz").alias("first"),
                        F.lit(None).cast("timestamp_ntz").alias("last"),
                        F.lit(None).cast("array<string>").alias("values"),
                    )
                )
            elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
                structs.append(
                    F.struct(
                        F.lit(f.name).alias("column"),
                        F.lit("date").alias("kind"),
                        F.lit(None).cast("double").alias("min"),
                        F.lit(None).cast("double").alias("max"),
                        F.lit(None).cast("double").alias("mean"),
                        F.col(f"fi{i}").alias("first"),
                        F.col(f"la{i}").alias("last"),
                        F.lit(None).cast("array<string>").alias("values"),
                    )
                )
        parts.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    if value_cols:
        # Distinct values per column: a partial aggregate on (column, value),
        # then one sorted list per column.
        freqs = value_frequencies(df, value_cols)
        lists = freqs.groupBy("column").agg(F.sort_array(F.collect_list("value")).alias("values"))
        names = spark.createDataFrame([(c,) for c in value_cols], "column string")
        parts.append(
            names.join(lists, "column", "left").select(
                "column",
                F.lit("values").alias("kind"),
                F.lit(None).cast("double").alias("min"),
                F.lit(None).cast("double").alias("max"),
                F.lit(None).cast("double").alias("mean"),
                F.lit(None).cast("timestamp_ntz").alias("first"),
                F.lit(None).cast("timestamp_ntz").alias("last"),
                F.coalesce(F.col("values"), F.array().cast("array<string>")).alias("values"),
            )
        )
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def target_candidates(df: DataFrame, stats: DataFrame | None = None, max_classes: int = 10) -> DataFrame:
    """Columns that could be prediction targets: low-cardinality binary or
    categorical columns first, then varying numeric non-id columns."""
    s = with_roles(stats if stats is not None else column_stats(df))
    cls = (F.col("role").isin("binary", "categorical")) & (F.col("ndv") < max_classes)
    val = (F.col("role") == "numeric") & (F.col("std") > 0) & ~F.lower(F.col("column")).contains("id")
    picked = s.where(cls | val).select(
        "column",
        "position",
        F.when(cls, "class").otherwise("value").alias("kind"),
        F.when(cls, 0).otherwise(1).alias("_grp"),
    )
    w = Window.orderBy("_grp", "position")
    return picked.select(F.row_number().over(w).cast("int").alias("rank"), "column", "kind")


def pick_group_column(
    df: DataFrame, exclude: list[str] | None = None, max_ndv: int = 10, stats: DataFrame | None = None
) -> DataFrame:
    """The first column, not excluded, with at most ``max_ndv`` distinct values."""
    s = stats if stats is not None else column_stats(df)
    exclude = exclude or []
    cand = s.where((F.col("ndv") <= max_ndv) & ~F.col("column").isin(exclude) if exclude else F.col("ndv") <= max_ndv)
    one = cand.agg(F.min_by("column", "position").alias("column"))
    return one
