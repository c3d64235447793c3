"""Chart data: frequencies, bins, group sums, boxes, crosstabs, series.

The data behind a chart is computed in Spark and returned in long format, so
a chart never needs the raw rows.  Every grouping starts with a partial
aggregate, and anything broadcast (bin bounds, kept groups) has a fixed
upper size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import col_ref, numeric_value, value_as_text
from tablescope.operators.frequent import top_values
from tablescope.operators.quantiles import exact_quantiles, row_positions


def _field(df: DataFrame, name: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise ValueError(f"unknown column: {name!r}")


def _text(df: DataFrame, name: str) -> Column:
    return value_as_text(name, _field(df, name).dataType)


def _num(df: DataFrame, name: str) -> Column:
    return numeric_value(name, _field(df, name).dataType)


def value_counts(df: DataFrame, col: str, k: int | None = None) -> DataFrame:
    """Non-null value frequencies, most frequent first (ties: value ascending).

    With ``k`` only the first ``k`` are kept (a top-k, no full sort).  Ranks
    of a full listing come from a range-partitioned sort, never from a
    single-partition window.
    """
    values = df.select(_text(df, col).alias("value"))
    order = [F.col("count").desc(), F.col("value").asc()]
    if k is not None:
        return top_values(values, k).select(
            "value", "count", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
        )
    freqs = values.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    ranked = row_positions(freqs, order)
    return ranked.select("value", "count", (F.col("_position") + 1).cast("int").alias("rank"))


def multi_value_counts(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each column, in one pass."""
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), _text(df, c).alias("value")) for c in columns]))
    ).where(F.col("value").isNotNull())
    freqs = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    return (
        freqs.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("column", "rank", "value", "count")
    )


def _bin_index(v: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin of ``v`` where bin i covers [lo + i w, lo + (i+1) w), last bin closed."""
    b = F.floor((v - lo) / width)
    b = F.when(v < lo + b * width, b - 1).when(v >= lo + (b + 1) * width, b + 1).otherwise(b)
    return F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).cast("int")


def binned_counts(long: DataFrame, keys: list[str], bins: int) -> DataFrame:
    """Equal-width bins of ``v`` per key with empty bins kept.

    Bounds come from one small aggregate per key; a constant v spans
    [v - 0.5, v + 0.5].  Returns keys, bin, lo, hi, count, m (non-null count).
    """
    vals = long.where(F.col("v").isNotNull())
    bounds = vals.groupBy(*keys).agg(
        F.min("v").alias("_min"), F.max("v").alias("_max"), F.count(F.lit(1)).alias("m")
    )
    bounds = bounds.select(
        *keys,
        "m",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # One row per key: the broadcast is bounded by the number of keys.
    binned = (
        vals.join(F.broadcast(bounds), keys, "inner")
        .select(*keys, _bin_index(F.col("v"), F.col("_lo"), F.col("_w"), bins).alias("bin"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = bounds.select(*keys, "m", "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(binned, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "m",
        F.col("_w").alias("width"),
    )


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram over [min, max]; empty bins kept."""
    long = df.select(_num(df, col).alias("v"))
    long = long.withColumn("_k", F.lit(0))
    out = binned_counts(long, ["_k"], bins)
    return out.select("bin", "lo", "hi", "count").orderBy("bin")


def density(df: DataFrame, columns: list[str], bins: int = 30) -> DataFrame:
    """Per column, bin counts and density = count / (non-null count x width)."""
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), _num(df, c).alias("v")) for c in columns]))
    )
    out = binned_counts(long, ["column"], bins)
    return out.select(
        "column", "bin", "lo", "hi", "count", (F.col("count") / (F.col("m") * F.col("width"))).alias("density")
    )


def grouped_sum(df: DataFrame, x: str, y: str, color: str | None = None) -> DataFrame:
    """Bar heights: sum of ``y`` and row count per ``x`` (and ``color``)."""
    keys = [_text(df, x).alias("x")]
    if color is not None:
        keys.append(_text(df, color).alias("color"))
    base = df.select(*keys, _num(df, y).alias("y")).where(F.col("x").isNotNull())
    group = ["x", "color"] if color is not None else ["x"]
    return base.groupBy(*group).agg(F.sum("y").alias("total"), F.count(F.lit(1)).alias("rows"))


def category_shares(df: DataFrame, col: str, top_n: int = 10, max_categories: int = 15) -> DataFrame:
    """Pie slices: counts and percentage shares of the kept values.

    With more than ``max_categories`` distinct values only the ``top_n``
    most frequent are kept; shares are over the kept rows only.
    """
    v = _text(df, col)
    freqs = df.select(v.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("count")
    )
    # Only the first max_categories + 1 values are needed to tell whether
    # there are too many; the result size is bounded either way.
    probe = freqs.orderBy(F.col("count").desc(), F.col("value").asc()).limit(max_categories + 1)
    kept = probe.limit(top_n) if probe.count() > max_categories else probe
    return kept.select(
        "value", "count", (F.lit(100.0) * F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share")
    )


def _top_groups(df: DataFrame, by: str, k: int | None) -> DataFrame:
    sizes = df.groupBy("group").agg(F.count(F.lit(1)).alias("_size"))
    if k is None:
        return sizes.select("group")
    return sizes.orderBy(F.col("_size").desc(), F.col("group").asc()).limit(k).select("group")


def box_fences(
    df: DataFrame, value: str, by: str | None = None, k: int | None = 10, keep: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rows ``(group, v, _keep0, ...)`` of the kept groups, and per-group
    quartiles and Tukey fences.  Groups are the ``k`` largest (ties: value)."""
    g = _text(df, by) if by is not None else F.lit(None).cast("string")
    extra = [col_ref(c).alias(f"_keep{i}") for i, c in enumerate(keep or [])]
    rows = df.select(g.alias("group"), _num(df, value).alias("v"), *extra).where(F.col("v").isNotNull())
    if by is not None:
        rows = rows.where(F.col("group").isNotNull())
        kept = _top_groups(rows, by, k)
        # At most k groups: a bounded broadcast.
        rows = rows.join(F.broadcast(kept) if k is not None else kept, "group", "left_semi")
    q = exact_quantiles(rows.select("group", "v"), ["group"], [0.25, 0.5, 0.75])
    fences = q.select(
        "group",
        F.col("m").alias("count"),
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        (F.col("q0") - 1.5 * (F.col("q2") - F.col("q0"))).alias("_lo_fence"),
        (F.col("q2") + 1.5 * (F.col("q2") - F.col("q0"))).alias("_hi_fence"),
    )
    return rows, fences


def _box(
    df: DataFrame, value: str, by: str | None, k: int | None, keep: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Kept rows and per-group box statistics, computed once."""
    rows, fences = box_fences(df, value, by, k, keep)
    f = fences.withColumnRenamed("group", "_g")
    # With a group limit the fences are at most k rows: a bounded broadcast.
    f = F.broadcast(f) if k is not None or by is None else f
    joined = rows.select("group", "v").join(f, F.col("group").eqNullSafe(F.col("_g")))
    w = joined.groupBy("_g").agg(
        F.min(F.when(F.col("v") >= F.col("_lo_fence"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi_fence"), F.col("v"))).alias("upper_whisker"),
        F.count_if(F.col("v") < F.col("_lo_fence")).alias("_below"),
        F.count_if(F.col("v") > F.col("_hi_fence")).alias("_above"),
        F.first("count").alias("count"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
    )
    # Values outside the whiskers are exactly those outside the fences: the
    # whiskers are the extreme values inside them.
    stats = w.select(
        F.col("_g").alias("group"),
        F.col("count").cast("bigint").alias("count"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        (F.col("_below") + F.col("_above")).cast("bigint").alias("outliers"),
    )
    return rows, stats


def box_stats(df: DataFrame, value: str, by: str | None = None, k: int | None = 10) -> DataFrame:
    """Per group: count, quartiles, whiskers at the furthest values within
    1.5 IQR of the box, and the number of values outside the whiskers."""
    return _box(df, value, by, k)[1]


def box_outliers(
    df: DataFrame, value: str, by: str | None = None, k: int | None = 10, keep: list[str] | None = None
) -> DataFrame:
    """The rows of kept groups whose value lies beyond the whiskers."""
    keep = keep or []
    rows, stats = _box(df, value, by, k, keep)
    whiskers = stats.select(F.col("group").alias("_g"), "lower_whisker", "upper_whisker")
    whiskers = F.broadcast(whiskers) if k is not None or by is None else whiskers
    joined = rows.join(whiskers, F.col("group").eqNullSafe(F.col("_g")))
    return joined.where((F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker"))).select(
        "group", *[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], F.col("v").alias(value)
    )


def crosstab_pct(df: DataFrame, row: str, col: str, k: int = 8) -> DataFrame:
    """Row-percentage contingency table of the ``k`` most frequent values of
    each side (ranked over all rows), zero-filled."""
    spark = df.sparkSession
    rv = _text(df, row)
    cv = _text(df, col)
    base = df.select(rv.alias("row_value"), cv.alias("col_value"))

    def top(c: str) -> list[str]:
        freqs = base.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        return [r[0] for r in freqs.orderBy(F.col("n").desc(), F.col(c).asc()).limit(k).collect()]

    rows_kept, cols_kept = top("row_value"), top("col_value")
    grid = spark.createDataFrame(
        [(a, b) for a in rows_kept for b in cols_kept], "row_value string, col_value string"
    )
    counts = (
        base.where(F.col("row_value").isin(rows_kept) & F.col("col_value").isin(cols_kept))
        .groupBy("row_value", "col_value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    out = grid.join(counts, ["row_value", "col_value"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    )
    total = F.sum("count").over(Window.partitionBy("row_value"))
    return out.select("row_value", "col_value", "count", F.when(total > 0, 100.0 * F.col("count") / total).alias("pct"))


def time_series(df: DataFrame, time: str, value: str, max_points: int = 100) -> DataFrame:
    """Daily mean of ``value`` from the first to the last day, empty days NULL.

    With at most ``max_points`` distinct times the raw points come back
    instead, as ``(time, value)`` in time order.
    """
    t = col_ref(time).cast("timestamp_ntz")
    base = df.select(t.alias("t"), _num(df, value).alias("y")).where(F.col("t").isNotNull())
    distinct_times = base.select("t").distinct().limit(max_points + 1).count()
    if distinct_times <= max_points:
        return base.orderBy("t").select(F.col("t").alias("time"), F.col("y").alias("value"))
    daily = base.groupBy(F.to_date("t").alias("day")).agg(F.avg("y").alias("mean"))
    span = base.agg(F.to_date(F.min("t")).alias("lo"), F.to_date(F.max("t")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    return days.join(daily, "day", "left").select("day", "mean")


def monthly_counts(df: DataFrame, time: str) -> DataFrame:
    """Rows per calendar month (``yyyy-MM``); empty months are absent."""
    t = col_ref(time).cast("timestamp_ntz")
    return (
        df.select(F.date_format(t, "yyyy-MM").alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def scatter_points(
    df: DataFrame, x: str, y: str, color: str | None = None, z: str | None = None, size: str | None = None
) -> DataFrame:
    """Points where both ``x`` and ``y`` (and ``z``) are present."""
    cols = [_num(df, x).alias("x"), _num(df, y).alias("y")]
    if z is not None:
        cols.append(_num(df, z).alias("z"))
    cols.append((_text(df, color) if color is not None else F.lit(None).cast("string")).alias("color"))
    if size is not None:
        cols.append(_num(df, size).alias("size"))
    out = df.select(*cols).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    if z is not None:
        out = out.where(F.col("z").isNotNull())
    return out


def pair_points(df: DataFrame, columns: list[str], color: str | None = None) -> DataFrame:
    """Points for every ordered pair of different columns."""
    c = (_text(df, color) if color is not None else F.lit(None).cast("string")).alias("_color")
    base = df.select(*[_num(df, n).alias(f"_v{i}") for i, n in enumerate(columns)], c)
    pairs = [
        F.struct(
            F.lit(a).alias("x_name"),
            F.lit(b).alias("y_name"),
            F.col(f"_v{i}").alias("x"),
            F.col(f"_v{j}").alias("y"),
            F.col("_color").alias("color"),
        )
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
        if i != j
    ]
    return base.select(F.inline(F.array(*pairs))).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def line_series(df: DataFrame, x: str, ys: list[str], color: str | None = None) -> DataFrame:
    """One row per input row and y column: x, series name, y (gaps as NULL)."""
    structs = [
        F.struct(
            col_ref(x).alias("x"),
            F.lit(name).alias("series"),
            _num(df, name).alias("y"),
            *([_text(df, color).alias("color")] if color is not None else []),
        )
        for name in ys
    ]
    return df.select(F.inline(F.array(*structs)))


def index_series(df: DataFrame, y: str, order_by: list[str]) -> DataFrame:
    """``y`` against its 0-based row position in ``order_by`` order."""
    base = df.select(*[col_ref(c) for c in order_by], _num(df, y).alias("_y"))
    ranked = row_positions(base, [col_ref(c).asc() for c in order_by])
    return ranked.select(F.col("_position").alias("position"), F.col("_y").alias("y"))
