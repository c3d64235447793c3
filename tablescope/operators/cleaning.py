"""Cleaning: gap filling, type conversion and outlier capping.

Each step is one aggregate over the columns it judges (a few scalars per
column come back to the driver: a median, a mode, two fences, a decision)
followed by one projection over the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import col_ref, is_boolean, is_datetime_type, is_numeric, is_string, nan_to_null
from tablescope.functions.parsing import (
    is_decimal_number,
    looks_like_date,
    name_hints_date,
    parse_date_loose,
)
from tablescope.operators.concurrent import run_together
from tablescope.operators.quantiles import approx_quantiles, exact_quantiles
from tablescope.operators.rows import dealt_rows

#: First rows of a table, for each value wanted, that are searched for the first values of all columns.
FIRST_ROWS = 10


def _numeric_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if is_numeric(f.dataType)]


def missing_shares(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Percentage of NULL (or NaN) values per column, in one aggregate."""
    return {c: f["missing_pct"] for c, f in column_facts(df, columns).items()}


def column_facts(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Missing share and a sketch of the distinct count per column, from one
    aggregate.  The sketch only sizes buffers; it never decides a result."""
    if not columns:
        return {}
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        v = nan_to_null(col_ref(c), types[c])
        aggs += [F.count_if(v.isNull()).alias(f"m{i}"), F.approx_count_distinct(v, 0.05).alias(f"d{i}")]
    row = df.agg(*aggs).collect()[0]
    n = row["_n"]
    return {
        c: {"missing_pct": (100.0 * row[f"m{i}"] / n if n else None), "ndv_estimate": row[f"d{i}"]}
        for i, c in enumerate(columns)
    }


def _gated(shares: dict[str, float], max_missing_pct: float) -> list[str]:
    return [c for c, p in shares.items() if p is not None and 0 < p < max_missing_pct]


def _distinct_hint(facts: dict[str, dict], columns: list[str]) -> int | None:
    """A safe upper guess of the largest distinct count, for buffer sizing."""
    known = [facts[c]["ndv_estimate"] for c in columns if c in facts]
    if not known or None in known:
        return None
    return int(max(known) * 1.2) + 10


def _long_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), nan_to_null(col_ref(c), types[c]).cast("double").alias("v"))
                    for c in columns
                ]
            )
        )
    )


def median_fill_values(
    df: DataFrame, max_missing_pct: float = 30.0, approx: bool = False, facts: dict | None = None
) -> dict[str, float]:
    """Median per numeric column whose missing share is in (0, max)."""
    cols = [f.name for f in _numeric_fields(df)]
    facts = facts if facts is not None else column_facts(df, cols)
    chosen = _gated({c: facts[c]["missing_pct"] for c in cols if c in facts}, max_missing_pct)
    if not chosen:
        return {}
    long = _long_numbers(df, chosen)
    q = (
        approx_quantiles(long, ["column"], [0.5])
        if approx
        else exact_quantiles(long, ["column"], [0.5], max_distinct=_distinct_hint(facts, chosen))
    )
    return {r["column"]: r["q0"] for r in q.collect()}


def impute_median(df: DataFrame, max_missing_pct: float = 30.0, fills: dict | None = None) -> DataFrame:
    """Fill NULLs of numeric columns with 0 < missing% < ``max_missing_pct``
    with the exact median; filled columns become double."""
    fills = median_fill_values(df, max_missing_pct) if fills is None else fills
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            v = nan_to_null(col_ref(c), types[c]).cast("double")
            out.append(F.coalesce(v, F.lit(float(fills[c]))).alias(c))
        else:
            out.append(col_ref(c))
    return df.select(*out)


def _mode_types(dtype: T.DataType) -> bool:
    return is_string(dtype) or is_boolean(dtype) or is_datetime_type(dtype)


def mode_fill_values(
    df: DataFrame, max_missing_pct: float = 30.0, columns: list[str] | None = None, facts: dict | None = None
) -> dict:
    """Most frequent value (smallest on ties) per non-numeric column whose
    missing share is in (0, max).

    All chosen columns share one job: values are unpivoted as text (which
    casts back to the column type exactly and sorts like it), counted with
    a partial aggregate, and the winner per column is a ``min_by``.
    """
    cols = columns if columns is not None else [f.name for f in df.schema.fields if _mode_types(f.dataType)]
    facts = facts if facts is not None else column_facts(df, cols)
    chosen = _gated({c: facts[c]["missing_pct"] for c in cols if c in facts}, max_missing_pct)
    if not chosen:
        return {}
    long = dealt_rows(df.select(*[col_ref(c) for c in chosen])).select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), col_ref(c).cast("string").alias("v")) for c in chosen])
        )
    ).where(F.col("v").isNotNull())
    counts = long.groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column").agg(
        F.min_by("v", F.struct((-F.col("n")).alias("a"), F.col("v").alias("b"))).alias("mode")
    )
    types = {f.name: f.dataType for f in df.schema.fields}
    fills = {}
    for r in best.collect():
        fills[r["column"]] = r["mode"]
    # Cast the texts back to each column's type on the driver-side literal.
    return {c: (v, types[c]) for c, v in fills.items()}


def impute_mode(df: DataFrame, max_missing_pct: float = 30.0, fills: dict | None = None, columns=None) -> DataFrame:
    """Fill NULLs of string, timestamp and boolean columns with
    0 < missing% < ``max_missing_pct`` with their mode; types unchanged."""
    fills = mode_fill_values(df, max_missing_pct, columns) if fills is None else fills
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            value = fills[c][0] if isinstance(fills[c], tuple) else fills[c]
            out.append(F.coalesce(col_ref(c), F.lit(value).cast(types[c])).alias(c))
        else:
            out.append(col_ref(c))
    return df.select(*out)


def outlier_fences(
    df: DataFrame,
    columns: list[str] | None = None,
    k: float = 1.5,
    approx: bool = False,
    max_distinct: int | None = None,
) -> dict[str, tuple[float, float]]:
    """Tukey fences (Q1 - k IQR, Q3 + k IQR) per numeric column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = columns if columns is not None else [f.name for f in _numeric_fields(df)]
    cols = [c for c in cols if is_numeric(types[c])]
    if not cols:
        return {}
    long = _long_numbers(df, cols)
    if approx:
        q = approx_quantiles(long, ["column"], [0.25, 0.75])
    else:
        if max_distinct is None:
            max_distinct = _distinct_hint(column_facts(df, cols), cols)
        q = exact_quantiles(long, ["column"], [0.25, 0.75], max_distinct=max_distinct)
    fences = {}
    for r in q.collect():
        q1, q3 = r["q0"], r["q1"]
        if q1 is None or q3 is None:
            continue
        iqr = q3 - q1
        fences[r["column"]] = (q1 - k * iqr, q3 + k * iqr)
    return {c: fences.get(c) for c in cols}


def clip_outliers(
    df: DataFrame,
    columns: list[str] | None = None,
    k: float = 1.5,
    approx: bool = False,
    fences: dict | None = None,
) -> DataFrame:
    """Cap every numeric column to its Tukey fences.

    Rows and NULLs are kept, NaN becomes NULL, and the capped columns become
    double (ids and 0/1 flags included).
    """
    fences = outlier_fences(df, columns, k, approx) if fences is None else fences
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        if c in fences:
            v = nan_to_null(col_ref(c), types[c]).cast("double")
            fence = fences[c]
            if fence is not None:
                lo, hi = F.lit(float(fence[0])), F.lit(float(fence[1]))
                v = F.when(v < lo, lo).when(v > hi, hi).otherwise(v)
            out.append(v.alias(c))
        else:
            out.append(col_ref(c))
    return df.select(*out)


def first_values(df: DataFrame, columns: list[str], order_by: list[str], k: int = 10) -> DataFrame:
    """``(column, rank, value)``: the first ``k`` non-null values per column in
    ``order_by`` order.

    The first rows of the table hold them for most columns.  Columns with more
    gaps are searched on their own.  Either way a task keeps a few rows and
    sorts nothing, however many it reads.
    """
    keys = [col_ref(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    order = [F.col(f"_o{i}") for i in range(len(order_by))]

    def first_rows(rows: DataFrame, n: int) -> DataFrame:
        return rows.orderBy(*order).limit(n).drop(*[f"_o{i}" for i in range(len(order_by))])

    texts = [col_ref(c).cast("string").alias(f"_v{i}") for i, c in enumerate(columns)]
    head = first_rows(df.select(*keys, *texts), FIRST_ROWS * k).collect() if columns else []
    found = {c: [r[i] for r in head if r[i] is not None][:k] for i, c in enumerate(columns)}
    if len(head) == FIRST_ROWS * k:
        rest = [
            first_rows(df.select(*keys, F.lit(c).alias("column"), text.alias("value")).where(F.col("value").isNotNull()), k)
            for c, text in zip(columns, texts)
            if len(found[c]) < k
        ]
        if rest:
            found |= {c: [] for c in columns if len(found[c]) < k}
            for r in reduce(DataFrame.unionByName, rest).collect():
                found[r["column"]].append(r["value"])
    ranked = [(c, rank, value) for c, values in found.items() for rank, value in enumerate(values, 1)]
    return df.sparkSession.createDataFrame(ranked, "column string, rank int, value string")


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType)]


def _position_frame(df: DataFrame, columns: list[str]) -> DataFrame:
    pos = {c: i for i, c in enumerate(df.columns)}
    return df.sparkSession.createDataFrame([(c, pos[c]) for c in columns], "column string, position int")


def _counts_long(df: DataFrame, columns: list[str], exprs: dict[str, callable]) -> DataFrame:
    """One aggregate over all ``columns`` computing each named expression;
    returned as one row per column."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        for name, fn in exprs.items():
            aggs.append(fn(col_ref(c)).alias(f"{name}_{i}"))
    row = df.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col("_n").alias("n"),
                        *[F.col(f"{name}_{i}").alias(name) for name in exprs],
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def parse_dates_by_hint_report(df: DataFrame, order_by: list[str], columns: list[str] | None = None) -> DataFrame:
    """Which string columns look like dates, by name or by their first values.

    by_name: the lower-cased name holds date, time, day, month or year.
    by_values: over 80% of the first 10 non-null values have a date shape.
    converted: a hint and at least half of the non-null values parse.
    """
    cols = columns if columns is not None else _string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [],
            "column string, position int, by_name boolean, by_values boolean, converted boolean, "
            "non_null_before bigint, non_null_after bigint",
        )
    sample = first_values(df, cols, order_by).groupBy("column").agg(
        F.count(F.lit(1)).alias("k"), F.count_if(looks_like_date(F.col("value"))).alias("shaped")
    )
    counts = _counts_long(
        df,
        cols,
        {
            "nn": lambda c: F.count(c),
            "parsed": lambda c: F.count(parse_date_loose(c)),
        },
    )
    names = df.sparkSession.createDataFrame(
        [(c, i, name_hints_date(c)) for c, i in zip(cols, [df.columns.index(c) for c in cols])],
        "column string, position int, hint boolean",
    )
    j = names.join(counts, "column").join(sample, "column", "left")
    by_name = F.col("hint") & (F.col("nn") > 0)
    by_values = F.coalesce((F.col("k") > 0) & (F.col("shaped") > 0.8 * F.col("k")), F.lit(False))
    converted = (by_name | by_values) & (F.col("parsed") >= 0.5 * F.col("nn")) & (F.col("nn") > 0)
    return j.select(
        "column",
        "position",
        by_name.alias("by_name"),
        by_values.alias("by_values"),
        converted.alias("converted"),
        F.col("nn").cast("bigint").alias("non_null_before"),
        F.when(converted, F.col("parsed")).otherwise(F.col("nn")).cast("bigint").alias("non_null_after"),
    ).orderBy("position")


def parse_dates_by_hint(df: DataFrame, order_by: list[str], report: DataFrame | None = None) -> DataFrame:
    """Convert the columns the hint report marks to timestamps (failures NULL)."""
    report = report if report is not None else parse_dates_by_hint_report(df, order_by)
    chosen = {r["column"] for r in report.where("converted").select("column").collect()}
    return df.select(*[parse_date_loose(col_ref(c)).alias(c) if c in chosen else col_ref(c) for c in df.columns])


def parse_dates_by_sample_report(
    df: DataFrame, order_by: list[str], columns: list[str] | None = None, min_parsed: int = 7
) -> DataFrame:
    """Per string column: how many of its first 10 non-null values parse as
    dates; ``converted`` when at least ``min_parsed`` do (an absolute count)."""
    cols = columns if columns is not None else _string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [],
            "column string, position int, parsed_in_sample int, converted boolean, "
            "non_null_before bigint, non_null_after bigint",
        )
    sample = first_values(df, cols, order_by).groupBy("column").agg(
        F.count(parse_date_loose(F.col("value"))).alias("ps")
    )
    counts = _counts_long(df, cols, {"nn": lambda c: F.count(c), "parsed": lambda c: F.count(parse_date_loose(c))})
    j = _position_frame(df, cols).join(counts, "column").join(sample, "column", "left")
    ps = F.coalesce(F.col("ps"), F.lit(0)).cast("int")
    converted = ps >= min_parsed
    return j.select(
        "column",
        "position",
        ps.alias("parsed_in_sample"),
        converted.alias("converted"),
        F.col("nn").cast("bigint").alias("non_null_before"),
        F.when(converted, F.col("parsed")).otherwise(F.col("nn")).cast("bigint").alias("non_null_after"),
    ).orderBy("position")


def parse_dates_by_sample(
    df: DataFrame, order_by: list[str], report: DataFrame | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Convert string columns the sample report marks to dates (failures NULL)."""
    report = report if report is not None else parse_dates_by_sample_report(df, order_by, columns)
    chosen = {r["column"] for r in report.where("converted").select("column").collect()}
    return df.select(
        *[F.to_date(parse_date_loose(col_ref(c))).alias(c) if c in chosen else col_ref(c) for c in df.columns]
    )


def coerce_numeric_report(df: DataFrame, min_ratio: float = 0.7, columns: list[str] | None = None) -> DataFrame:
    """Per string column: how many non-null values are decimal numbers;
    ``converted`` when more than ``min_ratio`` of them are."""
    cols = columns if columns is not None else _string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [],
            "column string, position int, non_null_before bigint, parsed bigint, converted boolean, "
            "non_null_after bigint, sum_after double",
        )
    counts = _counts_long(
        df,
        cols,
        {
            "nn": lambda c: F.count(c),
            "parsed": lambda c: F.count_if(is_decimal_number(c, allow_spaces=True)),
            "total": lambda c: F.sum(F.when(is_decimal_number(c, allow_spaces=True), F.trim(c).cast("double"))),
        },
    )
    j = _position_frame(df, cols).join(counts, "column")
    converted = F.col("parsed") > min_ratio * F.col("nn")
    return j.select(
        "column",
        "position",
        F.col("nn").cast("bigint").alias("non_null_before"),
        F.col("parsed").cast("bigint").alias("parsed"),
        converted.alias("converted"),
        F.when(converted, F.col("parsed")).otherwise(F.col("nn")).cast("bigint").alias("non_null_after"),
        F.when(converted, F.col("total")).alias("sum_after"),
    ).orderBy("position")


def to_number(c: Column) -> Column:
    return F.when(is_decimal_number(c, allow_spaces=True), F.trim(c).cast("double"))


def coerce_numeric(df: DataFrame, min_ratio: float = 0.7, report: DataFrame | None = None) -> DataFrame:
    """Convert the columns the report marks to double (failures NULL)."""
    report = report if report is not None else coerce_numeric_report(df, min_ratio)
    chosen = {r["column"] for r in report.where("converted").select("column").collect()}
    return df.select(*[to_number(col_ref(c)).alias(c) if c in chosen else col_ref(c) for c in df.columns])


def tag_categoricals_report(df: DataFrame, columns: list[str] | None = None, max_ndv: int = 50, share: float = 0.2) -> DataFrame:
    """Per string column: exact distinct count and whether it is a category
    (ndv < min(max_ndv, share x n))."""
    cols = columns if columns is not None else _string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, position int, ndv bigint, tagged boolean")
    counts = _counts_long(df, cols, {"ndv": lambda c: F.count_distinct(c)})
    j = _position_frame(df, cols).join(counts, "column")
    return j.select(
        "column",
        "position",
        F.col("ndv").cast("bigint").alias("ndv"),
        (F.col("ndv") < F.least(F.lit(float(max_ndv)), share * F.col("n"))).alias("tagged"),
    ).orderBy("position")


CATEGORY_TAG = "tablescope.category"


def tag_categoricals(df: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Mark category columns with field metadata; values are unchanged."""
    report = report if report is not None else tag_categoricals_report(df)
    chosen = {r["column"] for r in report.where("tagged").select("column").collect()}
    return df.select(
        *[col_ref(c).alias(c, metadata={CATEGORY_TAG: True}) if c in chosen else col_ref(c) for c in df.columns]
    )


def clean(
    df: DataFrame,
    order_by: list[str],
    missing: bool = True,
    dates: bool = True,
    outliers: bool = True,
    approx: bool = False,
    protected: list[str] | None = None,
) -> DataFrame:
    """Clean a typed table: median and mode filling (both judged on the input),
    date conversion of string columns by sample, then outlier capping.
    ``protected`` columns (keys) are left as they are."""
    keep = set(protected or [])
    out = df
    facts = column_facts(df, [c for c in df.columns if c not in keep])
    if missing:
        data = df.drop(*keep)
        med, modes = run_together(
            lambda: median_fill_values(data, approx=approx, facts=facts),
            lambda: mode_fill_values(data, facts=facts),
        )
        out = impute_mode(impute_median(out, fills=med), fills=modes)
    # Date conversion touches only string columns and capping only numeric
    # ones, so their two decisions are taken side by side.
    strings = [c for c in _string_columns(out) if c not in keep] if dates else []
    numeric = [f.name for f in _numeric_fields(out) if f.name not in keep] if outliers else []
    hint = _distinct_hint(facts, numeric)
    filled = out
    chosen, fences = run_together(
        lambda: sample_date_columns(filled, order_by, strings),
        lambda: outlier_fences(filled, numeric, approx=approx, max_distinct=hint) if numeric else {},
    )
    if chosen:
        out = out.select(
            *[F.to_date(parse_date_loose(col_ref(c))).alias(c) if c in chosen else col_ref(c) for c in out.columns]
        )
    if outliers:
        out = clip_outliers(out, fences=fences)
    return out


def sample_date_columns(df: DataFrame, order_by: list[str], columns: list[str], min_parsed: int = 7) -> set[str]:
    """String columns with at least ``min_parsed`` of their first 10 non-null
    values parsing as dates; only the samples are read back."""
    if not columns:
        return set()
    sample = first_values(df, columns, order_by).groupBy("column").agg(
        F.count(parse_date_loose(F.col("value"))).alias("ps")
    )
    return {r["column"] for r in sample.where(F.col("ps") >= min_parsed).collect()}


def clean_raw(df: DataFrame, order_by: list[str], protected: list[str] | None = None) -> DataFrame:
    """Clean an all-string table as the upload form does.

    Mode filling first (so numbers get the mode), then per column the first
    of: date conversion by name or look, numeric coercion, category tag;
    then outlier capping of the numeric result.  ``protected`` columns
    (keys) are left alone.
    """
    protected = set(protected or [])
    work = [c for c in _string_columns(df) if c not in protected]
    filled = impute_mode(df, columns=work)
    hints = {r["column"]: r["converted"] for r in parse_dates_by_hint_report(filled, order_by, work).collect()}
    rest = [c for c in work if not hints.get(c)]
    numeric = {r["column"]: r["converted"] for r in coerce_numeric_report(filled, columns=rest).collect()}
    rest2 = [c for c in rest if not numeric.get(c)]
    tags = {r["column"]: r["tagged"] for r in tag_categoricals_report(filled, columns=rest2).collect()} if rest2 else {}
    cols = []
    for c in filled.columns:
        if hints.get(c):
            cols.append(parse_date_loose(col_ref(c)).alias(c))
        elif numeric.get(c):
            cols.append(to_number(col_ref(c)).alias(c))
        elif tags.get(c):
            cols.append(col_ref(c).alias(c, metadata={CATEGORY_TAG: True}))
        else:
            cols.append(col_ref(c))
    typed = filled.select(*cols)
    to_clip = [c for c in numeric if numeric[c]]
    return clip_outliers(typed, columns=to_clip) if to_clip else typed
