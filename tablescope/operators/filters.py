"""Row filters.

Each filter builds one boolean ``Column``; callers AND them into a single
``where`` so Catalyst fuses them and pushes what it can into the Parquet
scan.  NULL (and float NaN) never satisfies a comparison, except that
``not equals`` keeps NULL rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import col_ref, is_boolean, is_datetime_type, is_numeric, nan_to_null


def _field(df: DataFrame, name: str) -> T.StructField | None:
    for f in df.schema.fields:
        if f.name == name:
            return f
    return None


def _value(df: DataFrame, name: str) -> Column:
    f = _field(df, name)
    if f is None:
        raise ValueError(f"unknown column: {name!r}")
    return nan_to_null(col_ref(name), f.dataType)


def range_predicate(df: DataFrame, col: str, lo, hi) -> Column:
    v = _value(df, col)
    return v.isNotNull() & (v >= F.lit(lo)) & (v <= F.lit(hi))


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with lo <= col <= hi; NULL and NaN fail."""
    return df.where(range_predicate(df, col, lo, hi))


def compare_predicate(df: DataFrame, col: str, op: str, value) -> Column:
    v = _value(df, col)
    lit = F.lit(value)
    if op == "equals":
        return v.isNotNull() & (v == lit)
    if op == "greater than":
        return v.isNotNull() & (v > lit)
    if op == "less than":
        return v.isNotNull() & (v < lit)
    raise ValueError(f"unknown numeric operator: {op!r}")


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Numeric ``equals``, ``greater than`` or ``less than``; NULL fails."""
    return df.where(compare_predicate(df, col, op, value))


def _typed_literals(df: DataFrame, col: str, values: Iterable) -> list[Column]:
    f = _field(df, col)
    return [F.lit(v).cast(f.dataType) for v in values]


def in_predicate(df: DataFrame, col: str, values: list) -> Column:
    if not values:
        return F.lit(False)
    v = _value(df, col)
    return v.isNotNull() & v.isin(*_typed_literals(df, col, values))


def filter_in(df: DataFrame, col: str, values: list) -> DataFrame:
    """Rows whose value is one of ``values``; an empty list keeps nothing."""
    return df.where(in_predicate(df, col, values))


def equals_predicate(df: DataFrame, col: str, value, negate: bool = False) -> Column:
    v = _value(df, col)
    lit = F.lit(value).cast(_field(df, col).dataType)
    if negate:
        return ~v.eqNullSafe(lit)
    return v.isNotNull() & (v == lit)


def filter_equals(df: DataFrame, col: str, value, negate: bool = False) -> DataFrame:
    """Exact ``equals``; with ``negate`` exact ``not equals``, which keeps NULL."""
    return df.where(equals_predicate(df, col, value, negate))


def contains_predicate(df: DataFrame, col: str, pattern: str) -> Column:
    v = _value(df, col).cast("string")
    return v.isNotNull() & v.rlike(pattern)


def filter_contains(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-sensitive regular-expression search; NULL never matches."""
    return df.where(contains_predicate(df, col, pattern))


def prefix_predicate(df: DataFrame, col: str, prefix: str) -> Column:
    v = _value(df, col).cast("string")
    return v.isNotNull() & v.startswith(F.lit(prefix))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Literal, case-sensitive prefix; NULL never matches."""
    return df.where(prefix_predicate(df, col, prefix))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def date_predicate(df: DataFrame, col: str, op: str, value, value_to=None) -> Column:
    """Calendar-date comparison expressed as half-open timestamp bounds, so
    the predicate pushes down to the scan."""
    f = _field(df, col)
    c = col_ref(col)
    if not is_datetime_type(f.dataType):
        from tablescope.functions.parsing import parse_date_loose

        c = parse_date_loose(c.cast("string"))
    ts = c.cast("timestamp_ntz") if not isinstance(f.dataType, T.TimestampType) else c

    def start(d: dt.date) -> Column:
        return F.lit(dt.datetime(d.year, d.month, d.day)).cast(ts_type)

    ts_type = "timestamp" if isinstance(f.dataType, T.TimestampType) else "timestamp_ntz"
    d0 = _as_date(value)

    def nxt(d: dt.date) -> dt.date:
        return d + dt.timedelta(days=1)

    if op == "equals":
        return (ts >= start(d0)) & (ts < start(nxt(d0)))
    if op == "after":
        return ts >= start(nxt(d0))
    if op == "before":
        return ts < start(d0)
    if op == "between":
        d1 = _as_date(value_to)
        return (ts >= start(d0)) & (ts < start(nxt(d1)))
    raise ValueError(f"unknown date operator: {op!r}")


def filter_date(df: DataFrame, col: str, op: str, value, value_to=None) -> DataFrame:
    """``equals``, ``after``, ``before`` (strict) or inclusive ``between`` on
    the calendar date; NULL fails."""
    return df.where(date_predicate(df, col, op, value, value_to))


def spec_predicate(df: DataFrame, spec: dict) -> Column:
    """AND of a filter dictionary ``{col: {min, max}}`` / ``{col: {values}}``.

    A numeric column needs both ``min`` and ``max`` (inclusive); any other
    column needs a non-empty ``values`` list (exact match).  Other entries and
    unknown columns are ignored.
    """
    pred = F.lit(True)
    for col, entry in (spec or {}).items():
        f = _field(df, col)
        if f is None or not isinstance(entry, dict):
            continue
        if is_numeric(f.dataType):
            lo, hi = entry.get("min"), entry.get("max")
            if _is_number(lo) and _is_number(hi):
                pred = pred & range_predicate(df, col, lo, hi)
        else:
            values = entry.get("values")
            if isinstance(values, list) and values:
                pred = pred & in_predicate(df, col, [str(v) if not is_boolean(f.dataType) else v for v in values])
    return pred


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def filter_by_spec(df: DataFrame, spec: dict) -> DataFrame:
    """Rows passing every applicable entry of a filter dictionary."""
    return df.where(spec_predicate(df, spec))


NUMERIC_OPS = ("equals", "greater than", "less than")
TEXT_OPS = ("equals", "not equals", "contains", "starts with")
DATE_OPS = ("equals", "after", "before")


def rule_predicate(df: DataFrame, rules: list, roles: dict[str, str]) -> Column:
    """AND of ``(column, op, value)`` rules, each read by the column's role.

    numeric: equals / greater than / less than a number; categorical, binary
    and text: equals / not equals / contains / starts with; datetime: equals /
    after / before a ``yyyy-MM-dd`` date.  Rules on unknown or id columns,
    with other operators or unusable values are ignored.
    """
    pred = F.lit(True)
    for rule in rules or []:
        if not isinstance(rule, (list, tuple)) or len(rule) != 3:
            continue
        col, op, value = rule
        if not isinstance(col, str) or _field(df, col) is None:
            continue
        role = roles.get(col)
        if role == "numeric":
            if op in NUMERIC_OPS and _is_number(value):
                pred = pred & compare_predicate(df, col, op, value)
        elif role in ("categorical", "binary", "text"):
            if op not in TEXT_OPS or value is None or isinstance(value, (list, dict)):
                continue
            text = _text_literal(value)
            if op == "equals":
                pred = pred & _text_equals(df, col, text, False)
            elif op == "not equals":
                pred = pred & _text_equals(df, col, text, True)
            elif op == "contains":
                pred = pred & contains_predicate(df, col, text)
            else:
                pred = pred & prefix_predicate(df, col, text)
        elif role == "datetime":
            if op in DATE_OPS and isinstance(value, str):
                try:
                    _as_date(value)
                except ValueError:
                    continue
                pred = pred & date_predicate(df, col, op, value)
    return pred


def _text_literal(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float) and value.is_integer():
        return str(value)
    return str(value)


def _text_equals(df: DataFrame, col: str, text: str, negate: bool) -> Column:
    """Compare the value's text with ``text``; numbers compare numerically."""
    f = _field(df, col)
    v = _value(df, col)
    if is_numeric(f.dataType) or is_boolean(f.dataType):
        lit = F.lit(text).try_cast(f.dataType)
    else:
        lit = F.lit(text)
    if negate:
        return ~v.eqNullSafe(lit)
    return v.isNotNull() & (v == lit)


def filter_by_rules(df: DataFrame, rules: list, roles: dict[str, str]) -> DataFrame:
    """Rows passing every applicable rule."""
    return df.where(rule_predicate(df, rules, roles))


def select_columns(df: DataFrame, roles: dict[str, str], wanted_roles: list[str] | None = None, search: str = "") -> DataFrame:
    """Columns with one of ``wanted_roles`` whose name contains ``search``
    (case-insensitive), in table order."""
    s = search.lower()
    keep = [
        c
        for c in df.columns
        if (wanted_roles is None or roles.get(c) in wanted_roles) and s in c.lower()
    ]
    return df.select(*[col_ref(c) for c in keep])


def filter_summary(df: DataFrame, spec: dict, order_by: list[str], k: int = 10) -> DataFrame:
    """The first ``k`` rows passing a filter dictionary (in ``order_by``
    order) with the matching and the original row counts."""
    pred = spec_predicate(df, spec)
    counts = df.agg(F.count_if(pred).alias("matched"), F.count(F.lit(1)).alias("total")).collect()[0]
    first = df.where(pred).orderBy(*[col_ref(c).asc() for c in order_by]).limit(k)
    return first.select(
        *[col_ref(c) for c in df.columns],
        F.lit(counts["matched"]).cast("bigint").alias("matched_rows"),
        F.lit(counts["total"]).cast("bigint").alias("total_rows"),
    )
