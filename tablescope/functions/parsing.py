"""Parsing of text values: missing-value tokens, numbers and dates.

Everything here is a native Spark expression (regular expressions and
``try_make_timestamp_ntz``), so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that readers treat as missing: the default missing-value markers
# of the pandas CSV reader, the empty string first.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Shapes that make a text value look like a date: year first, year last,
# and day, three-letter month, year.
DATE_SHAPE_PATTERNS = [
    r"^\d{4}[-/]\d{1,2}[-/]\d{1,2}$",
    r"^\d{1,2}[-/]\d{1,2}[-/]\d{4}$",
    r"^\d{1,2}[-/]\w{3}[-/]\d{4}$",
]

# Name fragments that mark a column as holding dates.
DATE_NAME_HINTS = ["date", "time", "day", "month", "year"]

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
SPACED_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^[+-]?\d+$"
BOOLEAN_PATTERN = r"^(?i)(true|false)$"

_TIME = r"(?: (\d{2}):(\d{2}):(\d{2}))?"
_YMD = r"^(\d{4})-(\d{1,2})-(\d{1,2})" + _TIME + "$"
_NUMERIC_DMY = r"^(\d{1,2})-(\d{1,2})-(\d{4})" + _TIME + "$"
_NAMED_MONTH = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})" + _TIME + "$"


def is_decimal_number(c: Column, allow_spaces: bool = False) -> Column:
    """True when the text is a plain decimal number (sign, point, exponent)."""
    return c.rlike(SPACED_DECIMAL_PATTERN if allow_spaces else DECIMAL_PATTERN)


def is_integer_number(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN)


def to_double_checked(c: Column, allow_spaces: bool = False) -> Column:
    """The text as double when it is a decimal number, else NULL."""
    return F.when(is_decimal_number(c, allow_spaces), F.trim(c).cast("double"))


def _group(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx)


def _int_group(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).cast("int")


def _time_parts(s: Column, pattern: str, first: int):
    h = F.coalesce(F.nullif(_group(s, pattern, first), F.lit("")).cast("int"), F.lit(0))
    m = F.coalesce(F.nullif(_group(s, pattern, first + 1), F.lit("")).cast("int"), F.lit(0))
    sec = F.coalesce(F.nullif(_group(s, pattern, first + 2), F.lit("")).cast("int"), F.lit(0))
    return h, m, sec


def parse_date_loose(c: Column) -> Column:
    """Parse text as a timestamp by trying a fixed list of layouts in order.

    After ``/`` becomes ``-``: ``yyyy-M-d``, ``M-d-yyyy``, ``d-M-yyyy`` and
    ``d-MMM-yyyy`` (English month abbreviations in any case), each optionally
    followed by `` HH:mm:ss``.  The first layout that gives a valid calendar
    time wins; text that fits none gives NULL.
    """
    s = F.regexp_replace(c, "/", "-")
    h1, m1, s1 = _time_parts(s, _YMD, 4)
    ymd = F.when(
        s.rlike(_YMD),
        F.try_make_timestamp_ntz(
            _int_group(s, _YMD, 1), _int_group(s, _YMD, 2), _int_group(s, _YMD, 3), h1, m1, s1
        ),
    )
    h2, m2, s2 = _time_parts(s, _NUMERIC_DMY, 4)
    a = _int_group(s, _NUMERIC_DMY, 1)
    b = _int_group(s, _NUMERIC_DMY, 2)
    y = _int_group(s, _NUMERIC_DMY, 3)
    mdy = F.when(s.rlike(_NUMERIC_DMY), F.try_make_timestamp_ntz(y, a, b, h2, m2, s2))
    dmy = F.when(s.rlike(_NUMERIC_DMY), F.try_make_timestamp_ntz(y, b, a, h2, m2, s2))
    h3, m3, s3 = _time_parts(s, _NAMED_MONTH, 4)
    month_no = F.array_position(
        F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(_group(s, _NAMED_MONTH, 2))
    ).cast("int")
    named = F.when(
        s.rlike(_NAMED_MONTH) & (month_no > 0),
        F.try_make_timestamp_ntz(
            _int_group(s, _NAMED_MONTH, 3), month_no, _int_group(s, _NAMED_MONTH, 1), h3, m3, s3
        ),
    )
    return F.coalesce(ymd, mdy, dmy, named)


def looks_like_date(c: Column) -> Column:
    """True when the text has one of the date shapes."""
    cond = None
    for p in DATE_SHAPE_PATTERNS:
        cond = c.rlike(p) if cond is None else (cond | c.rlike(p))
    return cond


def name_hints_date(name: str) -> bool:
    lower = name.lower()
    return any(h in lower for h in DATE_NAME_HINTS)


def null_na_tokens(c: Column) -> Column:
    """NULL for a missing-value token, else the text unchanged."""
    return F.when(~c.isin(*NA_TOKENS), c)
