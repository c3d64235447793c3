"""Type tests and null-safe column expressions.

Column names may hold dots, spaces or backticks, so every reference goes
through :func:`col_ref`, which quotes the name for Spark's parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark types whose values take part in numeric statistics.
NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def col_ref(name: str) -> Column:
    """A column reference that survives dots, spaces and backticks in names."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_boolean(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.BooleanType)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def is_datetime_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType))


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def nan_to_null(c: Column, dtype: T.DataType) -> Column:
    """Turn float NaN into NULL; other types pass through unchanged."""
    if is_floating(dtype):
        return F.when(~F.isnan(c), c)
    return c


def epoch_micros(c: Column, dtype: T.DataType | None = None) -> Column:
    """Microseconds since 1970-01-01 00:00.  A time without zone is counted
    on its own wall clock, so the session time zone (and its daylight-saving
    shifts) never changes the result."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz"))


def numeric_value(name: str, dtype: T.DataType) -> Column:
    """The column as double for statistics: NaN is NULL, booleans are 0/1,
    times are epoch seconds, text is parsed when it is a number, anything
    else is NULL."""
    c = col_ref(name)
    if is_boolean(dtype):
        return c.cast("double")
    if is_numeric(dtype):
        return nan_to_null(c, dtype).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return (epoch_micros(c, dtype) / 1e6).cast("double")
    if isinstance(dtype, T.DateType):
        return (F.unix_date(c) * 86400.0).cast("double")
    if is_string(dtype):
        # The cast alone would also read "1d" and "NaN".
        return F.when(F.trim(c).rlike(DECIMAL), c.try_cast("double"))
    return F.lit(None).cast("double")


def value_as_text(name: str, dtype: T.DataType) -> Column:
    """The value as a string, NaN as NULL, booleans as ``true``/``false``."""
    c = nan_to_null(col_ref(name), dtype)
    return c.cast("string")


def normalized(df, columns: list[str] | None = None):
    """Project ``df`` with NaN turned into NULL in every float column."""
    fields = df.schema.fields
    names = set(columns) if columns is not None else None
    return df.select(
        [
            nan_to_null(col_ref(f.name), f.dataType).alias(f.name)
            if names is None or f.name in names
            else col_ref(f.name)
            for f in fields
        ]
    )
