"""Column expressions shared by the operators."""

from tablescope.functions.columns import (
    NUMERIC_TYPES,
    col_ref,
    is_boolean,
    is_datetime_type,
    is_numeric,
    is_string,
    nan_to_null,
    numeric_value,
)
from tablescope.functions.parsing import (
    NA_TOKENS,
    DATE_SHAPE_PATTERNS,
    is_decimal_number,
    is_integer_number,
    parse_date_loose,
)

__all__ = [
    "NUMERIC_TYPES",
    "NA_TOKENS",
    "DATE_SHAPE_PATTERNS",
    "col_ref",
    "is_boolean",
    "is_datetime_type",
    "is_numeric",
    "is_string",
    "nan_to_null",
    "numeric_value",
    "is_decimal_number",
    "is_integer_number",
    "parse_date_loose",
]
