"""Strict parsers for string columns.

Spark's casts are lenient: they trim, complete partial dates and accept exponents. Source values are
valid only in their agreed format, so each parser validates the format first and returns null for
anything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    TimestampType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"

# Boolean literals used in database exports.
TRUE_TEXT, FALSE_TEXT = "t", "f"


def cast_if_shaped(text: Column, shape: str, kind: DataType) -> Column:
    return F.when(text.rlike(rf"\A{shape}\z"), text.try_cast(kind))


def parse_timestamp(text: Column, separators: str = "T") -> Column:
    """Parse ``yyyy-MM-dd``, one of ``separators``, and ``HH:mm:ss[.SSSSSS]``; null if invalid."""
    return cast_if_shaped(
        text, f"{_DATE_PATTERN}[{separators}]{_TIME_PATTERN}", TimestampType()
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return cast_if_shaped(text, _DATE_PATTERN, DateType())


def parse_decimal(text: Column, kind: DecimalType) -> Column:
    """Parse a plain, optionally signed decimal that fits ``kind`` after rounding half away from zero."""
    return cast_if_shaped(text, _DECIMAL_PATTERN, kind)


def parse_flag(text: Column) -> Column:
    """Return true for exactly ``t`` and false for anything else, including null."""
    return text.eqNullSafe(TRUE_TEXT)


def format_flag(flag: Column) -> Column:
    """Format a boolean as ``t`` or ``f``, preserving nulls."""
    return F.when(flag, TRUE_TEXT).when(~flag, FALSE_TEXT)


def parse_field(text: Column, kind: DataType) -> Column:
    """Parse an exported CSV field as ``kind``. String fields are returned unchanged."""
    match kind:
        case TimestampType():
            return parse_timestamp(text, separators="T ")
        case DateType():
            return parse_date(text)
        case DecimalType():
            return parse_decimal(text, kind)
        case BooleanType():
            return parse_flag(text)
    return text
