"""Parsers for common boolean, numeric, date and timestamp formats in files without a schema."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelpledge.functions.parsing import cast_if_shaped, parse_date, parse_timestamp
from parcelpledge.schemas import BOOLEAN, DOUBLE, LONG, TIMESTAMP

# Pattern for slash-separated dates, and ISO replacements in priority order: month-first, day-first.
_SLASH_DATE_PATTERN = r"\A(\d{2})/(\d{2})/(\d{4})"
_ISO_DATE_REPLACEMENTS = ("$3-$1-$2", "$3-$2-$1")


def _parse_any_date_order(text: Column, parser: Callable[[Column], Column]) -> Column:
    candidates = (
        parser(F.regexp_replace(text, _SLASH_DATE_PATTERN, iso))
        for iso in _ISO_DATE_REPLACEMENTS
    )
    return F.when(text.contains("/"), F.coalesce(*candidates)).otherwise(parser(text))


def any_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``MM/dd/yyyy`` date, falling back to ``dd/MM/yyyy``."""
    return _parse_any_date_order(text, parse_date)


def any_timestamp(text: Column) -> Column:
    """Parse an ``any_date`` format, optionally with a space or ``T`` and ``HH:mm[:ss[.fraction]]``."""
    with_seconds = F.when(F.length(text) == 16, F.concat(text, F.lit(":00"))).otherwise(
        text
    )
    timestamp = _parse_any_date_order(
        with_seconds, partial(parse_timestamp, separators="T ")
    )
    return F.coalesce(timestamp, any_date(text).cast(TIMESTAMP))


# Parser for each type, ordered from narrowest to widest. Unparseable values become null.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "boolean": partial(cast_if_shaped, shape="(?i:t|f|true|false)", kind=BOOLEAN),
    "bigint": partial(cast_if_shaped, shape=r"[+-]?\d+", kind=LONG),
    "double": partial(cast_if_shaped, shape=r"[+-]?\d+(?:\.\d+)?", kind=DOUBLE),
    "date": any_date,
    "timestamp": any_timestamp,
    "string": lambda text: text,
}


def infer_narrowest_type(text: Column) -> Column:
    """Return the name of the narrowest type that parses the untrimmed text; null for null input."""
    return F.coalesce(
        *(F.when(parser(text).isNotNull(), dtype) for dtype, parser in PARSERS.items())
    )
