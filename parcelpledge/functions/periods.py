"""Calendar periods.

Rows are grouped by a period's start date, which is cheap to compute and to shuffle. The label is
formatted afterwards, once per group.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


@dataclass(frozen=True)
class Grain:
    """A time grain that divides the year into periods with an equal number of months."""

    name: str
    per_year: int
    label_format: str

    def start(self, date_col: Column | str) -> Column:
        """Truncate a date or timestamp to the first day of its period."""
        return F.trunc(date_col, self.name)

    def label(self, date_col: Column | str) -> Column:
        """Format a date or timestamp as a period label, such as ``2024Q3`` or ``2024-07``."""
        return F.date_format(date_col, self.label_format)


QUARTER = Grain("quarter", 4, "yyyy'Q'Q")
MONTH = Grain("month", 12, "yyyy-MM")
GRAINS = (QUARTER, MONTH)


def month_index(date_col: Column | str) -> Column:
    """Return an index that increments by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def weekday_name(date_col: Column | str) -> Column:
    """Return the English name of a date's weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date_col))
