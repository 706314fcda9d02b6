"""Guarantee credit terms and exact, order-independent monetary aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of the bill that is credited when a guaranteed shipment is late.
CREDIT_SHARE = 0.5

# Bills are whole cents, so credits are whole half-cents.
_UNITS_PER_DOLLAR = 200


def credit_for(billed_amount: Column) -> Column:
    """Return the unrounded credit owed on a bill if the guarantee is breached."""
    return billed_amount.cast("double") * CREDIT_SHARE


def to_units(amount: Column) -> Column:
    """Convert an amount to whole half-cents, which sum without floating-point error."""
    return F.rint(amount.cast("double") * _UNITS_PER_DOLLAR)


def from_units(units: Column) -> Column:
    """Convert a sum of ``to_units`` values back to dollars, treating a null (empty) sum as 0."""
    return F.coalesce(units, F.lit(0.0)) / _UNITS_PER_DOLLAR


def total(amount: Column | str) -> Column:
    """Sum bills or credits, ignoring nulls and returning 0 if there are no values.

    The sum is exact, so offsetting amounts give exactly 0 regardless of partitioning. Forecast
    error metrics divide by these totals and rely on that.
    """
    return from_units(
        F.sum(to_units(F.col(amount) if isinstance(amount, str) else amount))
    )
