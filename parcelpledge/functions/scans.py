"""Column expressions for interpreting scan events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelpledge.functions.parsing import parse_timestamp

# Scanner event type for a delivery attempt, and its possible results.
DELIVERY_ATTEMPT = "DELIVERY_ATTEMPT"
SUCCESS = "SUCCESS"
NO_ONE_HOME = "FAILED_NO_ONE_HOME"
NO_ACCESS = "FAILED_NO_ACCESS"
REFUSED = "FAILED_REFUSED"
FAILURES = (NO_ONE_HOME, NO_ACCESS, REFUSED)


def scan_time() -> Column:
    """Parse the scan's ``event_timestamp`` as an ISO timestamp; null if invalid."""
    return parse_timestamp(F.col("event_timestamp"))


def is_attempt() -> Column:
    """Return whether the scan is a delivery attempt."""
    return F.col("event_type") == DELIVERY_ATTEMPT


def succeeded() -> Column:
    """Return whether the delivery attempt succeeded."""
    return F.col("attempt_result") == SUCCESS


def fda_score(result: Column) -> Column:
    """Score a first delivery attempt (FDA): 1 for success, 0 for a known failure.

    Any other result scores null, so that a scanner fault isn't counted as a failed delivery.
    """
    return F.when(result == SUCCESS, 1).when(result.isin(*FAILURES), 0)
