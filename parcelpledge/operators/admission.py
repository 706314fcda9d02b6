"""Validate new rows before they are inserted into the operational tables.

Parquet enforces no keys, so these checks replace database constraints. Each validator returns the
candidates with an ``outcome``: ``inserted``, or the first rejection reason that applies.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.operators import pricing
from parcelpledge.operators.skew import lookup_join
from parcelpledge.schemas import MAX_LENGTHS

INSERTED = "inserted"


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.where(F.col("outcome") == INSERTED)


def _with_exists_flag(ids: DataFrame, existing: DataFrame, flag_col: str) -> DataFrame:
    """Flag the ``ids`` (one row per shipment_id) found in ``existing``; the rest get null.

    The existing table is filtered to these ids first, so a small load never shuffles it.
    """
    existing_ids = existing.select("shipment_id")
    matched = lookup_join(
        existing_ids, ids.select("shipment_id"), "shipment_id", "left_semi"
    ).distinct()
    return ids.join(matched.withColumn(flag_col, F.lit(True)), "shipment_id", "left")


def _exceeds_max_length(df: DataFrame) -> Column:
    constrained_cols = (name for name in MAX_LENGTHS if name in df.columns)
    return reduce(
        operator.or_, (F.length(name) > MAX_LENGTHS[name] for name in constrained_cols)
    )


def validate_import(
    candidates: DataFrame, existing: DataFrame, parents: DataFrame | None = None
) -> DataFrame:
    """Validate historical rows' lengths, primary key and, given ``parents``, foreign key.

    Candidates that share an id are all rejected, as there is no way to tell which is correct.
    """
    ids = candidates.groupBy("shipment_id").agg(F.count("*").alias("claims"))
    ids = _with_exists_flag(ids, existing, "is_stored")
    outcome = (
        F.when(_exceeds_max_length(candidates), "too_long")
        .when(F.col("is_stored"), "exists")
        .when(F.col("claims") > 1, "duplicate")
    )
    if parents is not None:
        ids = _with_exists_flag(ids, parents, "has_parent")
        outcome = outcome.when(F.isnull("has_parent"), "orphaned")
    return lookup_join(candidates, ids, "shipment_id").select(
        *candidates.columns, outcome.otherwise(INSERTED).alias("outcome")
    )


def validate_requests(
    requests: DataFrame,
    existing: DataFrame,
    rate_card: DataFrame,
    fuel_index: DataFrame,
) -> DataFrame:
    """Validate booking requests against ``existing`` shipment ids, adding promised dates and charges.

    Retried requests are deduplicated, and an unused id is assigned to its earliest valid request.
    """
    promised = pricing.with_promised_date(requests.distinct(), rate_card)
    is_valid = F.isnotnull("shipment_id") & F.isnotnull("promised_delivery_date")
    earliest = F.min(F.struct("booking_timestamp", "request_id"))["request_id"]
    ids = (
        promised.where(is_valid)
        .groupBy("shipment_id")
        .agg(earliest.alias("first_request"))
    )
    outcome = (
        F.when(~is_valid, "invalid")
        .when(F.col("is_taken"), "exists")
        .when(F.col("request_id") != F.col("first_request"), "duplicate")
        .otherwise(INSERTED)
    )
    ids = _with_exists_flag(ids, existing, "is_taken")
    validated = lookup_join(promised, ids, "shipment_id", sample_from=requests).select(
        *promised.columns, outcome.alias("outcome")
    )
    return pricing.with_charges(validated, rate_card, fuel_index)
