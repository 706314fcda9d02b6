"""Reconstruct the history of credit owed from scan ingestion dates.

A credit is owed while its shipment has exactly one valid successful attempt, and that attempt is
late. A success is valid from its ingestion until a second scan with its event id arrives. Running
sums avoid a day-by-day replay: each success adds to a count and a sum of delivery days on arrival,
and is subtracted when retracted. Whenever the count is one, the sum is that success's delivery day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpledge.functions.money import credit_for
from parcelpledge.functions.parsing import parse_date
from parcelpledge.functions.scans import is_attempt, scan_time, succeeded
from parcelpledge.operators import cleaning, keys, liability

# Sentinel epoch days that sort after and before every real date, respectively.
_LAST_DAY, _NEVER_LATE = 10**8, -(10**8)


def credit_ledger(
    shipments: DataFrame, billing: DataFrame, scans: DataFrame
) -> DataFrame:
    """Return an entry for each shipment and day on which its credit changed, with the new balance.

    A ``reversal`` resets the balance to 0. Scans without a parseable ingestion date are posted
    last, with a null date. A shipment's amounts sum to its credit in the final table.
    """
    bookings = cleaning.clean_shipments(shipments).where("is_guaranteed")
    credit_terms = liability.with_bill(bookings, billing).select(
        "shipment_id",
        F.unix_date("promised_delivery_date").alias("promised"),
        credit_for(F.col("total_billed")).alias("credit"),
    )
    window = Window.partitionBy("shipment_id").orderBy("day")
    successes, delivery_day = (
        F.sum(name).over(window) for name in ("successes", "delivered")
    )
    is_owed = (successes == 1) & (delivery_day > F.col("promised"))
    posting_date = F.when(F.col("day") < _LAST_DAY, F.date_from_unix_date("day"))
    return (
        _success_deltas(scans)
        .groupBy("shipment_id", "day")
        .agg(
            F.sum("sign").alias("successes"),
            F.sum(F.col("sign") * F.col("delivered")).alias("delivered"),
        )
        .join(credit_terms.where("credit != 0"), "shipment_id")
        .withColumn("balance", F.when(is_owed, F.col("credit")).otherwise(0.0))
        .withColumn(
            "amount", F.col("balance") - F.lag("balance", default=0.0).over(window)
        )
        .where("amount != 0")
        .select(
            "shipment_id",
            posting_date.alias("posting_date"),
            F.when(F.col("balance") == 0, "reversal")
            .otherwise("credit")
            .alias("entry_type"),
            "amount",
            "balance",
        )
    )


def _success_deltas(scans: DataFrame) -> DataFrame:
    """Emit each success with ``sign`` 1 on the day it became valid, and -1 on any retraction day."""
    delivery_day = _day_number(F.to_date(scan_time()), _NEVER_LATE).alias("delivered")
    events = scans.select(
        "event_id",
        _day_number(parse_date(F.col("ingestion_date")), _LAST_DAY).alias("day"),
        F.when(is_attempt() & succeeded(), F.struct("shipment_id", delivery_day)).alias(
            "success"
        ),
    )
    duplicate_ids = keys.find_duplicate_keys(scans, "event_id")
    unique_successes = duplicate_ids.without(events.where(F.isnotnull("success")))

    window = Window.partitionBy("event_id").orderBy("day")
    retracted = (
        duplicate_ids.only(events)
        .groupBy("event_id", "day")
        .agg(F.count("*").alias("copies"), F.max("success").alias("success"))
        .withColumn("known", F.sum("copies").over(window))
        .withColumn("copied", F.lead("day").over(window))
        .where("known = 1 AND success IS NOT NULL")
        .selectExpr("success.*", "stack(2, day, 1, copied, -1) AS (day, sign)")
    )
    return unique_successes.select("success.*", "day", F.lit(1).alias("sign")).union(
        retracted
    )


def _day_number(date: Column, default: int) -> Column:
    return F.coalesce(F.unix_date(date), F.lit(default))
