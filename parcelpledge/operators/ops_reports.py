"""Operations reports on first delivery attempt (FDA) rates and the delivery backlog.

``outcomes`` is the shipment fact table; its billing columns aren't used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpledge.functions import scans
from parcelpledge.functions.periods import QUARTER, weekday_name
from parcelpledge.sources.scratch import materialize

SEGMENT_COLUMNS = ("region", "service_tier", "customer_type")


def _segment_counts(outcomes: DataFrame) -> DataFrame:
    """Compute additive counts per booking quarter and segment, skipping null segment values."""
    return (
        outcomes.dropna(subset=SEGMENT_COLUMNS)
        .groupBy(QUARTER.start("booking_timestamp").alias("quarter"), *SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("total_shipments"),
            F.count("fda").alias("rated"),
            F.sum("fda").alias("first_time"),
            F.count_if("is_breached").alias("breached"),
        )
    )


def _segment_rates() -> list[Column | str]:
    return [
        QUARTER.label("quarter").alias("quarter"),
        *SEGMENT_COLUMNS,
        "total_shipments",
        F.try_divide("first_time", "rated").alias("avg_fda_rate"),
        F.try_divide("breached", "total_shipments").alias("breach_rate"),
    ]


def fda_report(outcomes: DataFrame) -> DataFrame:
    """Compute FDA and breach rates per quarter and segment. Undelivered counts as not breached."""
    return _segment_counts(outcomes).select(*_segment_rates())


def fda_subtotals(outcomes: DataFrame) -> DataFrame:
    """Return ``fda_report`` with all its subtotals; a null dimension means "all".

    The cube runs over pre-aggregated segment counts to avoid expanding each shipment into 16 rows.
    """
    count_cols = ("total_shipments", "rated", "first_time", "breached")
    return (
        _segment_counts(outcomes)
        .cube("quarter", *SEGMENT_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(*_segment_rates())
    )


def overall_fda_rate(outcomes: DataFrame) -> DataFrame:
    """Compute the overall percentage of rated shipments delivered on the first attempt."""
    counts = outcomes.agg(
        F.count("*").alias("total_shipments"),
        F.count("fda").alias("rated_shipments"),
        F.count_if(F.col("fda") == 1).alias("first_attempt_successes"),
    )
    percent = F.try_divide(
        100 * F.col("first_attempt_successes"), F.col("rated_shipments")
    )
    return counts.withColumn("fda_rate_pct", percent)


def fda_by_weekday(outcomes: DataFrame) -> DataFrame:
    """Compute the FDA rate by attempt weekday and customer type."""
    return (
        outcomes.dropna(subset=["first_attempt_date", "customer_type"])
        .groupBy(
            weekday_name("first_attempt_date").alias("day_of_week"), "customer_type"
        )
        .agg(F.count("*").alias("total_shipments"), F.avg("fda").alias("avg_fda_rate"))
    )


def rank_weekdays_by_fda(
    outcomes: DataFrame, customer_type: str = "RESIDENTIAL"
) -> DataFrame:
    """Rank weekdays by FDA rate for one customer type, worst first."""
    window = Window.partitionBy("customer_type")
    fda_rank = F.row_number().over(
        window.orderBy(F.asc_nulls_last("avg_fda_rate"), "day_of_week")
    )
    weekday_rates = fda_by_weekday(
        outcomes.where(F.col("customer_type") == customer_type)
    )
    return weekday_rates.withColumn("weakness_rank", fda_rank).drop("customer_type")


def hub_ranking(first_attempts: DataFrame) -> DataFrame:
    """Rank hubs by FDA rate within each quarter, worst first, with counts by failure reason."""
    result = F.col("attempt_result")
    fda_rank = F.rank().over(Window.partitionBy("quarter").orderBy("avg_fda_rate"))
    return (
        first_attempts.dropna(subset=["carrier_hub", "first_attempt_date", "fda"])
        .groupBy(QUARTER.start("first_attempt_date").alias("quarter"), "carrier_hub")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(result == scans.NO_ONE_HOME).alias("no_one_home"),
            F.count_if(result == scans.NO_ACCESS).alias("no_access"),
            F.count_if(result == scans.REFUSED).alias("refused"),
            F.avg("fda").alias("avg_fda_rate"),
        )
        .withColumns({"weakness_rank": fda_rank, "quarter": QUARTER.label("quarter")})
    )


def daily_backlog(outcomes: DataFrame) -> DataFrame:
    """Count opened, closed, open and overdue shipments per region and day of the booking range.

    A shipment is open from its booking date until delivery, and overdue from the day after its
    promised date. It is counted only on the dates its status changes, however long it stays open.
    Running sums over each region's date spine then give the daily totals.
    """
    opened_date = F.to_date("booking_timestamp")
    closed_date = F.when(
        F.isnotnull("actual_delivery_date"),
        F.greatest("actual_delivery_date", opened_date),
    )
    overdue_start = F.date_add("promised_delivery_date", 1)
    overdue_end = F.when(closed_date > overdue_start, closed_date).when(
        closed_date <= overdue_start, overdue_start
    )
    event_dates = {
        "opened": opened_date,
        "closed": closed_date,
        "due": overdue_start,
        "settled": overdue_end,
    }
    changes = (
        outcomes.select(
            "region", F.posexplode(F.array(*event_dates.values())).alias("kind", "day")
        )
        .groupBy("region", F.col("day").alias("backlog_date"))
        .agg(
            *(
                F.count_if(F.col("kind") == index).alias(name)
                for index, name in enumerate(event_dates)
            )
        )
    )
    changes = materialize(changes, "backlog_changes")

    booking_days = changes.where("opened > 0")
    start_date, end_date = (
        booking_days.agg(agg_fn("backlog_date")).scalar() for agg_fn in (F.min, F.max)
    )
    date_ranges = (
        booking_days.select("region")
        .distinct()
        .withColumns({"first": start_date, "last": end_date})
    )
    date_spine = date_ranges.select(
        "region", F.explode(F.sequence("first", "last")).alias("backlog_date")
    )
    running_window = Window.partitionBy("region").orderBy("backlog_date")
    return (
        changes.where(F.col("backlog_date") <= end_date)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("region", "backlog_date")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in event_dates))
        .withColumn(
            "open_shipments",
            F.sum(F.col("opened") - F.col("closed")).over(running_window),
        )
        .withColumn(
            "overdue_shipments",
            F.sum(F.col("due") - F.col("settled")).over(running_window),
        )
        .drop("due", "settled")
    )
