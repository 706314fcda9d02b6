"""Aggregate data quality metrics: constraint audits, finding counts and table profiles."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.operators import cleaning, scan_review
from parcelpledge.operators.sketches import hll_sketch
from parcelpledge.schemas import REQUIRED_COLUMNS

# Sketches are first merged in this many groups, so that no single task receives all of them.
_MERGE_GROUPS = 1_000


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _sum_if(count_col: str, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))


def _count_by_shipment(*sources: tuple[DataFrame, Mapping[str, Column]]) -> DataFrame:
    """Count the rows matching each table's named conditions, per shipment_id.

    One pre-aggregated shuffle on shipment_id then serves every duplicate and orphan check.
    """
    flags = _union_all(
        df.select(
            "shipment_id",
            *(condition.alias(name) for name, condition in conditions.items()),
        )
        for df, conditions in sources
    )
    counts = (F.count_if(name).alias(name) for name in flags.columns[1:])
    return flags.groupBy("shipment_id").agg(*counts)


def constraint_audit(shipments: DataFrame, billing: DataFrame) -> DataFrame:
    """Count violations of the warehouse's declared but unenforced key and NOT NULL constraints."""
    sources = []
    for table, df in {"shipments": shipments, "billing": billing}.items():
        null_checks = {
            f"{table}_without_{name}": F.isnull(name)
            for name in REQUIRED_COLUMNS[table]
        }
        sources.append((df, {table: F.lit(True), **null_checks}))

    is_orphan = F.isnull("shipment_id") | (F.col("shipments") == 0)
    violations = {("billing", "foreign_key"): _sum_if("billing", is_orphan)}
    for table, required_cols in REQUIRED_COLUMNS.items():
        is_duplicate = F.isnotnull("shipment_id") & (F.col(table) > 1)
        violations[table, "primary_key"] = _sum_if(table, is_duplicate)
        for name in required_cols:
            violations[table, f"{name}_not_null"] = _sum_if(
                f"{table}_without_{name}", F.lit(True)
            )

    checks = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            _sum_if(table, F.lit(True)).alias("checked_rows"),
            count.alias("violating_rows"),
        )
        for (table, check), count in violations.items()
    )
    return (
        _count_by_shipment(*sources)
        .agg(F.array(*checks).alias("checks"))
        .select(F.inline("checks"))
        .withColumn("passed", F.col("violating_rows") == 0)
    )


def _count_findings(df: DataFrame, **counts: Column) -> DataFrame:
    totals = df.agg(*(count.alias(check) for check, count in counts.items()))
    return totals.unpivot([], list(counts), "check_name", "findings")


def quality_summary(
    shipments: DataFrame, billing: DataFrame, scans: DataFrame
) -> DataFrame:
    """Count the findings for each of the thirteen data quality checks."""
    counts_by_shipment = _count_by_shipment(
        (
            shipments,
            {"bookings": F.lit(True), "bad_dates": cleaning.promised_before_booking()},
        ),
        (billing, {"bills": F.lit(True)}),
    )
    is_orphan = F.isnull("shipment_id") | (F.col("bookings") == 0)
    candidates = scan_review.get_review_candidates(scans, shipments)
    versions = scan_review.scan_versions(candidates)
    reason = F.col("anomaly_reason")
    return _union_all(
        [
            _count_findings(
                counts_by_shipment,
                duplicate_shipments=_sum_if("bookings", F.col("bookings") > 1),
                bad_date_shipments=_sum_if("bad_dates", F.lit(True)),
                orphaned_billing=_sum_if("bills", is_orphan),
                duplicate_billing=_sum_if("bills", F.col("bills") > 1),
            ),
            _count_findings(candidates.orphans(), orphaned_scans=F.count("*")),
            _count_findings(candidates.unseen, zero_scan_shipments=F.count("*")),
            _count_findings(
                candidates.repeated.counts,
                duplicate_scans=_sum_if("count", F.lit(True)),
            ),
            _count_findings(versions, conflicting_scans=F.count_if("is_conflicting")),
            _count_findings(
                scan_review.timestamp_anomalies(candidates),
                future_scans=F.count_if(reason == scan_review.FUTURE),
                pre_booking_scans=F.count_if(reason == scan_review.PRE_BOOKING),
                unreadable_scans=F.count_if(reason == scan_review.UNREADABLE),
            ),
            _count_findings(
                scan_review.invalid_attempts(candidates),
                invalid_attempt_results=F.count("*"),
            ),
            _count_findings(
                scan_review.double_delivered(candidates),
                double_delivered_shipments=F.count("*"),
            ),
        ]
    )


def profile_tables(tables: Mapping[str, DataFrame], distinct: bool = True) -> DataFrame:
    """Profile each table in one pass: shape, null counts and optional approximate distinct counts."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        partial_aggs = [F.count("*").alias("rows")]
        profiles = []
        for name in df.columns:
            partial_aggs.append(F.count_if(F.isnull(name)).alias(f"{name}_nulls"))
            stats = [
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.zeroifnull(F.sum("rows")).alias("row_count"),
                F.lit(len(df.columns)).alias("column_count"),
                F.zeroifnull(F.sum(f"{name}_nulls")).alias("null_count"),
            ]
            if distinct:
                partial_aggs.append(hll_sketch(name).alias(f"{name}_sketch"))
                merged_sketch = F.hll_union_agg(f"{name}_sketch")
                stats.append(
                    F.hll_sketch_estimate(merged_sketch).alias("approx_distinct")
                )
            profiles.append(F.struct(*stats))
        grouped = df.withColumn(
            "group", F.spark_partition_id() % _MERGE_GROUPS
        ).groupBy("group")
        return grouped.agg(*partial_aggs).agg(F.array(*profiles).alias("columns"))

    return _union_all(profile_table(*item) for item in tables.items()).select(
        F.inline("columns")
    )


def shipment_counts(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct shipments in each named output, including empty outputs."""
    shipment_ids = _union_all(
        df.select(
            F.lit(name).alias("output_name"), "shipment_id", F.lit(True).alias("is_row")
        )
        for name, df in outputs.items()
    )
    output_names = shipment_ids.sparkSession.tvf.explode(F.lit(list(outputs))).toDF(
        "output_name"
    )
    return (
        _union_all([shipment_ids, output_names])
        .groupBy("output_name")
        .agg(
            F.count("is_row").alias("row_count"),
            F.count_distinct("shipment_id").alias("shipment_count"),
        )
    )
