"""Check ``explain`` output for the optimizations the core queries need on large tables."""

import re

import pytest

from parcelpledge.plans import finance, inputs, operations, quality, shipment_facts


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_shipment_fact_joins_reuse_one_shuffle_per_source(
    big_spark, sample_dir, plan_of
):
    plan = plan_of(inputs.load_shipment_fact(big_spark, sample_dir))
    assert plan.count("hashpartitioning(shipment_id") == 3
    assert not re.search("Broadcast|Window|Python|SinglePartition", plan)


def test_report_pushes_down_attempt_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(finance.gold_monthly_tier(spark, sample_dir))
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "EqualTo(event_type,DELIVERY_ATTEMPT)" in plan
    assert "total_billed" in read_schemas
    assert not re.search(
        "carrier_hub|ingestion_date|region|weight_kg|base_rate", read_schemas
    )


@pytest.mark.parametrize(
    "query", [quality.clean_scan_events, quality.quarantine_scan_events]
)
def test_few_invalid_keys_use_broadcast_join_without_shuffle(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert count_operators(plan, "BroadcastHashJoin") == 2
    assert count_operators(plan, "Exchange") == 0


def test_many_invalid_keys_use_salted_join(big_spark, sample_dir, plan_of):
    plan = plan_of(quality.clean_scan_events(big_spark, sample_dir))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(shipment_id#\d+, salt", plan)


def test_salted_join_preserves_predicate_pushdown(big_spark, sample_dir, plan_of):
    plan = plan_of(shipment_facts.actual_deliveries(big_spark, sample_dir))
    assert "salt" in plan
    assert "EqualTo(attempt_result,SUCCESS)" in plan


def test_subtotals_preaggregate_before_cube(spark, sample_dir, plan_of):
    plan = plan_of(operations.ops_fda_subtotals(spark, sample_dir))
    assert re.search(r"Expand \(\d+\)\s+\+- HashAggregate", plan)
