"""Tests for parsing raw CSV and JSON lines into typed records. Malformed input is synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelpledge.operators import extraction
from parcelpledge.schemas import SCAN_EVENTS
from tests.compare import assert_same_rows
from tests.rows import collect_by_key, table


def parse_csv(spark, table_name, *lines):
    rows = (
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(lines, 1)
    )
    return extraction.parse_csv_lines(table(spark, "shipment_csv", rows), table_name)


def parse_feed(spark, *lines):
    rows = (
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(lines)
    )
    return extraction.parse_scan_lines(table(spark, "scan_feed", rows))


def test_shipment_lines_are_parsed_or_marked_malformed(spark):
    header = "shipment_id,booking_timestamp,promised_delivery_date"
    parsed_df = parse_csv(
        spark,
        "shipments",
        header,
        'A,2024-03-04 09:30:00.25,2024-03-07,"Isle, ""Outer""", retail ,GROUND,t,1.005',
        'B,2024-03-04T09:30:00,2024-03-07,"",,GROUND,True,heavy,surplus',
        "C,2024-03-04 09:30:00,2024-03-07",
        header,
        "",
        ",2024-03-04 09:30:00,2024-03-07",
        "D,2024-03-04 09:30:00,2024-02-30",
    )
    booked_at = datetime(2024, 3, 4, 9, 30)
    promised_date = date(2024, 3, 7)
    booked_at_subsecond = booked_at.replace(microsecond=250_000)
    assert_same_rows(
        extraction.get_valid_records(parsed_df, "shipments"),
        [
            (
                "A",
                booked_at_subsecond,
                promised_date,
                'Isle, "Outer"',
                " retail ",
                "GROUND",
                True,
                Decimal("1.01"),
            ),
            ("B", booked_at, promised_date, None, None, "GROUND", False, None),
            ("C", booked_at, promised_date, None, None, None, False, None),
        ],
    )
    malformed_lines = collect_by_key(
        extraction.get_malformed_records(parsed_df, "shipments"),
        "line_no",
        "unreadable_text",
    )
    assert sorted(malformed_lines) == [5, 6, 7, 8]
    assert malformed_lines[8] == "D,2024-03-04 09:30:00,2024-02-30"


def test_extra_fields_are_ignored_and_truncated_record_is_malformed(spark):
    date_fields = "2024-03-04 09:30:00,2024-03-07"
    wide_lines = [
        f"{shipment_id},{date_fields},North" + "," * 100_000
        for shipment_id in ("A", '"B"')
    ]
    parsed_df = parse_csv(
        spark, "shipments", "header", *wide_lines, f'C,{date_fields},"North'
    )
    regions = collect_by_key(
        extraction.get_valid_records(parsed_df, "shipments"), "shipment_id", "region"
    )
    assert regions == {"A": "North", "B": "North"}
    assert (
        extraction.get_malformed_records(parsed_df, "shipments").first().unreadable_text
        == f'C,{date_fields},"North'
    )


def test_duplicate_json_key_does_not_affect_other_lines_in_batch(spark):
    lines = [json.dumps({"event_id": str(line_id)}) for line_id in range(2_000)]
    lines[700] = '{"event_id": "first", "event_id": "700"}'
    scans_df = extraction.get_valid_records(
        parse_feed(spark, *lines), "scan_events", "line_id"
    )
    assert collect_by_key(scans_df, "line_id", "event_id") == {
        line_id: str(line_id) for line_id in range(2_000)
    }


def test_billing_parser_preserves_duplicates_and_source_totals(spark):
    line = " A ,2024-03-04,10,0.12345,$1.23,-0.005,99"
    billing_df = extraction.get_valid_records(
        parse_csv(spark, "billing", "header", line, line), "billing"
    )
    amounts = (
        Decimal("10.00"),
        Decimal("0.1235"),
        None,
        Decimal("-0.01"),
        Decimal("99.00"),
    )
    assert_same_rows(billing_df, [(" A ", date(2024, 3, 4), *amounts)] * 2)


@pytest.mark.parametrize(
    ("line", "event_ids", "rest"),
    [
        ('{"event_id":"a"}{"event_id":"b"} \t{"event_id":"a"}', ["a", "b", "a"], None),
        ('{"event_id":"}{"}{"event_id":"\\"}\\\\"}', ["}{", '"}\\'], None),
        ('{"gps":{"event_id":"inner","fix":[{}]},"event_id":"outer"}', ["outer"], None),
        (
            '{}{"event_id":null}{"EVENT_ID":"a"}{"event_id":""}',
            [None, None, None, ""],
            None,
        ),
        ('{"event_id":"\\u00e9\\ud83d\\udce6\\n"}', ["é\U0001f4e6\n"], None),
        ('{"event_id":"half \\ud83d"}', ["half ?"], None),
        ('{"event_id":"a"} {"event_id":"cut', ["a"], '{"event_id":"cut'),
        ('{"event_id":"a"},{"event_id":"b"}', ["a"], ',{"event_id":"b"}'),
        ('{"weight":NaN}{"event_id":"b"}', [], '{"weight":NaN}{"event_id":"b"}'),
        ('[{"event_id":"a"}]', [], '[{"event_id":"a"}]'),
        ("  ", [], None),
    ],
)
def test_concatenated_json_is_parsed_until_first_error(spark, line, event_ids, rest):
    rows = parse_feed(spark, line).collect()
    assert [row.event_id for row in rows if row.part == extraction.RECORDS] == event_ids
    malformed_texts = [
        row.unreadable_text for row in rows if row.part == extraction.SET_ASIDE
    ]
    assert malformed_texts == ([rest] if rest else [])


def test_attempt_number_must_be_a_32_bit_json_integer(spark):
    expected = {"2": 2, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ['"2"', "2.0", "1e1", "true", "[2]", "2147483648", "9" * 5_000]
    )
    lines = (
        f'{{"event_id":{json.dumps(text)},"attempt_number":{text}}}'
        for text in expected
    )
    assert (
        collect_by_key(parse_feed(spark, *lines), "event_id", "attempt_number")
        == expected
    )


def test_duplicate_json_key_does_not_affect_multi_object_lines(spark):
    lines = [
        '{"event_id": "a"}{"event_id": "b}"}',
        '{"event_id": "c", "event_id": "c"}',
    ]
    scans_df = extraction.get_valid_records(
        parse_feed(spark, *lines), "scan_events", "line_id"
    )
    assert collect_by_key(scans_df, "event_id", "line_id") == {"a": 0, "b}": 0, "c": 1}


def test_multi_megabyte_line_is_fully_parsed(spark):
    line = "".join(
        json.dumps({"event_id": str(n), "carrier_hub": "x" * 60}) for n in range(40_000)
    )
    assert parse_feed(spark, line).select("event_id").distinct().count() == 40_000


SCAN_STRATEGY = st.fixed_dictionaries(
    {},
    optional=dict.fromkeys(
        SCAN_EVENTS.names, st.none() | st.text('{}[]",:\\\n aé\U0001f4e6')
    )
    | {"attempt_number": st.integers(-(2**31), 2**31 - 1)},
)


@settings(max_examples=15, deadline=None, database=None)
@given(
    lines=st.lists(st.lists(SCAN_STRATEGY, max_size=4), max_size=5),
    gap=st.text(" \t\r\n", max_size=2),
)
def test_any_grouping_of_scans_into_lines_round_trips(spark, lines, gap):
    json_lines = (
        gap.join(json.dumps(scan, ensure_ascii=False) for scan in line)
        for line in lines
    )
    expected = [
        tuple(map(scan.get, SCAN_EVENTS.names)) for line in lines for scan in line
    ]
    assert_same_rows(
        extraction.get_valid_records(parse_feed(spark, *json_lines), "scan_events"),
        expected,
    )
