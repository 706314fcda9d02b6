"""Test strict parsers, exact sums and calendar labels. Malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from parcelpledge.functions import money, parsing, periods
from parcelpledge.functions.scans import fda_score
from parcelpledge.schemas import DATE, DOUBLE, MONEY, TEXT, struct
from tests.rows import collect_by_key, table


def apply_column_function(spark, column_fn, inputs, kind=TEXT) -> dict:
    df = table(spark, struct(given=kind), ({"given": value} for value in inputs))
    return collect_by_key(
        df.withColumn("result", column_fn(F.col("given"))), "given", "result"
    )


def test_parse_timestamp_requires_exact_format(spark):
    expected = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-02-29T00:00:00.5": datetime(2024, 2, 29, 0, 0, 0, 500_000),
        "1970-01-01T00:00:00.000001": datetime(1970, 1, 1, 0, 0, 0, 1),
    }
    invalid_inputs = [
        *(
            "2023-02-29T10:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T23:59:60",
            "2024-01-01",
        ),
        *(
            "2024-01-01 10:00:00",
            "2024-01-01T10:00",
            "2024-1-01T10:00:00",
            "2024-01-01T10:00:00.",
        ),
        *(
            "2024-01-01T10:00:00Z",
            "2024-01-01T10:00:00.1234567",
            "2024-01-01T10:00:00\n",
        ),
        *(
            " 2024-01-01T10:00:00",
            "0000-01-01T00:00:00",
            "２０２４-01-01T10:00:00",
            "now",
            "",
            None,
        ),
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, parsing.parse_timestamp, expected) == expected


def test_parse_date_requires_valid_date_in_exact_format(spark):
    expected = {"2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02", "2024-02-29T00:00:00", ""]
    )
    assert apply_column_function(spark, parsing.parse_date, expected) == expected


def test_parse_decimal_rounds_half_away_from_zero_and_rejects_invalid_amounts(spark):
    valid_cases = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "+7": "7.00",
        "99999999.994": "99999999.99",
    }
    expected = {text: Decimal(value) for text, value in valid_cases.items()}
    expected |= dict.fromkeys(
        ["99999999.995", "1e2", "$5", "5%", " 5", "1,5", "NaN", "-", ""]
    )
    assert (
        apply_column_function(
            spark, lambda col: parsing.parse_decimal(col, MONEY), expected
        )
        == expected
    )


def test_parse_flag_treats_only_t_as_true(spark):
    expected = {"t": True} | dict.fromkeys(
        ["f", "T", "True", "true", "1", " t", "", None], False
    )
    assert apply_column_function(spark, parsing.parse_flag, expected) == expected


def test_fda_score_is_null_for_invalid_attempt_result(spark):
    expected = {
        "SUCCESS": 1,
        "FAILED_NO_ONE_HOME": 0,
        "FAILED_NO_ACCESS": 0,
        "FAILED_REFUSED": 0,
    }
    expected |= dict.fromkeys(["success", "SUCCESS ", "FAILED", "", None])
    assert apply_column_function(spark, fda_score, expected) == expected


def test_offsetting_credits_sum_to_exactly_zero(spark):
    rows = [{"credit": credit} for credit in (0.1, 0.205, -0.305, None)]
    credits_df = table(spark, struct(credit=DOUBLE), rows)
    assert credits_df.agg(money.total("credit")).first()[0] == 0.0
    assert credits_df.limit(0).agg(money.total("credit")).first()[0] == 0.0


def test_calendar_labels(spark):
    def format_labels(day):
        labels = (
            periods.QUARTER.label(day),
            periods.MONTH.label(day),
            periods.weekday_name(day),
        )
        return F.concat_ws(" ", *labels)

    expected = {
        date(2024, 12, 30): "2024Q4 2024-12 Monday",
        date(2021, 1, 3): "2021Q1 2021-01 Sunday",
    }
    assert apply_column_function(spark, format_labels, expected, DATE) == expected
