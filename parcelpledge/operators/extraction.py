"""Parse raw CSV and JSON text into typed rows.

Each parser returns one DataFrame holding both valid records, in the table's columns, and malformed
text, in ``unreadable_text``. Writing it partitioned by ``part`` stores both in a single pass.
Duplicate, orphaned and implausible rows are not removed at this stage.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.parsing import parse_field
from parcelpledge.operators.json_objects import UNREADABLE, explode_objects
from parcelpledge.schemas import REQUIRED_COLUMNS, SCAN_EVENTS, TABLES
from parcelpledge.sources.csv_files import split_lines

PARTITION_COLUMN = "part"
RECORDS, SET_ASIDE = "records", "unreadable"


def _with_partition_column(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        PARTITION_COLUMN, F.when(F.isnull(UNREADABLE), RECORDS).otherwise(SET_ASIDE)
    )


def parse_fields(fields: DataFrame, table: str) -> DataFrame:
    """Parse the string fields of a booking or billing export into the table's column types.

    ``fields`` has the table's columns as strings, and ``line_text``. An unparseable value becomes
    null, and a line is marked as malformed if any required column ends up null.
    """
    typed = fields.withColumns(
        {
            field.name: parse_field(F.col(field.name), field.dataType)
            for field in TABLES[table]
        }
    )
    missing_required = reduce(operator.or_, map(F.isnull, REQUIRED_COLUMNS[table]))
    malformed_text = F.when(missing_required, F.coalesce("line_text", F.lit("")))
    return _with_partition_column(
        typed.withColumn(UNREADABLE, malformed_text).drop("line_text")
    )


def parse_csv_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse a table of numbered CSV lines, skipping each file's header."""
    return parse_fields(
        split_lines(lines.where(F.col("line_no") != 1), TABLES[table]), table
    )


def parse_scan_lines(lines: DataFrame) -> DataFrame:
    """Parse every JSON object in ``line_text`` as a scan. ``lines`` may be a stream."""
    return _with_partition_column(explode_objects(lines, "line_text", SCAN_EVENTS))


def get_valid_records(parsed: DataFrame, table: str, *extra_cols: str) -> DataFrame:
    """Return the successfully parsed rows, with the table's columns and any ``extra_cols``."""
    return parsed.where(F.col(PARTITION_COLUMN) == RECORDS).select(
        *TABLES[table].names, *extra_cols
    )


def get_malformed_records(parsed: DataFrame, table: str) -> DataFrame:
    """Return the malformed text, with any source metadata columns."""
    return parsed.where(F.col(PARTITION_COLUMN) == SET_ASIDE).drop(
        PARTITION_COLUMN, *TABLES[table].names
    )
