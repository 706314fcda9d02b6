"""Snapshots of the operational database, read in parallel over JDBC."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.schemas import TABLES
from parcelpledge.session import use_utc

# The NOT NULL date column used to partition each table's read across connections.
_PARTITION_COLUMNS = {"shipments": "promised_delivery_date", "billing": "invoice_date"}


def snapshot_options(
    url: str, table: str, first: date, last: date, connections: int
) -> dict:
    """Build the JDBC options for a partitioned read of a table's declared columns.

    ``first`` and ``last`` only set the partition boundaries; rows outside that range are read too.
    """
    return {
        "url": url,
        "dbtable": f"(SELECT {', '.join(TABLES[table].names)} FROM {table}) declared",
        "partitionColumn": _PARTITION_COLUMNS[table],
        "lowerBound": first.isoformat(),
        "upperBound": last.isoformat(),
        "numPartitions": str(connections),
        "fetchsize": "10000",
    }


def read_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    first: date,
    last: date,
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``shipments`` or ``billing`` with its declared schema. Pass credentials in ``properties``."""
    options = {
        **snapshot_options(url, table, first, last, connections),
        **(properties or {}),
    }
    return (
        use_utc(spark).read.format("jdbc").options(**options).load().to(TABLES[table])
    )
