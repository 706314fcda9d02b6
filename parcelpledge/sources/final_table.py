"""Read, write and register the shipment fact table, stored as Parquet partitioned by booking year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.schemas import FINAL_SHIPMENTS
from parcelpledge.session import use_utc
from parcelpledge.sources.filesystem import require_committed, sql_location
from parcelpledge.sources.tables import replace_parquet

PARTITION_COLUMN = "booking_year"


def write_final(final: DataFrame, path: str) -> None:
    """Overwrite the whole table, including year partitions that no longer have any rows."""
    replace_parquet(
        final.withColumn(PARTITION_COLUMN, F.year("booking_timestamp")),
        path,
        PARTITION_COLUMN,
    )


def read_final(spark: SparkSession, path: str) -> DataFrame:
    """Read the shipment fact table without its partition column."""
    reader = use_utc(spark).read.schema(FINAL_SHIPMENTS)
    return reader.parquet(require_committed(spark, path)).drop(PARTITION_COLUMN)


def register_final(spark: SparkSession, path: str, table: str) -> None:
    """Register the fact table in the catalog as ``table``; registering again refreshes it.

    The table is external, so replacing its entry leaves the files intact. Filters on
    ``booking_year`` use partition pruning.
    """
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table} is not an external table, so it will not be replaced."
        )
    location = sql_location(spark, require_committed(spark, path))
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table})
    use_utc(spark).sql(
        f"CREATE TABLE IDENTIFIER(:name) ({FINAL_SHIPMENTS.toDDL()}, {PARTITION_COLUMN} INT) "
        f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {location}",
        {"name": table},
    )
    spark.catalog.recoverPartitions(table)


def query_tier_liability(spark: SparkSession, table: str) -> DataFrame:
    """Query the registered table for the total credit liability per service tier."""
    return spark.sql(
        """
        SELECT service_tier, sum(credit_liability) AS total_credit_liability
        FROM IDENTIFIER(:name)
        GROUP BY service_tier
        """,
        {"name": table},
    )
