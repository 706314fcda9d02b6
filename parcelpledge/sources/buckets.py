"""Bucketed Parquet tables that can be joined on the bucket key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each directory is temporarily registered as
an external table while it is written or a read is planned.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelpledge.session import use_utc
from parcelpledge.sources import filesystem
from parcelpledge.sources.scratch import new_working_folder, unique_name


def default_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count as the default number of buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write(rows: DataFrame, path: str, keys: Sequence[str], num_buckets: int) -> None:
    """Overwrite ``path`` with ``rows`` bucketed by ``keys``, one file per non-empty bucket."""
    spark = rows.sparkSession
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer = writer.options(
        path=filesystem.qualify_path(spark, path), **filesystem.COMMIT_MARKER_OPTIONS
    )
    with _temporary_table_name(spark) as name:
        writer.saveAsTable(name, "parquet", "overwrite")


def read(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read directories matching a glob as one table. Their schema and bucketing must match."""
    with _temporary_table_name(spark) as name:
        use_utc(spark).sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS "
            f"LOCATION {filesystem.sql_location(spark, pattern)}"
        )
        return spark.table(name)


def materialize(rows: DataFrame, label: str, keys: Sequence[str]) -> DataFrame:
    """Write ``rows`` to a bucketed scratch table and read it back to avoid recomputation."""
    spark = rows.sparkSession
    path = new_working_folder(spark, label)
    num_buckets = default_bucket_count(spark)
    write(rows, path, keys, num_buckets)
    return read(spark, path, rows.schema, keys, num_buckets)


def look_up(stored_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``stored_df`` to ``keys_df``, shuffling only the lookup keys and avoiding a sort."""
    distinct_keys = keys_df.select(*keys).distinct()
    return stored_df.join(distinct_keys.hint("shuffle_hash"), list(keys), "left_semi")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = unique_name("buckets")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
