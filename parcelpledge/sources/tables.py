"""Parquet table I/O. Each table is a file or directory at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelpledge.schemas import TABLES
from parcelpledge.session import use_utc
from parcelpledge.sources import filesystem

DEFAULT_BATCH_BYTES = 64 * 1024**3

# Writer options. Snappy, Spark's default, can't compress random IDs; Zstandard halves their size.
ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return use_utc(spark).read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from one folder, in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_committed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by ``write_table``, failing if the write was not committed."""
    filesystem.require_committed(spark, table_path(folder, name))
    return read_table(spark, folder, name)


def write_table(
    rows: DataFrame, folder: str, name: str, mode: str = "overwrite"
) -> None:
    """Write a table's declared columns in schema order."""
    writer = rows.select(*TABLES[name].names).write.options(
        **filesystem.COMMIT_MARKER_OPTIONS
    )
    writer.options(**ZSTD_OPTIONS).parquet(table_path(folder, name), mode)


def replace_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite an entire Parquet directory, including partitions that receive no new rows."""
    writer = rows.write.options(
        partitionOverwriteMode="static", **filesystem.COMMIT_MARKER_OPTIONS
    )
    writer.options(**ZSTD_OPTIONS).partitionBy(*partition_by).parquet(path, "overwrite")


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` per micro-batch.

    By default Spark skips files that are a week older than the newest one. Restored or moved
    files keep their modification time, so the age limit is effectively disabled here.
    """
    path = table_path(folder, name)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = f"{folder}/{{{name}.parquet}}"
    reader = (
        use_utc(spark).readStream.schema(TABLES[name]).option("maxFileAge", "36500d")
    )
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
