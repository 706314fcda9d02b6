"""Helpers for starting streaming queries and writing each micro-batch exactly once.

A job keeps its checkpoint inside its output folder, so restarting it on that folder resumes it.
By default it processes the available data and stops; with ``live`` it keeps running.

No job uses an event-time watermark. Scans arrive months late or dated years ahead, and a watermark
would drop the former and be advanced too far by the latter. State is therefore kept in RocksDB,
which spills to disk, unless the session configures another state store.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from parcelpledge.session import register_pickle_by_value, use_utc
from parcelpledge.sources import filesystem
from parcelpledge.sources.keyed_table import KeyedTable
from parcelpledge.sources.scratch import working_tables
from parcelpledge.sources.tables import ZSTD_OPTIONS, empty_dataframe

register_pickle_by_value(__name__)

LIVE_TRIGGER_INTERVAL = "60 seconds"

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()

BatchHandler = Callable[[DataFrame, int], None]


@contextmanager
def _temporary_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Set state store defaults temporarily, since a query copies the session config at startup."""
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _start_query(
    df: DataFrame, writer: DataStreamWriter, folder: str, live: bool
) -> StreamingQuery:
    trigger = (
        {"processingTime": LIVE_TRIGGER_INTERVAL} if live else {"availableNow": True}
    )
    with _temporary_state_store_conf(df.sparkSession):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/_checkpoint"
        )


def start_append_query(
    df: DataFrame, folder: str, live: bool, *partition_by: str
) -> StreamingQuery:
    """Append a stream to Parquet files. The sink's metadata log hides uncommitted files."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", folder)
        .partitionBy(*partition_by)
    )
    return _start_query(df, writer.options(**ZSTD_OPTIONS), folder, live)


def start_foreach_batch_query(
    df: DataFrame, folder: str, live: bool, handler: BatchHandler
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(df, writer, folder, live)


def start_upsert_query(
    updates: DataFrame,
    table: KeyedTable,
    live: bool,
    handler: BatchHandler | None = None,
) -> StreamingQuery:
    """Upsert each batch into ``table``, or let ``handler`` commit it as the given version."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if table.awaits(version):
            (handler or table.upsert)(batch_df, version)
        else:
            # This batch is already committed, but Spark must execute it to rebuild its state.
            batch_df.write.format("noop").mode("overwrite").save()

    return start_foreach_batch_query(updates, table.path, live, commit_batch)


def write_batch(df: DataFrame, folder: str, batch_id: int, *partition_by: str) -> None:
    """Write one batch to Parquet idempotently: a replay overwrites the batch's own partitions."""
    writer = df.withColumn("batch", F.lit(batch_id)).write.partitionBy(
        *partition_by, "batch"
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder, "overwrite")


def read_output(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a job's output, or return an empty DataFrame if the folder doesn't exist yet."""
    if not filesystem.exists(spark, folder):
        return empty_dataframe(spark, schema)
    return use_utc(spark).read.schema(schema).parquet(folder).select(*schema.names)


def current_batch_id() -> Column:
    """Return the ID of the micro-batch a row arrives in. Unlike wall-clock time, it is monotonic.

    Spark has no built-in function for this, but exposes it as a local property on every task.
    """

    def get_batch_ids(placeholder: pa.Array) -> pa.Array:
        batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return pa.repeat(int(batch_id), len(placeholder))

    return F.arrow_udf(get_batch_ids, "long")(F.lit(True))
