"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.sources.filesystem import mark_committed, resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch directories created by this process, tracked per table and for the current job.
# Nothing else is ever deleted.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_job_folders: ContextVar[list[str]] = ContextVar("job_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode it defaults to a temporary directory. On a cluster that directory would not be
    shared between nodes, so the setting is required.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="parcelpledge-"))
    return spark.sparkContext.getCheckpointDir()


def unique_name(label: str) -> str:
    """Return ``label`` with a random UUID suffix."""
    return f"{label}_{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/parcelpledge/{app_id}/{unique_name(label)}"


def new_working_folder(spark: SparkSession, label: str) -> str:
    """Return a scratch path that is deleted when the enclosing ``working_tables`` block exits."""
    path = new_folder(spark, label)
    _job_folders.get([]).append(path)
    return path


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage.

    The result is reusable without recomputation, survives executor loss and has accurate size stats.
    """
    path = new_working_folder(rows.sparkSession, label)
    rows.write.options(**options).parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _folders[table] = path
    return table


def materialize_parts(
    rows: DataFrame, label: str, partition_column: str, partition_values: Sequence[str]
) -> list[DataFrame]:
    """Materialize ``rows`` and return a separately releasable table per listed partition value."""
    spark = rows.sparkSession
    path = new_working_folder(spark, label)
    tables = []
    rows.write.partitionBy(partition_column).parquet(path)
    for value in partition_values:
        mark_committed(spark, folder := f"{path}/{partition_column}={value}")
        tables.append(
            spark.read.schema(rows.drop(partition_column).schema).parquet(folder)
        )
        _folders[tables[-1]] = folder
    return tables


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _delete_folder(table.sparkSession, _folders.pop(table))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit. Write any outputs before the block ends."""
    folders: list[str] = []
    token = _job_folders.set(folders)
    try:
        yield
    finally:
        _job_folders.reset(token)
        for folder in folders:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, scratch_dir: str) -> None:
    filesystem, hadoop_path = resolve_path(spark, scratch_dir)
    filesystem.delete(hadoop_path, True)
