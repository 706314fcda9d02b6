"""Hadoop FileSystem helpers for paths on HDFS, an object store or a local disk."""

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_SUCCESS"

# Writer options that enable the _SUCCESS marker, which some platforms disable by default.
COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Unfinished(RuntimeError):
    """Raised when a job's input is missing or the upstream write did not commit."""


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. The catalog resolves relative paths against its own directory."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def sql_location(spark: SparkSession, path: str) -> str:
    """Return the qualified URI as a SQL literal, since ``LOCATION`` takes no bind parameters."""
    escaped = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def require_committed(spark: SparkSession, folder: str) -> str:
    """Return ``folder``, or raise if uncommitted. Spark would read an interrupted write as empty."""
    if not is_committed(spark, folder):
        raise Unfinished(
            f"{folder} is missing or incomplete; run the job that writes it."
        )
    return folder


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker in ``folder`` to record completion."""
    filesystem, hadoop_path = resolve_path(spark, f"{folder}/{_COMMIT_MARKER}")
    filesystem.create(hadoop_path).close()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of immediate subdirectories, or ``[]`` if ``folder`` is missing."""
    filesystem, hadoop_path = resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    entries = filesystem.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())
