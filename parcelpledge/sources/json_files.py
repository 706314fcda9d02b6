"""Read and write directories of JSON text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.session import use_utc

# Writer options for large text output. Gzip files are not splittable, so cap their size.
GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "500000"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every line under ``folder`` as ``line_text``, with its ``file_name``."""
    lines = use_utc(spark).read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("file_name"),
    )


def write_json_lines(rows: DataFrame, folder: str, **options: str) -> None:
    """Overwrite ``folder`` with ``rows`` in JSON Lines format. Null fields are omitted."""
    rows.write.mode("overwrite").options(**options).json(folder)
