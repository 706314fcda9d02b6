"""Import external CSV files that have no declared schema."""

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.operators import inference
from parcelpledge.sources import csv_files
from parcelpledge.sources.scratch import materialize
from parcelpledge.sources.tables import replace_parquet

RECORDS, PROFILE = "records", "profile"


def import_lines(lines: DataFrame, headers: DataFrame, target: str) -> DataFrame:
    """Overwrite the typed ``records`` and the file ``profile`` in folder ``target``.

    Returns the stored profile. See ``operators.inference`` for the format of the two inputs.
    """
    headers = materialize(headers, "csv_headers")
    records = inference.split_records(lines, headers)
    profile = inference.profile_files(records, headers)
    replace_parquet(inference.cast_records(records, profile), f"{target}/{RECORDS}")
    replace_parquet(profile, f"{target}/{PROFILE}")
    return lines.sparkSession.read.schema(profile.schema).parquet(f"{target}/{PROFILE}")


def import_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Run ``import_lines`` on a folder's CSV files, each with a header and one record per line."""
    lines = csv_files.read_lines(spark, folder)
    headers = csv_files.read_headers(spark, folder)
    return import_lines(lines, headers, target)
