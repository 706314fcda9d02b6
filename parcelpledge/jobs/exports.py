"""Small file exports for users and tools outside Spark."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpledge.jobs.zones import Zones
from parcelpledge.session import run_concurrently
from parcelpledge.sources.csv_files import write_csv
from parcelpledge.sources.json_files import write_json_lines
from parcelpledge.sources.scratch import materialize

PREVIEW_ROWS = 2_000


def write_previews(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    size: int = PREVIEW_ROWS,
) -> DataFrame:
    """Write each table's first rows, ordered by its first column, and return row numbers and keys.

    Scans are written as JSON Lines to match their source format; other tables are written as CSV.
    """

    def write_preview(table: str) -> DataFrame:
        key = tables[table].columns[0]
        preview_df = materialize(
            tables[table].orderBy(F.asc_nulls_last(key)).limit(size), "preview"
        )
        write = write_json_lines if table == "scan_events" else write_csv
        write(preview_df, Zones(root).preview(table))
        return preview_df.select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_key")
        )

    key_dfs = run_concurrently(
        spark, (partial(write_preview, table) for table in tables)
    )
    table_window = Window.partitionBy("table_name").orderBy(F.asc_nulls_last("row_key"))
    row_no = F.row_number().over(table_window).alias("row_no")
    return reduce(DataFrame.union, key_dfs).select("table_name", row_no, "row_key")


def export_series(records: DataFrame, root: str, holdout: int = 0) -> DataFrame:
    """Overwrite the train and test files for ``series_records``, with and without the tier code.

    Test files contain the full series. Train files exclude the last ``holdout`` months, if any.
    """
    series_df = materialize(records, "series_records")
    train_length = F.greatest(F.size("target") - holdout, F.lit(0))
    splits = {
        "train": series_df.withColumn("target", F.slice("target", 1, train_length)),
        "test": series_df,
    }
    columns_by_suffix = {"": ["start", "target"], "_cat": ["start", "target", "cat"]}
    write_tasks = (
        partial(
            write_json_lines, df.select(*columns), Zones(root).series(split + suffix)
        )
        for split, df in splits.items()
        for suffix, columns in columns_by_suffix.items()
    )
    run_concurrently(records.sparkSession, write_tasks)
    return series_df
