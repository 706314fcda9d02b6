"""Infer the columns and types of CSV files from a full scan of their lines.

``headers`` has each file's ``file_name`` and first line, ``header``. ``lines`` has ``file_name``
and ``line_text``. Columns are matched across files by position, not by name.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.spellings import PARSERS, infer_narrowest_type
from parcelpledge.operators.skew import lookup_join
from parcelpledge.sources.csv_files import split_fields, unquote
from parcelpledge.sources.scratch import materialize

SOURCE_FILE = "source_file"

_COUNT_COLUMNS = {type_name: f"{type_name}_count" for type_name in PARSERS}

# Maps a type to the narrower type that can be widened to it.
_NARROWER_TYPES = {"double": "bigint", "timestamp": "date"}


def split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split each line into ``fields``, truncated to the ``width`` of its file's header.

    Quotes are preserved. Empty lines, lines equal to the header and headerless files are skipped.
    """
    header_widths = headers.withColumn("width", F.size(split_fields(F.col("header"))))
    return (
        lookup_join(
            lines.where("line_text != ''"),
            header_widths.where("header != ''"),
            "file_name",
            "inner",
        )
        .where("line_text != header")
        .withColumn(
            "fields", F.slice(split_fields(F.col("line_text")), 1, F.col("width"))
        )
        .select("file_name", "fields", "width")
    )


def profile_files(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Count values by type per file and column, and infer the file-level and folder-level types.

    Empty and missing values count as null.
    """
    column_keys = ["file_name", "position"]
    value = unquote(F.try_element_at("fields", "position"))
    type_counts = (
        records.withColumn("position", F.explode(F.sequence(F.lit(1), "width")))
        .select(*column_keys, value.alias("value"))
        .groupBy(*column_keys, infer_narrowest_type(F.col("value")).alias("kind"))
        .count()
    )
    column_names = (
        headers.where("header != ''")
        .select("file_name", F.posexplode(split_fields(F.col("header"))))
        .withColumns(
            {"position": F.col("pos") + 1, "column_name": unquote(F.col("col"))}
        )
    )
    count_exprs = (
        F.zeroifnull(
            F.sum(F.when(F.col("kind").eqNullSafe(type_name), F.col("count")))
        ).alias(name)
        for type_name, name in {None: "null_count", **_COUNT_COLUMNS}.items()
    )
    counts = (
        column_names.join(type_counts, column_keys, "left")
        .groupBy(*column_keys, "column_name")
        .agg(*count_exprs)
    )
    file_stats = materialize(
        counts.withColumn("file_type", _infer_common_type()), "file_columns"
    )
    folder_stats = file_stats.groupBy("position").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS.values())
    )
    return lookup_join(
        file_stats,
        folder_stats.select("position", _infer_common_type().alias("folder_type")),
        "position",
    )


def cast_records(records: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast records to the folder-level types and append the source file column.

    Each column takes its most common name across files, with ``_`` replacing non-alphanumerics.
    Missing or duplicate names get a position suffix. One row per column is collected to the driver.
    """
    most_common_name = F.mode("column_name", deterministic=True)
    column_specs = (
        profile.groupBy("position", "folder_type").agg(most_common_name).collect()
    )
    used_names, columns = {SOURCE_FILE}, {}
    for position, type_name, header in sorted(column_specs):
        name = re.sub(r"\W", "_", header or f"column_{position}")
        while name.lower() in used_names:
            name += f"_{position}"
        used_names.add(name.lower())
        columns[name] = position, type_name

    strings_df = records.select(
        *(
            unquote(F.get("fields", pos - 1)).alias(name)
            for name, (pos, _) in columns.items()
        ),
        F.col("file_name").alias(SOURCE_FILE),
    )
    typed_columns = (
        PARSERS[type_name](F.col(name)).alias(name)
        for name, (_, type_name) in columns.items()
    )
    return strings_df.select(*typed_columns, SOURCE_FILE)


def _infer_common_type() -> Column:
    """Return the narrowest type that fits all counted values, or ``string`` if there are none."""
    total_count = sum(map(F.col, _COUNT_COLUMNS.values()))

    def fits_all_values(type_name: str) -> Column:
        compatible_count = sum(
            F.col(_COUNT_COLUMNS[t])
            for t in (type_name, _NARROWER_TYPES.get(type_name))
            if t
        )
        return (compatible_count == total_count) & (total_count > 0)

    return F.coalesce(
        *(F.when(fits_all_values(type_name), type_name) for type_name in PARSERS),
        F.lit("string"),
    )
