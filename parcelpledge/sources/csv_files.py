"""Read and write directories of CSV files with headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from parcelpledge.functions.parsing import format_flag
from parcelpledge.schemas import TEXT, to_string_schema
from parcelpledge.session import use_utc
from parcelpledge.sources import filesystem
from parcelpledge.sources.scratch import unique_name

# Standard CSV: embedded quotes are escaped by doubling, and whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FILE_FORMAT = {
    **_DIALECT,
    "header": "true",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_RECORDS_PER_FILE = 1_000_000

# Marks an export directory: its files are correctly quoted, so multiline parsing is safe.
_WELL_QUOTED = "_well_quoted"

_UNCLOSED_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_QUOTE_PATTERN}"|(?!"))[^,]*+'


def write_csv(rows: DataFrame, folder: str, **options: str) -> None:
    """Overwrite ``folder`` with CSV files that round-trip exactly through ``read_csv``.

    Null is written as an empty field and an empty string as ``""``.
    """
    writer = rows.write.mode("overwrite").option("maxRecordsPerFile", _RECORDS_PER_FILE)
    writer.options(**_FILE_FORMAT, **options).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing on any record that does not match the schema."""
    # With the default nullValue, Spark also reads "" as null. Use a sentinel that matches no data.
    options = {
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": unique_name("null"),
    }
    return (
        use_utc(spark)
        .read.schema(schema)
        .options(**_FILE_FORMAT, **options)
        .csv(folder)
    )


def export_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with a database-style export: ``t``/``f`` flags, unquoted empty strings."""
    boolean_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, BooleanType)
    ]
    formatted_df = rows.withColumns(
        {name: format_flag(F.col(name)) for name in boolean_columns}
    )
    write_csv(formatted_df, folder, emptyValue="")
    filesystem.mark_committed(rows.sparkSession, f"{folder}/{_WELL_QUOTED}")


def split_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` into string columns named by ``schema``, ahead of the input columns.

    Empty fields become null and extra fields are ignored. A line that ends inside a quoted field
    is an incomplete record, so all of its fields are null.
    """
    line, num_fields = F.col("line_text"), len(schema)
    prefix = F.regexp_extract(
        line, rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{num_fields - 1}}}", 0
    )
    tokens = (
        F.when(~line.contains('"'), F.split(line, ",", num_fields + 1))
        .when(
            line.rlike(
                rf"\A(?:{_FIELD_PATTERN},){{0,{num_fields - 1}}}{_UNCLOSED_QUOTE_PATTERN}\z"
            ),
            F.array(),
        )
        .otherwise(
            F.regexp_extract_all(
                F.concat(F.lit(","), prefix), F.lit(f",({_FIELD_PATTERN})")
            )
        )
    )
    # A generator evaluates the split once per line; in a projection, later filters would repeat it.
    tokenized_df = lines.select(F.explode(F.array(tokens)).alias("pieces"), "*")
    fields = [
        unquote(F.get("pieces", index)).alias(name)
        for index, name in enumerate(schema.names)
    ]
    return tokenized_df.select(F.inline(F.array(F.struct(*fields))), *lines.columns)


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. An unclosed quote consumes the rest of the line."""
    quoted = F.regexp_extract_all(
        F.concat(F.lit(","), line),
        F.lit(f",({_FIELD_PATTERN}|{_UNCLOSED_QUOTE_PATTERN})"),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def read_lines(
    spark: SparkSession, folder: str, file_filter: Column | None = None
) -> DataFrame:
    """Read the lines under ``folder`` as ``line_text``, optionally limited by ``file_filter``.

    Each row also has its ``file_name`` and ``split_start``, the byte offset of its input split.
    """
    text_df = use_utc(spark).read.text(folder, lineSep="\n", recursiveFileLookup=True)
    line = F.when(text_df.value.endswith("\r"), F.left("value", F.length("value") - 1))
    filtered_df = text_df if file_filter is None else text_df.where(file_filter)
    return filtered_df.select(
        line.otherwise(text_df.value).alias("line_text"), *_file_metadata_columns()
    )


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``header`` (first line) of every file under ``folder``."""
    lines = read_lines(spark, folder).where("split_start = 0")
    numbered_df = lines.withColumn("read_order", F.monotonically_increasing_id())
    return numbered_df.groupBy("file_name").agg(
        F.min_by("line_text", "read_order").alias("header")
    )


def read_csv_fields(
    spark: SparkSession, folder: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read the CSV fields under ``folder`` as strings, followed by the ``read_lines`` columns.

    Missing fields are null and extra fields are ignored. Files from ``export_csv`` may contain
    multiline records. Other files are parsed one record per line, which keeps them splittable and
    confines a stray quote to its line. Set ``multi_line`` only if all files are correctly quoted.
    """
    if multi_line:
        return _read_records(spark, folder, schema, F.lit(True))
    if not filesystem.is_committed(spark, f"{folder}/{_WELL_QUOTED}"):
        return _read_lines(spark, folder, schema, F.lit(True))
    is_exported = F.col("_metadata.file_name").like("part-%.csv")
    exported_df = _read_records(spark, folder, schema, is_exported)
    return exported_df.union(_read_lines(spark, folder, schema, ~is_exported))


def unquote(field: Column) -> Column:
    """Remove CSV quoting from a field, returning null if the result is empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.like('"%"'), unescaped).otherwise(field), F.lit(""))


def _file_metadata_columns() -> list[Column]:
    metadata = F.col("_metadata")
    return [
        metadata.file_path.alias("file_name"),
        metadata.file_block_start.alias("split_start"),
    ]


def _read_lines(
    spark: SparkSession, folder: str, schema: StructType, file_filter: Column
) -> DataFrame:
    """Parse one record per line, keeping blank lines and skipping lines that match the header."""
    lines = read_lines(spark, folder, file_filter)
    headers = [
        ",".join(f"{quote}{name}{quote}" for name in schema.names)
        for quote in ("", '"')
    ]
    return split_lines(lines.where(~F.col("line_text").isin(headers)), schema)


def _read_records(
    spark: SparkSession, folder: str, schema: StructType, file_filter: Column
) -> DataFrame:
    records = (
        use_utc(spark)
        .read.schema(to_string_schema(schema).add("misshapen_line", TEXT))
        .options(**_DIALECT, columnNameOfCorruptRecord="misshapen_line")
        .csv(folder, header=True, multiLine=True, recursiveFileLookup=True)
        .where(file_filter)
    )
    line = F.coalesce("misshapen_line", F.to_csv(F.struct(*schema.names), _DIALECT))
    return records.select(
        *schema.names, line.alias("line_text"), *_file_metadata_columns()
    )
