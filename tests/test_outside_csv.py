"""Test CSV import with schema inference. The edge-case values are synthetic."""

from datetime import datetime

from pyspark.sql import functions as F

from parcelpledge.cli import main
from parcelpledge.functions.spellings import infer_narrowest_type
from parcelpledge.jobs.outside_csv import import_folder
from parcelpledge.session import configured
from tests.compare import assert_same_rows
from tests.rows import write_text_file, collect_by_key

LITERALS_BY_TYPE = {
    "boolean": ["t", "F", "True", "fALSE"],
    "bigint": ["0", "+7", "-9223372036854775808", "0" * 30 + "1"],
    "double": ["9223372036854775808", "-1.50", "9" * 400],
    "date": ["2024-02-29", "02/29/2024", "29/02/2024"],
    "timestamp": [
        "2024-02-29 10:15",
        "13/01/2024T23:59:59",
        "01/13/2024 00:00:00.123456",
    ],
    "string": [
        *(
            "yes",
            " 1",
            "1.",
            ".5",
            "1e3",
            "NaN",
            "٣",
            "1\n",
            "2023-02-29",
            "13/13/2024",
        ),
        *(
            "1/2/2024",
            "2024-02-29 24:00",
            "2024-02-29 10",
            "2024-02-29 10:15:00.1234567",
        ),
    ],
}


def test_infers_narrowest_matching_type(spark):
    expected = {
        text: dtype for dtype, literals in LITERALS_BY_TYPE.items() for text in literals
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    inferred_df = df.withColumn("kind", infer_narrowest_type(F.col("text")))
    assert collect_by_key(inferred_df, "text", "kind") == expected


def test_import_folder_infers_common_schema_from_all_rows(spark, root, tmp_path):
    header = 'id,"when, about",ID'
    csv_dir = tmp_path / "files"
    write_text_file(
        csv_dir / "a.csv",
        header,
        *["1,2024-03-04,t"] * 50,
        "",
        header,
        "2.5,,F,surplus\r",
    )
    write_text_file(csv_dir / "deep/b.csv", f"{header},", '3,"13/03/2024 08:30"')
    write_text_file(csv_dir / "bare.csv", "id")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        profile = import_folder(spark, str(csv_dir), root)
    actual = profile.withColumn("file_name", F.substring_index("file_name", "/", -1))
    assert_same_rows(
        actual.select(
            "file_name", "column_name", "null_count", "file_type", "folder_type"
        ),
        [
            ("a.csv", "id", 0, "double", "double"),
            ("a.csv", "when, about", 1, "date", "timestamp"),
            ("a.csv", "ID", 0, "boolean", "boolean"),
            ("b.csv", "id", 0, "bigint", "double"),
            ("b.csv", "when, about", 0, "timestamp", "timestamp"),
            ("b.csv", "ID", 1, "string", "boolean"),
            ("b.csv", None, 1, "string", "string"),
            ("bare.csv", "id", 0, "string", "double"),
        ],
    )
    records = spark.read.parquet(f"{root}/records")
    assert records.columns == ["id", "when__about", "ID_3", "column_4", "source_file"]
    expected = [
        (2.5, None, False, None),
        (3.0, datetime(2024, 3, 13, 8, 30), None, None),
    ]
    expected += [(1.0, datetime(2024, 3, 4), True, None)] * 50
    assert_same_rows(records.drop("source_file"), expected)

    write_text_file(tmp_path / "next/c.csv", "note,more", '"never closed, really')
    assert main(["import-csv", str(tmp_path / "next"), root]) == 0
    overwritten_df = spark.read.parquet(f"{root}/records").drop("source_file")
    assert_same_rows(overwritten_df, [('"never closed, really', None)])
