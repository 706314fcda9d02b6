"""Pipeline stages that transform raw documents into token ids.

Each stage takes a Spark session, the previous stage's output and the corpus data directory. All but
the last preserve their input columns, including any extra ones.

Texts are never truncated, and empty input produces empty output. A null text is treated as empty:
its quality score is the overall share of good text, it is a duplicate of every other empty text,
and it has no tokens. Duplicate rows are reduced to one. A row with a null id is never dropped as a
duplicate, and nulls in other columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.llm import bpe, decontamination, near_duplicates, quality, secret_scan
from parcelpledge.llm.queries import MIN_QUALITY_SCORE, quality_model
from parcelpledge.llm.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``data_dir``."""
    return quality.filter_by_quality(
        docs, quality_model(spark, data_dir), MIN_QUALITY_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``data_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for the modified texts."""
    return secret_scan.redact_secrets(docs, length_col="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each document's text with its token ids and a SHA-256 digest of the decoded text."""
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return bpe.round_trip(docs).select(
        "doc_id", "lang", "source", n_tokens, "ids", digest
    )
