"""Queries that run each operator on a full table and return results compact enough to compare and store.

Every query takes a Spark session and a directory of corpus tables. Where an operator outputs full
texts or token lists, its query reports their sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.llm import (
    bitsliced_search,
    bpe,
    decontamination,
    html_text,
    kneser_ney,
    near_duplicates,
    quality,
    repeats,
    secret_scan,
    token_records,
)
from parcelpledge.llm.tables import read_table
from parcelpledge.sources.scratch import new_folder

# Dropping good text costs more than keeping some bad text, so the threshold is below 0.5.
MIN_QUALITY_SCORE = 0.3

END_OF_DOCUMENT_ID = 2


def assign_fold(n_folds: int) -> Column:
    """Assign each document to one of ``n_folds`` folds by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on 80% of the labels, holding out the rest for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.train_quality_model(docs, labels.where(assign_fold(5) != 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and whether it meets the quality threshold."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality_model(spark, data_dir))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", assign_fold(5).eqNullSafe(0).alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding, ranked by quantised inner product."""
    vector = bitsliced_search.quantise("embedding", 256).alias("vector")
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return bitsliced_search.top_inner_products(
        embeddings, embeddings.where(F.col("vec_id") % 50 == 0), k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100 bytes or more, and report each document's removed size and output digest."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), length=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token records, then read back each document's offset, length and checksum."""
    output_dir = new_folder(spark, "token_records")
    docs = read_table(spark, data_dir, "documents")
    token_records.write_token_records(docs, output_dir, END_OF_DOCUMENT_ID)
    return token_records.read_token_records(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", assign_fold(7).eqNullSafe(2).alias("held_out"), "text")
    model_dir = new_folder(spark, "language_model")
    model = kneser_ney.train_language_model(
        docs.where("NOT held_out"), model_dir, order=3
    )
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    groups = near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("group_id")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and maximum similarity."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the pattern-matched ones."""
    scanned = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    pattern_kinds = [kind for kind in secret_scan.KINDS if kind != "random"]
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    decoded = bpe.round_trip(read_table(spark, data_dir, "documents"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
