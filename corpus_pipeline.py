"""From raw documents to token ids: filter, de-duplicate, decontaminate, redact and encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage's output is written as Parquet to the shared scratch directory for the next stage to read.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from parcelpledge.llm import stages
from parcelpledge.llm.execution import store
from parcelpledge.llm.tables import read_table
from parcelpledge.session import build_session
from parcelpledge.sources.scratch import release, working_tables

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("minhash_near_dedup", stages.deduplicate),
    ("benchmark_decontamination", stages.decontaminate),
    ("secret_scans", stages.redact),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        result = store(stage(spark, docs, sf_dir), name)
        if stage_index:
            release(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    spark = build_session()
    with working_tables(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
