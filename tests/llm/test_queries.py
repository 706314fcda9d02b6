"""Tests for the corpus queries and pipeline on sample and empty tables."""

import hashlib
import io
import os
import pickle
import re
import sys
import zlib
from itertools import accumulate, combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast, cloudpickle
from tokenizers import Tokenizer

import corpus_pipeline
from parcelpledge.llm import queries, statements
from parcelpledge.llm.execution import store
from parcelpledge.llm.tables import SCHEMAS, read_table
from parcelpledge.llm.vocabulary import DEFAULT_TOKENIZER
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    word_shingles,
)

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r'(?i)(password|secret|token|api_?key) *[:=] *"?[\w-]{8}'
)

QUERIES = [
    queries.quality_scores,
    queries.nearest_embeddings,
    queries.repeated_passages,
    queries.token_record_files,
    queries.language_model_scores,
    queries.near_duplicate_classes,
    queries.page_texts,
    queries.benchmark_contamination,
    queries.secret_spans,
    queries.bpe_round_trip,
    corpus_pipeline.run,
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    docs = pq.read_table(Path(sample_dir, "documents.parquet")).sort_by("doc_id")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].fill_null("").to_pylist()))


@pytest.fixture(scope="module")
def leaking(sample_dir, texts) -> set[int]:
    items = pq.read_table(Path(sample_dir, "benchmark.parquet"))["text"].to_pylist()
    casefolded = {doc_id: text.casefold() for doc_id, text in texts.items()}
    return {
        doc_id
        for item in items
        for doc_id in texts
        if item.casefold() in casefolded[doc_id]
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
    ],
    ids=["nearest_embeddings", "repeated_passages"],
)
def test_results_match_reference_sql(spark, query, sql):
    data_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    result = query(spark, str(data_dir)).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


def test_token_record_digests(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    id_lists = [
        encoding.ids + [2]
        for encoding in tokenizer.encode_batch(list(texts.values()), False, False)
    ]
    crcs = [
        zlib.crc32(b"".join(token.to_bytes(4, "little") for token in token_ids))
        for token_ids in id_lists
    ]
    expected = zip(
        texts, accumulate(map(len, id_lists), initial=0), map(len, id_lists), crcs
    )
    assert_same_rows(queries.token_record_files(spark, sample_dir), expected)


def test_bpe_digests(spark, sample_dir, texts, merging_encoder):
    id_lists = merging_encoder.encode_ordinary_batch(list(texts.values()))
    digests = [sha256(" ".join(map(str, token_ids))) for token_ids in id_lists]
    expected = zip(texts, map(len, id_lists), digests, map(sha256, texts.values()))
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_language_model_training_excludes_held_out_split(spark, sample_dir, texts):
    scores_pdf = (
        queries.language_model_scores(spark, sample_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    ]
    train_pdf = scores_pdf[~scores_pdf.held_out]
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert (scores_pdf.train_tokens == train_pdf.n_tokens.sum()).all()
    assert (train_pdf.n_known == train_pdf.n_tokens).all() and (
        held_out_pdf.n_known < held_out_pdf.n_tokens
    ).any()
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()


def test_secret_counts_and_digests_match_spans(spark, sample_dir, texts):
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        pattern_spans = [
            span for span in row.spans.split(",") if not span.startswith("random")
        ]
        assert row[1:4] == tuple(
            row.spans.count(kind) for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == sha256(",".join(pattern_spans))
        assert row.n_assign == len(SECRET_ASSIGNMENT_PATTERN.findall(texts[row.doc_id]))


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, leaking
):
    flagged_df = queries.benchmark_contamination(spark, sample_dir).where(
        "contaminated"
    )
    assert leaking and set(collect_column_by_id(flagged_df, "doc_id")) == leaking


def test_near_duplicates_share_a_group_and_unrelated_documents_do_not(
    spark, sample_dir, texts
):
    group_ids = dict(
        zip(
            texts,
            collect_column_by_id(
                queries.near_duplicate_classes(spark, sample_dir), "group_id"
            ),
        )
    )
    shingles = {
        doc_id: set(map(hash, word_shingles(text))) for doc_id, text in texts.items()
    }
    max_similarity = dict.fromkeys(texts, 0.0)
    for id_a, id_b in combinations(shingles, 2):
        if shingles[id_a].isdisjoint(shingles[id_b]):
            continue
        similarity = len(shingles[id_a] & shingles[id_b]) / len(
            shingles[id_a] | shingles[id_b]
        )
        assert similarity < 0.85 or group_ids[id_a] == group_ids[id_b]
        if group_ids[id_a] == group_ids[id_b]:
            max_similarity.update(
                {
                    doc_id: max(max_similarity[doc_id], similarity)
                    for doc_id in (id_a, id_b)
                }
            )
    assert (
        min(max_similarity[doc_id] for doc_id in texts if group_ids[doc_id] != doc_id)
        > 0.7
    )


def test_every_pipeline_stage_takes_effect(
    spark, sample_dir, texts, leaking, merging_encoder
):
    docs_df = read_table(spark, sample_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = store(stage(spark, docs_df, sample_dir), name)
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.where("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(dict(result_df.select("doc_id", "text").collect()))
        docs_df = result_df

    high_quality, deduplicated, decontaminated, redacted = stage_outputs
    assert 0.8 * len(texts) < len(high_quality) < 0.93 * len(texts)
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        < len(set(high_quality.values()))
    )
    assert decontaminated.keys() == deduplicated.keys() - leaking != deduplicated.keys()
    assert redacted.keys() == decontaminated.keys()
    changed_ids = {
        doc_id
        for doc_id in decontaminated
        if redacted[doc_id] != decontaminated[doc_id]
    }
    assert (
        changed_ids
        == {
            doc_id
            for doc_id in decontaminated
            if SECRET_ASSIGNMENT_PATTERN.search(decontaminated[doc_id])
        }
        != set()
    )
    assert not any(map(SECRET_ASSIGNMENT_PATTERN.search, redacted.values()))

    encoded = dict(
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "ids").collect()
    )
    assert encoded == {
        doc_id: merging_encoder.encode_ordinary(text)
        for doc_id, text in redacted.items()
    }


def test_final_stage_round_trips_token_ids(spark, sample_dir, merging_encoder):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "'en' AS lang", "'web' AS source"
    )
    result_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    filled_texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert collect_column_by_id(
        result_df, "ids"
    ) == merging_encoder.encode_ordinary_batch(filled_texts)
    assert collect_column_by_id(result_df, "decoded_sha256") == list(
        map(sha256, filled_texts)
    )


def test_all_stages_handle_edge_case_rows(spark, sample_dir, texts, leaking):
    labels_df = read_table(spark, sample_dir, "labels").where("quality = 1")
    high_quality_texts = [
        texts[doc_id]
        for doc_id in collect_column_by_id(labels_df, "doc_id")
        if doc_id not in leaking
    ]
    long_text = "\n".join(high_quality_texts[1:])
    other_text = high_quality_texts[0]
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, other_text),
        (4, other_text),
        (None, other_text),
        (9, long_text.lower()),
    ]
    null_columns = [
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", *null_columns, "0 AS `with.dot`", "0 AS n_tokens"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = store(stage(spark, docs_df, sample_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir).collect()
    assert {row.doc_id: row.n_tokens > 0 for row in encoded} == {
        1: 0,
        3: 1,
        4: 1,
        None: 1,
    }
    assert len(encoded) == 4


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows_and_tasks_unpickle_without_package(
    spark, empty_corpus, query
):
    payloads, original_dumps = [], cloudpickle.dumps

    def capture_payload(*args) -> bytes:
        payloads.append(original_dumps(*args))
        return payloads[-1]

    class BroadcastStubUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            return (
                str
                if module == Broadcast.__module__
                else super().find_class(module, name)
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle, "dumps", capture_payload)
        assert query(spark, empty_corpus).collect() == []
        for module in [name for name in sys.modules if name.startswith("parcelpledge")]:
            patch.setitem(sys.modules, module, None)
        for payload in payloads:
            BroadcastStubUnpickler(io.BytesIO(payload)).load()
