"""Tests for the backtracking BPE encoder, using tiktoken as the reference."""

import os
import random
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelpledge.llm import bpe, vocabulary
from parcelpledge.llm.vocabulary import WordCache, read_ranks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    build_tiktoken_encoder,
    generate_text,
)

WHITESPACE_CHARS = "".join(
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
)


@pytest.fixture(scope="module")
def cache(ranks) -> WordCache:
    return WordCache(bpe.BacktrackingEncoder(ranks).encode_texts)


@given(
    st.lists(
        st.text(f"{WHITESPACE_CHARS}    \n\naest'l09.-éÀ東🙂\x00​"),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=500, deadline=None)
def test_encoding_matches_tiktoken_for_arbitrary_text(cache, merging_encoder, texts):
    expected = [merging_encoder.encode_ordinary(text) for text in texts]
    assert cache.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(30))
def test_encoding_matches_tiktoken_for_random_rank_tables(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [
        token.encode() for token in rng.sample(merged_tokens, len(merged_tokens))
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aabc", k=rng.randrange(60))) for _ in range(100)]
    expected = build_tiktoken_encoder(ranks).encode_ordinary_batch(texts)
    assert bpe.BacktrackingEncoder(ranks).encode_texts(texts).to_pylist() == expected


@pytest.mark.parametrize("alphabet", ["a", "-", "etaoin"])
def test_long_pretoken_encodes_in_linear_time(cache, merging_encoder, alphabet):
    def time_encoding(length: int) -> float:
        pretoken = "".join(random.Random(0).choices(alphabet, k=length))
        start_time = time.process_time()
        ids = cache.encode(pa.array([pretoken])).to_pylist()
        elapsed = time.process_time() - start_time
        assert length > 10_000 or ids == [merging_encoder.encode_ordinary(pretoken)]
        return elapsed

    assert time_encoding(10_000) * 100 + 0.5 > time_encoding(300_000)


def test_encoding_is_correct_after_cache_eviction(ranks, merging_encoder, monkeypatch):
    monkeypatch.setattr(vocabulary, "CACHE_BYTES", 1_000)
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 10)
    small_cache = WordCache(bpe.BacktrackingEncoder(ranks).encode_texts)
    for text in (generate_text(seed, 100) for seed in range(3)):
        assert small_cache.encode(pa.array([text])).to_pylist() == [
            merging_encoder.encode_ordinary(text)
        ]


@pytest.mark.parametrize("room", [0, 500, 20_000])
def test_cache_slot_collisions_preserve_token_ids(merging_encoder, monkeypatch, room):
    def encode(texts: list[str]) -> list[list[int]]:
        return [merging_encoder.encode_ordinary(text) for text in texts]

    monkeypatch.setattr(vocabulary, "CACHE_BYTES", room)
    small_cache = WordCache(lambda words: pa.array(encode(words), pa.list_(pa.int32())))
    for seed in range(12):
        texts = [generate_text(seed % 5, 300), "", "qz" * 20 * seed]
        assert small_cache.encode(pa.array(texts)).to_pylist() == encode(texts)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_decode_round_trip_is_lossless(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(1, 40_000),
        "same",
        "same",
    ]
    result_df = bpe.decode(bpe.encode(create_documents_df(spark, texts), path), path)
    filled_texts = [text or "" for text in texts]
    assert collect_column_by_id(result_df, "ids") == build_tiktoken_encoder(
        read_ranks(path)
    ).encode_ordinary_batch(filled_texts)
    assert collect_column_by_id(result_df, "decoded") == [
        text.encode() for text in filled_texts
    ]


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [None, [], [0, None], [-1], [10**6], [2**40], [0, 1]]
    ids_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, ids array<long>"
    ).coalesce(1)
    assert collect_column_by_id(bpe.decode(ids_df), "decoded") == [
        None,
        b"",
        None,
        None,
        None,
        None,
        b'!"',
    ]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.BacktrackingEncoder({b"a": 0})
