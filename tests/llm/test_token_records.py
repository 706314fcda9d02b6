"""Tests for token record files: format, exact round trips, shuffled reads and corruption detection."""

import json
import os
import random
import struct
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from parcelpledge.llm.checksums import crc32c
from parcelpledge.llm.token_records import (
    _Encoder,
    read_token_records,
    write_token_records,
)
from parcelpledge.llm.vocabulary import DEFAULT_TOKENIZER, resolve_vocabulary_path
from parcelpledge.sources.filesystem import Unfinished
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a  <|endoftext|> b",
    generate_text(0, 30_000),
    *(generate_text(n, n) for n in range(60)),
]
TEXTS += [
    "".join(random.Random(n).choices("   \n\n\t\xa0aes't09.,!é東", k=300))
    for n in range(40)
]
ROWS = random.Random(0).sample(list(enumerate(TEXTS)), len(TEXTS))


def reference_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_crc32c(data: bytes) -> bytes:
    crc = reference_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def test_crc32c_matches_published_check_value():
    assert crc32c([b"123456789", b""]).tolist() == [0xE3069283, 0]


@given(
    st.lists(st.integers(0, 700).map(lambda size: random.Random(size).randbytes(size)))
)
@settings(deadline=None, max_examples=40)
def test_crc32c_matches_reference_for_any_length(payloads):
    assert crc32c(payloads).tolist() == [
        reference_crc32c(payload) for payload in payloads
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_records_round_trip_in_doc_id_order(spark, root, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    write_token_records(create_documents_df(spark, ROWS), root, 2, path)
    tokenizer = Tokenizer.from_file(path)
    token_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in TEXTS
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert read_token_records(spark, root).collect() == list(
        zip(range(len(token_ids)), offsets, token_ids)
    )


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(resolve_vocabulary_path(None, DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def assert_encoder_matches_tokenizer(definition: str, *batches: list[str]) -> None:
    encoder = _Encoder(definition, False)
    tokenizer = Tokenizer.from_str(definition)
    for texts in batches:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_alphabetic_words_skip_repeated_pre_tokenization(definition, monkeypatch):
    fallback_texts = []
    original_encode_each = _Encoder._encode_each

    def spy_encode_each(self, texts):
        fallback_texts.extend(texts)
        return original_encode_each(self, texts)

    monkeypatch.setattr(_Encoder, "_encode_each", spy_encode_each)
    assert_encoder_matches_tokenizer(
        definition, ["Plain wörds, l'été λόγος слово haÿ x86"]
    )
    assert "".join(fallback_texts) == ", l'été x86"


def test_encoder_matches_tokenizer_for_any_character_in_a_word(definition):
    words = [f"{chr(code_point)} th{chr(code_point)}e" for code_point in range(0x600)]
    assert_encoder_matches_tokenizer(
        definition, [""], ["1 2"], ["only letters"], words, words[::-1]
    )


@pytest.mark.parametrize("change", ["added word", "whole word", "merged fence"])
def test_encoder_matches_customized_tokenizers(definition, change):
    config = json.loads(definition)
    model = config["model"]
    special_token = config["added_tokens"].pop()
    if change == "added word":
        config["added_tokens"].append(special_token | {"content": "parcelx"})
    elif change == "whole word":
        model["vocab"]["Ġaparcelxs"], model["ignore_merges"] = special_token["id"], True
    else:
        model["vocab"]["sÿ"] = special_token["id"]
        model["merges"].append(
            "s ÿ" if isinstance(model["merges"][0], str) else ["s", "ÿ"]
        )
    assert_encoder_matches_tokenizer(json.dumps(config), ["s aparcelxs go"])


def test_tfrecord_and_index_binary_format(spark, root):
    write_token_records(
        create_documents_df(spark, [(7, "!"), (None, None), (7, "!")]),
        root,
        end_id=70_000,
    )
    payloads = [struct.pack("<q?BI", 0, False, 4, 70_000)]
    payloads += [struct.pack("<q?BII", 7, True, 4, 0, 70_000)] * 2
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    records = [
        length + masked_crc32c(length) + payload + masked_crc32c(payload)
        for length, payload in zip(lengths, payloads)
    ]
    assert Path(root, "part-0000000.tfrecord").read_bytes() == b"".join(records)
    index = struct.iter_unpack("<3q", Path(root, "part-0000000.index").read_bytes())
    assert list(index) == [(0, 30, 1), (30, 34, 2), (64, 34, 2)]
    expected = [(None, 0, [70_000]), (7, 1, [0, 70_000]), (7, 3, [0, 70_000])]
    assert read_token_records(spark, root).collect() == expected


def test_shuffled_read_covers_all_shards_and_is_deterministic(big_spark, root):
    write_token_records(create_documents_df(big_spark, ROWS), root, 2)
    assert len(list(Path(root).glob("*.tfrecord"))) > 1
    ordered_rows, shuffled_rows, same_seed_rows, other_seed_rows = (
        read_token_records(big_spark, root, seed).collect() for seed in (None, 1, 1, 2)
    )
    assert [row.doc_id for row in ordered_rows] == list(range(len(TEXTS)))
    assert [row.start for row in ordered_rows] == [
        0,
        *accumulate(len(row.ids) for row in ordered_rows[:-1]),
    ]
    assert sorted(shuffled_rows) == sorted(other_seed_rows) == ordered_rows
    assert ordered_rows != shuffled_rows == same_seed_rows != other_seed_rows


def test_special_tokens_can_be_encoded_as_plain_text(spark, root):
    write_token_records(
        create_documents_df(spark, ["<|endoftext|>"]), root, 2, specials_as_text=True
    )
    assert 50_256 not in collect_column_by_id(read_token_records(spark, root), "ids")[0]


@pytest.mark.parametrize(
    ("kind", "cut"), [("tfrecord", 0), ("tfrecord", 3), ("index", 3)]
)
def test_detects_corrupt_files(spark, root, kind, cut):
    write_token_records(create_documents_df(spark, [generate_text(1, 50)]), root, 2)
    file = next(Path(root).glob(f"*.{kind}"))
    data = bytearray(file.read_bytes())
    # Corrupt the file by flipping one bit (cut == 0) or truncating it.
    data[20] ^= cut == 0
    file.write_bytes(data[: len(data) - cut])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_token_records(spark, root).collect()


def test_rejects_incomplete_input_and_does_not_overwrite_output(spark, root):
    with pytest.raises(Unfinished):
        read_token_records(spark, root)
    write_token_records(create_documents_df(spark, ["!"]), root, 2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_records(create_documents_df(spark, ["other"]), root, 2)
    assert collect_column_by_id(read_token_records(spark, root), "ids") == [[0, 2]]
