"""Tests for secret detection and redaction. All credentials here are fake."""

import base64
import hashlib
import random
import re
import string
import uuid

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelpledge.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    generate_text,
)

HIGH_ENTROPY_STRING = "q8Zr4TxK2vLm9WbY7cNd3HsJ"
FRAGMENTS = [
    "PassWord",
    "token",
    "api_key",
    "apikey",
    "toKen",
    "ſecret",
    "=",
    ":",
    " ",
    "'",
]
FRAGMENTS += ['"', "AKIA", "ABCDEF12", "0123456789abcdef", "x.y-z", "é🙂", "\n"]


@pytest.fixture(scope="module")
def scanner(ranks) -> SecretScanner:
    return SecretScanner(ranks)


def reference_find_secrets(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=600, deadline=None)
def test_pattern_based_detection_matches_reference(scanner, text):
    spans = [
        tuple(span.values())[:3] for span in scanner.scan(pa.array([text]))[0].as_py()
    ]
    assert [span for span in spans if span[0] != "random"] == reference_find_secrets(
        text
    )


@pytest.mark.parametrize("length", [21, 36, 88])
@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
    ],
)
def test_detects_random_strings(scanner, alphabet, length):
    rng = random.Random(length)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
    assert sum(map(scanner.is_random, keys)) >= 0.95 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        str(uuid.UUID(int=random.Random(0).getrandbits(128))),
        "order_" + str(uuid.UUID(int=random.Random(1).getrandbits(128))).upper(),
        hashlib.sha256(b"a").hexdigest().upper(),
        "commit/" + hashlib.sha1(b"a").hexdigest(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"a").digest()).decode(),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "DE00123456780000123456",
        "2024-01-05/20240105T101500Z",
        "314159265358979323846264338",
        "AbstractSingletonProxyFactoryBean",
        "convert_utf8_to_utf16_string",
        "MAX_RETRY_COUNT_PER_HOST2",
        "usr/lib/x86_64-linux-gnu/libssl",
        "Donaudampfschifffahrtsgesellschaft",
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "einpfauaueinchpf",
        "-" * 40,
        "a-b-c-d-e-f-g-h-i-j-k-l-m-n-o-p-q-r",
    ],
)
def test_digests_identifiers_and_words_are_not_random(scanner, harmless):
    assert not scanner.is_random(harmless)
    for spans in scanner.scan(
        pa.array([harmless, f"account/settings/{harmless}"])
    ).to_pylist():
        assert "random" not in [span["kind"] for span in spans]


@pytest.mark.parametrize(
    "key",
    [
        HIGH_ENTROPY_STRING,
        HIGH_ENTROPY_STRING[:16],
        HIGH_ENTROPY_STRING[:19],
        f"{HIGH_ENTROPY_STRING[:12]}/{HIGH_ENTROPY_STRING[12:]}",
    ],
)
@pytest.mark.parametrize(
    "text",
    [
        "é {} here",
        "example.com/account/password/reset/confirmation/{}",
        "production_database_administrator_account_access_key_{}",
        "internal/{0}/account/password/reset/confirmation/production/settings/{0}/download",
    ],
)
def test_redacts_short_keys_and_keys_adjacent_to_words(scanner, text, key):
    assert scanner.redact(pa.array([text.format(key)])).to_pylist() == [
        text.format("[REDACTED]")
    ]


def test_spans_use_code_point_offsets_and_long_text_is_fully_scanned(spark):
    long_text = generate_text(1, 50_000)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        f"🙂 {HIGH_ENTROPY_STRING}",
        f"{long_text} secret: {HIGH_ENTROPY_STRING}",
    ]
    spans_per_doc = collect_column_by_id(
        find_secrets(create_documents_df(spark, texts)), "spans"
    )
    assert [[tuple(span.values()) for span in spans] for spans in spans_per_doc] == [
        *[[]] * (len(EDGE_CASE_TEXTS) - 1),
        [("random", 2, 26, 2)],
        [("assign", len(long_text) + 1, len(long_text) + 33, len(long_text) + 9)],
    ]


def test_redaction_replaces_only_secrets(spark):
    cases = {
        f'é token = "{"5f" * 20}" and {HIGH_ENTROPY_STRING}.': 'é token = "[REDACTED]" and [REDACTED].',
        f"AKIA{'A' * 12}{'1' * 20}{'b' * 20}": "[REDACTED]",
        "password=short": "password=short",
        "": "",
        None: None,
    }
    docs_df = create_documents_df(spark, list(cases)).selectExpr("*", "-1L AS n_chars")
    redacted_df = redact_secrets(docs_df, length_col="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_column_by_id(redacted_df, "text") == list(cases.values())
    assert collect_column_by_id(redacted_df, "n_chars") == [38, 10, -1, -1, -1]
    assert not any(collect_column_by_id(find_secrets(redacted_df), "spans"))
