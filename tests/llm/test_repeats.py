"""Tests for repeated passage removal, using a reference that tracks every substring seen."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelpledge.llm import repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def reference_remove_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, retained_bytes))
    return results


def run_repeat_removal(spark, rows: list[tuple], min_length: int) -> list[tuple]:
    deduplicated_df = repeats.remove_repeats(
        create_documents_df(spark, rows), min_length
    ).orderBy("doc_id", "kept")
    return [
        (*row[:2], [tuple(span) for span in row.spans], row.kept)
        for row in deduplicated_df.collect()
    ]


@given(st.lists(st.text("ab", min_size=4, max_size=4), min_size=1, max_size=40))
@settings(deadline=None)
def test_longest_previous_factors(suffixes):
    matrix = np.frombuffer("".join(suffixes).encode(), np.uint8).reshape(-1, 4)
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, previous]))
                for previous in suffixes[:i]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert repeats.longest_previous_factors(matrix).tolist() == expected


@pytest.mark.parametrize("hot", [3, repeats.HOT_MINIMIZER])
def test_removes_repeats_and_keeps_first_occurrence(
    spark, small_blocks, monkeypatch, hot
):
    monkeypatch.setattr(repeats, "HOT_MINIMIZER", hot)
    base_text = generate_text(1, 300)
    passage = generate_text(2, 60)
    line = generate_text(3, 12)
    texts = [
        base_text,
        base_text,
        replace_random_words(base_text, 1, 6),
        generate_text(4, 9_000) + base_text,
        "\0" * 250,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed - 1, 9)} {line}"
        for seed in range(10, 30)
    ]
    texts += [
        f"<{size}{'q1w2e3r4t5y6u7' * 8:.{size}}{size}>" for size in (101, 99, 100)
    ]
    texts += [passage[:60], passage[60:130]]
    rows = list(zip(random.Random(0).sample(range(-50, 50), len(texts)), texts))
    assert run_repeat_removal(spark, rows, 100) == reference_remove_repeats(rows, 100)


@pytest.mark.parametrize("length", [1, 7, 12])
def test_removes_overlapping_repeats(spark, small_blocks, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aé", k=rng.randrange(120))))
        for doc_id in range(80)
    ]
    assert run_repeat_removal(spark, rows, length) == reference_remove_repeats(
        rows, length
    )


def test_removal_matches_reference_with_relay_routing(spark, relays):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 120)} {generate_text(doc_id % 7, 60)} {generate_text(-doc_id - 1, 9)}",
        )
        for doc_id in range(40)
    ]
    assert run_repeat_removal(spark, rows, 100) == reference_remove_repeats(rows, 100)


def test_duplicate_row_counts_as_repeat_and_null_id_sorts_last(spark):
    rows = [(None, "abcd"), (5, "abcd"), (5, "abcd")]
    assert run_repeat_removal(spark, rows, 4) == [
        (None, 4, [(0, 4)], b""),
        (5, 4, [(0, 4)], b""),
        (5, 4, [], b"abcd"),
    ]


def test_text_is_shuffled_once(spark, tmp_path):
    create_documents_df(spark, [generate_text(1, 50)] * 3).write.parquet(
        str(tmp_path / "docs")
    )
    deduplicated_df = repeats.remove_repeats(spark.read.parquet(str(tmp_path / "docs")))
    deduplicated_df.collect()
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
