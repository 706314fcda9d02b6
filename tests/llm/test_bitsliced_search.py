"""Test bit-sliced top-k search against a brute-force inner product search."""

import math
import random

import pytest

from parcelpledge.llm import bitsliced_search
from parcelpledge.llm.bitsliced_search import quantise, top_inner_products


def run_search(spark, rows: list, queries: list, k: int) -> list[tuple]:
    def create_vectors_df(vectors: list):
        df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
        return df.selectExpr("*", "0 AS id", "0 AS score", "0 AS block", "0 AS rank")

    return sorted(
        map(
            tuple,
            top_inner_products(
                create_vectors_df(rows), create_vectors_df(queries), k
            ).collect(),
        )
    )


def brute_force_search(rows: list, queries: list, k: int) -> list[tuple]:
    results = []
    for query_id, query_vector in queries:
        candidates = [(row_id, vector) for row_id, vector in rows if row_id != query_id]
        scores = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), row_id)
            for row_id, vector in candidates
        )
        results += [
            (query_id, i + 1, row_id, -score)
            for i, (score, row_id) in enumerate(scores[:k])
        ]
    return sorted(results)


@pytest.mark.parametrize(("largest", "width"), [(1, 3), (200, 64), (2**29, 5), (0, 2)])
def test_top_k_matches_brute_force_across_blocks(spark, monkeypatch, largest, width):
    monkeypatch.setattr(bitsliced_search, "BLOCK_COMPONENTS", 130 * max(width, 16))
    rng = random.Random(largest)
    rows = [
        (vec_id, rng.choices(range(-largest, largest + 1), k=width))
        for vec_id in range(-9, 380)
    ]
    assert run_search(spark, rows, rows[::9], 5) == brute_force_search(
        rows, rows[::9], 5
    )


def test_handles_nulls_duplicates_and_mixed_vector_lengths(spark):
    valid_rows = [(1, [2, 3]), (2, [1]), (3, []), (4, [-1, 4, 9])]
    rows = [*valid_rows, valid_rows[0], (5, None), (6, [1, None]), (None, [9, 9])]
    assert run_search(spark, rows, rows, 5) == brute_force_search(
        valid_rows, valid_rows, 5
    )


def test_query_without_candidates_returns_no_rows(spark):
    assert run_search(spark, [(1, [1])], [(1, [1])], 5) == []
    assert run_search(spark, [], [(1, [1])], 5) == []


def test_score_saturates_on_int64_overflow(spark):
    assert run_search(spark, [(1, [2**40]), (2, [3])], [(0, [2**40])], 2) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, 3 * 2**40),
    ]


def test_quantise_rounds_down_and_nulls_unrepresentable_values(spark):
    values = [0.5, -0.001, 0.0039, None, math.nan, -math.inf, 1e30]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert df.select(quantise("embedding", 256)).first()[0] == [128, -1, 0, *[None] * 4]
