"""Tests for near-duplicate grouping, using all-pairs weighted Jaccard as the reference."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from parcelpledge.llm import near_duplicates, weighted_minhash
from parcelpledge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from parcelpledge.llm.words import mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    word_shingles,
)


def brute_force_duplicate_groups(texts: list) -> list[int]:
    shingle_counts = [Counter(word_shingles(text)) for text in texts]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    weights = {
        shingle: 2 - math.log(count, len(texts) + 1)
        for shingle, count in doc_freq.items()
    }

    def sum_weights(counts: Counter) -> float:
        return sum(count * weights[shingle] for shingle, count in counts.items())

    group_ids, totals = list(range(len(texts))), [
        sum_weights(counts) for counts in shingle_counts
    ]
    for a, b in combinations(range(len(texts)), 2):
        intersection = sum_weights(shingle_counts[a] & shingle_counts[b])
        if intersection >= (0.8 - 1e-9) * (totals[a] + totals[b] - intersection):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return group_ids


@pytest.mark.parametrize("spread", [0.0, 0.2, 1.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    features = mix64(np.arange(1, 701, dtype=np.uint64))
    weights_a = rng.lognormal(0, 1, 700)
    weights_b = weights_a * rng.lognormal(0, spread, 700)
    similarity = np.minimum(weights_a, weights_b)[:600].sum() / (
        np.maximum(weights_a, weights_b)[:600].sum() + weights_a[600:].sum()
    )
    signature_a = weighted_minhash.sample(features[::-1], weights_a[::-1], 8_000)
    signature_b = weighted_minhash.sample(features[:600], weights_b[:600], 8_000)
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.02)


@pytest.mark.parametrize("tile", [2_000, near_duplicates.TILE_SHINGLES])
def test_groups_are_connected_components_of_similar_pairs(
    spark, small_blocks, monkeypatch, tile
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)
    template = generate_text(1, 150)
    edit_chain = [generate_text(2, 200)]
    for step in range(10):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    variants = [
        replace_random_words(template, seed, 5 - seed % 5) for seed in range(60)
    ]
    texts = [
        *variants,
        *(replace_random_words(text, 99, 1) for text in variants[::5]),
        *edit_chain[::-1],
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two, WORDS!",
        *[generate_text(3, 40)] * 30,
    ]
    texts += [
        generate_text(4, 5_000),
        replace_random_words(generate_text(4, 5_000), 0, 20),
    ]
    texts += [generate_text(seed, 80) for seed in range(5, 25)]

    expected = brute_force_duplicate_groups(texts)
    assert 3 < len(set(expected[:60])) < 57
    assert (
        collect_column_by_id(
            near_duplicate_groups(create_documents_df(spark, texts)), "group_id"
        )
        == expected
    )


def test_groups_match_brute_force_with_relay_routing(spark, relays):
    texts = [
        replace_random_words(generate_text(seed % 8, 150), seed, seed % 5)
        for seed in range(40)
    ]
    assert collect_column_by_id(
        near_duplicate_groups(create_documents_df(spark, texts)), "group_id"
    ) == brute_force_duplicate_groups(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (9, text),
        (4, replace_random_words(text, 0, 1)),
        (4, replace_random_words(text, 0, 1)),
        (6, other_text),
        (None, other_text),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert [
        (row.doc_id, row.id) for row in deduplicated_df.orderBy("doc_id").collect()
    ] == [
        (None, "extra"),
        (4, "extra"),
        (6, "extra"),
    ]
