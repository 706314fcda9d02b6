"""Tests for benchmark leak detection, using brute-force window similarity as the reference."""

import math
from collections import Counter

import numpy as np
import pytest

from parcelpledge.llm import decontamination
from parcelpledge.llm.decontamination import (
    HammingIndex,
    LeakageConfig,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    word_shingles,
)

BOILERPLATE = "which of the following statements about this passage is true"
BENCHMARK_ITEMS = [
    f"{BOILERPLATE if seed % 2 else ''} {generate_text(seed, 8 + 9 * seed)}"
    for seed in range(12)
]


def create_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS item"
    )


def brute_force_leaks(text: str | None) -> list[tuple]:
    items = [Counter(word_shingles(item)) for item in BENCHMARK_ITEMS]
    doc_freq = Counter(shingle for item in items for shingle in item)

    def sum_weights(shingle_counts: Counter) -> int:
        tf_idf_pairs = (
            (n, 1 + math.log(len(items) / (doc_freq[shingle] or 1)))
            for shingle, n in shingle_counts.items()
        )
        return sum(count * round(16 * weight) for count, weight in tf_idf_pairs)

    doc_shingles, leaks = word_shingles(text), []
    for item_id, item in enumerate(items):
        starts = (
            range(max(1, len(doc_shingles) - item.total() + 1))
            if item.keys() & doc_shingles
            else [0]
        )
        windows = (
            Counter(doc_shingles[start : start + item.total()]) for start in starts
        )
        scores = [
            sum_weights(window & item) / sum_weights(window | item)
            for window in windows
        ]
        if max(scores) >= 0.8:
            leaks.append(
                (item_id, pytest.approx(max(scores)), scores.index(max(scores)))
            )
    return leaks


def collect_leaks(
    spark, texts: list, items: list[tuple], config: LeakageConfig = LeakageConfig()
) -> list[list]:
    leaks_per_doc = collect_column_by_id(
        find_leaks(
            create_documents_df(spark, texts), create_benchmark_df(spark, items), config
        ),
        "leaks",
    )
    return [[tuple(leak.values()) for leak in leaks] for leaks in leaks_per_doc]


@pytest.mark.parametrize("radius", [0, 7, 8, 31])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**16, size=(300, 8), dtype=np.uint16)
    flip_mask = rng.permuted(
        np.arange(128) < rng.integers(radius + 3, size=(300, 1)), axis=1
    )
    queries = fingerprints ^ np.packbits(flip_mask, axis=1).view(np.uint16)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints).sum(axis=2)
    matches = HammingIndex(fingerprints, radius).near(queries)
    assert np.array_equal(matches, np.argwhere(distances <= radius))


@pytest.mark.parametrize("part", [250, decontamination.PART_SHINGLES])
def test_leaks_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(decontamination, "PART_SHINGLES", part)
    texts = [
        *EDGE_CASE_TEXTS,
        *BENCHMARK_ITEMS,
        BOILERPLATE,
        f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[3].upper()}!! {BENCHMARK_ITEMS[2]}",
    ]
    texts += [
        f"{generate_text(50, 40)} {replace_random_words(item, 1, 1)} {generate_text(51, 9)}"
        for item in BENCHMARK_ITEMS
    ]
    texts += [" ".join(item.split()[3:]) for item in BENCHMARK_ITEMS]
    texts += [
        generate_text(60, 3_000) + " " + BENCHMARK_ITEMS[0].replace(" ", ",\n"),
        BENCHMARK_ITEMS[9][:200],
        BENCHMARK_ITEMS[9][200:],
    ]
    expected = [brute_force_leaks(text) for text in texts]
    assert 25 < sum(map(bool, expected)) < len(texts) - 12
    assert collect_leaks(spark, texts, list(enumerate(BENCHMARK_ITEMS))) == expected


def test_hamming_radius_limits_candidates(spark):
    texts = [BENCHMARK_ITEMS[11], replace_random_words(BENCHMARK_ITEMS[11], 1, 1)]
    assert collect_leaks(
        spark, texts, [(1, BENCHMARK_ITEMS[11])], LeakageConfig(radius=0)
    ) == [[(1, 1.0, 0)], []]


def test_handles_null_empty_and_duplicate_items(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Just so"),
        (None, BENCHMARK_ITEMS[0]),
        *[(5, BENCHMARK_ITEMS[2])] * 2,
    ]
    texts = [
        None,
        "",
        "?!",
        "just so.",
        "it is just so and no other",
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[2],
    ]
    expected = [
        [],
        [],
        [],
        [(4, 1.0, 0)],
        [(4, 1.0, 2)],
        [(None, 1.0, 0)],
        [(5, 1.0, 0)],
    ]
    assert collect_leaks(spark, texts, items) == expected
    assert collect_leaks(spark, texts, []) == [[]] * len(texts)


@pytest.mark.parametrize("n_words", [1, 2, 3, 4, 5])
def test_short_items_are_found_inside_longer_texts(spark, n_words):
    words = "name seven yellow birds today".split()[:n_words]
    item = " ".join(words)
    texts = [
        f"{generate_text(1, 30)} {item.upper()}, {generate_text(2, 9)} {item}",
        f"{generate_text(3, 7)} {item}",
    ]
    texts += [
        f"so {item}",
        " ".join(["so", *words[:-1]]),
        f"{words[-1]} so",
        f"{item}x",
        None,
    ]
    offsets = [30, 7, 1, None, 0 if n_words == 1 else None, None, None]
    expected = [
        [] if offset is None else [(1, 1.0, offset), (2, 1.0, offset)]
        for offset in offsets
    ]
    assert (
        collect_leaks(
            spark, texts, [(1, item), (2, f"{item}?"), (3, BENCHMARK_ITEMS[3])]
        )
        == expected
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, BENCHMARK_ITEMS[4]),
            (1, "clean"),
            (None, None),
            (2, "clean"),
            (2, "clean"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, list(enumerate(BENCHMARK_ITEMS)))
    )
    assert clean_df.schema == docs_df.schema
    assert clean_df.collect() == docs_df.collect()[1:]
