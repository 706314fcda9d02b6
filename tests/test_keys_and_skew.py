"""Test key checks, joins and row numbering against plain Python; a third of rows share a hot key."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from parcelpledge.operators import keys, skew
from parcelpledge.schemas import INT, TEXT, struct
from parcelpledge.session import configured
from tests.compare import assert_same_rows
from tests.rows import table

_random = Random(1)
_COLD_KEYS = ["", "k1 ", "K1", *(f"k{i}" for i in range(250))]
ROWS = [
    (
        _random.choice(["hot", None, _random.choice(_COLD_KEYS)]),
        _random.choice([1, 1, 1, 2, 3, None]),
    )
    for _ in range(900)
]
KEY_COUNTS = Counter(key for key, _ in ROWS if key is not None)
PRICES = {"hot": 7, "": 8, "unused": 9} | {f"k{i}": i for i in range(100)}


def create_pairs_df(spark, pairs, value_col="value"):
    schema = struct(key=TEXT, **{value_col: INT})
    return table(spark, schema, (dict(zip(schema.names, pair)) for pair in pairs))


def nulls_last(value):
    return value is None, value


@pytest.fixture
def rows(any_spark):
    return create_pairs_df(any_spark, ROWS)


@pytest.fixture
def prices(any_spark):
    return create_pairs_df(any_spark, PRICES.items(), "price")


def test_flags_all_rows_with_duplicate_non_null_keys(rows):
    assert_same_rows(
        keys.find_duplicates(rows, "key"),
        [row for row in ROWS if KEY_COUNTS[row[0]] > 1],
    )
    expected = [(*row, KEY_COUNTS[row[0]] > 1) for row in ROWS]
    assert_same_rows(
        keys.find_duplicate_keys(rows, "key").mark(rows, "is_copy"), expected
    )


def test_dropping_duplicate_keys_keeps_null_key_rows(rows):
    non_duplicates = [row for row in ROWS if KEY_COUNTS[row[0]] <= 1]
    duplicate_keys = keys.find_duplicate_keys(rows, "key")
    assert_same_rows(duplicate_keys.without(rows), non_duplicates)
    assert_same_rows(
        keys.keep_unique_key_rows(rows, "key"),
        [row for row in ROWS if KEY_COUNTS[row[0]] == 1],
    )
    filtered_df = duplicate_keys.without(rows.where(F.col("value") == 2))
    assert_same_rows(filtered_df, [row for row in non_duplicates if row[1] == 2])


@pytest.mark.parametrize("words", [1, skew.SIEVE_WORDS])
def test_key_checks_are_exact_despite_prefilter_false_positives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    monkeypatch.setattr(skew, "KEY_LIST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    df = create_pairs_df(spark, ROWS)
    parent_df = create_pairs_df(spark, PRICES.items(), "price")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        duplicate_keys, orphan_keys, _ = keys.check_keys(
            df, "key", parent_df, "key", hash_first=True
        )
        expected = [
            (*row, KEY_COUNTS[row[0]] > 1, row[0] not in PRICES) for row in ROWS
        ]
        assert_same_rows(
            orphan_keys.mark(duplicate_keys.mark(df, "is_copy"), "is_orphan"), expected
        )
        assert_same_rows(
            duplicate_keys.only(df), [row for row in ROWS if KEY_COUNTS[row[0]] > 1]
        )
        assert_same_rows(
            duplicate_keys.without(df), [row for row in ROWS if KEY_COUNTS[row[0]] <= 1]
        )
        assert set(duplicate_keys.hot) == {"hot", None}


def test_keeps_first_row_per_key(rows):
    first_rows = [
        (key, min((v for k, v in ROWS if k == key), key=nulls_last))
        for key in KEY_COUNTS
    ]
    assert_same_rows(
        keys.keep_first(rows, "key"), first_rows + [r for r in ROWS if r[0] is None]
    )


def test_null_parent_keys_do_not_match_and_duplicates_do_not_fan_out(any_spark, rows):
    parent_df = create_pairs_df(any_spark, [*PRICES.items(), ("hot", 0), (None, 0)])
    orphan_rows = [row for row in ROWS if row[0] not in PRICES]
    assert_same_rows(keys.find_orphans(rows, parent_df, "key"), orphan_rows)
    matched_rows = [row for row in ROWS if row[0] in PRICES]
    assert_same_rows(
        keys.find_orphan_keys(rows, parent_df, "key").without(rows), matched_rows
    )
    assert_same_rows(keys.semi_join(rows, parent_df, "key"), matched_rows)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join(rows, prices, how):
    expected = [
        (*row, PRICES.get(row[0])) for row in ROWS if how == "left" or row[0] in PRICES
    ]
    assert_same_rows(skew.lookup_join(rows, prices, "key", how), expected)


def test_lookup_join_of_small_input_avoids_shuffling_large_table(spark):
    large_df = spark.range(3_000_000).select(
        F.concat(F.lit("k"), "id").alias("key"), "id"
    )
    joined_df = skew.lookup_join(
        create_pairs_df(spark, [("k5", 1), ("k5", 2), ("x", 3), (None, 4)]),
        large_df,
        "key",
    )
    assert not skew.fits_broadcast(large_df)
    assert_same_rows(
        joined_df, [("k5", 1, 5), ("k5", 2, 5), ("x", 3, None), (None, 4, None)]
    )


def test_one_to_many_join_returns_each_match_and_unmatched_key_once(rows, prices):
    expected = [
        (key, value, price)
        for key, price in PRICES.items()
        for value in [v for k, v in ROWS if k == key] or [None]
    ]
    assert_same_rows(
        skew.one_to_many_join(prices, rows, "key").select("key", "value", "price"),
        expected,
    )


@pytest.mark.parametrize(
    "hot", [[], ["hot"], ["hot", None, "absent", *_COLD_KEYS]], ids=len
)
def test_row_numbers_are_consecutive_from_one_per_key(rows, hot):
    expected = [
        (key, value, row_num)
        for key in {key for key, _ in ROWS}
        for row_num, value in enumerate(
            sorted((v for k, v in ROWS if k == key), key=nulls_last), 1
        )
    ]
    assert_same_rows(
        skew.with_row_number(rows, "key", ["value"], "place", hot), expected
    )


def test_detects_hot_keys_including_null(big_spark):
    assert set(skew.estimate_hot_keys(create_pairs_df(big_spark, ROWS), "key")) == {
        "hot",
        None,
    }


def test_orphan_check_also_tracks_matched_hot_keys(big_spark):
    orphan_keys = keys.find_orphan_keys(
        create_pairs_df(big_spark, ROWS),
        create_pairs_df(big_spark, PRICES.items()),
        "key",
    )
    assert set(orphan_keys.hot) == {"hot", None}


def test_key_list_is_broadcast_only_if_measured_size_is_within_limit(
    spark, monkeypatch
):
    keys_df = (
        spark.range(2_000_000).where("id < 10").select(F.lit("x" * 36).alias("key"))
    )
    assert not skew.fits_broadcast(keys_df)
    for max_bytes, should_fit in {1_000: True, 999: False}.items():
        monkeypatch.setattr(skew, "KEY_LIST_BYTES", max_bytes)
        assert skew.keys_fit_broadcast(keys_df, "key") == should_fit


def test_identical_hot_key_rows_are_distributed_across_partitions(big_spark):
    skewed_df = big_spark.range(0, 6_400, numPartitions=16).select(
        F.lit("hot").alias("key")
    )
    joined_df = skew.lookup_join(
        skewed_df, create_pairs_df(big_spark, PRICES.items()), "key"
    )
    partition_counts = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_counts.total() == 6_400
    assert max(partition_counts.values()) <= 3_200
