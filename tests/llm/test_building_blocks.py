"""Tests for word hashing, message packing, sharded hash tables and connected components."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelpledge.llm import arrays, exchange, words
from parcelpledge.llm.components import find_connected_components
from parcelpledge.llm.hash_arrays import ShardedHashTable
from tests.llm.corpus import word_shingles

TEXTS = st.lists(st.text("abAB1éÉß \n\t. —\x00", max_size=40), min_size=1, max_size=6)


def assert_same_equality_pattern(
    hashes: np.ndarray, offsets: np.ndarray, expected: list[list]
) -> None:
    """Assert that row lengths match and hashes are equal exactly when the expected values are."""
    assert np.diff(offsets).tolist() == [len(row) for row in expected]
    values = [value for row in expected for value in row]
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@given(TEXTS)
@settings(deadline=None)
def test_whitespace_token_hashes_match_reference_tokens(texts):
    expected = [re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts]
    assert_same_equality_pattern(
        *words.hash_whitespace_tokens(pa.array(["x", *texts])[1:]), expected
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_match_reference_shingles(texts, width):
    expected = [word_shingles(text, width) for text in texts]
    assert_same_equality_pattern(*words.hash_shingles(pa.array(texts), width), expected)


def test_chunks_cover_all_rows_without_splitting_oversized_row():
    chunks = arrays.chunk_slices(np.array([3, 3, 50, 0, 4, 4]), 6)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@pytest.mark.parametrize("count", [0, 1, 10_000])
def test_messages_deliver_every_record(count):
    dtype = np.dtype([("key", "<u8"), ("pair", "<i4", (2,))])
    sent = arrays.structured_array(
        dtype, key=words.mix64(np.arange(count, dtype=np.uint64)), pair=-7
    )
    messages = exchange.post(sent["key"] % 5, sent)
    assert len(messages) == min(count, 5)
    for row_idx, destination in enumerate(messages["destination"].to_pylist()):
        received = exchange.unpack_messages(messages.slice(row_idx, 1), dtype)
        assert np.array_equal(received, sent[sent["key"] % 5 == destination])


def test_routing_batches_messages_and_balances_relays_for_many_destinations():
    route = exchange.Route.to(1_000_000)
    keys = words.mix64(np.arange(200_000, dtype=np.uint64))
    relays = [
        set(route.post(sender, keys % 1_000_000, keys)["destination"].to_pylist())
        for sender in (0, 1)
    ]
    assert [len(sender_relays) for sender_relays in relays] == [
        1_000,
        1_000,
    ] and not relays[0] & relays[1]


@pytest.mark.parametrize("whole_keys", [False, True])
@pytest.mark.parametrize("count", [1, 5_000])
@pytest.mark.parametrize("per_file", [1, 3])
def test_hash_table_returns_written_values_and_zeros_for_missing_keys(
    spark, root, whole_keys, count, per_file
):
    layout = dict(
        whole_keys=whole_keys, per_file=per_file, pieces=f"file:{root}/pieces"
    )
    table = ShardedHashTable(f"file:{root}/with space", shards=7, columns=2, **layout)
    hashes = words.mix64(np.arange(20_000, dtype=np.uint64))
    rows = np.zeros((len(hashes), 2), np.int64)
    rows[:count] = np.column_stack([np.arange(count) % 300 + 1, np.full(count, 2**40)])
    for _, indices in arrays.group_indices(table.shard_of(hashes[:count])):
        table.write_shard(hashes[indices], rows[indices].T)
    table.join_shards(spark)
    assert np.array_equal(table.look_up(hashes), rows.T)


def test_lookup_in_missing_table_raises(tmp_path):
    table = ShardedHashTable(f"file:{tmp_path}/gone", 1, 1)
    for _ in range(2):
        with pytest.raises(FileNotFoundError):
            table.look_up(np.zeros(1, np.uint64))


def test_connected_components_with_long_path_star_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(100, 200), 100)
    edges = [*zip(path, path[1:]), *((900, leaf) for leaf in range(-5, 30))]
    edges += [(500, 500), (None, 3), (900, 0)]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(101, 200), 100) | dict.fromkeys(
        [*range(-4, 30), 900], -5
    )
