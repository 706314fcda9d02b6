"""Detect benchmark items in training documents using SimHash over item-sized sliding windows.

1. Compute a 128-bit SimHash (Charikar, 2002) of each item's word shingles, weighted by inverse
   document frequency (IDF) in the benchmark so that boilerplate phrases count for less.
2. Do the same for each document window with as many shingles as some item. A window is pruned only
   if so much of its weight is absent from all items of that size that it cannot pass step 4.
3. Find all items within a Hamming radius by multi-index hashing (Norouzi, Punjani and Fleet, 2012):
   at least one of a matching fingerprint's eight blocks differs by at most an eighth of the radius.
4. Verify each candidate with the exact weighted Jaccard similarity of window and item.

An item shorter than the shingle width has a single shingle of all its words. A window of the same
length either equals it or shares no shingles with it, so those windows are looked up by hash.

The benchmark is broadcast to avoid shuffling the documents. A benchmark too large for one broadcast
is partitioned, with one pass over the documents per partition.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.llm import arrays
from parcelpledge.llm.execution import apply_text_udf, broadcast_model, store
from parcelpledge.llm.words import (
    mix64,
    hash_normalized_words,
    hash_shingles,
    hash_short_shingles,
)
from parcelpledge.sources.scratch import release, unique_name

# Target number of benchmark shingles per broadcast. Each takes about 50 bytes.
PART_SHINGLES = 2_000_000

_NUM_BLOCKS = 8
_WINDOWS_PER_BATCH = 1_024

_LEAK_TYPE = pa.struct(
    [("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]
)
_LEAKS_SCHEMA = "array<struct<item_id: long, similarity: double, first_word: long>>"


@dataclass(frozen=True)
class LeakageConfig:
    """Similarity threshold, shingle width and Hamming radius for leak detection.

    At a similarity of 0.8, fingerprints differ in 19 bits on average, and in more than 31 bits in
    about 1 in 400 cases. An exact copy has an identical fingerprint.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 31


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakageConfig = LeakageConfig(),
    text_col: str = "text",
    leaks_col: str = "leaks",
) -> DataFrame:
    """Add or replace ``leaks_col`` with the benchmark items found anywhere in each row's text.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Each leak holds the ``item_id`` and the
    best window's ``similarity`` and zero-based ``first_word``. Ties go to the earliest window.
    Matching ignores case and punctuation. Items that are null or have no words never match,
    duplicates count once, and items shorter than a shingle match on their exact word sequence.
    A document shorter than an item is compared as a whole, and a null document has no leaks.
    """
    items = _weighted_items(benchmark, config.shingle_words)
    n_items, n_shingles = items.agg(F.count("*"), F.sum(F.size("terms"))).first()
    n_partitions = math.ceil((n_shingles or 0) / PART_SHINGLES)

    temp_col = unique_name("leaks")
    docs = docs.withColumn(temp_col, F.array().cast(_LEAKS_SCHEMA))
    for partition_id in range(n_partitions):
        partition = items.where(
            F.pmod("item", F.lit(n_partitions)) == partition_id
        ).toArrow()
        leaks = _leaks_column(docs, _Benchmark(partition, n_items, config), text_col)
        docs = store(docs, "checked_docs") if partition_id else docs
        docs = docs.withColumn(temp_col, F.concat(temp_col, leaks))
    release(items)
    return docs.withColumn(leaks_col, F.sort_array(temp_col)).drop(temp_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakageConfig = LeakageConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks`` and return the rest unchanged."""
    leaks_col = unique_name("leaks")
    checked_docs = find_leaks(docs, benchmark, config, text_col, leaks_col)
    return checked_docs.where(F.size(leaks_col) == 0).drop(leaks_col)


def shingle_weight(frequencies: np.ndarray, n_items: int) -> np.ndarray:
    """Compute integer IDF weights from item frequencies. Use frequency 1 for unseen shingles."""
    return np.rint(16 * (1 + np.log(n_items / frequencies))).astype(np.int64)


def simhash(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
):
    """Compute the SimHash of each range of weighted shingles, as eight 16-bit blocks.

    Bit votes are accumulated as prefix sums, so the cost per window is independent of its size.
    """
    bits = np.unpackbits(
        np.column_stack([hashes, mix64(hashes)]).view(np.uint8), axis=1
    )
    cum_weights = arrays.lengths_to_offsets(weights)
    fingerprints = np.empty((len(starts), _NUM_BLOCKS), np.uint16)
    votes = np.zeros((len(hashes) + 1, 16), np.int64)
    for block, block_bits in enumerate(np.split(bits, _NUM_BLOCKS, axis=1)):
        np.cumsum(block_bits * weights[:, None], axis=0, out=votes[1:])
        majority = (
            2 * (votes[ends] - votes[starts])
            > (cum_weights[ends] - cum_weights[starts])[:, None]
        )
        fingerprints[:, block] = np.packbits(majority, axis=1).view(np.uint16)[:, 0]
    return fingerprints


class HammingIndex:
    """Finds all indexed fingerprints within a Hamming radius using multi-index hashing."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._orders = np.argsort(fingerprints.T, axis=1)
        masks = np.arange(2**16, dtype=np.uint16)
        self._flips = masks[np.bitwise_count(masks) <= radius // _NUM_BLOCKS]

    def near(self, queries: np.ndarray) -> np.ndarray:
        """Return the (query row, indexed row) pairs within the radius, in ascending order."""
        pairs = []
        for block, order in enumerate(self._orders):
            sorted_values = self._fingerprints[order, block]
            is_indexed = np.zeros(2**16, bool)
            is_indexed[sorted_values] = True
            probes = queries[:, block, None] ^ self._flips
            rows, flips = np.nonzero(is_indexed[probes])
            starts = np.searchsorted(sorted_values, probes[rows, flips])
            counts = (
                np.searchsorted(sorted_values, probes[rows, flips], "right") - starts
            )
            rows = np.repeat(rows, counts)
            candidates = order[arrays.concat_ranges(starts, counts)]
            distance = np.bitwise_count(
                queries[rows] ^ self._fingerprints[candidates]
            ).sum(axis=1)
            pairs.append(np.column_stack([rows, candidates])[distance <= self._radius])
        return np.unique(np.concatenate(pairs), axis=0)


def _weighted_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return distinct items with ``n_words`` and ``terms`` (shingles and their item frequencies)."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(hash_normalized_words(texts)[1]))

    def extract_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(texts, width)
        rows = pa.array(
            np.arange(len(texts)), mask=np.diff(hash_normalized_words(texts)[1]) == 0
        )
        return arrays.list_array(hashes.view(np.int64), offsets).take(rows)

    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    ).distinct()
    shingle = F.explode(apply_text_udf(extract_shingles, "text", "array<long>")).alias(
        "shingle"
    )
    key = F.xxhash64("item_id", "text").alias("item")
    items = items.withColumn("n_words", apply_text_udf(count_words, "text", "long"))
    terms = store(items.select(key, "item_id", "n_words", shingle), "item_shingles")
    counts = store(
        terms.groupBy("shingle").agg(F.countDistinct("item").alias("n")), "item_counts"
    )
    terms_agg = F.collect_list(F.struct("shingle", "n")).alias("terms")
    by_item = terms.join(counts, "shingle").groupBy("item", "item_id", "n_words")
    weighted_items = store(by_item.agg(terms_agg), "items")
    release(terms, counts)
    return weighted_items


def _leaks_column(docs: DataFrame, benchmark: "_Benchmark", text_col: str) -> Column:
    broadcast = broadcast_model(docs.sparkSession, benchmark)
    return apply_text_udf(
        lambda texts: broadcast.value.search(texts), text_col, _LEAKS_SCHEMA
    )


class _Benchmark:
    """A partition of the benchmark items, with one Hamming index per item size."""

    def __init__(self, items: pa.Table, n_items: int, config: LeakageConfig):
        terms = items["terms"].combine_chunks()
        hashes, frequencies = (field.to_numpy() for field in terms.flatten().flatten())
        self._leakage = config
        self._ids = items["item_id"].to_pylist()
        self._hashes = hashes.view(np.uint64)
        self._weights = shingle_weight(frequencies, n_items)
        self._bounds = arrays.lengths_to_offsets(terms.value_lengths().to_numpy())
        self._other_weight = int(shingle_weight(np.ones(1), n_items)[0])

        # Prefilter with a bitmap of the low hash bits to skip the lookup for most document shingles.
        self._maybe_known = np.zeros(1 << max(20, (8 * len(hashes)).bit_length()), bool)
        self._maybe_known[hashes & (len(self._maybe_known) - 1)] = True

        self._sizes = []
        for size, rows in arrays.group_indices(np.diff(self._bounds)):
            chunks = arrays.chunk_slices(
                np.full(len(rows), size), 64 * _WINDOWS_PER_BATCH
            )
            fingerprints = np.concatenate(
                [self._fingerprints(rows[chunk], size) for chunk in chunks]
            )
            group_hashes = np.unique(
                self._hashes[self._bounds[rows, None] + np.arange(size)]
            )
            self._sizes.append(
                (size, rows, group_hashes, HammingIndex(fingerprints, config.radius))
            )
        self._known, first_indices = np.unique(self._hashes, return_index=True)
        self._known_weights = self._weights[first_indices]

        # Index items shorter than a shingle by word count, then by hash.
        self._short: dict[int, dict[int, list[int]]] = {}
        n_words = items["n_words"].to_numpy()
        for item in np.flatnonzero(n_words < config.shingle_words).tolist():
            by_hash = self._short.setdefault(int(n_words[item]), {})
            by_hash.setdefault(int(self._hashes[self._bounds[item]]), []).append(item)

    def search(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(texts, self._leakage.shingle_words)
        positions = np.flatnonzero(
            self._maybe_known[hashes.view(np.int64) % len(self._maybe_known)]
        )
        is_known, known_indices = arrays.find(self._known, hashes[positions])
        positions = positions[is_known]
        weights = self._known_weights[known_indices]

        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for size, rows, group_hashes, index in self._sizes:
            in_group = arrays.find(group_hashes, hashes[positions])[0]
            for starts, ends in self._windows(
                size, offsets, positions[in_group], weights[in_group]
            ):
                # Gather and fingerprint only the shingles covered by these windows.
                disjoint_starts = np.maximum(starts, np.append(0, ends[:-1]))
                covered = arrays.concat_ranges(disjoint_starts, ends - disjoint_starts)
                covered_weights = np.full(len(covered), self._other_weight)
                is_hit, hits = arrays.find(positions[in_group], covered)
                covered_weights[is_hit] = weights[in_group][hits]
                fingerprints = simhash(
                    hashes[covered],
                    covered_weights,
                    *np.searchsorted(covered, [starts, ends]),
                )

                doc_indices = np.searchsorted(offsets, starts, "right") - 1
                for window, match in index.near(fingerprints).tolist():
                    doc = doc_indices[window]
                    item = rows[match]
                    start = starts[window]
                    similarity = self._similarity(item, hashes[start : ends[window]])
                    is_best = similarity > best_matches[doc].get(item, (None, 0.0))[1]
                    if is_best and similarity >= self._leakage.threshold:
                        best_matches[doc][item] = (
                            self._ids[item],
                            similarity,
                            start - offsets[doc],
                        )
        for doc, item, first_word in self._short_matches(texts):
            best_matches[doc].setdefault(item, (self._ids[item], 1.0, first_word))
        return pa.array(
            [list(leaks.values()) for leaks in best_matches], pa.list_(_LEAK_TYPE)
        )

    def _short_matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (doc, item, first word) for each match of an item shorter than a shingle, in order."""
        if not self._short:
            return
        words, offsets = hash_normalized_words(texts)
        for n_words, by_hash in self._short.items():
            hashes = hash_short_shingles(words, n_words, self._leakage.shingle_words)
            item_hashes = np.sort(np.fromiter(by_hash, np.uint64))
            starts = np.flatnonzero(arrays.find(item_hashes, hashes)[0])
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + n_words <= offsets[doc_indices + 1]
            for doc, start in zip(
                doc_indices[in_bounds].tolist(), starts[in_bounds].tolist()
            ):
                for item in by_hash[int(hashes[start])]:
                    yield doc, item, start - offsets[doc]

    def _fingerprints(self, rows: np.ndarray, size: int) -> np.ndarray:
        indices = (self._bounds[rows, None] + np.arange(size)).ravel()
        starts = size * np.arange(len(rows))
        return simhash(
            self._hashes[indices], self._weights[indices], starts, starts + size
        )

    def _windows(
        self, size: int, offsets: np.ndarray, positions: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield starts and ends of windows with enough weight in known shingles (``positions``)."""
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        last = np.clip(offsets[doc_indices + 1] - size, offsets[doc_indices], positions)
        first = np.maximum(
            np.maximum(positions - size + 1, offsets[doc_indices]),
            np.append(0, last + 1)[:-1],
        )
        starts = arrays.concat_ranges(first, last + 1 - first)
        ends = np.minimum(
            starts + size, np.repeat(offsets[doc_indices + 1], last + 1 - first)
        )

        low, high = np.searchsorted(positions, [starts, ends])
        cum_weights = arrays.lengths_to_offsets(weights)
        known_weight = cum_weights[high] - cum_weights[low]
        total_weight = (
            known_weight + (ends - starts - (high - low)) * self._other_weight
        )
        candidates = np.flatnonzero(
            known_weight / total_weight >= self._leakage.threshold
        )
        for chunk in arrays.chunk_slices(np.ones(len(candidates)), _WINDOWS_PER_BATCH):
            yield starts[candidates[chunk]], ends[candidates[chunk]]

    def _similarity(self, item: int, window: np.ndarray) -> float:
        """Compute weighted Jaccard similarity. Shingles not in the item get the maximum weight."""
        item_slice = slice(self._bounds[item], self._bounds[item + 1])
        weights = dict(
            zip(self._hashes[item_slice].tolist(), self._weights[item_slice].tolist())
        )
        item_counts = Counter(self._hashes[item_slice].tolist())
        window_counts = Counter(window.tolist())
        intersection_weight, union_weight = (
            sum(
                count * weights.get(shingle, self._other_weight)
                for shingle, count in counts.items()
            )
            for counts in (item_counts & window_counts, item_counts | window_counts)
        )
        return intersection_weight / union_weight
