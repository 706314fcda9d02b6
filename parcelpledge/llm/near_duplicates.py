"""Near-duplicate document detection using weighted MinHash over TF-IDF word shingles.

1. Compute each shingle's document frequency over the whole corpus. Prune documents whose unique
   shingles carry too much weight for them to reach the threshold with any other document.
2. Deduplicate documents with identical shingles, compute ICWS signatures and hash them into LSH bands.
3. Verify candidates that share a band using their exact weighted Jaccard similarity.
4. Group documents by the connected components of the verified edges.

Candidate pairs are never materialized. Buckets with the same minimum id, their *leader*, form a
neighbourhood, which is split into tiles of bounded size. Each task links the documents of one tile
plus the leader, and returns one row per document. Only documents still not connected to their leader
are then compared with the other tiles. A huge group of close duplicates therefore takes linear work,
and no candidate is skipped.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.llm import arrays, weighted_minhash
from parcelpledge.llm.components import find_connected_components
from parcelpledge.llm.exchange import Blocks, corpus_counts, pack, unpack
from parcelpledge.llm.execution import CHUNK_BYTES, store, sanitize_text
from parcelpledge.llm.words import hash_rows, hash_shingles
from parcelpledge.operators.skew import keys_fit_broadcast
from parcelpledge.sources.scratch import release

# Target shingles per tile. Each document adds a fixed overhead, which also bounds documents per tile.
TILE_SHINGLES = 600_000
_SHINGLES_PER_DOCUMENT = 200

# Comparison costs more than I/O, so tiles shrink to this size if partitions would otherwise be idle.
_SMALL_TILE_DOCUMENTS = 64

# A similarity exactly at the threshold must pass regardless of floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9

_FREQUENCY_DTYPE = np.dtype("<i8")
_TERM_DTYPE = np.dtype([("shingle", "<u8"), ("weight", "<f8")])

_FREQUENCIES_SCHEMA = "id long, fingerprint binary, text string, frequencies binary"
_SKETCH_SCHEMA = "id long, fingerprint binary, bands array<long>, load long, total double, terms binary"
_LINKED_SCHEMA = "leader long, id long, fingerprint binary, load long, led long, tiles long, root long"


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate matching.

    With the default bands, a pair exactly at the threshold has a false negative rate of 1 in 14,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.bands <= 63):
            raise ValueError(
                "The threshold lies in (0, 1], and there are 1 to 63 bands."
            )


def idf(frequencies: np.ndarray, n_docs: int) -> np.ndarray:
    """Return the IDF weight of one occurrence of each shingle, given its document frequency.

    The logarithm is scaled to range from 1 for a shingle in every document to 2 for one in a single
    document. Without scaling, near duplicates would become less similar as their number grows.
    """
    return 2 - np.log(frequencies) / math.log(n_docs + 1)


def near_duplicate_groups(
    docs: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id and ``group_id``, the minimum id in its connected component.

    Matching ignores case and punctuation. A text shorter than a shingle matches texts with the same
    words, and a text without words matches only exact duplicates; null is treated as empty. Rows
    that share an id belong to one group. Rows with a null id match nothing and get a null group.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    grouped = ids.join(
        _find_duplicate_members(docs, config, id_col, text_col), "id", "left"
    )
    return grouped.select(
        F.col("id").alias(id_col), F.coalesce("root", "id").alias("group_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    duplicate_ids = _find_duplicate_members(docs, config, id_col, text_col).select(
        F.col("id").alias(id_col)
    )
    if keys_fit_broadcast(duplicate_ids, id_col):
        duplicate_ids = F.broadcast(duplicate_ids)
    retained_docs = docs.join(
        duplicate_ids, docs[id_col] == duplicate_ids[id_col], "left_anti"
    )

    ids = docs.select(F.col(id_col).alias("id")).dropna()
    repeated_ids = store(
        ids.groupBy("id").count().where("count > 1").select("id"), "repeated_ids"
    )
    if repeated_ids.isEmpty():
        return retained_docs
    join_condition = retained_docs[id_col] == repeated_ids["id"]
    deduplicated = retained_docs.join(
        repeated_ids, join_condition, "left_semi"
    ).dropDuplicates([id_col, text_col])
    return retained_docs.join(repeated_ids, join_condition, "left_anti").union(
        deduplicated
    )


def _find_duplicate_members(
    docs: DataFrame, config: MatchingConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return ``id`` and ``root`` for every document that is not the root of its group."""
    blocks = Blocks.deal(docs, id_col, sanitize_text(text_col))
    counts = blocks.count_keys(partial(_shingle_sets, config))
    add_frequencies = partial(_with_frequencies, config, blocks.n_docs)
    candidates = store(
        blocks.deliver(counts, add_frequencies, _FREQUENCIES_SCHEMA),
        "shingle_frequencies",
    )

    first_aggs = [F.first(name).alias(name) for name in ("text", "frequencies")]
    distinct_docs = candidates.groupBy("fingerprint").agg(
        F.min("id").alias("id"), *first_aggs
    )
    build_sketches = partial(_sketch, config, blocks.n_docs)
    sketches = store(
        distinct_docs.mapInArrow(build_sketches, _SKETCH_SCHEMA), "sketches"
    )

    intra_tile_edges = store(
        _link_within_tiles(_group_by_leader(sketches), sketches, config), "tiles"
    )
    cross_tile_edges = store(
        _link_across_tiles(intra_tile_edges.where("tiles > 1"), sketches, config),
        "links",
    )
    exact_matches = candidates.join(
        sketches.select("fingerprint", F.col("id").alias("root")), "fingerprint"
    )
    edges = (
        intra_tile_edges.select("id", "root")
        .union(cross_tile_edges)
        .union(exact_matches.select("id", "root"))
    )
    members = find_connected_components(edges)
    release(candidates, sketches, intra_tile_edges, cross_tile_edges)
    return members


def _factorize_per_document(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return arrays.factorize(
        hash_rows([hashes, arrays.row_indices(offsets)], len(hashes))
    )


def _shingle_sets(config: MatchingConfig, block: pa.RecordBatch) -> np.ndarray:
    """Return the block's shingle hashes, deduplicated within each document."""
    hashes, offsets = hash_shingles(block["text"], config.shingle_words)
    return hashes[_factorize_per_document(hashes, offsets)[0]]


def _with_frequencies(
    config: MatchingConfig, n_docs: int, block: pa.RecordBatch, counts: pa.Table
) -> pa.Table:
    """Keep documents with enough shared weight to match, and add their shingles' document frequencies."""
    hashes, offsets = hash_shingles(block["text"], config.shingle_words)
    first_indices, codes = _factorize_per_document(hashes, offsets)
    frequencies = corpus_counts(hashes[first_indices], counts)[codes].astype(
        _FREQUENCY_DTYPE
    )
    weights = idf(frequencies, n_docs)
    shared_ratio = arrays.row_sums(
        weights * (frequencies > 1), offsets
    ) / arrays.row_sums(weights, offsets)
    has_id = block["id"].is_valid().to_numpy(zero_copy_only=False)

    rows = np.flatnonzero(
        has_id & (shared_ratio >= config.threshold - _ROUNDING_TOLERANCE)
    )
    spans = [slice(offsets[row], offsets[row + 1]) for row in rows]
    fingerprints = [xxhash.xxh3_128_digest(np.sort(hashes[span])) for span in spans]
    return pa.table(
        {
            "id": block["id"].take(rows),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "text": block["text"].take(rows),
            "frequencies": pa.array(
                [pack(frequencies[span]) for span in spans], pa.binary()
            ),
        }
    )


def _sketch(config: MatchingConfig, n_docs: int, batches):
    """Yield each document's LSH band keys, total weight and terms shared with other documents."""
    n_samples = config.bands * config.samples_per_band
    for batch in batches:
        for rows in arrays.chunk_slices(
            np.diff(arrays.flat_bytes(batch["text"])[1]), CHUNK_BYTES
        ):
            docs, signatures, total_weights, terms = batch[rows], [], [], []
            hashes, offsets = hash_shingles(docs["text"], config.shingle_words)
            for doc_hashes, packed in zip(
                np.split(hashes, offsets[1:-1]), docs["frequencies"]
            ):
                features, first_indices, term_counts = np.unique(
                    doc_hashes, True, return_counts=True
                )
                frequencies = unpack(packed.as_buffer(), _FREQUENCY_DTYPE)[
                    first_indices
                ]
                weights = term_counts * idf(frequencies, n_docs)
                signatures.append(weighted_minhash.sample(features, weights, n_samples))
                total_weights.append(weights.sum())
                vector = arrays.structured_array(
                    _TERM_DTYPE, shingle=features, weight=weights
                )
                terms.append(vector[frequencies > 1])

            bands = np.reshape(signatures, (-1, config.samples_per_band))
            band_keys = hash_rows(
                [np.arange(len(bands)) % config.bands, *bands.T], len(bands)
            )
            key_offsets = np.arange(len(docs) + 1) * config.bands
            yield pa.record_batch(
                {
                    "id": docs["id"],
                    "fingerprint": docs["fingerprint"],
                    "bands": arrays.list_array(band_keys.view(np.int64), key_offsets),
                    "load": [len(vector) + _SHINGLES_PER_DOCUMENT for vector in terms],
                    "total": total_weights,
                    "terms": [pack(vector) for vector in terms],
                }
            )


def _group_by_leader(sketches: DataFrame) -> DataFrame:
    """Return one row per document and bucket ``leader``; ``led`` is a bitmask of those buckets' bands."""
    member_cols = ["id", "fingerprint", "load"]
    banded = sketches.select(
        *member_cols, F.posexplode("bands").alias("band", "bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    leaders = store(buckets.where("size > 1").drop("size"), "bucket_leaders")
    band_mask = F.bit_or(F.expr("shiftleft(1L, band)")).alias("led")
    return store(
        banded.join(leaders, "bucket").groupBy("leader", *member_cols).agg(band_mask),
        "neighbours",
    )


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _num_tiles(load: Column, parallelism: int) -> Column:
    """Aggregate the tile count: enough to fit the load, or more small tiles up to ``parallelism``."""
    n_small_tiles = F.least(
        F.ceil(F.count(load) / _SMALL_TILE_DOCUMENTS), F.lit(parallelism)
    )
    return F.greatest(F.ceil(F.sum(load) / TILE_SHINGLES), n_small_tiles)


def _tile_id(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("fingerprint"), F.col(tile_count_col))


def _with_terms(members: DataFrame, sketches: DataFrame) -> DataFrame:
    return members.join(sketches.drop("id", "load"), "fingerprint")


def _link_within_tiles(
    members: DataFrame, sketches: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Add ``root``, the minimum id each member is connected to within its tile, including the leader."""
    tile_count = _num_tiles(F.col("load"), _num_shuffle_partitions(members)).alias(
        "tiles"
    )
    tiles_per_leader = store(members.groupBy("leader").agg(tile_count), "sizes")
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    leader_tiles = F.when(F.col("id") == F.col("leader"), all_tiles)
    tile = F.explode(leader_tiles.otherwise(F.array(_tile_id("tiles"))))
    tiled = _with_terms(members.join(tiles_per_leader, "leader"), sketches).withColumn(
        "tile", tile
    )

    def link_tile(docs: pa.Table) -> pa.Table:
        roots = _union_similar(
            docs, docs["id"].to_numpy(), np.arange(len(docs)), config
        )
        projected = docs.select(["leader", "id", "fingerprint", "load", "led", "tiles"])
        return projected.append_column("root", pa.array(roots))

    return tiled.groupBy("leader", "tile").applyInArrow(link_tile, _LINKED_SCHEMA)


def _link_across_tiles(
    members: DataFrame, sketches: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Find edges between members not yet linked to their leader and members of any tile.

    Members are assigned to new tiles, unlinked members first. Tile pairs that contain only linked
    members need no comparison.
    """
    is_unlinked = F.col("root") != F.col("leader")
    parallelism = math.isqrt(_num_shuffle_partitions(members))
    tiles_per_leader = members.groupBy("leader").agg(
        _num_tiles(F.when(is_unlinked, F.col("load")), parallelism).alias("apart"),
        _num_tiles(F.when(~is_unlinked, F.col("load")), parallelism).alias("linked"),
    )
    with_tile_counts = members.join(
        store(tiles_per_leader.where("apart > 0"), "sizes"), "leader"
    )
    tile = F.when(is_unlinked, _tile_id("apart")).otherwise(
        F.col("apart") + _tile_id("linked")
    )
    n_paired_tiles = F.col("apart") + F.when(is_unlinked, F.col("linked")).otherwise(0)
    tiled = (
        _with_terms(with_tile_counts, sketches)
        .select(
            "*",
            tile.alias("tile"),
            F.explode(F.sequence(F.lit(0), n_paired_tiles - 1)).alias("to"),
        )
        .withColumns({"low": F.least("tile", "to"), "high": F.greatest("tile", "to")})
    )

    def link_tile_pair(docs: pa.Table) -> pa.Table:
        old_roots = docs["root"].to_numpy()
        is_same_tile = docs["low"][0] == docs["high"][0]
        sides = np.arange(len(docs)) if is_same_tile else docs["tile"].to_numpy()
        new_roots = _union_similar(docs, old_roots, sides, config)
        edges = np.unique(
            np.column_stack([old_roots, new_roots])[old_roots != new_roots], axis=0
        )
        return pa.table({"id": edges[:, 0], "root": edges[:, 1]})

    return tiled.groupBy("leader", "low", "high").applyInArrow(
        link_tile_pair, "id long, root long"
    )


def _union_similar(
    docs: pa.Table, roots: np.ndarray, sides: np.ndarray, config: MatchingConfig
) -> np.ndarray:
    """Merge the ``roots`` of documents on different ``sides`` that share a band and meet the threshold.

    Documents that are already connected are not compared, and each pair is compared only under the
    leader of its first shared band.
    """
    bands = docs["bands"].combine_chunks().flatten().to_numpy().reshape(len(docs), -1)
    band_masks = docs["led"].to_numpy()
    total_weights = docs["total"].to_numpy()
    roots = roots.copy()
    vectors = [unpack(packed.as_buffer(), _TERM_DTYPE) for packed in docs["terms"]]
    sizes = np.array([len(vector) for vector in vectors])
    offsets = arrays.lengths_to_offsets(sizes)
    terms = np.concatenate(vectors)
    first_indices, codes = arrays.factorize(terms["shingle"])
    weights = terms["weight"]
    row_weights = np.zeros(len(first_indices))

    for row in np.flatnonzero(sides < sides.max()):
        candidates = np.flatnonzero((sides > sides[row]) & (roots != roots[row]))
        band_matches = bands[candidates] == bands[row]
        candidates = candidates[
            band_matches.any(axis=1)
            & (band_masks[row] >> band_matches.argmax(axis=1) & 1 == 1)
        ]
        if not len(candidates):
            continue
        row_slice = slice(offsets[row], offsets[row + 1])
        candidate_term_indices = arrays.concat_ranges(
            offsets[candidates], sizes[candidates]
        )
        row_weights[codes[row_slice]] = weights[row_slice]
        min_weights = np.minimum(
            row_weights[codes[candidate_term_indices]], weights[candidate_term_indices]
        )
        row_weights[codes[row_slice]] = 0

        intersection = arrays.row_sums(
            min_weights, arrays.lengths_to_offsets(sizes[candidates])
        )
        similarity = intersection / (
            total_weights[row] + total_weights[candidates] - intersection
        )
        matched_roots = roots[
            np.append(
                candidates[similarity >= config.threshold - _ROUNDING_TOLERANCE], row
            )
        ]
        roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots
