"""Exact top-k search by inner product over a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

The index stores a bitmap over the rows for every dimension and every bit of the quantised values.
The inner product with a query then reduces to bitmap addition, at 64 rows per machine word, and
produces bit-sliced scores. The top rows are selected by scanning from the most significant slice
down, and only their scores are decoded.

Rows and queries are partitioned into blocks of bounded size. A task searches one index block for
one query block and returns k rows per query, which Spark then merges.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpledge.llm import arrays

# Target number of vector components per index block, and of queries per query block.
BLOCK_COMPONENTS = 2**21
QUERIES_PER_BLOCK = 8_192

# Words per bit slice, summed over all dimensions and all queries in a batch.
_WORDS_PER_BATCH = 2**15

_INDEX_SCHEMA = "block long, ids array<long>, floors array<long>, slices binary"
_RESULT_SCHEMA = "query_id long, id long, score long"


def quantise(vector_col: str, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component in double precision; null if not a valid int64."""
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Find each query's top ``k`` rows by integer inner product, excluding the query's own id.

    Returns ``query_id``, a 1-based ``rank``, the row's id and ``score``. Ties go to the smaller id,
    and a query with fewer than ``k`` candidates gets all of them. Records with a null id, vector
    or component are skipped. Shorter vectors are zero-padded. Duplicate rows count once, and
    queries that share an id are ranked together. Scores are clamped to the int64 range. Other
    columns are dropped, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    rows, queries = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (rows, queries)
    )
    n_rows, n_dims = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_row_blocks = max(1, math.ceil(n_rows * max(n_dims or 0, 16) / BLOCK_COMPONENTS))
    min_query_blocks = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / n_row_blocks
    )
    n_query_blocks = max(
        min_query_blocks, math.ceil(queries.count() / QUERIES_PER_BLOCK)
    )

    def hash_to_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks))

    def explode_block_ids(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("long")))

    def search(block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(block, query_block, k)

    blocked_rows = rows.distinct().withColumn("block", hash_to_block(n_row_blocks))
    index = blocked_rows.groupBy("block").applyInArrow(
        _build_index_block, _INDEX_SCHEMA
    )
    blocked_queries = queries.distinct().withColumn(
        "batch", hash_to_block(n_query_blocks)
    )
    replicated = [
        index.withColumn("batch", explode_block_ids(n_query_blocks)),
        blocked_queries.withColumn("block", explode_block_ids(n_row_blocks)),
    ]
    # Data size is a poor proxy for compute cost, so set the partition count instead of using AQE.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_keys = ["block", "batch"]
    left, right = (
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in replicated
    )
    candidates = left.cogroup(right).applyInArrow(search, _RESULT_SCHEMA)

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    )
    return ranked.where(F.col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    columns = [F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>")]
    rows = rows.select(*columns).toDF("id", "vector")
    return rows.where(F.isnotnull("id") & F.forall("vector", lambda x: x.isNotNull()))


def _to_matrix(vectors: pa.ChunkedArray, min_dims: int) -> np.ndarray:
    lengths = vectors.combine_chunks().value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(min_dims, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        vectors.combine_chunks().flatten()
    )
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean matrix into 64-bit words."""
    padded = np.pad(flags, [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and bit position of every set bit, in order."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    flags = np.unpackbits(
        bitmaps[bitmap_idx, word_idx, None].view(np.uint8), axis=1, bitorder="little"
    )
    match_idx, bit_idx = np.nonzero(flags)
    return bitmap_idx[match_idx], 64 * word_idx[match_idx] + bit_idx


def _build_index_block(block: pa.Table) -> pa.Table:
    """Build an index block: sorted ids and bit-sliced deltas from each dimension's minimum."""
    block = block.sort_by("id")
    values = _to_matrix(block["vector"], 1)
    lower_bounds = values.min(axis=0)
    deltas = np.ascontiguousarray((values - lower_bounds).view(np.uint64).T)
    bit_depth = max(1, int(deltas.max()).bit_length())
    slices = np.stack(
        [_pack_bitmaps((deltas >> bit) & 1 == 1) for bit in range(bit_depth)]
    )
    return pa.table(
        {
            "block": block["block"][:1],
            "ids": [block["id"].to_numpy()],
            "floors": [lower_bounds],
            "slices": [slices.tobytes()],
        }
    )


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [
        pa.table(dict.fromkeys(["query_id", "id", "score"], np.empty(0, np.int64)))
    ]
    if not len(block) or not len(queries):
        return results[0]
    ids, lower_bounds = (block[name][0].values.to_numpy() for name in ("ids", "floors"))
    n_dims = len(lower_bounds)
    n_words = math.ceil(len(ids) / 64)
    slices = np.frombuffer(block["slices"][0].as_py(), "<u8").reshape(
        -1, n_dims, n_words
    )

    # Negative weights add the complement instead. The last bitmap is all-zero padding.
    addends = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    upper_bounds = lower_bounds.astype(object) + (2 ** len(slices) - 1)

    for chunk in arrays.chunk_slices(
        np.full(len(queries), n_dims * n_words), _WORDS_PER_BATCH
    ):
        query_ids = queries["id"][chunk].to_numpy()
        weights = _to_matrix(queries["vector"][chunk], n_dims)[:, :n_dims]
        sums = _weighted_sum(addends, weights)
        query_idx, row_idx = _select_top(
            sums, _pack_bitmaps(ids != query_ids[:, None]), k
        )

        bits = (
            sums[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64)
        ) & 1
        offsets = (weights * np.where(weights < 0, upper_bounds, lower_bounds)).sum(
            axis=1
        )
        scores = (
            2 ** np.arange(len(sums), dtype=object) @ bits.astype(object)
            + offsets[query_idx]
        )
        scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
        results.append(
            pa.table(
                {"query_id": query_ids[query_idx], "id": ids[row_idx], "score": scores}
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _weighted_sum(addends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the bit slices of each row's weighted sum per query, least significant first.

    Uses shift-and-add: each set bit of a weight adds that dimension's shifted slices. Full adders
    reduce the bitmaps at each bit position to one, and carries propagate to the next position.
    """
    n_queries, n_dims = weights.shape
    addend_idx = np.arange(n_dims) + n_dims * (weights < 0)
    magnitudes = np.abs(weights).view(np.uint64)
    terms = defaultdict(list)
    for shift in range(int(magnitudes.max()).bit_length()):
        is_set = (magnitudes >> shift) & 1 == 1
        indices = np.sort(np.where(is_set, addend_idx, 2 * n_dims))[
            :, : is_set.sum(axis=1).max()
        ]
        for bit, bitmaps in enumerate(addends):
            terms[shift + bit].append((bitmaps, indices.T))

    zeros = np.zeros((1, n_queries, addends.shape[2]), np.uint64)
    sums, carries = [], []
    while terms or carries or not sums:
        shifted = [bitmaps[indices] for bitmaps, indices in terms.pop(len(sums), [])]
        operands = np.concatenate([zeros, *shifted, *carries])
        carries = []
        while len(operands) > 2:
            n_adders = max(1, (len(operands) - 1) // 3)
            a, b, c = np.split(operands[-3 * n_adders :], 3)
            carry = a & b
            a ^= b
            carry |= np.bitwise_and(a, c, out=b)
            a ^= c
            carries.append(carry)
            operands = operands[: -2 * n_adders]
        sums.append(operands[-1].copy())
    return np.stack(sums)


def _select_top(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the ``k`` largest eligible sums per query."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in sums[::-1]:
        candidates = selected | (tied & bitmap)
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, candidates, selected)
        tied = tied & np.where(within_k, ~bitmap, bitmap)

    # Rows tied at the cutoff are sorted by id, so the smallest ids fill the remaining slots.
    n_remaining = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    query_idx, row_idx = _find_set_bits(tied)
    keep_mask = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        < n_remaining[query_idx]
    )
    selected_queries, selected_rows = _find_set_bits(selected)
    return np.append(selected_queries, query_idx[keep_mask]), np.append(
        selected_rows, row_idx[keep_mask]
    )
