"""Joins and window functions that stay parallel under data skew.

Test labels, failed reads and stuck scanners put a large share of all scans under a single id.
Adaptive query execution handles skew only when a join's inputs come straight from their shuffles.
Here one input is often an aggregate, so hot keys are detected and distributed explicitly.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from parcelpledge.functions.ordering import nulls_last
from parcelpledge.sources.scratch import materialize

# A key with at least this many rows is hot. If there are more than MAX_HOT_KEYS, each remaining key
# holds under a thousandth of the table and is joined without skew handling.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.002

# Memory limit for a broadcast key list, and the overhead per key on top of its string length.
KEY_LIST_BYTES = 128 * 1024**2
_BYTES_PER_ENTRY = 64

# Maximum number of 64-bit words (one per row) in a Bloom filter, and the bits set per key.
SIEVE_WORDS = 2**20
_BITS_PER_KEY = 3


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcast_enabled(rows: DataFrame) -> bool:
    """Return whether broadcast joins are enabled for the session."""
    return _broadcast_threshold(rows) >= 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_threshold(rows)


def keys_fit_broadcast(keys: DataFrame, key: str) -> bool:
    """Return whether a materialized key list can be broadcast; false if broadcasts are disabled.

    Broadcasting it avoids shuffling the largest table, so its size is measured when the
    optimizer's estimate exceeds the broadcast threshold.
    """
    if not is_broadcast_enabled(keys):
        return False
    size_bytes = F.sum(F.octet_length(F.col(key).cast("string")) + _BYTES_PER_ENTRY)
    return (
        fits_broadcast(keys) or (keys.agg(size_bytes).first()[0] or 0) <= KEY_LIST_BYTES
    )


class BloomFilter:
    """A Bloom filter over ``xxhash64`` key hashes, stored as a table that can always be broadcast.

    It has no false negatives. The false positive rate is under 1% at three million keys and over
    50% at fifty million, so an exact check must follow.
    """

    def __init__(self, keys: DataFrame, key_hash: Column):
        word_index, mask = self._place(key_hash)
        words = keys.groupBy(word_index.alias("sieve_word")).agg(
            F.bit_or(mask).alias("sieve_bits")
        )
        self._words = F.broadcast(materialize(words, "sieve"))

    def mark(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Add the flag ``name``, true if the key may be in the filter, without shuffling rows."""
        word_index, mask = self._place(F.xxhash64(key))
        might_contain = F.col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined = rows.join(self._words, word_index == F.col("sieve_word"), "left")
        return joined.select(*rows.columns, might_contain.alias(name))

    @staticmethod
    def _place(key_hash: Column) -> tuple[Column, Column]:
        shifts = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
        )
        one = F.lit(1).cast("long")
        bits = (
            F.call_function("shiftleft", one, shift.cast("int")) for shift in shifts
        )
        word_index = F.pmod(
            F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(SIEVE_WORDS)
        )
        return word_index, reduce(lambda left, right: left.bitwiseOR(right), bits)


def is_hot_key() -> Column:
    """Return whether a key's row ``count`` is too large for a single task."""
    return F.col("count") >= HOT_KEY_ROWS


def hot_keys_from_counts(counts: DataFrame, key: str) -> dict:
    """Map each hot key, including null, to its row count, given a table of ``key`` and ``count``.

    Hot keys affect only how work is distributed, never the output rows.
    """
    ranked = counts.where(is_hot_key()).orderBy(F.desc("count"))
    return {row[key]: row["count"] for row in ranked.take(MAX_HOT_KEYS)}


def estimate_hot_keys(rows: DataFrame, key: str) -> dict:
    """Estimate key counts from a sample and return the hot keys, as in ``hot_keys_from_counts``."""
    if fits_broadcast(rows):
        return {}
    sampled = rows.select(key).sample(SAMPLE_FRACTION, seed=0)
    return hot_keys_from_counts(
        sampled.groupBy(key).agg((F.count("*") / SAMPLE_FRACTION).alias("count")), key
    )


def null_safe_isin(key: str, values: Collection) -> Column:
    """Return whether the key is in ``values``, which may contain null. The result is never null."""
    in_values = F.col(key).isin([value for value in values if value is not None])
    return F.when(F.isnull(key), F.lit(None in values)).otherwise(in_values)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, hot: Mapping
) -> DataFrame:
    """Join on ``key``, salting each ``hot`` key's rows and replicating its one lookup row per salt.

    The number of salt buckets scales with each key's row count. The salt comes from the input
    partition id, which splits even identical rows and is deterministic across task retries.
    The columns of ``rows`` come first, in their original order.
    """
    if hot:
        salt_counts = {
            value: math.ceil(count / HOT_KEY_ROWS) for value, count in hot.items()
        }
        null_salts = salt_counts.pop(None, 1)
        values = F.lit(list(salt_counts)).cast(ArrayType(rows.schema[key].dataType))
        key_salts = F.map_from_arrays(values, F.lit(list(salt_counts.values())))[
            F.col(key)
        ]
        num_salts = (
            F.when(F.isnull(key), null_salts)
            .when(null_safe_isin(key, salt_counts), key_salts)
            .otherwise(1)
        )
        salted = rows.withColumn("salt", F.spark_partition_id() % num_salts)
        replicated = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = salted.join(replicated, [key, "salt"], how).drop("salt")
    else:
        joined = rows.join(lookup, key, how)
    left_cols = rows.columns
    return joined.select(
        *left_cols, *(name for name in joined.columns if name not in left_cols)
    )


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two materialized tables of distinct rows, either of which may be skewed.

    Each side of a hot key is split into a number of buckets based on its measured row count, and
    every pair of left and right buckets is joined independently (a fragment-and-replicate join).
    """
    # Hot keys are tracked by hash to bound their size. A collision only adds buckets.
    key_hash = F.xxhash64(*keys).alias("key_hash")
    sides = left.select(key_hash, F.lit(0).alias("side")).union(
        right.select(key_hash, F.lit(1))
    )
    bucket_counts = F.array(
        *(F.ceil(F.count_if(F.col("side") == side) / HOT_KEY_ROWS) for side in (0, 1))
    )
    grids = (
        sides.groupBy("key_hash")
        .agg(bucket_counts.alias("parts"))
        .where("parts[0] * parts[1] > 1")
    )
    if (
        fits_broadcast(left)
        and fits_broadcast(right)
        or (grids := materialize(grids, "grids")).isEmpty()
    ):
        return left.join(right, list(keys))
    if keys_fit_broadcast(grids, "key_hash"):
        grids = F.broadcast(grids)

    def assign_buckets(rows: DataFrame, side: int) -> DataFrame:
        num_buckets, num_replicas = (
            F.coalesce(F.col("parts")[i], F.lit(1)) for i in (side, 1 - side)
        )
        return (
            rows.select("*", key_hash)
            .join(grids, "key_hash", "left")
            .select(
                *rows.columns,
                F.pmod(F.xxhash64(*rows.columns), num_buckets).alias(f"part_{side}"),
                F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(
                    f"part_{1 - side}"
                ),
            )
        )

    bucket_cols = ["part_0", "part_1"]
    return (
        assign_buckets(left, 0)
        .join(assign_buckets(right, 1), [*keys, *bucket_cols])
        .drop(*bucket_cols)
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` with a lookup ``table`` that has one row per key.

    A small table is broadcast. If only ``rows`` is small, the table is filtered to its keys with a
    broadcast semi-join to avoid shuffling the full table. Otherwise, hot keys are salted.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. When ``rows`` is expensive to
    compute, pass its materialized source as ``sample_from`` to sample that for hot keys instead.
    """
    hot_keys = {}
    if fits_broadcast(table):
        table = F.broadcast(table)
    elif fits_broadcast(rows):
        table = table.join(F.broadcast(rows.select(key).distinct()), key, "left_semi")
    else:
        hot_keys = estimate_hot_keys(rows if sample_from is None else sample_from, key)
    return salted_join(rows, table, key, how, hot_keys)


def one_to_many_join(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Left-join a ``table`` that has one row per key with possibly skewed ``rows``.

    Hot-key rows aren't shuffled: their matching table rows, at most ``MAX_HOT_KEYS``, are
    broadcast. Unlike salting, this preserves the partitioning of the rest of the table.
    """
    hot_keys = [value for value in estimate_hot_keys(rows, key) if value is not None]
    if not hot_keys:
        return table.join(rows, key, "left")
    is_hot = F.col(key).isin(hot_keys)
    is_cold = ~null_safe_isin(key, hot_keys)
    hot_joined = F.broadcast(table.where(is_hot)).join(rows.where(is_hot), key)
    return table.where(is_cold).join(rows.where(is_cold), key, "left").union(hot_joined)


def with_row_number(
    rows: DataFrame, key: str, order: Sequence[str], name: str, hot: Collection
) -> DataFrame:
    """Add ``name``, the 1-based row number within each key, sorted by ``order`` with nulls last.

    The rows of ``hot`` keys are first split into range partitions of similar size. Each partition
    is numbered independently, then offset by the key's row count in earlier partitions.
    """
    ordering = [F.asc_nulls_last(column) for column in order]

    def row_number_over(*partition_cols: str) -> Column:
        return (
            F.row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*ordering))
            .cast("long")
        )

    if not hot:
        return rows.withColumn(name, row_number_over(key))

    partitioned = _range_partition(rows.where(null_safe_isin(key, hot)), key, order)
    offset = F.when(F.col(key).eqNullSafe(F.col("opening_key")), F.col("rows_before"))
    return (
        partitioned.withColumn(name, row_number_over(key, "slice"))
        .join(F.broadcast(_partition_offsets(partitioned, key)), "slice", "left")
        .select(*rows.columns, (F.col(name) + F.coalesce(offset, F.lit(0))).alias(name))
        .union(
            rows.where(~null_safe_isin(key, hot)).withColumn(name, row_number_over(key))
        )
    )


def with_lag(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``previous``: the ``order`` columns of the preceding row with the same key, or null."""
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order))
    return rows.withColumn("previous", F.lag(nulls_last(*order)).over(window))


def with_lag_for_hot_keys(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Apply ``with_lag`` to at most ``MAX_HOT_KEYS`` non-null keys, each with any number of rows.

    The rows are range-partitioned. A key's first row in a partition takes its lag value from the
    key's last row in the previous one. These boundary rows, at most one per partition and key,
    are broadcast.
    """
    partitioned = _range_partition(rows, key, order)
    previous_max = F.lag(F.max(nulls_last(*order))).over(
        Window.partitionBy(key).orderBy("slice")
    )
    boundaries = partitioned.groupBy(key, "slice").agg(previous_max.alias("carried"))
    return (
        with_lag(partitioned, [key, "slice"], order)
        .join(F.broadcast(boundaries), [key, "slice"])
        .select(*rows.columns, F.coalesce("previous", "carried").alias("previous"))
    )


def _range_partition(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Range-partition by key and ``order`` (nulls last), and materialize with a ``slice`` id."""
    # The input partition id comes last in the range key so that identical rows are split too.
    range_cols = [F.col(key), *map(F.asc_nulls_last, order), F.col("origin")]
    repartitioned = rows.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*range_cols)
    with_partition_id = repartitioned.drop("origin").withColumn(
        "slice", F.spark_partition_id()
    )
    return materialize(with_partition_id, "sorted_slices")


def _partition_offsets(partitioned: DataFrame, key: str) -> DataFrame:
    """For each partition's first key, count that key's rows in earlier partitions.

    Only the first key can span earlier partitions, so there is at most one row per partition.
    """
    first_keys = partitioned.groupBy("slice").agg(
        F.min(F.struct(key))[key].alias("opening_key")
    )
    is_first_key = F.col(key).eqNullSafe(F.col("opening_key"))
    first_key_rows = partitioned.join(
        F.broadcast(first_keys.select("opening_key")), is_first_key, "left_semi"
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_key_rows.groupBy(key, "slice")
        .count()
        .withColumn("rows_before", F.sum("count").over(preceding_window))
        .where(F.isnotnull("rows_before"))
        .select("slice", F.col(key).alias("opening_key"), "rows_before")
    )
