"""Key operations for any table: uniqueness checks, referential integrity and deduplication.

Keys are compared exactly. A null key is never a duplicate and is always an orphan.

Invalid keys are rare, so each check first finds them from the key column alone, using partial
aggregation before the shuffle. If the failed keys are small enough to broadcast, the full rows are
then filtered without a shuffle. Otherwise a Bloom filter selects candidate rows, and only those go
through a salted join.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.functions.ordering import nulls_last
from parcelpledge.operators import skew
from parcelpledge.sources.scratch import materialize


class FailedKeys:
    """The keys of a table that failed a check. Can be applied to any subset of the table's rows.

    ``key_counts`` holds the failed keys and hot keys with their row ``count``. It must be
    materialized, so that it is computed once and its actual size decides whether it is broadcast.
    """

    def __init__(
        self,
        key_counts: DataFrame,
        key: str,
        is_failed: Column,
        includes_null: bool = False,
    ):
        self.key, self.includes_null = key, includes_null
        self._notable = key_counts.select(
            key, "count", (is_failed & F.isnotnull(key)).alias("failed")
        )

    @cached_property
    def _fits_broadcast(self) -> bool:
        return skew.keys_fit_broadcast(self.counts, self.key)

    @property
    def counts(self) -> DataFrame:
        """The non-null failed keys, each with its row ``count``."""
        return self._notable.where("failed").drop("failed")

    @cached_property
    def hot(self) -> dict:
        """Row counts of the table's hot keys, whether or not they failed the check."""
        return skew.hot_keys_from_counts(self._notable, self.key)

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether the row's key failed the check."""
        flagged_df = self._join(df, "left", F.lit(True).alias(flag_col))
        is_failed_null = F.isnull(self.key) & F.lit(self.includes_null)
        return flagged_df.withColumn(flag_col, F.coalesce(flag_col, is_failed_null))

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key failed the check."""
        if self.includes_null:
            return self.mark(df, "is_listed").where("is_listed").drop("is_listed")
        return self._join(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key passed the check."""
        if self.includes_null:
            df = df.where(F.isnotnull(self.key))
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str, *extra_cols: Column) -> DataFrame:
        """Broadcast the failed keys if they fit; otherwise use a salted join on candidate rows."""
        failed_keys = self.counts.select(self.key, *extra_cols)
        if self._fits_broadcast:
            return skew.salted_join(df, F.broadcast(failed_keys), self.key, how, hot={})
        if not skew.is_broadcast_enabled(df):
            return skew.salted_join(df, failed_keys, self.key, how, self.hot)
        key_hash = F.xxhash64(F.col(self.key).try_cast(df.schema[self.key].dataType))
        flagged_df = skew.BloomFilter(failed_keys, key_hash).mark(
            df, self.key, "is_suspect"
        )
        candidates_df = flagged_df.where("is_suspect").drop("is_suspect")
        joined_df = skew.salted_join(
            candidates_df, failed_keys, self.key, how, self.hot
        )
        if how == "left_semi":
            return joined_df
        unmatched_df = flagged_df.where("NOT is_suspect").drop("is_suspect")
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _materialize_failed_keys(
    counts: DataFrame, key: str, is_failed: Column, includes_null: bool
) -> FailedKeys:
    failed_or_hot_keys = materialize(
        counts.where(is_failed | skew.is_hot_key()), "key_findings"
    )
    return FailedKeys(failed_or_hot_keys, key, is_failed, includes_null)


def _count_with_parent_flag(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return each distinct key in either input with its child ``count`` and ``has_parent`` flag."""
    all_keys = child_keys.withColumn("is_parent", F.lit(False)).union(
        parent_keys.select("*", F.lit(True))
    )
    return all_keys.groupBy(*child_keys.columns).agg(
        F.count_if(~F.col("is_parent")).alias("count"),
        F.bool_or("is_parent").alias("has_parent"),
    )


def find_duplicate_keys(df: DataFrame, key: str) -> FailedKeys:
    """Find the values of ``key`` that occur more than once."""
    return _materialize_failed_keys(
        df.groupBy(key).count(), key, F.col("count") > 1, includes_null=False
    )


def find_orphan_keys(df: DataFrame, parent_df: DataFrame, key: str) -> FailedKeys:
    """Find the values of ``key`` with no match in ``parent_df``, including null."""
    counts = _count_with_parent_flag(df.select(key), parent_df.select(key))
    return _materialize_failed_keys(
        counts, key, ~F.col("has_parent"), includes_null=True
    )


def check_keys(
    df: DataFrame,
    key: str,
    parent_df: DataFrame,
    parent_key: str,
    hash_first: bool = False,
) -> tuple[FailedKeys, FailedKeys, DataFrame]:
    """Find duplicate keys, orphan keys and parent keys without child rows in a single pass.

    Both keys must have the same type. Use ``hash_first`` for a long ``key`` with few duplicates:
    an extra pass counts key hashes, so only potential duplicates are shuffled in full.
    """
    exploded_keys = F.posexplode(F.array(key, parent_key)).alias("check", "key")
    if hash_first and skew.is_broadcast_enabled(df):
        duplicate_hashes = (
            df.groupBy(F.xxhash64(key).alias("key_hash")).count().where("count > 1")
        )
        flagged_df = skew.BloomFilter(duplicate_hashes, F.col("key_hash")).mark(
            df, key, "may_repeat"
        )
        keys_df = flagged_df.select(exploded_keys, "may_repeat")
        keys_df = keys_df.where(F.col("may_repeat") | (F.col("check") == 1)).drop(
            "may_repeat"
        )
    else:
        keys_df = df.select(exploded_keys)
    counts = _count_with_parent_flag(keys_df, parent_df.select(F.lit(1), parent_key))
    is_uniqueness_check = F.col("check") == 0
    is_duplicate = F.col("count") > 1
    is_orphan = ~F.col("has_parent")
    is_childless = F.col("count") == 0
    is_failed = F.when(is_uniqueness_check, is_duplicate).otherwise(
        is_orphan | is_childless
    )
    failed_or_hot_keys = materialize(
        counts.where(is_failed | skew.is_hot_key()), "key_findings"
    )
    parent_key_counts = failed_or_hot_keys.where(
        ~is_uniqueness_check
    ).withColumnRenamed("key", parent_key)
    return (
        FailedKeys(
            failed_or_hot_keys.where(is_uniqueness_check).withColumnRenamed("key", key),
            key,
            is_duplicate,
        ),
        FailedKeys(parent_key_counts, parent_key, is_orphan, includes_null=True),
        parent_key_counts.where(is_childless).select(parent_key).dropna(),
    )


def find_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    return find_duplicate_keys(df, key).only(df)


def find_orphans(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key has no match in ``parent_df``."""
    return find_orphan_keys(df, parent_df, key).only(df)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return df.select(key).where(F.isnotnull(key)).distinct()


def semi_join(
    left: DataFrame, right: DataFrame, key: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return the ``left`` rows whose key occurs in ``right``. Cheapest if either side is small."""
    return skew.lookup_join(
        left, distinct_keys(right, key), key, "left_semi", sample_from
    )


def keep_unique_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is non-null and occurs exactly once.

    The result is partitioned by the key, so joining on it needs no further shuffle. Each column is
    aggregated separately, so column pruning can skip those that a query doesn't use.
    """
    agg_exprs = (F.max(name).alias(name) for name in df.columns if name != key)
    return (
        df.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("copies"), *agg_exprs)
        .where(F.col("copies") == 1)
        .select(*df.columns)
    )


def keep_first(df: DataFrame, key: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row per key and all rows with a null key.

    Rows are ordered by ``order_by`` and then the remaining columns, nulls last, so the result is
    independent of input order. Duplicates are partially aggregated before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name != key and name not in order_by]
    deduplicated_df = (
        df.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.min(nulls_last(*order_by, *tiebreakers)).alias("first"))
        .select(key, "first.*")
    )
    return deduplicated_df.select(*df.columns).union(df.where(F.isnull(key)))
