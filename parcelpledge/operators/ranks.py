"""Exact medians and other order statistics of groups that are too large to sort in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpledge.sources.scratch import materialize

# Number of unresolved low-order bits before the first pass and after each pass.
_RADIX_SHIFTS = (63, 36, 18, 0)


def get_values_at_ranks(
    df: DataFrame, targets: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Replace each 1-based ascending rank (``place``) in ``targets`` with its key's value there.

    Uses radix selection, so values must be non-negative 64-bit integers. Each pass counts rows by
    their next digits, among those matching the prefix resolved so far. Counts are partially
    aggregated before the shuffle, so a task receives a key's distinct digits rather than its rows.
    ``df`` is scanned three times and should be materialized.
    """
    passthrough_cols = [name for name in targets.columns if name != "place"]
    targets = targets.withColumn(value_col, F.lit(0).cast("long"))
    for shift, next_shift in zip(_RADIX_SHIFTS, _RADIX_SHIFTS[1:]):
        prefixes = df.select(
            key,
            F.shiftright(value_col, shift).alias(value_col),
            F.shiftright(value_col, next_shift).alias("digits"),
        )
        candidates = prefixes.join(
            materialize(targets, "sought_places"), [key, value_col]
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy(*targets.columns).orderBy("digits")
        )
        targets = (
            candidates.groupBy(*targets.columns, "digits")
            .count()
            .withColumn("place", F.col("place") - cumulative_count + F.col("count"))
            .where(F.col("place").between(1, F.col("count")))
            .select(*passthrough_cols, "place", F.col("digits").alias(value_col))
        )
    return targets.drop("place")
