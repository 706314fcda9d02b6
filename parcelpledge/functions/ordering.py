"""Sort keys for use in aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(*columns: str) -> Column:
    """Build a struct that sorts like ``ORDER BY columns NULLS LAST``, preserving column names.

    Its ``min`` finds a group's first row using partial aggregation, so unlike ``row_number`` it
    never shuffles a large group to a single task, and it supports streaming.
    """
    fields = []
    for column in columns:
        fields += [F.isnull(column).alias(f"{column}_is_null"), F.col(column)]
    return F.struct(*fields)
