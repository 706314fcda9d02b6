"""Connected components of an edge list, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpledge.llm.execution import store
from parcelpledge.sources.scratch import release


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``id`` with its ``root``, the smallest id in its component.

    ``edges`` has two integer columns; self-loops, duplicates and edges with a null are ignored.
    Each iteration hooks every root to its smallest neighbour, compresses paths, and relabels the
    edges with the new roots. The number of roots with edges halves at least every two iterations.
    All joins read materialized tables, so adaptive query execution can split skewed root keys.
    """
    edges = store(_orient_edges(edges.toDF("id", "root")), "links")
    roots = edges.limit(0)
    while not edges.isEmpty():
        min_neighbours = edges.groupBy("id").agg(F.min("root").alias("root"))
        roots = _compress_paths(store(roots.union(min_neighbours), "roots"))
        edges = store(
            _orient_edges(
                _replace_with_parent(
                    _replace_with_parent(edges, "id", roots), "root", roots
                )
            ),
            "links",
        )
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.greatest("id", "root").alias("id"),
        F.least("id", "root").alias("root"),
    ]
    return edges.where(F.col("id") != F.col("root")).select(*endpoints).distinct()


def _replace_with_parent(
    edges: DataFrame, endpoint_col: str, roots: DataFrame
) -> DataFrame:
    """Replace one endpoint of each edge with its parent, if any, and flag changes in ``moved``."""
    parents = roots.select(
        F.col("id").alias(endpoint_col), F.col("root").alias("parent")
    )
    updates = {
        endpoint_col: F.coalesce("parent", endpoint_col),
        "moved": F.isnotnull("parent"),
    }
    return (
        edges.join(parents, endpoint_col, "left")
        .withColumns(updates)
        .select("id", "root", "moved")
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every id at its root by pointer jumping, halving the depth in each iteration."""
    while True:
        compressed = store(_replace_with_parent(parents, "root", parents), "roots")
        release(parents)
        if compressed.where("moved").isEmpty():
            return compressed.drop("moved")
        parents = compressed
