"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.rows import materialize_and_free_shuffle


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents or is both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, child, parent, parent, parent) AS (node, root)"
    )
    return (
        endpoints.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's smallest parent.

    The result is materialized so that a join can broadcast it based on its actual size, or else split skewed keys.
    """
    return materialize_and_free_shuffle(
        edges.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined = edges.join(_min_parents(edges), F.col("parent") == F.col("node"), "left")
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = edges.join(_min_parents(edges), F.col("child") == F.col("node"))
    return joined.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    ).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges between ids `a` and `b`, return each `node` with the smallest reachable id as its `component`.

    The smallest node of each component is omitted, and edges with a null endpoint are ignored. No step collects an
    adjacency list or increases the edge count, and the algorithm converges in O(log^2 n) iterations for n nodes.
    """
    directed_edges = links.filter("a != b").select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    edges = materialize_and_free_shuffle(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_and_free_shuffle(_small_star(_large_star(edges)))
    return edges.select(
        F.col("child").alias("node"), F.col("parent").alias("component")
    )
