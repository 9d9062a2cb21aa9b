"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps
is logarithmic in component size, so long chains converge quickly. Each step is a min aggregation
and a join; adjacency lists are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from viewtide.sources.storage import broadcast_if_small, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with the smallest node id in its `component`."""
    oriented_edges = edges.where(col("source") != col("target")).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("parent"),
    )
    parent_edges = written(oriented_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = written(_small_star(_large_star(parent_edges)))
    roots = parent_edges.select("parent", "parent").distinct()
    return parent_edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step: replace each parent with its own smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Run the small-star step: connect each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_get_min_parents(edges), "node")
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    """Precompute each node's smallest parent.

    Spark cannot split a skewed key in a join with an unmaterialized aggregate.
    """
    return broadcast_if_small(
        edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    is_non_leaf_child = (F.max("is_child") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_non_leaf_child.alias("is_tangled"))
        .where("is_tangled")
        .isEmpty()
    )
