"""Community detection using a parallel variant of the Louvain method.

See Blondel et al., "Fast unfolding of communities in large networks" (2008). At each level, all
nodes move simultaneously to the neighbouring community with the largest modularity gain, repeating
until modularity stops improving. The communities then become the nodes of the next level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from viewtide.functions.measures import sum_or_zero
from viewtide.operators.skew import salted_join
from viewtide.sources.storage import broadcast_if_small, written

# Floating-point sums vary by up to this much between runs, so smaller gains are ignored.
_EPSILON = 1e-12


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `community` (the smallest member id) and the community's `size`.

    Edges are treated as undirected. Iteration continues until modularity stops improving, and the
    result never has lower modularity than assigning all nodes to a single community.
    """
    both_directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    graph = written(_merge_edges(edges.select(inline(both_directions), "weight")))
    total_weight = graph.select(sum_or_zero("weight")).first()[0]
    labels = _init_singleton_communities(graph).select("node", "community")

    modularity = 0.0
    while total_weight:
        assignments, modularity = _optimize_modularity(graph, total_weight)
        if assignments is None:
            break
        graph = written(
            _merge_edges(
                _remap_column(
                    _remap_column(graph, "source", assignments), "target", assignments
                )
            )
        )
        labels = _remap_column(labels, "community", assignments)

    if modularity < 0:
        labels = labels.withColumn("community", lit(""))
    communities = labels.groupBy("community").agg(
        F.min("node").alias("name"), count("*").alias("size")
    )
    joined = salted_join(labels, communities, "community", spread_by="node")
    return joined.select("node", col("name").alias("community"), "size")


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    degrees = graph.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    return degrees.withColumn("community", col("node"))


def _optimize_modularity(
    graph: DataFrame, total_weight: int
) -> tuple[DataFrame | None, float]:
    """Run the local moving phase. Return the assignments (None if unchanged) and the modularity."""
    moves = written(
        _find_best_moves(graph, _init_singleton_communities(graph), total_weight)
    )
    assignments = None
    modularity = _compute_modularity(moves)
    while True:
        moves = written(
            _find_best_moves(
                graph, moves.select("node", "degree", "community"), total_weight
            )
        )
        new_modularity = _compute_modularity(moves)
        if not new_modularity > modularity + _EPSILON:
            return assignments, modularity
        assignments = moves.select("node", "home")
        modularity = new_modularity


def _find_best_moves(
    graph: DataFrame, assignments: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's current community (`home`), modularity `share` and best `community`.

    A singleton only moves to a community with a larger volume, with ties broken by id. Otherwise
    two nodes that prefer each other would swap indefinitely. Both endpoints are joined to the edges
    before aggregating, so the edges of a high-degree node can be split across tasks.
    """
    volumes = assignments.groupBy("community").agg(F.sum("degree").alias("volume"))
    with_volumes = salted_join(assignments, volumes, "community", spread_by="node")
    node_lookup = broadcast_if_small(
        with_volumes.select("node", "degree", struct("volume", "community"))
    )
    is_self_loop = col("node") == col("target")
    candidates = (
        graph.withColumnRenamed("source", "node")
        .join(node_lookup.toDF("node", "degree", "home"), "node")
        .join(node_lookup.toDF("target", "target_degree", "option"), "target")
        .groupBy("node", "degree", "home", "option")
        .agg(
            F.sum("weight").alias("with_loops"),
            sum_or_zero(when(~is_self_loop, col("weight"))).alias("weight"),
        )
    )
    degree = col("degree")
    current = col("home")
    candidate = col("option")

    def sum_internal_weight(weight_col: str) -> Column:
        return sum_or_zero(when(candidate == current, col(weight_col)))

    gain = col("weight") - degree / total_weight * candidate["volume"]
    node_gains = candidates.groupBy("node", "degree", "home").agg(
        F.max(when(candidate != current, struct(gain.alias("pull"), candidate))).alias(
            "best"
        ),
        (
            sum_internal_weight("weight")
            - degree / total_weight * (current["volume"] - degree)
        ).alias("home_pull"),
        (
            (
                sum_internal_weight("with_loops")
                - degree / total_weight * current["volume"]
            )
            / total_weight
        ).alias("share"),
    )
    can_move = (current["volume"] > degree) | (col("best.option") > current)
    should_move = can_move & (col("best.pull") > col("home_pull"))
    destination = when(should_move, col("best.option")).otherwise(current)
    return node_gains.select(
        "node",
        "degree",
        "share",
        current["community"].alias("home"),
        destination["community"].alias("community"),
    )


def _compute_modularity(moves: DataFrame) -> float:
    return moves.select(F.sum("share")).first()[0]


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace a column's values using a mapping table of (old, new) pairs."""
    joined = df.join(mapping.toDF(column, "new_name"), column)
    return joined.drop(column).withColumnRenamed("new_name", column)


def _merge_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
