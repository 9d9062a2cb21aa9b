"""Weighted PageRank, solved as a linear system with joins.

When dangling nodes teleport uniformly, PageRank is proportional to the solution of

    visits(node) = 1 + sum of share(edge) * visits(source) over the node's incoming edges.

Each cycle repeatedly propagates the `residual` along the edges to build Krylov vectors. Adding one
vector to `visits` subtracts it from the residual and adds the next vector in its place. Power
iteration gives each vector a coefficient of 1. Least-squares coefficients (GMRES) usually need half
as many cycles but can stagnate, so each cycle uses whichever method leaves the smaller residual.
Only aggregates over nodes are collected to the driver.
"""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from viewtide.sources.storage import broadcast_if_small, checkpointed

DAMPING = 0.85
TOLERANCE = 1e-8
MAX_CYCLES = 500

_PROPAGATION_STEPS = 9
_KRYLOV_COLUMNS = [
    "residual",
    *(f"wave_{step}" for step in range(1, _PROPAGATION_STEPS + 1)),
]
# Column j is the reduction in the residual from adding Krylov vector j, in the Krylov basis.
_RESIDUAL_UPDATE_MATRIX = np.eye(_PROPAGATION_STEPS + 1, _PROPAGATION_STEPS) - np.eye(
    _PROPAGATION_STEPS + 1, _PROPAGATION_STEPS, -1
)


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each `node` with its `score`. Scores sum to 1; `tolerance` is their relative error."""
    transitions = broadcast_if_small(_build_transitions(checkpointed(edges), damping))
    nodes = transitions.where("is_idle").selectExpr(
        "source AS node", "0D AS visits", "1D AS residual"
    )
    for _ in range(MAX_CYCLES):
        krylov_vectors = checkpointed(_with_krylov_vectors(nodes, transitions))
        coefficients, max_residual = _choose_coefficients(krylov_vectors)
        nodes = krylov_vectors.selectExpr(
            "node",
            f"visits + {_build_weighted_sum_sql(coefficients)} AS visits",
            f"{_build_residual_sql(coefficients)} AS residual",
        )
        if max_residual <= tolerance:
            total_visits = nodes.select(F.sum("visits")).scalar()
            return nodes.select("node", (col("visits") / total_visits).alias("score"))
    raise ArithmeticError(f"PageRank did not converge in {MAX_CYCLES} cycles")


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute damped transition probabilities and add a zero-weight self-loop to each node.

    The self-loop (`is_idle`) preserves a node's columns during propagation, avoiding an extra join.
    """
    endpoints = edges.select("source", "weight").union(edges.select("target", lit(0)))
    nodes = endpoints.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    probability = col("weight") / col("outgoing") * damping
    transitions = edges.join(nodes, "source").select(
        "source", "target", probability, lit(False)
    )
    self_loops = nodes.select("source", "source", lit(0.0), lit(True))
    return transitions.union(self_loops).toDF("source", "target", "share", "is_idle")


def _with_krylov_vectors(nodes: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add a column per Krylov vector by propagating the previous vector along the edges."""
    passthrough_aggs = [F.expr("sum(visits) FILTER (WHERE is_idle) AS visits")]
    for prev_col, next_col in pairwise(_KRYLOV_COLUMNS):
        passthrough_aggs.append(
            F.expr(f"sum({prev_col}) FILTER (WHERE is_idle) AS {prev_col}")
        )
        by_target = nodes.join(transitions, F.expr("node = source")).groupBy(
            F.expr("target AS node")
        )
        nodes = by_target.agg(
            *passthrough_aggs, F.expr(f"sum(share * {prev_col}) AS {next_col}")
        )
    return nodes


def _choose_coefficients(krylov_vectors: DataFrame) -> tuple[np.ndarray, float]:
    """Return the coefficients with the smaller L1 residual, and their maximum absolute residual."""
    power = np.ones(_PROPAGATION_STEPS)
    gmres = _solve_least_squares(krylov_vectors)
    abs_residuals = (
        f"abs({_build_residual_sql(coefficients)})" for coefficients in (power, gmres)
    )
    norms = (
        f"struct(coalesce(sum({expr}), 0), coalesce(max({expr}), 0))"
        for expr in abs_residuals
    )
    (power_sum, power_max), (gmres_sum, gmres_max) = krylov_vectors.selectExpr(
        *norms
    ).first()
    return (gmres, gmres_max) if gmres_sum < power_sum else (power, power_max)


def _solve_least_squares(krylov_vectors: DataFrame) -> np.ndarray:
    """Return the Krylov coefficients that minimize the sum of squared residuals."""
    pairs = combinations_with_replacement(_KRYLOV_COLUMNS, 2)
    dot_products = krylov_vectors.selectExpr(
        *(f"coalesce(sum({left} * {right}), 0)" for left, right in pairs)
    )
    upper = np.zeros((len(_KRYLOV_COLUMNS), len(_KRYLOV_COLUMNS)))
    upper[np.triu_indices_from(upper)] = dot_products.first()
    if not np.isfinite(upper).all():
        raise ArithmeticError("PageRank met a weight that is not finite")
    gram = upper + np.triu(upper, 1).T
    return np.linalg.lstsq(
        _RESIDUAL_UPDATE_MATRIX.T @ gram @ _RESIDUAL_UPDATE_MATRIX,
        _RESIDUAL_UPDATE_MATRIX.T @ gram[0],
        rcond=1e-13,
    )[0]


def _build_residual_sql(coefficients: np.ndarray) -> str:
    """Return SQL for the residual after an update with the given coefficients."""
    return f"residual - ({_build_weighted_sum_sql(_RESIDUAL_UPDATE_MATRIX @ coefficients)})"


def _build_weighted_sum_sql(coefficients: np.ndarray) -> str:
    """Return SQL for a linear combination of the leading Krylov vectors."""
    return " + ".join(
        f"{coefficient:.17e} * {column}"
        for coefficient, column in zip(coefficients, _KRYLOV_COLUMNS)
    )
