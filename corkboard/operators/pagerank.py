"""Weighted PageRank of an undirected graph.

Given edge weights W and weighted degrees D, the scores are proportional to D x, where
(D - damping W) x = 1. The matrix is symmetric positive definite, so the conjugate gradient method
solves it in about a quarter of the passes over the edges that power iteration can need. The
Chronopoulos and Gear (1989) variant needs only one global reduction per iteration.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.operators.skew import HotKeys, skew_join
from corkboard.scratch import (
    cached,
    materialize,
    materialize_with_metrics,
    release_materialized,
)

MAX_PASSES = 500

# Each node's contribution is two numbers, so this caps the broadcast at about 50 MB.
MAX_BROADCAST_NODES = 2_000_000


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return ``node``, ``n_neighbours`` and ``score``, with relative error within ``tolerance``.

    ``edges`` must list ``node``, ``neighbour`` and ``weight`` in both directions. Edges are encoded
    with numeric IDs once and are not reshuffled between iterations; only node values move.
    """
    edges = materialize(edges)
    degrees = edges.groupBy("node").agg(
        F.count("*").alias("n_neighbours"),
        F.sum("weight").cast("double").alias("strength"),
    )
    nodes, metrics = materialize_with_metrics(
        degrees.withColumn("id", F.monotonically_increasing_id()),
        n_nodes=F.count("*"),
        max_degree=F.max("n_neighbours"),
    )
    if not metrics["n_nodes"]:
        return nodes.select("node", "n_neighbours", F.lit(0.0).alias("score"))

    encoded_edges = _encode_edges(edges, nodes, metrics["max_degree"])
    solve = partial(_solve_linear_system, nodes, damping=damping, tolerance=tolerance)
    if metrics["n_nodes"] <= MAX_BROADCAST_NODES:
        solution = solve(
            lambda contributions: encoded_edges.join(F.broadcast(contributions), "id")
        )
    else:
        hot_keys = HotKeys.of(encoded_edges, ["id"], metrics["max_degree"])
        salted_edges = hot_keys.salted(encoded_edges, ["target"]).repartition(
            *hot_keys.join_columns
        )
        with cached(
            salted_edges.sortWithinPartitions(*hot_keys.join_columns)
        ) as salted_edges:
            solution = solve(
                lambda contributions: hot_keys.join(salted_edges, contributions)
            )
    score = F.col("x") * F.col("strength") * (1 - damping) / metrics["n_nodes"]
    return nodes.join(solution, "id").select(
        "node", "n_neighbours", score.alias("score")
    )


def _encode_edges(edges: DataFrame, nodes: DataFrame, max_degree: int) -> DataFrame:
    """Encode edges as ``id``, ``target`` and ``weight``; numeric IDs are cheaper than names."""
    sources = nodes.select("node", "id")
    targets = nodes.selectExpr("node AS neighbour", "id AS target")
    encoded_edges = skew_join(
        edges, sources, ["node"], ["neighbour"], at_most=max_degree
    )
    encoded_edges = skew_join(
        encoded_edges, targets, ["neighbour"], ["id"], at_most=max_degree
    )
    return materialize(encoded_edges.select("id", "target", "weight"))


def _solve_linear_system(
    nodes: DataFrame,
    send: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve for ``x`` per ``id``. ``send`` joins each node's value to its outgoing edges.

    The matrix has a non-negative inverse, so the largest residual bounds every relative error.
    """
    state = nodes.selectExpr(
        "id", "strength", "0D AS x", "1D AS residual", "0D AS direction", "0D AS image"
    )
    prev_state = state
    prev_gamma = float("inf")
    alpha = 1.0
    for _ in range(MAX_PASSES):
        state = materialize(_with_matrix_product(state, send, damping))
        release_materialized(prev_state)
        prev_state = state
        error, gamma, delta = state.selectExpr(
            "max(abs(residual))",
            "sum(residual * residual / strength)",
            "sum(response * residual / strength)",
        ).first()
        if error <= tolerance:
            return state.select("id", "x")
        beta, prev_gamma = gamma / prev_gamma, gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        direction_sql = f"(residual / strength + {beta!r}D * direction)"
        matrix_product_sql = f"(response + {beta!r}D * image)"
        state = state.selectExpr(
            "id",
            "strength",
            f"x + {alpha!r}D * {direction_sql} AS x",
            f"residual - {alpha!r}D * {matrix_product_sql} AS residual",
            f"{direction_sql} AS direction",
            f"{matrix_product_sql} AS image",
        )
    raise ArithmeticError(
        f"PageRank did not reach {tolerance} within {MAX_PASSES} passes"
    )


def _with_matrix_product(
    state: DataFrame, send: Callable[[DataFrame], DataFrame], damping: float
) -> DataFrame:
    """Add ``response``, the product of the system matrix and ``residual / strength``.

    Node state is unioned with the messages, so one aggregation sums them with no extra join.
    """
    contributions = state.selectExpr(
        "id", f"{-damping!r}D * residual / strength AS share"
    )
    messages = send(contributions).selectExpr(
        "target AS id", "weight * share AS response"
    )
    node_state = state.selectExpr("*", "residual AS response")
    sums = (
        F.expr(f"sum({name}) AS {name}") for name in node_state.columns if name != "id"
    )
    return (
        node_state.unionByName(messages, allowMissingColumns=True)
        .groupBy("id")
        .agg(*sums)
    )
