"""Community detection in a weighted graph by modularity optimization.

Implements the Louvain method of Blondel et al. (2008) with synchronous updates: nodes move to the
neighbouring community with the best modularity gain, then entire communities do the same.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.operators.components import connected_components
from corkboard.operators.skew import HotKeys, skew_join
from corkboard.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# Minimum modularity gain required to run another iteration or level.
MIN_GAIN = 0.02

# A level that has not converged after this many iterations raises an error.
MAX_PASSES = 200


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``community`` (minimum node ID) and the community's ``size``.

    ``edges`` must have ``node``, ``neighbour`` and ``weight`` columns and list each edge in both
    directions. Every returned community is connected.
    """
    edges, graph_stats = materialize_with_metrics(
        edges, n_edges=F.count("*"), weight=F.sum("weight")
    )
    max_rows = graph_stats["n_edges"]
    nodes = edges.select("node").distinct()
    labels = nodes.withColumn("community", F.col("node"))
    coarse_edges = edges
    while max_rows:
        moves, gain = _move_nodes(coarse_edges, graph_stats["weight"], max_rows)
        if coarse_edges is edges:
            labels = moves
        else:
            prev_labels = labels
            labels = materialize(_apply_community_moves(labels, moves, max_rows))
            release_materialized(prev_labels, moves, coarse_edges)
        if gain < MIN_GAIN:
            break
        coarse_edges = materialize(
            _label_edge_endpoints(edges, labels, max_rows)
            .groupBy(
                F.col("community").alias("node"), F.col("other").alias("neighbour")
            )
            .agg(F.sum("weight").alias("weight"))
        )

    # A community can become disconnected when a bridging node leaves it.
    internal_edges = _label_edge_endpoints(edges, labels, max_rows).filter(
        "community = other"
    )
    components = connected_components(internal_edges.select("node", "neighbour"))
    return nodes.join(components, "node", "left").select(
        "node",
        F.coalesce("component", "node").alias("community"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def _move_nodes(
    edges: DataFrame, total_weight: int, max_rows: int
) -> tuple[DataFrame, float]:
    """Run local moves to convergence; return the community assignments and modularity gain."""
    strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    weighted_edges = skew_join(
        edges, strengths, ["node"], ["neighbour"], at_most=max_rows
    )
    hot_keys = HotKeys.of(edges, ["neighbour"], at_most=max_rows)
    salted_edges = materialize(
        hot_keys.salted(weighted_edges.filter("node != neighbour"), ["node"])
    )

    state = strengths.withColumn("community", F.col("node"))
    best_state = state
    best_metrics = {"quality": -math.inf}
    share = 1.0
    for iteration in range(MAX_PASSES):
        gain = F.col("best_fit") - F.col("own_fit")
        proposals, metrics = materialize_with_metrics(
            _choose_best_communities(
                state, salted_edges, hot_keys, total_weight, max_rows
            ),
            quality=F.sum("own_fit") / total_weight,
            promise=2 * F.sum(gain) / total_weight,
            keenest=F.max_by("node", F.struct(gain, "node")),
        )
        if metrics["quality"] > best_metrics["quality"]:
            release_materialized(best_state)
            best_state = proposals
            best_metrics = metrics
            share = min(1.0, 2 * share)
        else:
            # Concurrent moves conflicted. Retry with fewer; one move always improves modularity.
            release_materialized(proposals)
            share /= 2
        if best_metrics["promise"] < MIN_GAIN:
            moves = materialize(best_state.select("node", "community"))
            release_materialized(best_state, salted_edges)
            return moves, best_metrics["quality"]

        may_move = _may_move(iteration, share) | (
            F.col("node") == best_metrics["keenest"]
        )
        community = F.when(may_move, F.col("choice")).otherwise(F.col("community"))
        state = best_state.select("node", "strength", community.alias("community"))
    raise ArithmeticError(f"The communities did not settle within {MAX_PASSES} passes")


def _may_move(turn: int, share: float) -> Column:
    if share < 1:
        return F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2**53)) < share * 2**53
    # Even iterations only allow moves to larger communities, to stop neighbours oscillating.
    return F.lit(True) if turn % 2 else F.col("is_larger")


def _choose_best_communities(
    state: DataFrame,
    salted_edges: DataFrame,
    hot_keys: HotKeys,
    total_weight: int,
    max_rows: int,
) -> DataFrame:
    """Score each node's current community and find its best candidate community.

    The score (``fit``) is the edge weight to a community minus the weight expected under the null
    model. Summed over all nodes, ``own_fit`` equals the modularity gain over singleton communities
    times the total weight.
    """
    volumes = state.groupBy("community").agg(F.sum("strength").alias("volume"))
    assignments = skew_join(state, volumes, ["community"], ["node"], at_most=max_rows)
    neighbour_communities = hot_keys.join(
        salted_edges, assignments.selectExpr("node AS neighbour", "community", "volume")
    )
    current_communities = assignments.withColumns(
        {"weight": F.lit(0), "is_own": F.lit(1)}
    )
    candidates = (
        neighbour_communities.drop("neighbour")
        .withColumn("is_own", F.lit(0))
        .unionByName(current_communities)
        .groupBy("node", "strength", "community", "volume")
        .agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
    )
    strength = F.col("strength")
    is_current = F.col("is_own")
    score = F.col("weight") - (F.col("volume") - is_current * strength) * (
        strength / total_weight
    )
    candidate = F.struct(score.alias("fit"), is_current, "volume", "community")
    return (
        candidates.groupBy("node", "strength")
        .agg(
            F.max(candidate).alias("best"), F.max_by(candidate, is_current).alias("own")
        )
        .selectExpr(
            "node",
            "strength",
            "own.community",
            "own.fit AS own_fit",
            "best.community AS choice",
            "best.fit AS best_fit",
            "(best.volume, best.community) > (own.volume, own.community) AS is_larger",
        )
    )


def _label_edge_endpoints(
    edges: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Label each edge with its node's ``community`` and its neighbour's community (``other``)."""
    labelled_edges = skew_join(edges, labels, ["node"], ["neighbour"], at_most=max_rows)
    neighbour_labels = labels.selectExpr("node AS neighbour", "community AS other")
    return skew_join(
        labelled_edges, neighbour_labels, ["neighbour"], ["node"], at_most=max_rows
    )


def _apply_community_moves(
    labels: DataFrame, moves: DataFrame, max_rows: int
) -> DataFrame:
    """Propagate community-level moves to the node labels."""
    targets = moves.selectExpr("node AS community", "community AS target")
    relabelled = skew_join(labels, targets, ["community"], ["node"], at_most=max_rows)
    return relabelled.selectExpr("node", "target AS community")
