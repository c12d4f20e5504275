"""Connected components by alternating small-star and large-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.operators.skew import skew_join
from corkboard.scratch import materialize, release_materialized


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (minimum node ID) and ``size`` for each non-isolated node.

    ``pairs`` must have two columns holding the endpoints of each edge, in either order.
    """
    leaves = contract_to_stars(pairs)
    roots = leaves.groupBy("component").agg((F.count("*") + 1).alias("size"))
    members = skew_join(leaves, roots, ["component"], ["node"], at_most=leaves.count())
    nodes = members.unionByName(roots.withColumn("node", F.col("component")))
    return nodes.select("node", "component", "size")


def contract_to_stars(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its minimum node ID."""
    edges = materialize(_orient_edges(pairs))
    n_edges = edges.count()
    while not _is_star_forest(edges):
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        contracted = materialize(_contract_edges(edges, parents, n_edges))
        release_materialized(edges, parents)
        edges = contracted
    return edges.toDF("node", "component")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.columns
    edges = pairs.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    return edges.filter("high != low").distinct()


def _contract_edges(edges: DataFrame, parents: DataFrame, max_rows: int) -> DataFrame:
    """Link each node's smaller neighbours to the smallest, then apply one pointer-jumping step."""
    linked = skew_join(
        edges, parents, on=["high"], spread_by=["low"], at_most=max_rows
    ).selectExpr("if(low = parent, high, low) AS node", "parent AS high")
    ancestors = skew_join(
        linked, parents, ["high"], ["node"], how="left", at_most=max_rows
    )
    return _orient_edges(
        ancestors.select("node", F.coalesce("parent", "high").alias("ancestor"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (F.max("is_high") & (F.count("*") > 1)).alias("is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
