"""Count pairwise item co-occurrences within an array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.operators.barrier import with_columns_once

# Chunk size: each intermediate row pairs at most this many items with the items after them.
STRIP_WIDTH = 32


def count_cooccurrences(df: DataFrame, items: Column) -> DataFrame:
    """Return item pairs ``a`` < ``b`` with ``weight``, the number of rows containing both.

    There is no self-join, so very frequent items add no extra cost. A single shuffle aggregates
    identical sets and distributes the chunks of large sets across tasks. Pairs then stream into
    a map-side aggregation without being materialized.
    """
    sets = with_columns_once(df, items=F.sort_array(items))
    size = F.size("items")
    chunks = (
        sets.filter(size > 1)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), size - 1, F.lit(STRIP_WIDTH)))
        )
        .groupBy(F.slice("items", F.col("start"), size).alias("items"))
        .count()
    )
    return (
        chunks.select(
            "*", F.posexplode(F.slice("items", 1, STRIP_WIDTH)).alias("at", "a")
        )
        .select(
            "a", F.explode(F.slice("items", F.col("at") + 2, size)).alias("b"), "count"
        )
        .groupBy("a", "b")
        .agg(F.sum("count").alias("weight"))
    )


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Convert pair counts to edges (``node``, ``neighbour``, ``weight``) in both directions."""
    return pairs.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "weight")
