"""Pin counts and follower statistics by category.

Unless stated otherwise, functions take cleaned pins and do not deduplicate their input. The first
four also support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.aggregates import exact_mean, exact_sum, safe_divide
from corkboard.operators.blocks import (
    with_integer_blocks,
    apply_block_windows,
    running_total,
    total,
)
from corkboard.operators.cleaning import clean_for_serving
from corkboard.operators.pins import get_latest_clean_pins
from corkboard.operators.ranking import top_n_per_group

PERCENTILES = (25, 50, 75, 90, 99)


def summarise(pins: DataFrame, group_cols: Sequence[str] = ("category",)) -> DataFrame:
    """Return the row count and the maximum and mean follower count for each group."""
    return pins.groupBy(*group_cols).agg(
        F.count("*").alias("n_pins"),
        F.max("follower_count").alias("max_followers"),
        exact_mean("follower_count").alias("avg_followers"),
    )


def count_by_category(pins: DataFrame) -> DataFrame:
    """Count the rows in each category."""
    return pins.groupBy("category").agg(F.count("*").alias("n_pins"))


def get_max_follower_count(pins: DataFrame) -> DataFrame:
    """Return a single row with the maximum follower count."""
    return pins.agg(F.max("follower_count").alias("max_followers"))


def mean_followers_by_category(pins: DataFrame) -> DataFrame:
    """Return the mean follower count for each category."""
    return pins.groupBy("category").agg(
        exact_mean("follower_count").alias("avg_followers")
    )


def get_distinct_media_types(pins: DataFrame) -> DataFrame:
    """Return the distinct media types."""
    return pins.select("is_image_or_video").distinct()


def compute_media_rollup(pins: DataFrame) -> DataFrame:
    """Aggregate metrics by category and media type, with subtotals for each and a grand total.

    ``grain`` identifies the aggregation level. Subtotals are rolled up from the finest grain, so
    each pin is aggregated only once.
    """
    base_aggregates = pins.groupBy("category", "is_image_or_video").agg(
        F.count("*").alias("n_pins"),
        F.count_if("downloaded").alias("n_downloaded"),
        F.max("follower_count").alias("max_followers"),
        exact_sum("follower_count").alias("sum_followers"),
        F.count("follower_count").alias("n_counts"),
    )
    metrics = [
        F.zeroifnull(F.sum("n_pins")).alias("n_pins"),
        F.zeroifnull(F.sum("n_downloaded")).alias("n_downloaded"),
        F.max("max_followers").alias("max_followers"),
        safe_divide(F.sum("sum_followers"), F.sum("n_counts")).alias("avg_followers"),
    ]
    dims = ["category", "is_image_or_video"]
    grain = F.get(F.lit(["both", "category", "media"]), F.grouping_id().cast("int"))
    subtotals = base_aggregates.groupingSets([dims, dims[:1], dims[1:]], *dims).agg(
        grain.alias("grain"), *metrics
    )
    grand_total = base_aggregates.agg(F.lit("total").alias("grain"), *metrics)
    rollup = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return rollup.select("grain", *dims, *grand_total.columns[1:])


def get_most_followed_pins(records: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most-followed pins per category, using each pin's latest raw record."""
    pins = get_latest_clean_pins(records).withColumnRenamed(
        "follower_count", "followers"
    )
    with_followers = pins.filter(F.isnotnull("followers"))
    ranked = top_n_per_group(
        with_followers, ["category"], [F.desc("followers"), "unique_id"], n
    )
    return ranked.select("category", "place", "unique_id", "title", "followers")


def compute_follower_percentiles(
    pins: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the follower counts in each category.

    Uses a cumulative histogram, so no single task holds all of a category's values.
    """
    histogram = (
        pins.dropna(subset="follower_count")
        .groupBy("category", "follower_count")
        .count()
    )
    cumulative = apply_block_windows(
        with_integer_blocks(histogram, "follower_count"),
        ["category"],
        ["follower_count"],
        reached=running_total(F.col("count")),
        n_pins=total(F.col("count")),
    )
    return cumulative.groupBy("category", "n_pins").agg(
        *(
            F.min(
                F.when(
                    F.col("reached") * 100 >= F.col("n_pins") * p,
                    F.col("follower_count"),
                )
            ).alias(f"p{p}")
            for p in percentiles
        )
    )


def compare_raw_to_deduplicated(records: DataFrame) -> DataFrame:
    """Compare per-category metrics over all raw records with those over deduplicated pins."""

    def aggregate_by_category(pins: DataFrame, name: str) -> DataFrame:
        return pins.groupBy("category").agg(
            F.count("*").alias(f"{name}_count"),
            exact_mean("follower_count").alias(f"{name}_avg"),
        )

    raw = aggregate_by_category(clean_for_serving(records), "stream")
    deduplicated = aggregate_by_category(
        get_latest_clean_pins(records), "table"
    ).withColumnRenamed("category", "table_category")
    joined = raw.join(
        deduplicated, F.col("category").eqNullSafe(F.col("table_category")), "left"
    )
    return joined.select(
        "category",
        "stream_count",
        F.zeroifnull("table_count").alias("table_count"),
        "stream_avg",
        "table_avg",
        safe_divide(F.col("stream_count"), F.col("table_count")).alias("inflation"),
    )
