"""Tag frequency, trend and co-occurrence reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.analytics.trends import with_ingest_date, day_range_window
from corkboard.functions.cleaning import real_tags
from corkboard.functions.text import tag_set
from corkboard.operators.blocks import apply_skew_aware_windows, running_total
from corkboard.operators.communities import detect_communities
from corkboard.operators.cooccurrence import to_bidirectional_edges, count_cooccurrences
from corkboard.operators.pagerank import pagerank
from corkboard.operators.pins import filter_valid_keys
from corkboard.operators.ranking import top_n_per_group
from corkboard.operators.similarity import find_similar_sets
from corkboard.operators.skew import skew_join
from corkboard.schemas import Schema
from corkboard.scratch import materialize, materialize_with_metrics

# Minimum support: tag pairs that co-occur on fewer pins are treated as noise.
MIN_COOCCURRENCE_COUNT = 3

TAGGED_PIN_SCHEMA: Schema = {
    "tag": "string",
    "unique_id": "string",
    "place": "bigint",
    "category": "string",
    "follower_count": "bigint",
}


def explode_tags(pins: DataFrame) -> DataFrame:
    """Explode each pin into one row per distinct ``tag`` and drop ``tag_list``."""
    return pins.withColumn("tag", F.explode(tag_set(F.col("tag_list")))).drop(
        "tag_list"
    )


def get_top_tags(served: DataFrame, n: int = 10) -> DataFrame:
    """Return each category's ``n`` most frequent tags and the share of its pins with each tag."""
    tag_counts = (
        explode_tags(served)
        .groupBy("category", "tag")
        .agg(F.count("*").alias("n_pins"))
    )
    category_counts = served.groupBy(F.col("category").alias("counted")).count()
    return (
        top_n_per_group(tag_counts, ["category"], [F.desc("n_pins"), "tag"], n)
        .join(category_counts, F.col("category").eqNullSafe(F.col("counted")))
        .selectExpr("category", "place", "tag", "n_pins", "n_pins / count AS pin_share")
    )


def get_trending_tags(records: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` tags per day whose pin count most exceeds its prior seven-day average."""
    pins = with_ingest_date(filter_valid_keys(records)).withColumn(
        "tag_list", real_tags(F.col("tag_list"))
    )
    daily = (
        explode_tags(pins)
        .groupBy("ingest_date", "tag")
        .agg(F.count_distinct("unique_id").alias("n_pins"))
        .withColumn(
            "prior_total",
            F.zeroifnull(F.sum("n_pins").over(day_range_window("tag", -7, -1))),
        )
        .withColumn("score", 7 * F.col("n_pins") - F.col("prior_total"))
    )
    ranked = top_n_per_group(
        daily.filter("score > 0"), ["ingest_date"], [F.desc("score"), "tag"], n
    )
    return ranked.select(
        "ingest_date", "place", "tag", "n_pins", "prior_total", "score"
    )


def rank_pins_by_tag(served: DataFrame) -> DataFrame:
    """Rank each tag's pins by descending follower count. Skewed tags are ranked in blocks."""
    followers = F.col("follower_count")
    pin_tags = explode_tags(
        served.select("tag_list", "unique_id", "category", followers)
    )
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    pin_tags = pin_tags.withColumns(
        {"uncounted": followers.isNull(), "inverse": F.bitwise_not(followers)}
    )
    order_cols = ["uncounted", "inverse", "unique_id"]
    rank = running_total(F.lit(1))
    ranked = apply_skew_aware_windows(
        pin_tags,
        ["tag"],
        order_cols,
        lambda df, apply_windows: apply_windows(df, place=rank),
    )
    return ranked.select(*TAGGED_PIN_SCHEMA)


def compute_tag_pair_lift(served: DataFrame) -> DataFrame:
    """Compute the lift of each frequent tag pair: its co-occurrence relative to chance."""
    pin_tags = served.select(
        F.posexplode(tag_set(F.col("tag_list"))).alias("at", "tag")
    )
    tag_counts, metrics = materialize_with_metrics(
        pin_tags.groupBy("tag").agg(
            F.count("*").alias("n"), F.count_if(F.col("at") == 0).alias("n_leading")
        ),
        n_tags=F.count("*"),
        n_tagged_pins=F.zeroifnull(F.sum("n_leading")),
    )
    pairs = materialize(
        _get_frequent_tag_pairs(served).toDF("tag_a", "tag_b", "n_both")
    )
    for tag_col, other_col, count_col in ("tag_a", "tag_b", "n_a"), (
        "tag_b",
        "tag_a",
        "n_b",
    ):
        marginals = tag_counts.select("tag", "n").toDF(tag_col, count_col)
        pairs = skew_join(
            pairs,
            marginals,
            on=[tag_col],
            spread_by=[other_col],
            at_most=metrics["n_tags"],
        )
    lift = F.col("n_both") / F.col("n_a") * metrics["n_tagged_pins"] / F.col("n_b")
    return pairs.select("tag_a", "tag_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def compute_tag_pagerank(served: DataFrame) -> DataFrame:
    """Compute each tag's PageRank in the tag co-occurrence graph."""
    pairs = count_cooccurrences(served, tag_set(F.col("tag_list")))
    return pagerank(to_bidirectional_edges(pairs)).withColumnRenamed("node", "tag")


def detect_tag_communities(served: DataFrame) -> DataFrame:
    """Detect communities in the graph of frequently co-occurring tags."""
    communities = detect_communities(
        to_bidirectional_edges(_get_frequent_tag_pairs(served))
    )
    return communities.toDF("tag", "community", "community_size")


def find_pins_with_similar_tags(
    served: DataFrame, n: int = 5, min_tags: int = 3
) -> DataFrame:
    """Return up to ``n`` related pins per pin, where each pair shares at least half of its tags."""
    tag_sets = served.select(
        F.col("unique_id").alias("id"), tag_set(F.col("tag_list")).alias("items")
    )
    return find_similar_sets(tag_sets, n, min_tags).toDF(
        "unique_id", "related_id", "similarity"
    )


def _get_frequent_tag_pairs(served: DataFrame) -> DataFrame:
    """Return the tag pairs that meet minimum support, pruning infrequent tags before pairing."""
    pin_tags = explode_tags(served.select("unique_id", "tag_list"))
    frequent_tags, metrics = materialize_with_metrics(
        pin_tags.groupBy("tag")
        .count()
        .filter(F.col("count") >= MIN_COOCCURRENCE_COUNT),
        most=F.zeroifnull(F.max("count")),
    )
    frequent_pin_tags = skew_join(
        pin_tags, frequent_tags, ["tag"], ["unique_id"], at_most=metrics["most"]
    )
    pins = frequent_pin_tags.groupBy("unique_id").agg(
        F.collect_list("tag").alias("tags")
    )
    return count_cooccurrences(pins, F.col("tags")).filter(
        F.col("weight") >= MIN_COOCCURRENCE_COUNT
    )
