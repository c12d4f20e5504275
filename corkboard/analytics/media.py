"""Pin media reports: shared links, download backlog and storage locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.aggregates import safe_divide
from corkboard.functions.keys import fingerprint
from corkboard.functions.text import link_host
from corkboard.operators.cleaning import clean_for_serving
from corkboard.operators.components import connected_components
from corkboard.operators.pins import filter_valid_keys
from corkboard.operators.skew import skew_join
from corkboard.scratch import materialize


def find_shared_links(served: DataFrame) -> DataFrame:
    """Return links shared by multiple pins, with their category count and most-followed pin."""
    follower_count = F.col("follower_count")
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    sort_key = F.struct(
        follower_count.isNull(), F.bitwise_not(follower_count), "unique_id"
    )
    link_category_stats = (
        served.dropna(subset="image_src")
        .groupBy("image_src", "category")
        .agg(
            F.count("*").alias("n_pins"),
            F.count_if("downloaded").alias("n_downloaded"),
            F.min(sort_key).alias("best"),
        )
    )
    links = link_category_stats.groupBy("image_src").agg(
        F.sum("n_pins").alias("n_pins"),
        F.count("category").alias("n_categories"),
        F.sum("n_downloaded").alias("n_downloaded"),
        F.min("best")["unique_id"].alias("top_pin"),
    )
    return links.filter("n_pins >= 2")


def count_backlog_by_host(served: DataFrame) -> DataFrame:
    """Count each host's pins pending download and links not yet downloaded for any pin."""
    links = (
        served.dropna(subset="image_src")
        .groupBy("image_src")
        .agg(F.count("*").alias("n"), F.count_if("downloaded").alias("n_done"))
    )
    n_pending = F.sum(F.col("n") - F.col("n_done"))
    return links.groupBy(link_host(F.col("image_src")).alias("host")).agg(
        F.sum("n").alias("n_pins"),
        n_pending.alias("n_pending"),
        safe_divide(n_pending, F.sum("n")).alias("pending_share"),
        F.count_if(F.col("n_done") == 0).alias("n_links_to_fetch"),
    )


def count_pins_by_folder(served: DataFrame) -> DataFrame:
    """Count the pins in each storage folder and those whose category does not match its name."""
    folder = F.rtrim("save_location", F.lit("/")).alias("folder")
    folder_category_counts = served.groupBy(folder, "category").agg(
        F.count("*").alias("n_pins"), F.count_if("downloaded").alias("n_downloaded")
    )
    is_misfiled = F.col("category") != F.substring_index("folder", "/", -1)
    return folder_category_counts.groupBy("folder").agg(
        F.sum("n_pins").alias("n_pins"),
        F.sum("n_downloaded").alias("n_downloaded"),
        F.count("category").alias("n_categories"),
        F.sum(F.when(is_misfiled, F.col("n_pins")).otherwise(0)).alias("n_misfiled"),
    )


def find_repost_clusters(records: DataFrame) -> DataFrame:
    """Cluster pins into connected components based on shared links or identical text.

    Pins with the same fingerprint are connected to the one with the lowest ID rather than
    pairwise, so even a placeholder link on a third of all pins adds only one edge per pin.
    """
    columns = ("unique_id", "image_src", "title", "description")
    pins = clean_for_serving(filter_valid_keys(records.select(*columns)))
    link_hash = F.when(F.isnotnull("image_src"), fingerprint("image_src"))
    has_text = F.isnotnull("title") & F.isnotnull("description")
    text_hash = F.when(has_text, fingerprint("title", "description"))
    fingerprints = materialize(
        pins.select(
            "unique_id", F.explode(F.array(link_hash, text_hash)).alias("trait")
        ).distinct()
    )
    non_null_fingerprints = fingerprints.dropna()
    representatives = (
        non_null_fingerprints.groupBy("trait")
        .agg(F.min("unique_id").alias("original"), F.count("*").alias("n_pins"))
        .filter("n_pins > 1")
    )
    edges = skew_join(
        non_null_fingerprints, representatives, on=["trait"], spread_by=["unique_id"]
    )
    components = connected_components(edges.select("unique_id", "original"))
    return (
        fingerprints.select("unique_id")
        .distinct()
        .join(components, F.col("unique_id") == F.col("node"), "left")
        .select(
            "unique_id",
            F.coalesce("component", "unique_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
