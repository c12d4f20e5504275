"""Queries on categories and follower counts."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics import categories
from corkboard.operators.cleaning import clean_for_serving, clean_for_stream
from corkboard.plans import shared_sql as sql
from corkboard.plans.inputs import RECORDS, SERVED


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and the maximum and mean follower count per cleaned category."""
    records = RECORDS.read(spark, data_dir).select("category", "follower_count")
    return categories.summarise(clean_for_serving(records))


CATEGORY_SUMMARY_SQL = f"""
SELECT category, count(*) AS n_pins, max(follower_count) AS max_followers,
       avg(follower_count) AS avg_followers
FROM {sql.CLEAN_RECORDS} GROUP BY 1"""


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per raw category value."""
    return categories.count_by_category(RECORDS.read(spark, data_dir))


CATEGORY_COUNT_SQL = "SELECT category, count(*) AS n_pins FROM pin_records GROUP BY 1"


def max_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum follower count across all records."""
    records = RECORDS.read(spark, data_dir).select("follower_count")
    return categories.get_max_follower_count(clean_for_stream(records))


MAX_FOLLOWERS_SQL = (
    f"SELECT max(follower_count) AS max_followers FROM {sql.STREAM_CLEAN_RECORDS}"
)


def category_avg_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean follower count per raw category value."""
    records = RECORDS.read(spark, data_dir).select("category", "follower_count")
    return categories.mean_followers_by_category(clean_for_stream(records))


CATEGORY_AVG_FOLLOWERS_SQL = f"""
SELECT category, avg(follower_count) AS avg_followers FROM {sql.STREAM_CLEAN_RECORDS} GROUP BY 1"""


def distinct_media_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct media types after cleaning, to help spot unexpected values."""
    records = RECORDS.read(spark, data_dir).select("is_image_or_video")
    return categories.get_distinct_media_types(clean_for_serving(records))


DISTINCT_MEDIA_TYPES_SQL = f"SELECT DISTINCT is_image_or_video FROM {sql.CLEAN_RECORDS}"


def category_media_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the serving table by category and media type, with subtotals and a grand total."""
    return categories.compute_media_rollup(SERVED.read(spark, data_dir))


CATEGORY_MEDIA_ROLLUP_SQL = """
SELECT ['both', 'category', 'media', 'total'][grouping(category, is_image_or_video) + 1] AS grain,
       category, is_image_or_video, count(*) AS n_pins,
       count(*) FILTER (downloaded) AS n_downloaded, max(follower_count) AS max_followers,
       avg(follower_count) AS avg_followers
FROM served_pins GROUP BY CUBE (category, is_image_or_video)"""


def top_pins_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pins per category by follower count, using each pin's latest record."""
    return categories.get_most_followed_pins(RECORDS.read(spark, data_dir))


TOP_PINS_PER_CATEGORY_SQL = f"""
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY follower_count DESC, unique_id))::INTEGER
           AS place,
       unique_id, title, follower_count AS followers
FROM {sql.CURRENT_PINS} WHERE follower_count IS NOT NULL QUALIFY place <= 10"""


def follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact follower count percentiles per category, which are robust to outliers."""
    return categories.compute_follower_percentiles(SERVED.read(spark, data_dir))


FOLLOWER_QUANTILES_SQL = f"""
SELECT category, n_pins,
       {", ".join(f"counts[({p} * n_pins + 99) // 100] AS p{p}" for p in categories.PERCENTILES)}
FROM (SELECT category, count(*) AS n_pins, list(follower_count ORDER BY follower_count) AS counts
      FROM served_pins WHERE follower_count IS NOT NULL GROUP BY 1)"""


def batch_stream_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streaming metrics, which count every record, with the deduplicated table's."""
    return categories.compare_raw_to_deduplicated(RECORDS.read(spark, data_dir))


BATCH_STREAM_DIVERGENCE_SQL = f"""
SELECT category, count(*) FILTER (is_live) AS stream_count,
       count(*) FILTER (NOT is_live) AS table_count,
       avg(follower_count) FILTER (is_live) AS stream_avg,
       avg(follower_count) FILTER (NOT is_live) AS table_avg,
       stream_count / nullif(table_count, 0) AS inflation
FROM (SELECT *, true AS is_live FROM {sql.CLEAN_RECORDS}
      UNION ALL SELECT *, false FROM {sql.CURRENT_PINS})
GROUP BY 1"""
