"""Queries on tags."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics import tags
from corkboard.jobs.derived import build_tag_table, tag_table
from corkboard.plans import shared_sql as sql
from corkboard.plans.inputs import RECORDS, SERVED
from corkboard.scratch import scratch_folder


def top_tags_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags in each category."""
    return tags.get_top_tags(SERVED.read(spark, data_dir))


TOP_TAGS_PER_CATEGORY_SQL = f"""
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tag))::INTEGER AS place,
       tag, count(*) AS n_pins, count(*) / max(size) AS pin_share
FROM {sql.explode_tags_sql("(SELECT *, count(*) OVER (PARTITION BY category) AS size FROM served_pins)")}
GROUP BY category, tag QUALIFY place <= 10"""


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten tags by increase over their average for the previous seven days."""
    return tags.get_trending_tags(RECORDS.read(spark, data_dir))


TRENDING_TAGS_SQL = f"""
WITH daily AS (
    SELECT ingest_ts::DATE AS ingest_date, tag, count(DISTINCT unique_id) AS n_pins
    FROM {sql.explode_tags_sql(sql.PIN_RECORDS)} GROUP BY 1, 2
), scored AS (
    SELECT *, (SELECT coalesce(sum(n_pins), 0)::BIGINT FROM daily AS earlier
               WHERE earlier.tag = daily.tag
                 AND daily.ingest_date - earlier.ingest_date BETWEEN 1 AND 7) AS prior_total
    FROM daily
)
SELECT ingest_date,
       (row_number() OVER (PARTITION BY ingest_date ORDER BY score DESC, tag))::INTEGER AS place,
       tag, n_pins, prior_total, score
FROM (SELECT *, 7 * n_pins - prior_total AS score FROM scored)
WHERE score > 0 QUALIFY place <= 10"""


def tag_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a lookup table of each tag's pins, ranked by descending follower count."""
    table_path = scratch_folder(spark, "tag-table")
    build_tag_table(spark, SERVED.path(data_dir), table_path)
    return tag_table(spark, table_path).read()


TAG_LOOKUP_TABLE_SQL = f"""
SELECT tag, unique_id,
       row_number() OVER (PARTITION BY tag ORDER BY follower_count DESC NULLS LAST, unique_id)
           AS place,
       category, follower_count
FROM {sql.PIN_TAGS}"""


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for tag pairs."""
    return tags.compute_tag_pair_lift(SERVED.read(spark, data_dir))


TAG_COOCCURRENCE_SQL = f"""
WITH uses AS (SELECT unique_id, tag, count(*) OVER (PARTITION BY tag) AS n FROM {sql.PIN_TAGS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT unique_id) FROM uses) / (a.n * b.n) AS lift
FROM uses AS a JOIN uses AS b ON a.unique_id = b.unique_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n HAVING count(*) >= 3"""


def tag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's PageRank in the tag co-occurrence graph."""
    return tags.compute_tag_pagerank(SERVED.read(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of related tags, giving finer-grained themes than the categories."""
    return tags.detect_tag_communities(SERVED.read(spark, data_dir))


def related_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five related pins for each pin, ranked by tag overlap."""
    return tags.find_pins_with_similar_tags(SERVED.read(spark, data_dir))
