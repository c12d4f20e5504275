"""Queries on pin media."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics import media
from corkboard.plans.inputs import RECORDS, SERVED


def shared_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find media URLs shared by multiple pins, with the most-followed pin for each."""
    return media.find_shared_links(SERVED.read(spark, data_dir))


SHARED_IMAGES_SQL = """
SELECT image_src, count(*) AS n_pins, count(DISTINCT category) AS n_categories,
       count(*) FILTER (downloaded) AS n_downloaded,
       first(unique_id ORDER BY follower_count DESC NULLS LAST, unique_id) AS top_pin
FROM served_pins WHERE image_src IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending media downloads by host."""
    return media.count_backlog_by_host(SERVED.read(spark, data_dir))


DOWNLOAD_BACKLOG_SQL = """
SELECT nullif(lower(regexp_extract(image_src, '^https://([^/:?#]*)', 1)), '') AS host,
       count(*) AS n_pins, count(*) FILTER (downloaded IS NOT TRUE) AS n_pending,
       n_pending / n_pins AS pending_share,
       count(DISTINCT image_src) FILTER (is_fetched IS NOT TRUE) AS n_links_to_fetch
FROM (SELECT *, bool_or(downloaded) OVER (PARTITION BY image_src) AS is_fetched FROM served_pins)
WHERE image_src IS NOT NULL GROUP BY 1"""


def save_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pins in each storage folder and those whose category does not match it."""
    return media.count_pins_by_folder(SERVED.read(spark, data_dir))


SAVE_LOCATION_AUDIT_SQL = """
SELECT folder, count(*) AS n_pins, count(*) FILTER (downloaded) AS n_downloaded,
       count(DISTINCT category) AS n_categories,
       count(*) FILTER (category <> string_split(folder, '/')[-1]) AS n_misfiled
FROM (SELECT *, rtrim(save_location, '/') AS folder FROM served_pins) GROUP BY 1"""


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pin to a repost cluster, linked transitively by shared media or copied text."""
    return media.find_repost_clusters(RECORDS.read(spark, data_dir))
