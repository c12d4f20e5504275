"""Queries for ingestion trends and per-pin history."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics import history, trends
from corkboard.jobs.derived import (
    build_history,
    history_table,
    sketch_table,
    update_pin_sketches,
)
from corkboard.plans import shared_sql as sql
from corkboard.plans.inputs import RECORDS
from corkboard.scratch import scratch_folder


def daily_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily records, distinct pins and new pins per category, with a 7-day rolling total."""
    return trends.compute_category_trend(RECORDS.read(spark, data_dir))


DAILY_CATEGORY_TREND_SQL = f"""
SELECT ingest_ts::DATE AS ingest_date, category, count(*) AS n_records,
       count(DISTINCT unique_id) AS n_pins, count(*) FILTER (arrival = 1) AS n_new_pins,
       (sum(count(*)) OVER (PARTITION BY category ORDER BY ingest_ts::DATE
                            RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS records_7d
FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ingest_ts, seq) AS arrival
      FROM {sql.PIN_RECORDS})
GROUP BY 1, 2"""


def daily_category_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of the keyed table's per-category metrics."""
    return trends.compute_daily_category_snapshots(RECORDS.read(spark, data_dir))


DAILY_CATEGORY_STOCK_SQL = f"""
WITH records AS {sql.PIN_RECORDS}, known AS (
    SELECT unique_id, ingest_ts, seq, category, downloaded, follower_count,
           unnest(generate_series(ingest_ts::DATE, (SELECT max(ingest_ts) FROM records),
                                  INTERVAL 1 DAY))::DATE AS as_of_date
    FROM records
)
SELECT as_of_date, category, count(*) AS n_pins, count(*) FILTER (downloaded) AS n_downloaded,
       avg(follower_count) AS avg_followers
FROM {sql.latest_per_key_sql("known", "unique_id, as_of_date", "ingest_ts, seq")} GROUP BY 1, 2"""


def arrival_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly volume against the preceding 24 hours to detect outages and spikes."""
    return trends.detect_hourly_anomalies(RECORDS.read(spark, data_dir))


ARRIVAL_ANOMALIES_SQL = """
WITH counts AS (
    SELECT date_trunc('hour', ingest_ts) AS hour_start, count(DISTINCT seq) AS n
    FROM pin_records GROUP BY 1
), hours AS (
    SELECT hour_start, coalesce(n, 0) AS n_records
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                 AS hour_start
          FROM counts)
    LEFT JOIN counts USING (hour_start)
)
SELECT *, if(count(*) OVER day = 24, avg(n_records) OVER day, NULL) AS baseline,
       (n_records - baseline) / nullif(stddev_pop(n_records) OVER day, 0) AS z_score
FROM hours WINDOW day AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)"""


def approx_distinct_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct pins per category from stored sketches."""
    table_path = scratch_folder(spark, "pin-sketches")
    update_pin_sketches(spark, RECORDS.path(data_dir), table_path)
    return trends.estimate_distinct_pins(sketch_table(spark, table_path).read())


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper percentiles of follower counts."""
    return trends.estimate_daily_follower_quantiles(RECORDS.read(spark, data_dir))


def pin_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 table of pin versions and their validity intervals."""
    table_path = scratch_folder(spark, "history")
    build_history(spark, RECORDS.path(data_dir), table_path)
    return history_table(spark, table_path).read()


PIN_VERSION_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, ({sql.PIN_COLUMN_LIST}) IS DISTINCT FROM lag(({sql.PIN_COLUMN_LIST})) OVER pin AS is_change
    FROM {sql.PIN_RECORDS} WINDOW pin AS (PARTITION BY unique_id ORDER BY ingest_ts, seq)
), numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY unique_id ORDER BY ingest_ts, seq)
              AS version_no
    FROM marked
)
SELECT {sql.PIN_COLUMN_LIST}, version_no, min(ingest_ts) AS valid_from,
       lead(min(ingest_ts)) OVER (PARTITION BY unique_id ORDER BY version_no) AS valid_to,
       count(*) AS n_records
FROM numbered GROUP BY {sql.PIN_COLUMN_LIST}, version_no"""


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute follower growth for each pin posted more than once."""
    return history.compute_follower_growth(RECORDS.read(spark, data_dir))


FOLLOWER_GROWTH_SQL = f"""
SELECT unique_id, count(*) AS n_readings,
       min(ingest_ts) AS first_ts, arg_min(follower_count, (ingest_ts, seq)) AS first_followers,
       max(ingest_ts) AS last_ts, arg_max(follower_count, (ingest_ts, seq)) AS last_followers,
       max(follower_count) AS peak_followers,
       (last_followers::HUGEINT - first_followers)
           / (nullif(epoch_us(last_ts) - epoch_us(first_ts), 0) / 86400e6) AS growth_per_day
FROM {sql.PIN_RECORDS} WHERE follower_count IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""
