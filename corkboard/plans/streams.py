"""Queries that run a streaming job over all available data and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.plans import categories
from corkboard.plans import shared_sql as sql
from corkboard.plans.inputs import MESSAGES, RECORDS, REQUESTS, SERVED
from corkboard.schemas import RECORD_SCHEMA
from corkboard.scratch import scratch_folder
from corkboard.streaming import totals
from corkboard.streaming.cleaning import STREAM_PIN_SCHEMA, start_cleaning, start_fanout
from corkboard.streaming.current_totals import read_current_totals, start_current_totals
from corkboard.streaming.deduplication import get_record_archive, start_deduplication
from corkboard.streaming.heavy_tags import read_heavy_tags, start_heavy_tags
from corkboard.streaming.publish_confirm import confirmations, start_publish_confirm
from corkboard.streaming.resend_sessions import (
    read_resend_sessions,
    start_resend_sessions,
)
from corkboard.streaming.serving_lookup import marked_records, start_serving_lookup
from corkboard.streaming.sinks import read_update_sink, read_append_sink, await_queries


def stream_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean every log message in a streaming job."""
    sink_path, checkpoint_path = _create_stream_paths(spark)
    await_queries(
        start_cleaning(spark, MESSAGES.path(data_dir), sink_path, checkpoint_path)
    )
    return read_append_sink(spark, sink_path, STREAM_PIN_SCHEMA)


STREAM_CLEAN_JOB_SQL = f"""
SELECT partition_no, log_offset, {sql.PIN_COLUMN_LIST} FROM {sql.stream_clean_sql(sql.DECODED_MESSAGES)}"""


def stream_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the cleaned log to four sinks and combine their outputs into one row per category."""
    sink_root, checkpoint_path = _create_stream_paths(spark)
    rows_path, count_path, max_path, mean_path = (
        f"{sink_root}/{name}" for name in ("rows", "count", "max", "mean")
    )
    await_queries(
        *start_fanout(
            spark,
            MESSAGES.path(data_dir),
            rows_path,
            count_path,
            max_path,
            mean_path,
            checkpoint_path,
        )
    )

    key_cols = ["category"]
    combined_df = (
        read_append_sink(spark, rows_path, STREAM_PIN_SCHEMA)
        .groupBy(key_cols)
        .agg(F.count("*").alias("n_rows"))
    )
    for sink_path, schema in (count_path, totals.CATEGORY_COUNT_SCHEMA), (
        mean_path,
        totals.CATEGORY_MEAN_SCHEMA,
    ):
        metrics_df = read_update_sink(spark, sink_path, schema, key_cols)
        combined_df = combined_df.unionByName(metrics_df, allowMissingColumns=True)
    global_max = read_update_sink(
        spark, max_path, totals.MAX_FOLLOWERS_SCHEMA, []
    ).scalar()
    return (
        combined_df.groupBy(key_cols)
        .agg(
            *(F.max(name).alias(name) for name in ("n_rows", "n_pins", "avg_followers"))
        )
        .select(
            "category",
            "n_rows",
            "n_pins",
            global_max.alias("max_followers"),
            "avg_followers",
        )
    )


STREAM_FANOUT_JOB_SQL = f"""
SELECT category, count(*) AS n_rows, count(*) AS n_pins,
       max(max(follower_count)) OVER () AS max_followers, avg(follower_count) AS avg_followers
FROM ({STREAM_CLEAN_JOB_SQL}) GROUP BY 1"""


def stream_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running record count per category."""
    sink_path, checkpoint_path = _create_stream_paths(spark)
    await_queries(
        totals.start_category_count(
            spark, RECORDS.path(data_dir), sink_path, checkpoint_path
        )
    )
    return read_update_sink(
        spark, sink_path, totals.CATEGORY_COUNT_SCHEMA, ["category"]
    )


STREAM_CATEGORY_COUNT_SQL = categories.CATEGORY_COUNT_SQL


def stream_max_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running maximum follower count."""
    sink_path, checkpoint_path = _create_stream_paths(spark)
    await_queries(
        totals.start_largest_following(
            spark, RECORDS.path(data_dir), sink_path, checkpoint_path
        )
    )
    return read_update_sink(spark, sink_path, totals.MAX_FOLLOWERS_SCHEMA, [])


STREAM_MAX_FOLLOWERS_SQL = categories.MAX_FOLLOWERS_SQL


def stream_category_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean follower count per category."""
    sink_path, checkpoint_path = _create_stream_paths(spark)
    await_queries(
        totals.start_category_mean(
            spark, RECORDS.path(data_dir), sink_path, checkpoint_path
        )
    )
    return read_update_sink(spark, sink_path, totals.CATEGORY_MEAN_SCHEMA, ["category"])


STREAM_CATEGORY_AVG_SQL = categories.CATEGORY_AVG_FOLLOWERS_SQL


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and max and mean follower count per category and five-minute window."""
    sink_path, checkpoint_path = _create_stream_paths(spark)
    await_queries(
        totals.start_window_metrics(
            spark, RECORDS.path(data_dir), sink_path, checkpoint_path
        )
    )
    return read_update_sink(
        spark, sink_path, totals.WINDOW_METRICS_SCHEMA, totals.WINDOW_KEY
    )


STREAM_WINDOW_METRICS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, ingest_ts) AS window_start, category, count(*) AS n_pins,
       max(follower_count) AS max_followers, avg(follower_count) AS avg_followers
FROM {sql.STREAM_CLEAN_RECORDS} GROUP BY 1, 2"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, dropping records redelivered after a consumer restart."""
    sink_path, checkpoint_path = _create_stream_paths(spark)
    await_queries(
        start_deduplication(spark, RECORDS.path(data_dir), sink_path, checkpoint_path)
    )
    return get_record_archive(spark, sink_path).read().select(*RECORD_SCHEMA)


STREAM_DEDUP_SQL = (
    f"SELECT DISTINCT seq, ingest_ts, {sql.PIN_COLUMN_LIST} FROM pin_records"
)


def stream_current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running per-category metrics using only the latest record for each pin."""
    output_dir = scratch_folder(spark, "current-totals")
    await_queries(start_current_totals(spark, RECORDS.path(data_dir), output_dir))
    return read_current_totals(spark, output_dir)


STREAM_CURRENT_TOTALS_SQL = f"""
SELECT category, count(*) AS n_pins, avg(follower_count) AS avg_followers
FROM {sql.CURRENT_PINS} GROUP BY 1"""


def stream_resend_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated posts of the same pin, with a maximum gap of 30 minutes."""
    output_dir = scratch_folder(spark, "resend-sessions")
    await_queries(start_resend_sessions(spark, RECORDS.path(data_dir), output_dir))
    return read_resend_sessions(spark, output_dir)


STREAM_RESEND_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, ingest_ts > lag(ingest_ts) OVER pin + INTERVAL 30 MINUTE AS after_pause
    FROM {sql.PIN_RECORDS} WINDOW pin AS (PARTITION BY unique_id ORDER BY ingest_ts)
)
SELECT unique_id, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts, count(*) AS n_records
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY unique_id ORDER BY ingest_ts)
                AS session
      FROM paused)
GROUP BY unique_id, session HAVING count(*) >= 2"""


def stream_serving_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each record as a new or existing pin and compare it with the serving table row."""
    output_dir = scratch_folder(spark, "serving-lookup")
    await_queries(
        start_serving_lookup(
            spark, RECORDS.path(data_dir), SERVED.path(data_dir), output_dir
        )
    )
    return marked_records(spark, output_dir).read()


STREAM_SERVING_LOOKUP_SQL = f"""
SELECT seq, record.unique_id, record.follower_count AS followers,
       stored.unique_id IS NOT NULL AS is_known, stored.follower_count AS stored_followers,
       if(is_known, record.category IS DISTINCT FROM stored.category, NULL) AS category_changed
FROM {sql.filter_valid_keys_sql(sql.CLEAN_RECORDS)} AS record
LEFT JOIN served_pins AS stored ON record.unique_id = stored.unique_id"""


def stream_publish_confirm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each accepted request to the log message that confirms it, to detect lost messages."""
    output_dir = scratch_folder(spark, "publish-confirm")
    await_queries(
        start_publish_confirm(
            spark, REQUESTS.path(data_dir), MESSAGES.path(data_dir), output_dir
        )
    )
    return confirmations(spark, output_dir).read()


STREAM_PUBLISH_CONFIRM_SQL = f"""
WITH requests AS {sql.ACCEPTED_REQUESTS}, matches AS (
    SELECT request_id, partition_no, log_offset,
           epoch_us(ingest_ts) - epoch_us(received_ts) AS delay_us
    FROM requests JOIN {sql.DECODED_MESSAGES} USING ({sql.PIN_COLUMN_LIST})
    WHERE delay_us BETWEEN 0 AND 300000000
    QUALIFY row_number() OVER (PARTITION BY request_id
                               ORDER BY ingest_ts, partition_no, log_offset) = 1
)
SELECT request_id, delay_us IS NOT NULL AS confirmed, partition_no, log_offset, delay_us
FROM requests LEFT JOIN matches USING (request_id)"""


def stream_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tags (heavy hitters) in the stream using fixed-size state."""
    output_dir = scratch_folder(spark, "heavy-tags")
    await_queries(start_heavy_tags(spark, RECORDS.path(data_dir), output_dir))
    return read_heavy_tags(spark, output_dir)


def _create_stream_paths(spark: SparkSession) -> tuple[str, str]:
    work_dir = scratch_folder(spark, "stream")
    return f"{work_dir}/sink", f"{work_dir}/checkpoint"
