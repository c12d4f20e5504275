"""Queries that load the serving table through each ingestion path and analyze its contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.analytics import history, landing_audit, quality
from corkboard.jobs.backfill import backfill, reject_bad_keys
from corkboard.jobs.end_to_end import run_end_to_end
from corkboard.jobs.live_upsert import start_serving_upsert
from corkboard.jobs.loading import create_serving_table
from corkboard.jobs.refresh import refresh, start_scheduled_refresh
from corkboard.operators.pins import get_latest_clean_pins
from corkboard.plans import shared_sql as sql
from corkboard.plans.inputs import MESSAGES, OBJECTS, RECORDS, REQUESTS, SERVED
from corkboard.schemas import CONTENT_FIELDS, EXPORTED_PIN_SCHEMA, PIN_FIELDS
from corkboard.scratch import scratch_folder
from corkboard.sources.log import get_published_messages_table
from corkboard.sources.serving import rejects_table, get_serving_table
from corkboard.streaming.sinks import await_queries


def serving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a typed serving table from the export and return it."""
    table_path = scratch_folder(spark, "serving")
    create_serving_table(spark, table_path, SERVED.path(data_dir))
    return get_serving_table(spark, table_path).read().select(*PIN_FIELDS)


SERVING_SCHEMA_SQL = f"""
SELECT {sql.PIN_COLUMN_LIST}
FROM (SELECT * REPLACE (TRY_CAST(pin_index AS INTEGER) AS pin_index) FROM served_pins)"""


def batch_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the serving table from the bucket and return it."""
    work_dir = scratch_folder(spark, "refresh")
    table_path = f"{work_dir}/table"
    create_serving_table(spark, table_path, SERVED.path(data_dir))
    refresh(spark, OBJECTS.path(data_dir), table_path, f"{work_dir}/rejects")
    return get_serving_table(spark, table_path).read().select(*PIN_FIELDS)


_CURRENT_OBJECTS = sql.latest_clean_pins_sql(
    sql.DECODED_OBJECTS, "modified_ts, object_key"
)

BATCH_REFRESH_JOB_SQL = f"""
WITH incoming AS {_CURRENT_OBJECTS}
SELECT {sql.PIN_COLUMN_LIST} FROM incoming
UNION ALL SELECT * FROM ({SERVING_SCHEMA_SQL}) ANTI JOIN incoming USING (unique_id)"""


def scheduled_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental refresh into a new serving table until all available data is processed."""
    work_dir = scratch_folder(spark, "scheduled-refresh")
    table_path, rejects_path, checkpoint_path = (
        f"{work_dir}/{name}" for name in ("table", "rejects", "checkpoint")
    )
    bucket_path = OBJECTS.path(data_dir)
    await_queries(
        start_scheduled_refresh(
            spark, bucket_path, table_path, rejects_path, checkpoint_path, every=None
        )
    )
    served_df = get_serving_table(spark, table_path).read()
    return served_df.selectExpr(
        *PIN_FIELDS, "source_key AS object_key", "source_ts AS modified_ts"
    )


SCHEDULED_REFRESH_JOB_SQL = (
    f"SELECT {sql.PIN_COLUMN_LIST}, object_key, modified_ts FROM {_CURRENT_OBJECTS}"
)


def stream_serving_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log stream directly into a copy of the serving table and return the table."""
    work_dir = scratch_folder(spark, "stream-upsert")
    log_path = MESSAGES.path(data_dir)
    table_path = f"{work_dir}/table"
    create_serving_table(spark, table_path, SERVED.path(data_dir))
    await_queries(
        start_serving_upsert(
            spark, log_path, table_path, f"{work_dir}/rejects", f"{work_dir}/checkpoint"
        )
    )
    return (
        get_serving_table(spark, table_path)
        .read()
        .selectExpr(*PIN_FIELDS, "source_ts AS ingest_ts")
    )


STREAM_SERVING_UPSERT_SQL = f"""
WITH incoming AS {sql.latest_clean_pins_sql(sql.DECODED_MESSAGES, "ingest_ts, partition_no, log_offset")}
SELECT {sql.PIN_COLUMN_LIST}, ingest_ts FROM incoming
UNION ALL SELECT *, NULL FROM ({SERVING_SCHEMA_SQL}) ANTI JOIN incoming USING (unique_id)"""


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from requests through a new log, landing zone and serving table."""
    work_dir = scratch_folder(spark, "end-to-end")
    subdirs = ("log", "landing", "table", "quarantine", "rejects", "checkpoint")
    run_end_to_end(
        spark,
        REQUESTS.path(data_dir),
        **{name: f"{work_dir}/{name}" for name in subdirs},
    )
    served_df = get_serving_table(spark, f"{work_dir}/table").read()
    log_df = get_published_messages_table(spark, f"{work_dir}/log").read()
    join_condition = F.expr(
        "source_partition = partition_no AND source_position = log_offset"
    )
    return served_df.join(log_df, join_condition).select(*PIN_FIELDS, "request_id")


END_TO_END_JOB_SQL = f"""
SELECT {sql.PIN_COLUMN_LIST}, request_id
FROM {sql.latest_clean_pins_sql(sql.LANDED_REQUESTS, "received_ts, request_id")}"""


def latest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive by primary key, returning the latest cleaned record for each pin."""
    return get_latest_clean_pins(RECORDS.read(spark, data_dir)).select(
        *PIN_FIELDS, "seq", "ingest_ts"
    )


LATEST_BY_ID_SQL = (
    f"SELECT {sql.PIN_COLUMN_LIST}, seq, ingest_ts FROM {sql.CURRENT_PINS}"
)


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the serving table from the archive and report each pin's upsert action."""
    work_dir = scratch_folder(spark, "backfill")
    create_serving_table(spark, f"{work_dir}/table", SERVED.path(data_dir))
    return backfill(
        spark, RECORDS.path(data_dir), f"{work_dir}/table", f"{work_dir}/rejects"
    )


KEYED_UPSERT_SQL = f"""
WITH incoming AS (SELECT {sql.PIN_COLUMN_LIST} FROM {sql.CURRENT_PINS}), stored AS ({SERVING_SCHEMA_SQL})
SELECT incoming.*, CASE WHEN stored.unique_id IS NULL THEN 'inserted'
                        WHEN incoming IS NOT DISTINCT FROM stored THEN 'unchanged'
                        ELSE 'updated' END AS action
FROM incoming LEFT JOIN stored ON incoming.unique_id = stored.unique_id
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (unique_id)"""


def rejected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy archived records whose ID is not a valid UUID to a new rejects table and return it."""
    rejects_path = f"{scratch_folder(spark, 'bad-keys')}/rejects"
    reject_bad_keys(spark, RECORDS.path(data_dir), rejects_path)
    lineage_exprs = ("source_position AS seq", "source_ts AS ingest_ts")
    return (
        rejects_table(spark, rejects_path)
        .read()
        .selectExpr(*lineage_exprs, "reason", *PIN_FIELDS)
    )


REJECTED_KEYS_SQL = f"""
SELECT DISTINCT seq, ingest_ts,
       CASE WHEN unique_id IS NULL THEN 'null' WHEN unique_id = '' THEN 'empty' ELSE 'malformed' END
           AS reason,
       {sql.PIN_COLUMN_LIST}
FROM pin_records WHERE NOT {sql.IS_UUID_EXPR}"""


def serving_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a backfill's field-level changes, especially values it would overwrite with nulls."""
    return history.get_field_changes(
        RECORDS.read(spark, data_dir), SERVED.read(spark, data_dir)
    )


_VALUE_PAIRS = " UNION ALL ".join(
    f"""SELECT unique_id, '{field}' AS field_name, served_pins.{field}::VARCHAR AS old_value,
        incoming.{field}::VARCHAR AS new_value FROM incoming JOIN served_pins USING (unique_id)"""
    for field in CONTENT_FIELDS
)
SERVING_CHANGE_FEED_SQL = f"""
WITH incoming AS {sql.CURRENT_PINS}
SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'erased'
               ELSE 'changed' END AS change_kind
FROM ({_VALUE_PAIRS}) WHERE old_value IS DISTINCT FROM new_value"""


def serving_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each serving table column: null, blank and distinct counts, and max string length."""
    return quality.profile_columns(SERVED.read(spark, data_dir))


SERVING_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{field}' AS field_name, count(*) AS n_rows, count(*) - count({field}) AS n_null,
        count(*) FILTER (trim({field}::VARCHAR, ' ') = '') AS n_blank,
        count(DISTINCT {field}) AS n_distinct,
        (max(length({field}::VARCHAR)) FILTER (typeof({field}) = 'VARCHAR'))::INTEGER AS max_length
        FROM served_pins"""
    for field in EXPORTED_PIN_SCHEMA
)


def refresh_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input objects, rejects, inserts and updates of each five-minute refresh."""
    return landing_audit.summarize_refresh_runs(
        OBJECTS.read(spark, data_dir), SERVED.read(spark, data_dir)
    )


REFRESH_RUN_REPORT_SQL = f"""
WITH objects AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, modified_ts) + INTERVAL 5 MINUTE AS run_ts,
           if({sql.IS_UUID_EXPR}, lower(unique_id), NULL) AS pin
    FROM {sql.DECODED_OBJECTS}
), runs AS (
    SELECT run_ts, count(*) AS n_objects, count(*) - count(pin) AS n_rejected,
           count(DISTINCT pin) FILTER (is_new) AS n_inserted,
           count(DISTINCT pin) FILTER (NOT is_new) AS n_rewritten
    FROM (SELECT *, run_ts = min(run_ts) OVER (PARTITION BY pin)
                    AND pin NOT IN (SELECT unique_id FROM served_pins) AS is_new
          FROM objects)
    GROUP BY 1
)
SELECT *, ((SELECT count(*) FROM served_pins) + sum(n_inserted) OVER (ORDER BY run_ts))::BIGINT
          AS table_rows
FROM runs"""
