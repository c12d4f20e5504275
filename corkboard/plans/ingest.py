"""Ingestion queries: request validation, publishing and log decoding."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics import log_health, quality
from corkboard.jobs.publish import encode_records, publish_requests
from corkboard.operators.decoding import decode_messages
from corkboard.operators.validation import (
    accepted,
    get_rejected_requests,
    validate_requests,
)
from corkboard.plans import shared_sql as sql
from corkboard.plans.inputs import MESSAGES, RECORDS, REQUESTS
from corkboard.schemas import PIN_FIELDS
from corkboard.scratch import scratch_folder
from corkboard.sources.log import get_published_messages_table, read_log


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the pin schema and report any missing or invalid fields."""
    return validate_requests(REQUESTS.read(spark, data_dir)).select(
        "request_id", "accepted", "errors"
    )


REQUEST_VALIDATION_SQL = (
    f"SELECT request_id, accepted, errors FROM {sql.VALIDATED_REQUESTS}"
)


def validate_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that pass validation as typed pins."""
    return accepted(validate_requests(REQUESTS.read(spark, data_dir)))


VALIDATE_ACCEPTED_SQL = f"SELECT request_id, received_ts, {sql.PIN_COLUMN_LIST} FROM {sql.ACCEPTED_REQUESTS}"


def validate_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that fail validation, with their raw body and failing fields."""
    return get_rejected_requests(validate_requests(REQUESTS.read(spark, data_dir)))


VALIDATE_REJECTED_SQL = f"""
SELECT request_id, received_ts, body, errors FROM {sql.VALIDATED_REQUESTS} WHERE NOT accepted"""


def ingest_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid requests to a new log and return the decoded messages."""
    work_dir = scratch_folder(spark, "publish")
    publish_requests(
        spark, REQUESTS.path(data_dir), f"{work_dir}/log", f"{work_dir}/quarantine"
    )
    published_df = decode_messages(
        get_published_messages_table(spark, f"{work_dir}/log").read()
    )
    return published_df.select("request_id", "ingest_ts", *PIN_FIELDS)


INGEST_PUBLISH_JOB_SQL = f"""
SELECT request_id, received_ts AS ingest_ts, {sql.PIN_COLUMN_LIST} FROM {sql.ACCEPTED_REQUESTS}"""


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived record as an ASCII JSON message, with its landing key."""
    return encode_records(RECORDS.read(spark, data_dir))


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by day, field and reason, to help debug collectors."""
    return quality.summarize_reject_reasons(REQUESTS.read(spark, data_dir))


REJECT_REASONS_DAILY_SQL = f"""
WITH judged AS (
    SELECT *, received_ts::DATE AS received_date,
           count(*) OVER (PARTITION BY received_ts::DATE) AS n_day
    FROM {sql.VALIDATED_REQUESTS}
), failures AS (SELECT *, unnest(if(doc IS NULL, ['body'], failing)) AS field_name FROM judged)
SELECT received_date, field_name,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc, '$.' || field_name) IS NULL THEN 'missing'
            WHEN json_type(doc, '$.' || field_name) = 'NULL' THEN 'null'
            ELSE 'wrong_type' END AS reason,
       count(*) AS n_requests, count(*) / max(n_day) AS day_share,
       min(request_id) AS first_request_id
FROM failures GROUP BY 1, 2, 3"""


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests dropped at each stage and the requests served, per day."""
    return quality.count_request_outcomes(REQUESTS.read(spark, data_dir))


INGEST_FUNNEL_SQL = f"""
WITH landed AS {sql.LANDED_REQUESTS},
served AS {sql.latest_per_key_sql(sql.filter_valid_keys_sql("landed"), "unique_id", "received_ts, request_id")},
fates AS (
    SELECT received_ts::DATE AS received_date,
           CASE WHEN NOT accepted THEN 'invalid'
                WHEN request_id NOT IN (SELECT request_id FROM landed) THEN 'overwritten'
                WHEN NOT {sql.IS_UUID_EXPR} THEN 'bad_key'
                WHEN request_id NOT IN (SELECT request_id FROM served) THEN 'superseded'
                ELSE 'served' END AS fate
    FROM {sql.VALIDATED_REQUESTS}
)
SELECT received_date, count(*) AS n_received,
       count(*) FILTER (fate = 'invalid') AS n_invalid,
       count(*) FILTER (fate = 'overwritten') AS n_overwritten,
       count(*) FILTER (fate = 'bad_key') AS n_bad_key,
       count(*) FILTER (fate = 'superseded') AS n_superseded,
       count(*) FILTER (fate = 'served') AS n_served
FROM fates GROUP BY 1"""


def log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every retained message into the raw pin columns, including corrupt messages."""
    return decode_messages(read_log(spark, MESSAGES.path(data_dir)))


LOG_DECODE_SQL = f"""
SELECT partition_no, log_offset, ingest_ts, {sql.PIN_COLUMN_LIST}, is_corrupt, corrupt_record
FROM {sql.DECODED_MESSAGES}"""


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the log, to check completeness before a replay."""
    return log_health.find_offset_gaps(MESSAGES.read(spark, data_dir))


LOG_OFFSET_GAPS_SQL = """
SELECT partition_no, lag(log_offset) OVER log + 1 AS gap_start, log_offset - 1 AS gap_end,
       log_offset - lag(log_offset) OVER log - 1 AS n_missing,
       lag(ingest_ts) OVER log AS before_ts, ingest_ts AS after_ts
FROM pin_messages WINDOW log AS (PARTITION BY partition_no ORDER BY log_offset)
QUALIFY n_missing > 0"""


def log_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lateness of out-of-order messages by log partition and day."""
    return log_health.summarize_late_messages(MESSAGES.read(spark, data_dir))


LOG_LATENESS_SQL = """
SELECT partition_no, ingest_ts::DATE AS ingest_date, count(*) AS n_messages,
       count(*) FILTER (late > 0) AS n_late, count(*) FILTER (late > 300000000) AS n_over_5min,
       max(late) AS max_late_us
FROM (SELECT *, max(epoch_us(ingest_ts)) OVER (PARTITION BY partition_no ORDER BY log_offset)
                - epoch_us(ingest_ts) AS late
      FROM pin_messages)
GROUP BY 1, 2"""


def log_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate payloads and their bytes per day, to measure retry overhead."""
    return log_health.summarize_duplicate_payloads(MESSAGES.read(spark, data_dir))


LOG_REPEATS_SQL = """
SELECT ingest_ts::DATE AS ingest_date, count(*) AS n_messages,
       count(payload) FILTER (copy > 1) AS n_repeats,
       coalesce(sum(octet_length(payload)) FILTER (copy > 1), 0)::BIGINT AS repeated_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY payload ORDER BY ingest_ts) AS copy
      FROM pin_messages)
GROUP BY 1"""
