"""Queries that load, read and audit the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.analytics import landing_audit
from corkboard.jobs.compaction import compact_bucket
from corkboard.jobs.landing import replay_log, start_landing
from corkboard.operators.decoding import decode_objects
from corkboard.plans import shared_sql as sql
from corkboard.plans.inputs import MESSAGES, OBJECTS, RECORDS
from corkboard.schemas import PIN_FIELDS
from corkboard.scratch import scratch_folder
from corkboard.sources.bucket import read_bucket
from corkboard.sources.landing import read_landing_zone
from corkboard.streaming.sinks import await_queries


def raw_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a new landing zone and return the landed records."""
    work_dir = scratch_folder(spark, "landing")
    log_path = MESSAGES.path(data_dir)
    landing_path = f"{work_dir}/zone"
    await_queries(
        start_landing(
            spark,
            log_path,
            landing_path,
            f"{work_dir}/quarantine",
            f"{work_dir}/checkpoint",
        )
    )
    landed_df = read_landing_zone(spark, landing_path)
    return landed_df.select(
        "object_key", "ingest_date", "partition_no", "log_offset", *PIN_FIELDS
    )


RAW_LANDING_JOB_SQL = f"""
SELECT object_key, ingest_ts::DATE AS ingest_date, partition_no, log_offset, {sql.PIN_COLUMN_LIST}
FROM {sql.LANDED_MESSAGES}"""


def landing_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log into a copy of the bucket and return each object with the action taken."""
    work_dir = scratch_folder(spark, "replay")
    log_path = MESSAGES.path(data_dir)
    existing_path = OBJECTS.path(data_dir)
    report_df = replay_log(
        spark, log_path, f"{work_dir}/bucket", f"{work_dir}/quarantine", existing_path
    )
    return report_df.select("object_key", "action", "modified_ts", "body")


LANDING_REPLAY_JOB_SQL = f"""
SELECT object_key,
       CASE WHEN payload IS NULL THEN 'kept' WHEN body IS NULL THEN 'added' ELSE 'replaced' END
           AS action,
       coalesce(ingest_ts, modified_ts) AS modified_ts, coalesce(decode(payload), body) AS body
FROM {sql.LANDED_MESSAGES} FULL JOIN landed_objects USING (object_key)"""


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bucket's pin objects into raw pins, including corrupt objects."""
    return decode_objects(read_bucket(spark, OBJECTS.path(data_dir))).drop(
        "corrupt_record"
    )


LANDING_SCAN_SQL = f"""
SELECT object_key, modified_ts, {sql.PIN_COLUMN_LIST}, is_corrupt FROM {sql.DECODED_OBJECTS}"""


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of the landed documents to detect schema drift."""
    return landing_audit.profile_field_types(OBJECTS.read(spark, data_dir))


LANDING_SCHEMA_INFERENCE_SQL = f"""
WITH fields AS (
    SELECT field.key AS field_name,
           if(regexp_full_match(field.value::VARCHAR, '-?[0-9]+'), 'INTEGER', field.type) AS kind
    FROM {sql.DECODED_OBJECTS} AS object, json_each(object.doc) AS field
    QUALIFY row_number() OVER (PARTITION BY object_key, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name,
       CASE list_sort(list(DISTINCT kind) FILTER (kind <> 'NULL'))
           WHEN ['INTEGER'] THEN 'bigint' WHEN ['DOUBLE'] THEN 'double'
           WHEN ['DOUBLE', 'INTEGER'] THEN 'double' WHEN ['BOOLEAN'] THEN 'boolean'
           WHEN ['ARRAY'] THEN 'array' WHEN ['OBJECT'] THEN 'struct' ELSE 'string'
       END AS inferred_type,
       count(*) AS n_present, count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (kind = 'VARCHAR') AS n_string,
       count(*) FILTER (kind = 'INTEGER') AS n_integer,
       count(*) FILTER (kind = 'DOUBLE') AS n_fraction,
       count(*) FILTER (kind = 'BOOLEAN') AS n_boolean,
       count(*) FILTER (kind = 'ARRAY') AS n_array, count(*) FILTER (kind = 'OBJECT') AS n_object
FROM fields GROUP BY 1"""


def landing_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the landing zone's contents from the latest archived record per index and day."""
    return landing_audit.get_landed_records(RECORDS.read(spark, data_dir))


_WRITES = f"(SELECT *, {sql.OBJECT_KEY_EXPR} AS object_key FROM pin_records WHERE pin_index IS NOT NULL)"
_LAST_WRITES = sql.latest_per_key_sql(_WRITES, "object_key", "ingest_ts, seq")

LANDING_LAST_WRITE_SQL = f"""
SELECT object_key, ingest_ts::DATE AS ingest_date, seq, n_writes, {sql.PIN_COLUMN_LIST}
FROM {_LAST_WRITES}
JOIN (SELECT object_key, count(*) AS n_writes FROM {_WRITES} GROUP BY 1) USING (object_key)"""


def landing_overwrite_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pins that are never served because others with the same index and day overwrite them."""
    return landing_audit.find_overwritten_pins(RECORDS.read(spark, data_dir))


LANDING_OVERWRITE_LOSS_SQL = f"""
WITH survivors AS {_LAST_WRITES}, pins AS (
    SELECT unique_id, count(DISTINCT seq) AS n_records, arg_max(seq, (ingest_ts, seq)) AS seq,
           arg_max(object_key, (ingest_ts, seq)) AS object_key
    FROM {sql.filter_valid_keys_sql(_WRITES)} GROUP BY 1
)
SELECT pins.*, survivors.seq AS winner_seq, survivors.unique_id AS winner_id
FROM pins JOIN survivors USING (object_key)
WHERE pins.unique_id NOT IN (SELECT unique_id FROM {sql.filter_valid_keys_sql("survivors")})"""


def log_landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bucket with the log, flagging missing, orphaned, corrupt or stale objects."""
    return landing_audit.reconcile_log_with_bucket(
        MESSAGES.read(spark, data_dir), OBJECTS.read(spark, data_dir)
    )


LOG_LANDING_RECONCILE_SQL = f"""
SELECT object_key,
       CASE WHEN actual.object_key IS NULL THEN 'not_landed'
            WHEN expected.object_key IS NULL THEN 'not_in_log'
            WHEN actual.is_corrupt THEN 'corrupt'
            WHEN expected.pin IS NOT DISTINCT FROM actual.pin THEN 'same'
            ELSE 'different' END AS status,
       expected.unique_id AS log_id, actual.unique_id AS landed_id
FROM (SELECT *, ({sql.PIN_COLUMN_LIST}) AS pin FROM {sql.LANDED_MESSAGES}) AS expected
FULL JOIN (SELECT *, ({sql.PIN_COLUMN_LIST}) AS pin FROM {sql.DECODED_OBJECTS}) AS actual
USING (object_key)"""


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the bucket into a new archive by day and return a summary of each day."""
    work_dir = scratch_folder(spark, "compaction")
    return compact_bucket(
        spark, OBJECTS.path(data_dir), f"{work_dir}/archive", f"{work_dir}/quarantine"
    )


LANDING_COMPACTION_SQL = f"""
SELECT modified_ts::DATE AS landed_date, count(*) FILTER (NOT is_corrupt) AS n_records,
       count(*) FILTER (is_corrupt) AS n_quarantined, count(DISTINCT unique_id) AS n_ids,
       min(object_key) FILTER (NOT is_corrupt) AS first_key,
       max(object_key) FILTER (NOT is_corrupt) AS last_key
FROM {sql.DECODED_OBJECTS} GROUP BY 1"""


def superseded_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects superseded by a newer object for the same pin, as candidates for cold storage."""
    return landing_audit.find_superseded_objects(OBJECTS.read(spark, data_dir))


SUPERSEDED_OBJECTS_SQL = f"""
SELECT object_key, unique_id,
       first(object_key) OVER (PARTITION BY unique_id ORDER BY modified_ts DESC, object_key DESC)
           AS current_key,
       strlen(body) AS n_bytes
FROM {sql.filter_valid_keys_sql(sql.DECODED_OBJECTS)} QUALIFY object_key <> current_key"""


def index_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indexes that collectors assigned to multiple pins, the cause of landing overwrites."""
    return landing_audit.find_index_collisions(RECORDS.read(spark, data_dir))


INDEX_COLLISIONS_SQL = f"""
SELECT pin_index, count(DISTINCT unique_id) AS n_pins,
       count(DISTINCT object_key) FILTER (n_rivals > 1) AS n_contested_days
FROM (SELECT *, count(DISTINCT unique_id) OVER (PARTITION BY object_key) AS n_rivals
      FROM {sql.filter_valid_keys_sql(_WRITES)})
GROUP BY 1 HAVING n_pins > 1"""


def landing_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the bucket by day for non-pin objects and keys that do not match their content."""
    return landing_audit.audit_object_keys(OBJECTS.read(spark, data_dir))


LANDING_KEY_AUDIT_SQL = f"""
SELECT modified_ts::DATE AS landed_date,
       CASE WHEN object_key NOT LIKE '%.json' OR object_key LIKE '%/%' THEN 'stray'
            WHEN NOT regexp_full_match(object_key, '-?[0-9]+_[0-9]{{4}}(-[0-9]{{2}}){{2}}[.]json')
                THEN 'odd_name'
            WHEN is_corrupt THEN 'corrupt'
            WHEN split_part(object_key, '_', 1) IS DISTINCT FROM pin_index::VARCHAR
                THEN 'wrong_index'
            WHEN object_key NOT LIKE strftime(modified_ts, '%%%Y-%m-%d.json') THEN 'wrong_day'
            ELSE 'ok' END AS finding,
       count(*) AS n_objects, sum(strlen(body))::BIGINT AS n_bytes
FROM {sql.decode_pins_sql("landed_objects", "body")} GROUP BY 1, 2"""
