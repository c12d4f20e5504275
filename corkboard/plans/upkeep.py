"""Table maintenance queries: fixed-schema refresh, compaction, reject redrive and erasure."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.keys import is_uuid, pin_key
from corkboard.jobs.backfill import backfill, redrive_rejects
from corkboard.jobs.erasure import erase_pins
from corkboard.jobs.loading import create_serving_table, with_record_origin
from corkboard.jobs.maintenance import import_table, maintain_table
from corkboard.jobs.refresh import refresh_existing
from corkboard.operators.cleaning import clean_for_serving
from corkboard.operators.pins import get_latest_clean_pins
from corkboard.plans import shared_sql as sql
from corkboard.plans.inputs import OBJECTS, RECORDS, SERVED
from corkboard.plans.serving import BATCH_REFRESH_JOB_SQL, SERVING_SCHEMA_SQL
from corkboard.schemas import (
    CLEAN_PIN_SCHEMA,
    EXPORTED_PIN_SCHEMA,
    JSON_FIELD_NAMES,
    PIN_FIELDS,
    Schema,
)
from corkboard.scratch import scratch_folder
from corkboard.session import run_concurrently
from corkboard.sources.archive import cleaned_archive, raw_archive
from corkboard.sources.bucket import keyed_bucket
from corkboard.sources.keyed import KeyedTable
from corkboard.sources.parquet import read_table
from corkboard.sources.serving import conform_to_target_schema, serving_folder

N_LOADS = 3
TAKEN_DOWN_CATEGORY = "tea"

# Example of an externally defined schema: sorted JSON field names and 32-bit integers.
FIXED_LAYOUT: Schema = dict(
    sorted(
        (JSON_FIELD_NAMES[field], sql_type)
        for field, sql_type in CLEAN_PIN_SCHEMA.items()
    )
) | {"follower_count": "int"}


def existing_table_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a table with a fixed 11-column schema from the bucket and return it."""
    work_dir = scratch_folder(spark, "refresh-existing")
    table = KeyedTable(spark, f"{work_dir}/table", FIXED_LAYOUT, ["unique_id"])
    served_df = SERVED.read(spark, data_dir).filter(
        F.col("unique_id") == pin_key(F.col("unique_id"))
    )
    table.create(conform_to_target_schema(served_df, FIXED_LAYOUT, JSON_FIELD_NAMES))
    refresh_existing(spark, OBJECTS.path(data_dir), table.path, f"{work_dir}/rejects")
    return table.read()


EXISTING_TABLE_REFRESH_JOB_SQL = f"""
SELECT category, description, downloaded, TRY_CAST(follower_count AS INTEGER) AS follower_count,
       image_src, pin_index AS "index", is_image_or_video, save_location, tag_list, title, unique_id
FROM ({BATCH_REFRESH_JOB_SQL}) WHERE {sql.IS_UUID_EXPR} AND unique_id = lower(unique_id)"""


def table_maintenance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a keyed and an append-only table in batches, run maintenance, and return all rows."""
    work_dir = scratch_folder(spark, "maintenance")
    serving_table = serving_folder(spark, f"{work_dir}/serving")
    archive_table = cleaned_archive(spark, f"{work_dir}/appended")
    create_serving_table(spark, serving_table.path, SERVED.path(data_dir))
    for batch_df in _split_by_seq_range(RECORDS.read(spark, data_dir), N_LOADS):
        appended_df = archive_table.append(clean_for_serving(batch_df))
        serving_table.upsert(
            with_record_origin(get_latest_clean_pins(appended_df, is_clean=True))
        )
    run_concurrently(
        spark,
        lambda: maintain_table(spark, serving_table.path, "serving", retention_hours=0),
        lambda: maintain_table(
            spark, archive_table.path, "cleaned-records", retention_hours=0
        ),
    )
    pins_df, records_df = (
        read_table(spark, table.path, table.schema)
        for table in (serving_table, archive_table)
    )
    pins_df = pins_df.selectExpr(
        "'serving' AS table_name", "source_position AS seq", *PIN_FIELDS
    )
    return pins_df.union(records_df.selectExpr("'appended'", "seq", *PIN_FIELDS))


_BACKFILLED = f"""(
    WITH incoming AS {sql.CURRENT_PINS}
    SELECT {sql.PIN_COLUMN_LIST}, seq, ingest_ts FROM incoming
    UNION ALL
    SELECT *, NULL, NULL FROM ({SERVING_SCHEMA_SQL}) ANTI JOIN incoming USING (unique_id))"""

TABLE_MAINTENANCE_JOB_SQL = f"""
SELECT 'serving' AS table_name, seq, {sql.PIN_COLUMN_LIST} FROM {_BACKFILLED}
UNION ALL SELECT 'appended', seq, {sql.PIN_COLUMN_LIST} FROM {sql.CLEAN_RECORDS}"""


def rejects_redrive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the serving table, then redrive rejected records with repairable IDs."""
    work_dir = scratch_folder(spark, "redrive")
    table_path = f"{work_dir}/table"
    rejects_path = f"{work_dir}/rejects"
    create_serving_table(spark, table_path, SERVED.path(data_dir))
    backfill(spark, RECORDS.path(data_dir), table_path, rejects_path)
    return redrive_rejects(spark, rejects_path, table_path)


_REPAIRED_RECORDS = rf"""(
    SELECT * REPLACE (concat_ws('-', digits[1:8], digits[9:12], digits[13:16], digits[17:20],
                                digits[21:]) AS unique_id)
    FROM (SELECT *, regexp_replace(unique_id, '[ \t\r\n{{}}-]', '', 'g') AS digits
          FROM pin_records WHERE NOT {sql.IS_UUID_EXPR}))"""

REJECTS_REDRIVE_JOB_SQL = f"""
WITH versions AS (
    SELECT *, false AS is_repaired FROM {_BACKFILLED}
    UNION ALL SELECT {sql.PIN_COLUMN_LIST}, seq, ingest_ts, true
    FROM {sql.batch_clean_sql(sql.filter_valid_keys_sql(_REPAIRED_RECORDS))}
)
SELECT {sql.PIN_COLUMN_LIST}, seq,
       CASE WHEN bool_and(is_repaired) OVER (PARTITION BY unique_id) THEN 'inserted'
            WHEN is_repaired THEN 'replaced' ELSE 'kept' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY ingest_ts DESC NULLS LAST, seq DESC) = 1
"""


def pin_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase one category's pins from copies of three stores and count remaining rows per key."""
    work_dir = scratch_folder(spark, "erasure")
    takedowns_path, bucket_path, records_path = (
        f"{work_dir}/{name}" for name in ("takedowns", "bucket", "records")
    )
    served_df = SERVED.read(spark, data_dir)
    serving_table = KeyedTable(
        spark, f"{work_dir}/table", EXPORTED_PIN_SCHEMA, ["unique_id"]
    )
    takedowns_df = served_df.filter(
        is_uuid(F.col("unique_id")) & (F.col("category") == TAKEN_DOWN_CATEGORY)
    )
    run_concurrently(
        spark,
        lambda: serving_table.create(served_df),
        lambda: import_table(spark, OBJECTS.path(data_dir), bucket_path, "bucket"),
        lambda: import_table(spark, RECORDS.path(data_dir), records_path, "records"),
        lambda: takedowns_df.select("unique_id").write.parquet(takedowns_path),
    )
    erase_pins(spark, takedowns_path, serving_table.path, bucket_path, records_path)
    remaining_counts = [
        _count_rows_per_key(serving_table.read(), "serving", "unique_id"),
        _count_rows_per_key(
            keyed_bucket(spark, bucket_path).read(), "landing", "object_key"
        ),
        _count_rows_per_key(raw_archive(spark, records_path).read(), "archive", "seq"),
    ]
    return reduce(DataFrame.union, remaining_counts)


PIN_ERASURE_JOB_SQL = f"""
WITH listed AS (
    SELECT lower(unique_id) AS id FROM served_pins
    WHERE {sql.IS_UUID_EXPR} AND category = '{TAKEN_DOWN_CATEGORY}'
), stored AS (
    SELECT 'serving' AS store_name, unique_id AS row_key, unique_id AS id_text FROM served_pins
    UNION ALL SELECT 'landing', object_key, if(is_corrupt, body, unique_id)
    FROM {sql.decode_pins_sql("landed_objects", "body")}
    UNION ALL SELECT 'archive', seq::VARCHAR, unique_id FROM pin_records
)
SELECT store_name, row_key, count(*) AS n_rows
FROM stored ANTI JOIN listed ON contains(lower(id_text), id) GROUP BY ALL"""


def _split_by_seq_range(records: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split records into contiguous ``seq`` ranges so each batch can use predicate pushdown."""
    min_seq, max_seq = (
        bound or 0 for bound in records.agg(F.min("seq"), F.max("seq")).first()
    )
    bounds = [
        min_seq + (max_seq - min_seq) * i // n_batches for i in range(1, n_batches + 1)
    ]
    seq = F.col("seq")
    predicates = [
        seq <= bounds[0],
        *((seq > start) & (seq <= end) for start, end in pairwise(bounds)),
    ]
    return [records.filter(predicate) for predicate in predicates]


def _count_rows_per_key(df: DataFrame, store_name: str, key: str) -> DataFrame:
    counts_df = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    row_key = F.col(key).cast("string").alias("row_key")
    return counts_df.select(F.lit(store_name).alias("store_name"), row_key, "n_rows")
