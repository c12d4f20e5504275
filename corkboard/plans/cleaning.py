"""Queries that apply the cleaning rules, together or individually, and audit their effects."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.analytics import quality
from corkboard.operators.cleaning import (
    BATCH_RULES,
    apply_rules,
    clean_for_serving,
    clean_for_stream,
    nullify_empty_strings,
)
from corkboard.plans import shared_sql as sql
from corkboard.plans.inputs import RECORDS
from corkboard.schemas import RAW_PIN_SCHEMA

_log = logging.getLogger(__name__)


def clean_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all eight cleaning rules to the archived records."""
    return clean_for_serving(RECORDS.read(spark, data_dir)).drop("ingest_ts")


CLEAN_BATCH_PROFILE_SQL = f"SELECT seq, {sql.PIN_COLUMN_LIST} FROM {sql.CLEAN_RECORDS}"


def clean_stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four streaming cleaning rules to the archived records."""
    return clean_for_stream(RECORDS.read(spark, data_dir)).drop("ingest_ts")


CLEAN_STREAM_PROFILE_SQL = (
    f"SELECT seq, {sql.PIN_COLUMN_LIST} FROM {sql.STREAM_CLEAN_RECORDS}"
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 cleaned records for manual review before a load, and log the schema."""
    cleaned = quality.get_earliest_cleaned_records(
        RECORDS.read(spark, data_dir).drop("ingest_ts")
    )
    _log.info("Cleaned columns: %s", ", ".join(map(" ".join, cleaned.dtypes)))
    return cleaned


PREVIEW_SQL = f"{CLEAN_BATCH_PROFILE_SQL} ORDER BY seq LIMIT 20"


def clean_follower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw follower count with its truncated and exact parsed values."""
    parsed = quality.with_parsed_follower_counts(RECORDS.read(spark, data_dir))
    return parsed.selectExpr(
        "seq", "follower_count AS raw_count", "followers", "followers_exact"
    )


CLEAN_FOLLOWER_COUNT_SQL = f"""
SELECT seq, follower_count AS raw_count, {sql.FOLLOWER_COUNT_EXPR} AS followers,
       {sql.EXACT_FOLLOWER_COUNT_EXPR} AS followers_exact
FROM pin_records"""


def clean_image_src(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each media URL before and after the rule that keeps only HTTPS URLs."""
    return _select_raw_and_cleaned(RECORDS.read(spark, data_dir), "image_src")


CLEAN_IMAGE_SRC_SQL = f"""
SELECT seq, image_src AS raw_image_src, {sql.IMAGE_SRC_EXPR} AS image_src FROM pin_records"""


def clean_save_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ``save_location`` and the directory path extracted from it."""
    return _select_raw_and_cleaned(RECORDS.read(spark, data_dir), "save_location")


CLEAN_SAVE_LOCATION_SQL = f"""
SELECT seq, save_location AS raw_save_location, {sql.SAVE_LOCATION_EXPR} AS save_location FROM pin_records"""


def clean_tag_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag list before and after removing the "no tags" placeholder."""
    return _select_raw_and_cleaned(RECORDS.read(spark, data_dir), "tag_list")


CLEAN_TAG_LIST_SQL = f"""
SELECT seq, tag_list AS raw_tag_list, {sql.TAG_LIST_EXPR} AS tag_list FROM pin_records"""


def clean_media_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each media type before and after normalizing the multi-part media labels."""
    return _select_raw_and_cleaned(RECORDS.read(spark, data_dir), "is_image_or_video")


CLEAN_MEDIA_TYPE_SQL = f"""
SELECT seq, is_image_or_video AS raw_is_image_or_video, {sql.MEDIA_TYPE_EXPR} AS is_image_or_video
FROM pin_records"""


def clean_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index and download flag before and after casting to the serving schema."""
    return _select_raw_and_cleaned(
        RECORDS.read(spark, data_dir), "pin_index", "downloaded"
    )


CLEAN_CASTS_SQL = """
SELECT seq, pin_index AS raw_pin_index, downloaded AS raw_downloaded,
       TRY_CAST(pin_index AS INTEGER) AS pin_index, downloaded <> 0 AS downloaded
FROM pin_records"""


def clean_empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in the archived records, leaving other values unchanged."""
    return nullify_empty_strings(RECORDS.read(spark, data_dir).drop("ingest_ts"))


_NON_EMPTY = ", ".join(
    f"nullif({field}, '') AS {field}" if sql_type == "string" else field
    for field, sql_type in RAW_PIN_SCHEMA.items()
)
CLEAN_EMPTY_TO_NULL_SQL = f"SELECT seq, {_NON_EMPTY} FROM pin_records"


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the cleaning rules nullify or rewrite, per day and field."""
    return quality.summarize_cleaning_effects(RECORDS.read(spark, data_dir))


_VALUE_PAIRS = " UNION ALL ".join(
    f"""SELECT raw.ingest_ts, '{field}' AS field_name, raw.{field}::VARCHAR AS old,
        clean.{field}::{sql_type}::VARCHAR AS new FROM pin_records AS raw JOIN clean USING (seq)"""
    for field, sql_type in RAW_PIN_SCHEMA.items()
)
CLEANING_RULE_AUDIT_SQL = f"""
WITH clean AS (SELECT DISTINCT * FROM {sql.CLEAN_RECORDS})
SELECT ingest_ts::DATE AS ingest_date, field_name, count(*) FILTER (old IS NULL) AS n_null_before,
       count(*) FILTER (old IS NOT NULL AND new IS NULL) AS n_nulled,
       count(*) FILTER (old <> new) AS n_rewritten, count(*) FILTER (old = new) AS n_unchanged
FROM ({_VALUE_PAIRS}) GROUP BY 1, 2"""


def follower_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parse failures, truncations and 32-bit overflows per follower count format."""
    return quality.profile_follower_formats(RECORDS.read(spark, data_dir))


FOLLOWER_FORMAT_AUDIT_SQL = f"""
SELECT regexp_replace(raw_count, '[0-9]+', '9', 'g') AS shape, count(*) AS n_rows,
       count(*) FILTER (followers IS NULL) AS n_unreadable,
       count(*) FILTER (followers <> followers_exact) AS n_truncated,
       count(*) FILTER (followers NOT BETWEEN -2147483648 AND 2147483647) AS n_over_32_bits,
       min(raw_count) AS example
FROM ({CLEAN_FOLLOWER_COUNT_SQL}) GROUP BY 1"""


def _select_raw_and_cleaned(records: DataFrame, *fields: str) -> DataFrame:
    raw_columns = (F.col(field).alias(f"raw_{field}") for field in fields)
    return apply_rules(records.select("seq", *raw_columns, *fields), BATCH_RULES)
