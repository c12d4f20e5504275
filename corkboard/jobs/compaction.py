"""Compact millions of single-pin objects into an archive with a few large files per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.operators.decoding import decode_objects
from corkboard.schemas import (
    OBJECT_SCHEMA,
    OBJECT_ORDER,
    OBJECT_VERSION_SCHEMA,
    RAW_PIN_SCHEMA,
)
from corkboard.session import run_concurrently
from corkboard.sources.bucket import read_bucket
from corkboard.sources.daily import DailyTable

ARCHIVED_PIN_SCHEMA = OBJECT_VERSION_SCHEMA | RAW_PIN_SCHEMA


def compact_bucket(
    spark: SparkSession,
    bucket: str,
    archive: str,
    quarantine: str,
    layout: str = "table",
) -> DataFrame:
    """Copy the bucket's pins into a date-partitioned raw archive and report daily statistics.

    Corrupt objects are quarantined with their body. The bucket is not modified, and objects copied
    by an earlier run are skipped.
    """
    archive_table = object_archive(spark, archive)
    quarantine_table = object_quarantine(spark, quarantine)
    objects_df = read_bucket(spark, bucket, layout)
    corrupt_df = decode_objects(objects_df).filter("is_corrupt")
    run_concurrently(
        spark,
        lambda: archive_table.append(
            decode_objects(archive_table.missing(objects_df)).filter("NOT is_corrupt")
        ),
        lambda: quarantine_table.add(
            corrupt_df.withColumnRenamed("corrupt_record", "body")
        ),
    )

    written_df = archive_table.read().select("landed_date", "object_key", "unique_id")
    written_df = written_df.unionByName(
        quarantine_table.read().select("landed_date"), allowMissingColumns=True
    )
    return written_df.groupBy("landed_date").agg(
        F.count("object_key").alias("n_records"),
        F.count_if(F.isnull("object_key")).alias("n_quarantined"),
        F.count_distinct("unique_id").alias("n_ids"),
        F.min("object_key").alias("first_key"),
        F.max("object_key").alias("last_key"),
    )


def object_archive(spark: SparkSession, path: str) -> DailyTable:
    """Return the archive table of a bucket's raw pins, with one row per object version."""
    return DailyTable(
        spark, path, ARCHIVED_PIN_SCHEMA, OBJECT_ORDER, "modified_ts", "landed_date"
    )


def object_quarantine(spark: SparkSession, path: str) -> DailyTable:
    """Return the quarantine table, which stores raw bodies that are not valid JSON objects."""
    return DailyTable(
        spark, path, OBJECT_SCHEMA, OBJECT_ORDER, "modified_ts", "landed_date"
    )
