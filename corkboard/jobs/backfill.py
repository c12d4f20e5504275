"""Backfill the serving table from the record archive and redrive rejected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.keys import repair_uuid_key
from corkboard.jobs.loading import with_record_origin
from corkboard.operators.pins import get_latest_clean_pins, filter_invalid_keys
from corkboard.schemas import PIN_FIELDS
from corkboard.session import run_concurrently
from corkboard.sources.archive import read_records
from corkboard.sources.serving import LINEAGE_SCHEMA, rejects_table, serving_folder


def backfill(spark: SparkSession, records: str, table: str, rejects: str) -> DataFrame:
    """Upsert each pin's latest archived record and report the action for every pin in the table.

    A pin's ``action`` is inserted, updated, unchanged or kept (not in the archive). The report
    compares the table before and after the upsert, so ``table`` must be a folder. The table is
    created if it does not exist.
    """
    target_table = serving_folder(spark, table)
    existing_df = target_table.read()
    latest_df = with_record_origin(get_latest_clean_pins(read_records(spark, records)))
    incoming_df, _ = run_concurrently(
        spark,
        lambda: target_table.upsert(latest_df),
        lambda: reject_bad_keys(spark, records, rejects),
    )
    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .when(F.col("now.pin") == F.col("old.pin"), "unchanged")
        .otherwise("updated")
    )
    return _get_upsert_versions(existing_df, incoming_df).select(
        "now.pin.*", action.alias("action")
    )


def reject_bad_keys(spark: SparkSession, records: str, rejects: str) -> None:
    """Deduplicate archived records with invalid UUIDs and write them to the rejects table."""
    invalid_df = with_record_origin(
        filter_invalid_keys(read_records(spark, records)).distinct()
    )
    rejects_table(spark, rejects).add(
        invalid_df.withColumn("corrupt_record", F.lit(None))
    )


def redrive_rejects(spark: SparkSession, rejects: str, table: str) -> DataFrame:
    """Upsert rejected rows with repairable UUIDs into the serving table; the rest stay rejected.

    A repaired row keeps its lineage, so it never overwrites a newer row. It is removed from the
    rejects table only after the upsert, so an interrupted run loses no data. Neither table may have
    concurrent writers, and ``table`` must be a folder.

    The report lists every pin in the serving table with its ``seq`` or log offset, and its
    ``action``: inserted, replaced or kept.
    """
    source_table = rejects_table(spark, rejects)
    target_table = serving_folder(spark, table)
    if not source_table.exists():
        raise FileNotFoundError(f"There is no rejects table at {rejects}")
    rejected_df = source_table.read()
    existing_df = target_table.read()
    repaired_key = repair_uuid_key(F.col("unique_id"))
    incoming_df = target_table.upsert(
        get_latest_clean_pins(
            rejected_df.withColumn("unique_id", repaired_key), list(LINEAGE_SCHEMA)
        )
    )
    if not incoming_df.isEmpty():
        source_table.replace(rejected_df.filter(repaired_key.isNull()))
    source_table.expire()

    is_newer = F.col("new.origin") > F.col("old.origin")
    action = (
        F.when(F.isnull("old"), "inserted").when(is_newer, "replaced").otherwise("kept")
    )
    seq = F.col("now.origin.source_position").alias("seq")
    return _get_upsert_versions(existing_df, incoming_df).select(
        "now.pin.*", seq, action.alias("action")
    )


def _get_upsert_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return each pin's existing (``old``), incoming (``new``) and post-upsert (``now``) version."""
    version = F.struct(
        F.struct(*LINEAGE_SCHEMA).alias("origin"), F.struct(*PIN_FIELDS).alias("pin")
    )
    old_df = existing_df.select("unique_id", version.alias("old"))
    new_df = incoming_df.select("unique_id", version.alias("new"))
    use_incoming = F.isnull("old") | (F.col("new.origin") >= F.col("old.origin"))
    current_version = F.when(use_incoming, F.col("new")).otherwise(F.col("old"))
    return old_df.join(new_df, "unique_id", "full").withColumn("now", current_version)
