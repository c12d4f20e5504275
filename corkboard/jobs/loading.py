"""Final stage of every serving table load: reject invalid rows, deduplicate, clean and upsert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.functions.cleaning import narrow_index
from corkboard.operators.pins import get_latest_clean_pins, filter_invalid_keys
from corkboard.schemas import EXPORTED_PIN_SCHEMA
from corkboard.scratch import cached
from corkboard.session import run_concurrently
from corkboard.sources.parquet import read_table
from corkboard.sources.serving import (
    LINEAGE_SCHEMA,
    ServingTable,
    rejects_table,
    get_serving_table,
    with_lineage,
)
from corkboard.streaming.sinks import for_each_batch


def create_serving_table(
    spark: SparkSession, table: str, export: str | None = None
) -> None:
    """Create the typed serving table if it does not exist, optionally seeded from an export.

    Exported rows are already clean. They have no lineage, so any incoming row with the same key
    overwrites them.
    """
    seed_df = None
    if export:
        export_df = read_table(spark, export, EXPORTED_PIN_SCHEMA)
        seed_df = with_lineage(
            export_df.withColumn("pin_index", narrow_index(F.col("pin_index")))
        )
    get_serving_table(spark, table).create(seed_df)


def load_pins(pins: DataFrame, table: str | ServingTable, rejects: str) -> None:
    """Upsert the latest cleaned row per pin and write rows without a valid key to ``rejects``.

    ``pins`` holds decoded raw pins with lineage columns. It can be arbitrarily large, so each write
    rescans it. The table is created if it does not exist. Both writes are idempotent.
    """
    spark = pins.sparkSession
    target = get_serving_table(spark, table) if isinstance(table, str) else table
    reason = F.when(F.col("is_corrupt"), "corrupt").otherwise(F.col("reason"))
    run_concurrently(
        spark,
        lambda: target.upsert(get_latest_clean_pins(pins, list(LINEAGE_SCHEMA))),
        lambda: rejects_table(spark, rejects).add(
            filter_invalid_keys(pins).withColumn("reason", reason)
        ),
    )


def start_loading(
    pins: DataFrame, table: str, rejects: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Run :func:`load_pins` on each micro-batch. Micro-batches are small enough to cache."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df, eager=True):
            load_pins(batch_df, table, rejects)

    return for_each_batch(pins, load_batch, checkpoint, every)


def with_record_origin(records: DataFrame) -> DataFrame:
    """Add lineage columns to archived records from their ingest time and sequence number."""
    return with_lineage(records, source_ts="ingest_ts", source_position="seq")


def with_message_origin(pins: DataFrame) -> DataFrame:
    """Add lineage columns to pins from their ingest time, log partition and offset."""
    return with_lineage(
        pins,
        source_ts="ingest_ts",
        source_partition="partition_no",
        source_position="log_offset",
    )
