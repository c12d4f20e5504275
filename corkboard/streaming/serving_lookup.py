"""Enrich incoming records from the serving table, flagging each pin as new or known."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.files import join_path
from corkboard.operators.cleaning import clean_for_serving
from corkboard.operators.pins import filter_valid_keys
from corkboard.operators.skew import skew_join
from corkboard.schemas import EXPORTED_PIN_SCHEMA, RECORD_SCHEMA, Schema
from corkboard.scratch import cached, scratch_folder, short_lived_scratch
from corkboard.sources.keyed import KeyedTable, Table
from corkboard.sources.parquet import read_table, stream_table
from corkboard.streaming.sinks import for_each_batch

ENRICHED_RECORD_SCHEMA: Schema = {
    "seq": "bigint",
    "unique_id": "string",
    "followers": "bigint",
    "is_known": "boolean",
    "stored_followers": "bigint",
    "category_changed": "boolean",
}
_LOOKUP_SCHEMA: Schema = {
    "unique_id": "string",
    "category": "string",
    "follower_count": "bigint",
}


def start_serving_lookup(
    spark: SparkSession,
    records: str,
    export: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Compare each incoming record with the matching pin in a serving table export.

    The export's lookup columns are bucketed by pin once, so each join shuffles only the
    micro-batch, with hot keys spread across tasks. ``output`` is the directory for the enriched
    records and the checkpoint.
    """
    stream = stream_table(spark, records, RECORD_SCHEMA)
    pins = clean_for_serving(
        filter_valid_keys(
            stream.select("seq", "unique_id", "category", "follower_count")
        )
    )
    lookup_table = KeyedTable(
        spark, scratch_folder(spark, "served"), _LOOKUP_SCHEMA, ["unique_id"]
    )
    lookup_table.create(read_table(spark, export, EXPORTED_PIN_SCHEMA))
    sink = marked_records(spark, output)

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        if not sink.has_batch(batch_id):
            with short_lived_scratch(), cached(batch):
                sink.append(enrich_from_serving_table(batch, lookup_table), batch_id)

    return for_each_batch(pins, enrich_batch, join_path(output, "checkpoint"), every)


def enrich_from_serving_table(pins: DataFrame, lookup_table: KeyedTable) -> DataFrame:
    """Left join cleaned, keyed records to the serving table; flag known pins and category changes."""
    stored_pins = lookup_table.read(pins.select("unique_id")).select(
        "unique_id", F.struct("category", "follower_count").alias("stored")
    )
    is_known = F.isnotnull("stored")
    category_changed = ~F.col("category").eqNullSafe(F.col("stored.category"))
    return skew_join(
        pins, stored_pins, on=["unique_id"], spread_by=["seq"], how="left"
    ).select(
        "seq",
        "unique_id",
        F.col("follower_count").alias("followers"),
        is_known.alias("is_known"),
        F.col("stored.follower_count").alias("stored_followers"),
        F.when(is_known, category_changed).alias("category_changed"),
    )


def marked_records(spark: SparkSession, output: str) -> Table:
    """Return the table that enriched records are appended to."""
    return Table(spark, join_path(output, "records"), ENRICHED_RECORD_SCHEMA)
