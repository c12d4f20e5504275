"""Ingest raw pins from the message log into the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.functions.documents import payload_text
from corkboard.operators.decoding import decode
from corkboard.operators.pins import with_landing_keys, get_latest_writes
from corkboard.schemas import (
    LOG_POSITION_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_ORDER,
    PIN_FIELDS,
)
from corkboard.scratch import cached
from corkboard.session import run_concurrently
from corkboard.sources.bucket import keyed_bucket, read_bucket
from corkboard.sources.landing import get_landing_writes_table
from corkboard.sources.log import get_message_table, read_log, stream_log
from corkboard.streaming.sinks import for_each_batch


def start_landing(
    spark: SparkSession,
    log: str,
    landing: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream raw pins from the log into the landing zone, keyed by index and date.

    Messages without an index have no landing key and are quarantined with their payload. A
    micro-batch retried after a restart is written twice, but the zone is deduplicated on read.
    """
    decoded_df = decode(stream_log(spark, log), payload_text())
    quarantine_payload = F.when(F.isnull("pin_index"), F.col("payload")).alias(
        "payload"
    )
    pins_df = decoded_df.select(*LOG_POSITION_SCHEMA, *PIN_FIELDS, quarantine_payload)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df, eager=True):
            run_concurrently(
                spark,
                lambda: get_landing_writes_table(spark, landing).append(
                    with_landing_keys(batch_df)
                ),
                lambda: _quarantine_unindexed_messages(batch_df, quarantine),
            )

    return for_each_batch(pins_df, write_batch, checkpoint, every)


def replay_log(
    spark: SparkSession,
    log: str,
    bucket: str,
    quarantine: str,
    existing: str | None = None,
    layout: str = "table",
) -> DataFrame:
    """Replay the retained log into a keyed bucket and report the action for every object.

    If the bucket does not exist, it is initialized from ``existing``, which has the given
    ``layout``. The log is the source of truth: its last message for a key overwrites the stored
    object, even if that object is newer.
    """
    target_table = keyed_bucket(spark, bucket)
    if existing:
        target_table.create(read_bucket(spark, existing, layout))
    snapshot_df = target_table.read()

    text = payload_text()
    messages_df = decode(read_log(spark, log), text, ["pin_index"]).select(
        *MESSAGE_SCHEMA, "pin_index"
    )
    latest_df = get_latest_writes(messages_df, MESSAGE_ORDER)
    objects_df = latest_df.withColumns(
        {"modified_ts": F.col("ingest_ts"), "body": text}
    )
    incoming_df, _ = run_concurrently(
        spark,
        lambda: target_table.upsert(objects_df),
        lambda: _quarantine_unindexed_messages(messages_df, quarantine),
    )

    old_df = snapshot_df.selectExpr("object_key", "struct(modified_ts, body) AS old")
    new_df = incoming_df.selectExpr("object_key", "struct(modified_ts, body) AS new")
    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "added")
        .otherwise("replaced")
    )
    report_df = old_df.join(new_df, "object_key", "full").withColumn(
        "now", F.coalesce("new", "old")
    )
    return report_df.select("object_key", "now.*", action.alias("action"))


def _quarantine_unindexed_messages(messages_df: DataFrame, quarantine: str) -> None:
    get_message_table(messages_df.sparkSession, quarantine).add(
        messages_df.filter(F.isnull("pin_index"))
    )
