"""Detect lost and slow publishes by matching accepted requests to log messages.

A message confirms a request if it contains the same pin and follows within five minutes. Either
may arrive first and either may be days late, which rules out a watermarked stream-stream join.
Instead, both streams are projected to compact events, and each micro-batch is matched together
with the stored events from the surrounding time range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.files import join_path
from corkboard.functions.keys import fingerprint
from corkboard.functions.times import add_minutes, micros_between, floor_to_interval
from corkboard.operators.blocks import (
    WindowEvaluator,
    preceding_min,
    apply_skew_aware_windows,
)
from corkboard.operators.decoding import decode_messages
from corkboard.operators.narrowing import filter_by_keys
from corkboard.operators.validation import accepted, validate_requests
from corkboard.schemas import PIN_FIELDS, REQUEST_SCHEMA, Schema
from corkboard.scratch import cached, short_lived_scratch
from corkboard.sources.daily import DailyTable
from corkboard.sources.keyed import KeyedTable
from corkboard.sources.log import stream_log
from corkboard.sources.parquet import stream_table
from corkboard.streaming.sinks import for_each_batch

CONFIRMATION_TIMEOUT_MINUTES = 5

CONFIRMATION_SCHEMA: Schema = {
    "request_id": "bigint",
    "confirmed": "boolean",
    "partition_no": "int",
    "log_offset": "bigint",
    "delay_us": "bigint",
}

# Requests populate only ``request_id``; messages populate only the partition and offset.
_EVENT_KEY_SCHEMA: Schema = {
    "request_id": "bigint",
    "partition_no": "int",
    "log_offset": "bigint",
}
_EVENT_SCHEMA = {"content": "binary", "event_ts": "timestamp_ntz"} | _EVENT_KEY_SCHEMA


def start_publish_confirm(
    spark: SparkSession, requests: str, log: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Track the first message that confirms each accepted request.

    ``output`` is the directory for the confirmations, the events and the checkpoint.
    """
    accepted_requests = accepted(
        validate_requests(stream_table(spark, requests, REQUEST_SCHEMA))
    )
    decoded_messages = decode_messages(stream_log(spark, log)).dropna(subset=PIN_FIELDS)
    content_hash = fingerprint(*PIN_FIELDS).alias("content")
    request_events = accepted_requests.select(
        content_hash, F.col("received_ts").alias("event_ts"), "request_id"
    )
    message_events = decoded_messages.select(
        content_hash, F.col("ingest_ts").alias("event_ts"), "partition_no", "log_offset"
    )
    return for_each_batch(
        request_events.unionByName(message_events, allowMissingColumns=True),
        lambda batch, _: update_confirmations(batch, output),
        join_path(output, "checkpoint"),
        every,
    )


def update_confirmations(events: DataFrame, output: str) -> None:
    """Match new events against each other and against stored events that are close in time.

    The upsert keeps the earliest match per request, so a replayed result, or one computed from only
    some of the request's messages, never overwrites a better match.
    """
    spark = events.sparkSession
    path = join_path(output, "events")
    history = DailyTable(
        spark, path, _EVENT_SCHEMA, list(_EVENT_KEY_SCHEMA), "event_ts", "event_date"
    )
    with cached(events):
        bucket = floor_to_interval(F.col("event_ts"), CONFIRMATION_TIMEOUT_MINUTES)
        nearby_buckets = F.array(
            *(
                add_minutes(bucket, step * CONFIRMATION_TIMEOUT_MINUTES)
                for step in (-1, 0, 1)
            )
        )
        lookup_keys = events.select("content", F.explode(nearby_buckets).alias("slot"))
        stored_events = history.read_near(
            events, margin=timedelta(minutes=CONFIRMATION_TIMEOUT_MINUTES)
        )
        nearby_events = filter_by_keys(
            stored_events.withColumn("slot", bucket), lookup_keys
        )
        with short_lived_scratch(), cached(
            nearby_events.select(*_EVENT_SCHEMA)
        ) as candidates:
            confirmations(spark, output).upsert(
                _match_requests_to_messages(events.unionByName(candidates))
            )
        history.append(events)


def confirmations(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of accepted requests, each with its earliest confirming message, if any."""
    precedence = [
        F.asc_nulls_last(name) for name in ("delay_us", "partition_no", "log_offset")
    ]
    path = join_path(output, "confirmations")
    return KeyedTable(spark, path, CONFIRMATION_SCHEMA, ["request_id"], precedence)


def _match_requests_to_messages(events: DataFrame) -> DataFrame:
    """Match each request to the next message with the same content within the timeout.

    Joining on content would pair every retry with every duplicate message. To avoid that
    many-to-many join, scan each five-minute bucket once in reverse time order, including the next
    bucket's messages.
    """
    event_ts = F.col("event_ts")
    is_request = F.isnotnull("request_id")
    bucket = floor_to_interval(event_ts, CONFIRMATION_TIMEOUT_MINUTES)
    buckets = F.when(is_request, F.array(bucket)).otherwise(
        F.array(bucket, add_minutes(bucket, -CONFIRMATION_TIMEOUT_MINUTES))
    )
    bucketed_events = events.withColumn("slot", F.explode(buckets))
    bucketed_events = bucketed_events.withColumn(
        "age", micros_between(event_ts, F.col("slot"))
    )
    # Messages have a null request ID, so they sort before requests with the same timestamp.
    reverse_time_order = ["age", *_EVENT_KEY_SCHEMA]
    next_message = preceding_min(
        F.when(~is_request, F.struct(event_ts, "partition_no", "log_offset"))
    )

    def with_next_message(df: DataFrame, over: WindowEvaluator) -> DataFrame:
        return over(df.distinct(), next=next_message)

    matched = apply_skew_aware_windows(
        bucketed_events, ["content", "slot"], reverse_time_order, with_next_message
    )
    is_within_timeout = F.col("next.event_ts") <= add_minutes(
        event_ts, CONFIRMATION_TIMEOUT_MINUTES
    )
    return (
        matched.filter(is_request)
        .withColumn("next", F.when(is_within_timeout, F.col("next")))
        .select(
            "request_id",
            F.isnotnull("next").alias("confirmed"),
            "next.partition_no",
            "next.log_offset",
            micros_between(event_ts, F.col("next.event_ts")).alias("delay_us"),
        )
    )
