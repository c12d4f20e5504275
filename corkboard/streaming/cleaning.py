"""Streaming jobs that clean pins from the message log and maintain running aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corkboard.analytics.categories import (
    count_by_category,
    get_max_follower_count,
    mean_followers_by_category,
)
from corkboard.files import join_path
from corkboard.operators.cleaning import clean_for_stream
from corkboard.operators.decoding import decode_messages
from corkboard.schemas import CLEAN_PIN_SCHEMA, PIN_FIELDS
from corkboard.sources.log import stream_log
from corkboard.streaming.sinks import write_update_stream, write_append_stream

STREAM_PIN_SCHEMA = {"partition_no": "int", "log_offset": "bigint"} | CLEAN_PIN_SCHEMA


def decode_and_clean_messages(
    messages: DataFrame, fields: Sequence[str] = PIN_FIELDS
) -> DataFrame:
    """Decode each message into a lightly cleaned row. Corrupt messages yield null pin fields."""
    pins = clean_for_stream(decode_messages(messages, fields))
    return pins.select("partition_no", "log_offset", *fields)


def start_cleaning(
    spark: SparkSession, log: str, sink: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that parses and cleans each log message and writes it to a sink."""
    return write_append_stream(
        decode_and_clean_messages(stream_log(spark, log)), sink, checkpoint, every
    )


def start_fanout(
    spark: SparkSession,
    log: str,
    rows_sink: str,
    count_sink: str,
    max_sink: str,
    mean_sink: str,
    checkpoint: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Stream cleaned pins, pin count and mean followers per category, and the max follower count.

    The four outputs are separate queries with separate checkpoints, so a slow sink does not block
    the others. If any query fails to start, those already started are stopped.
    """
    messages = stream_log(spark, log)
    follower_counts = decode_and_clean_messages(
        messages, ["category", "follower_count"]
    )
    aggregates = {
        "count": (count_by_category(follower_counts), ["category"], count_sink),
        "max": (get_max_follower_count(follower_counts), [], max_sink),
        "mean": (mean_followers_by_category(follower_counts), ["category"], mean_sink),
    }
    queries = [
        write_append_stream(
            decode_and_clean_messages(messages),
            rows_sink,
            join_path(checkpoint, "rows"),
            every,
        )
    ]
    try:
        for name, (aggregate_df, key, sink) in aggregates.items():
            queries.append(
                write_update_stream(
                    aggregate_df, key, sink, join_path(checkpoint, name), every
                )
            )
    except Exception:
        for query in queries:
            query.stop()
        raise
    return queries
