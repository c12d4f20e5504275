"""Streaming upserts from the message log directly into the serving table."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from corkboard.jobs.loading import with_message_origin, start_loading
from corkboard.operators.decoding import decode_messages
from corkboard.sources.log import stream_log


def start_serving_upsert(
    spark: SparkSession,
    log: str,
    table: str,
    rejects: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert messages into the serving table as they arrive, without waiting for a refresh."""
    pins_df = with_message_origin(decode_messages(stream_log(spark, log)))
    return start_loading(pins_df, table, rejects, checkpoint, every)
