"""Streaming aggregations over the record archive, without deduplication.

Partial aggregation limits skew: a hot category sends only one row per task to the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.analytics import categories
from corkboard.functions.times import floor_to_interval
from corkboard.operators.cleaning import clean_for_stream
from corkboard.schemas import RECORD_SCHEMA, Schema
from corkboard.sources.parquet import stream_table
from corkboard.streaming.sinks import write_update_stream

WINDOW_MINUTES = 5

CATEGORY_COUNT_SCHEMA: Schema = {"category": "string", "n_pins": "bigint"}
CATEGORY_MEAN_SCHEMA: Schema = {"category": "string", "avg_followers": "double"}
MAX_FOLLOWERS_SCHEMA: Schema = {"max_followers": "bigint"}
WINDOW_KEY = ("window_start", "category")
WINDOW_METRICS_SCHEMA = (
    {"window_start": "timestamp_ntz"}
    | CATEGORY_COUNT_SCHEMA
    | MAX_FOLLOWERS_SCHEMA
    | CATEGORY_MEAN_SCHEMA
)


def start_category_count(
    spark: SparkSession,
    records: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains a running record count per category."""
    agg_df = categories.count_by_category(_read_cleaned_stream(spark, records))
    return write_update_stream(agg_df, ["category"], sink, checkpoint, every)


def start_category_mean(
    spark: SparkSession,
    records: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains a running mean follower count per category."""
    agg_df = categories.mean_followers_by_category(_read_cleaned_stream(spark, records))
    return write_update_stream(agg_df, ["category"], sink, checkpoint, every)


def start_largest_following(
    spark: SparkSession,
    records: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the maximum follower count seen so far."""
    agg_df = categories.get_max_follower_count(_read_cleaned_stream(spark, records))
    return write_update_stream(agg_df, [], sink, checkpoint, every)


def start_window_metrics(
    spark: SparkSession,
    records: str,
    sink: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query for record count and max and mean followers per category and five-minute window.

    Windows never expire, so the state grows by 288 rows per category per day.
    """
    window_start = floor_to_interval(F.col("ingest_ts"), WINDOW_MINUTES)
    pins_df = _read_cleaned_stream(spark, records).withColumn(
        "window_start", window_start
    )
    agg_df = categories.summarise(pins_df, WINDOW_KEY)
    return write_update_stream(
        agg_df, WINDOW_KEY, sink, checkpoint, every, large_state=True
    )


def _read_cleaned_stream(spark: SparkSession, records: str) -> DataFrame:
    stream_df = stream_table(spark, records, RECORD_SCHEMA)
    return clean_for_stream(stream_df.select("ingest_ts", "category", "follower_count"))
