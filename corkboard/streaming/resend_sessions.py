"""Sessionize repeated posts of the same pin, which indicate a stuck collector.

Spark's built-in session windows require a watermark, which would drop late records. Instead,
sessions are stored in a table as intervals, and each micro-batch merges its intervals into them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.files import join_path
from corkboard.functions.times import add_minutes, floor_to_interval
from corkboard.operators.pins import filter_valid_keys
from corkboard.schemas import RECORD_SCHEMA, Schema
from corkboard.scratch import cached
from corkboard.sources.keyed import KeyedTable
from corkboard.sources.parquet import stream_table
from corkboard.streaming.deduplication import get_record_archive
from corkboard.streaming.sinks import for_each_batch

# An inactivity gap longer than this ends a session.
SESSION_GAP_MINUTES = 30

SESSION_SCHEMA: Schema = {
    "unique_id": "string",
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
    "n_records": "bigint",
}
_SEEN_RECORD_SCHEMA: Schema = {"seq": "bigint", "ingest_ts": "timestamp_ntz"}


def start_resend_sessions(
    spark: SparkSession, records: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Group each pin's records into sessions. Late records may extend or merge existing sessions.

    ``output`` is the directory for the sessions, the deduplication state and the checkpoint.
    """
    return for_each_batch(
        stream_table(spark, records, RECORD_SCHEMA).select(
            "unique_id", *_SEEN_RECORD_SCHEMA
        ),
        lambda batch, batch_id: update_sessions(batch, batch_id, output),
        join_path(output, "checkpoint"),
        every,
    )


def update_sessions(records: DataFrame, batch_id: int, output: str) -> None:
    """Merge previously unseen records into the stored sessions for their pins.

    Records are marked as seen only after the sessions are written, so replaying a batch after a
    restart neither loses nor double-counts them.
    """
    spark = records.sparkSession
    sessions = session_table(spark, output)
    seen_records = get_record_archive(
        spark, join_path(output, "seen"), _SEEN_RECORD_SCHEMA
    )
    with cached(filter_valid_keys(records).distinct()) as distinct_records:
        new_records = seen_records.missing(distinct_records)
        if not sessions.has_batch(batch_id):
            stored_sessions = sessions.read(distinct_records.select("unique_id"))
            sessions.upsert(
                _merge(stored_sessions, _aggregate_intervals(new_records)), batch_id
            )
        seen_records.append(new_records)


def read_resend_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return sessions with at least two records, including those that are still open."""
    return session_table(spark, output).read().filter("n_records >= 2")


def session_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the session table. Sessions merged into another remain as zero-count tombstones."""
    return KeyedTable(
        spark, join_path(output, "sessions"), SESSION_SCHEMA, ["unique_id", "first_ts"]
    )


def _aggregate_intervals(records: DataFrame) -> DataFrame:
    """Pre-aggregate to one interval per pin and half hour, capping hot keys at 48 rows per day."""
    intervals = records.groupBy(
        "unique_id", floor_to_interval(F.col("ingest_ts"), SESSION_GAP_MINUTES)
    ).agg(
        F.min("ingest_ts").alias("first_ts"),
        F.max("ingest_ts").alias("last_ts"),
        F.count("*").alias("n_records"),
    )
    return intervals.select(*SESSION_SCHEMA)


def _merge(stored_sessions: DataFrame, new_intervals: DataFrame) -> DataFrame:
    """Return the merged sessions, plus a zero-count tombstone for each superseded stored session."""
    intervals = (
        stored_sessions.filter("n_records > 0")
        .withColumn("stored_start", F.col("first_ts"))
        .unionByName(new_intervals, allowMissingColumns=True)
    )
    window = Window.partitionBy("unique_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_end.isNull() | (
        F.col("first_ts") > add_minutes(previous_end, SESSION_GAP_MINUTES)
    )
    sessionized = intervals.withColumn(
        "opening", F.when(is_session_start, F.col("first_ts"))
    ).withColumn("start", F.max("opening").over(window))

    session_starts = F.array_distinct(F.array_compact(F.array("start", "stored_start")))
    record_count = F.when(
        F.col("first_ts") == F.col("start"), F.col("n_records")
    ).otherwise(0)
    return (
        sessionized.withColumn("first_ts", F.explode(session_starts))
        .groupBy("unique_id", "first_ts")
        .agg(F.max("last_ts").alias("last_ts"), F.sum(record_count).alias("n_records"))
    )
