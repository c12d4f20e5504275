"""Deduplicate records that are redelivered after a consumer restart.

Duplicates can arrive at any time, so a streaming ``dropDuplicates`` would keep every ``seq`` in
state indefinitely, and it shuffles all copies of a record to one task. Since a duplicate has the
same timestamp as its original, the date-partitioned output is the only state needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corkboard.schemas import RECORD_SCHEMA, Schema
from corkboard.scratch import cached
from corkboard.sources.daily import DailyTable
from corkboard.sources.parquet import stream_table
from corkboard.streaming.sinks import for_each_batch


def start_deduplication(
    spark: SparkSession,
    records: str,
    archive: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each record to an archive exactly once, however often or late it is redelivered."""
    stream = stream_table(spark, records, RECORD_SCHEMA)
    target = get_record_archive(spark, archive)

    def append_new_records(batch: DataFrame, _: int) -> None:
        with cached(batch.distinct()) as distinct_records:
            target.append(target.missing(distinct_records))

    return for_each_batch(stream, append_new_records, checkpoint, every)


def get_record_archive(
    spark: SparkSession, path: str, schema: Schema = RECORD_SCHEMA
) -> DailyTable:
    """Return the record archive, keyed by ``seq``. ``schema`` may be a subset of record columns."""
    return DailyTable(spark, path, schema, ["seq"], "ingest_ts", "ingest_date")
