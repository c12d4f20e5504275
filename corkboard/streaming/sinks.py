"""Helpers for starting streaming queries, writing to sinks and awaiting termination.

A sink is ``console``, ``kafka://HOST:PORT/TOPIC`` or a directory path.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from corkboard.functions.documents import ASCII_JSON_OPTIONS
from corkboard.schemas import Schema, to_ddl
from corkboard.session import default_settings, is_local
from corkboard.sources.keyed import KeyedTable
from corkboard.sources.log import parse_topic

CONSOLE_SINK = "console"

# Keep unbounded state on disk in RocksDB, and checkpoint only each micro-batch's changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def write_append_stream(
    df: DataFrame, sink: str, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    """Write a stream in append mode. Directory sinks are exactly-once; see :func:`read_append_sink`."""
    writer = _create_message_writer(df, sink) or df.writeStream.format(
        "parquet"
    ).option("path", sink)
    return _start_query(df.sparkSession, writer, checkpoint, trigger_interval)


def read_append_sink(spark: SparkSession, sink: str, schema: Schema) -> DataFrame:
    """Read the rows written to a directory sink by :func:`write_append_stream`."""
    return spark.read.schema(to_ddl(schema)).parquet(sink)


def write_update_stream(
    agg_df: DataFrame,
    key: Sequence[str],
    sink: str,
    checkpoint: str,
    trigger_interval: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Write a streaming aggregation in update mode; see :func:`read_update_sink`."""
    spark = agg_df.sparkSession
    table = KeyedTable(spark, sink, dict(agg_df.dtypes), key, is_large=large_state)
    write_batch = table.upsert if key else table.replace
    writer = _create_message_writer(agg_df, sink) or agg_df.writeStream.foreachBatch(
        write_batch
    )
    return _start_query(
        spark, writer.outputMode("update"), checkpoint, trigger_interval, large_state
    )


def read_update_sink(
    spark: SparkSession, sink: str, schema: Schema, key: Sequence[str]
) -> DataFrame:
    """Read the latest row per key written to a directory sink by :func:`write_update_stream`."""
    return KeyedTable(spark, sink, schema, key).read()


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. A restart may replay the last batch."""
    writer = df.writeStream.foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, checkpoint, trigger_interval)


def on_each_trigger(
    spark: SparkSession,
    callback: Callable[[], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``callback`` once per trigger, for jobs that discover their own input."""
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return for_each_batch(rate_df, lambda *_: callback(), checkpoint, trigger_interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _create_message_writer(df: DataFrame, sink: str) -> DataStreamWriter | None:
    """Return a writer for a console or Kafka sink, or None for a directory sink."""
    if sink == CONSOLE_SINK:
        return df.writeStream.format("console")
    if topic := parse_topic(sink):
        messages_df = df.select(
            F.to_json(F.struct("*"), ASCII_JSON_OPTIONS).alias("value")
        )
        return topic.aim(messages_df.writeStream)
    return None


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    # The number of state partitions cannot change after the first run, so size it to the cluster.
    cores = spark.sparkContext.defaultParallelism
    n_partitions = cores if is_local(spark) else max(200, 2 * cores)
    settings = {"spark.sql.shuffle.partitions": str(n_partitions)}
    if large_state:
        settings |= LARGE_STATE_SETTINGS
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
