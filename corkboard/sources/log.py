"""Message log backed by a Kafka topic (``kafka://HOST:PORT/TOPIC``) or a Parquet directory.

Both backends expose ``partition_no``, ``log_offset``, ``ingest_ts`` and ``payload``. Kafka requires
Spark's ``spark-sql-kafka`` package.
"""

import json
import logging
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from corkboard.files import exists
from corkboard.functions.times import to_utc_ntz
from corkboard.operators.blocks import (
    with_integer_blocks,
    apply_block_windows,
    running_total,
)
from corkboard.schemas import MESSAGE_SCHEMA, Schema
from corkboard.scratch import materialize, short_lived_scratch
from corkboard.sources.daily import DailyTable
from corkboard.sources.keyed import Table
from corkboard.sources.parquet import read_table, stream_table

# Config key for the maximum number of messages per micro-batch when streaming from a topic.
BATCH_MESSAGES_SETTING = "spark.corkboard.maxOffsetsPerTrigger"

# Topics have few partitions, so split them into offset ranges of this size for read parallelism.
MESSAGES_PER_TASK = 250_000

KAFKA_FORMAT = "kafka"
_KAFKA_SCHEME = "kafka://"
_REQUEST_HEADER = "request_id"

# A directory has no broker, so the publisher hashes messages into this many log partitions.
FOLDER_PARTITIONS = 3

PUBLISHED_MESSAGE = MESSAGE_SCHEMA | {"request_id": "bigint"}

# A publish attempt: its request ID range and the topic's end offsets just before it started.
_SENDING: Schema = {
    "number": "int",
    "low": "bigint",
    "high": "bigint",
    "offsets": "string",
}

_log = logging.getLogger(__name__)

Writer = TypeVar("Writer", DataFrameWriter, DataStreamWriter)


class Topic(NamedTuple):
    """A Kafka topic and its bootstrap servers."""

    servers: str
    name: str

    def load(
        self, reader: DataFrameReader | DataStreamReader, **options: str
    ) -> DataFrame:
        """Load the topic's records from the earliest offset, unless overridden by ``options``."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        }
        return reader.format(KAFKA_FORMAT).options(**(defaults | options)).load()

    def aim(self, writer: Writer) -> Writer:
        """Configure a writer to send ``value`` and optional ``headers`` columns to this topic."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return writer.format(KAFKA_FORMAT).options(**options)


def parse_topic(location: str) -> Topic | None:
    """Parse a Kafka URI into a topic, or return None if the location is a file path."""
    if not location.startswith(_KAFKA_SCHEME):
        return None
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://HOST:PORT/TOPIC, got {location!r}")
    return Topic(servers, name)


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Read all retained messages."""
    if topic := parse_topic(location):
        return _kafka_records_to_messages(topic.load(spark.read))
    return read_table(spark, location, MESSAGE_SCHEMA)


def stream_log(spark: SparkSession, location: str) -> DataFrame:
    """Stream the log, starting from the earliest message."""
    if topic := parse_topic(location):
        default_max_offsets = (
            4 * MESSAGES_PER_TASK * spark.sparkContext.defaultParallelism
        )
        max_offsets = spark.conf.get(BATCH_MESSAGES_SETTING, str(default_max_offsets))
        return _kafka_records_to_messages(
            topic.load(spark.readStream, maxOffsetsPerTrigger=max_offsets)
        )
    return stream_table(spark, location, MESSAGE_SCHEMA)


def publish(payloads: DataFrame, location: str, ledger: str | None = None) -> None:
    """Append one unkeyed message for each row of ``request_id``, ``received_ts`` and ``payload``.

    Requests already in the log are skipped. Request IDs are stored as a column in Parquet and as a
    header in Kafka. With Kafka, deduplication scans the whole topic unless a ``ledger`` directory
    is given to record the starting offsets of each publish attempt. ``payloads`` is evaluated
    multiple times.
    """
    if topic := parse_topic(location):
        with short_lived_scratch():
            _publish_to_topic(payloads, topic, ledger)
    else:
        _publish_to_folder(payloads, location)


def get_published_messages_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of messages :func:`publish` wrote to a directory, with ``request_id``."""
    schema, key = PUBLISHED_MESSAGE, ["request_id"]
    return DailyTable(
        spark, path, schema, key, "ingest_ts", "ingest_date", regroup=False
    )


def get_message_table(spark: SparkSession, path: str) -> DailyTable:
    """Return a table of messages stored outside the log, keyed by log partition and offset."""
    key = ["partition_no", "log_offset"]
    return DailyTable(spark, path, MESSAGE_SCHEMA, key, "ingest_ts", "ingest_date")


def sending_ledger(spark: SparkSession, path: str) -> Table:
    """Return the ledger table, which gets one row before each attempt to publish to a topic."""
    return Table(spark, path, _SENDING)


def _kafka_records_to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        to_utc_ntz(F.col("timestamp")).alias("ingest_ts"),
        F.col("value").alias("payload"),
    )


def _get_next_offsets(messages: DataFrame) -> dict[int, int]:
    return dict(messages.groupBy("partition_no").agg(F.max("log_offset") + 1).collect())


def _publish_to_folder(payloads: DataFrame, path: str) -> None:
    """Append new messages from each partition's end offset, regardless of the previous writer.

    Requests with the same timestamp share a partition and get offsets in request ID order, so the
    higher ID is treated as the later message.
    """
    spark = payloads.sparkSession
    log_table = get_published_messages_table(spark, path)
    end_offsets = (
        _get_next_offsets(read_log(spark, path)) if exists(spark, path) else {}
    )
    partition = F.pmod(F.xxhash64("ingest_ts"), F.lit(FOLDER_PARTITIONS)).cast("int")
    new_messages = log_table.missing(
        payloads.selectExpr("request_id", "received_ts AS ingest_ts", "payload")
    )
    blocks = with_integer_blocks(
        new_messages.withColumn("partition_no", partition), "request_id"
    )
    numbered_messages = apply_block_windows(
        blocks, ["partition_no"], ["request_id"], place=running_total(F.lit(1))
    )
    end_offset = F.lit([end_offsets.get(i, 0) for i in range(FOLDER_PARTITIONS)])[
        F.col("partition_no")
    ]
    log_table.append(
        numbered_messages.withColumn("log_offset", F.col("place") + end_offset - 1)
    )


def _publish_to_topic(payloads: DataFrame, topic: Topic, ledger: str | None) -> None:
    """Publish requests whose IDs are not in any message header, without relying on timestamps."""
    spark = payloads.sparkSession
    min_id, max_id = payloads.agg(F.min("request_id"), F.max("request_id")).first()
    if min_id is None:
        return
    ledger_table = sending_ledger(spark, ledger) if ledger else None
    start_offsets, n_attempts = (
        _find_search_offsets(ledger_table, min_id, max_id) if ledger_table else ({}, 0)
    )
    recent_messages = _read_headers(spark, topic, start_offsets)
    if ledger_table:
        attempt = (
            n_attempts + 1,
            min_id,
            max_id,
            json.dumps(start_offsets | _get_next_offsets(recent_messages)),
        )
        ledger_table.append(
            spark.sql("SELECT ?, ?, ?, ?", list(attempt)).toDF(*_SENDING)
        )

    header = F.struct(
        F.lit(_REQUEST_HEADER).alias("key"),
        F.col("request_id").cast("string").cast("binary").alias("value"),
    )
    sent_headers = recent_messages.select(F.explode("headers").alias("sent"))
    sent_headers = sent_headers.filter(F.col("sent.key") == _REQUEST_HEADER)
    records = payloads.join(sent_headers, header == F.col("sent"), "anti").select(
        F.col("payload").cast("binary").alias("value"), F.array(header).alias("headers")
    )
    topic.aim(records.write).mode("append").save()


def _find_search_offsets(
    ledger: Table, low: int, high: int
) -> tuple[dict[int, int], int]:
    """Return the starting offsets for the duplicate scan and the number of publish attempts.

    Uses the first attempt whose ID range overlaps ``[low, high]``, falling back to the latest one.
    """
    overlapping_attempt = F.when(
        (F.col("low") <= high) & (F.col("high") >= low), F.col("number")
    )
    offsets = F.coalesce(
        F.min_by("offsets", overlapping_attempt), F.max_by("offsets", "number")
    )
    offsets_json, n_attempts = ledger.read().agg(offsets, F.count("*")).first()
    return {
        int(partition): offset
        for partition, offset in json.loads(offsets_json or "{}").items()
    }, n_attempts


def _read_headers(
    spark: SparkSession, topic: Topic, offsets: dict[int, int]
) -> DataFrame:
    """Read message positions and headers from ``offsets``, or from the earliest offset if empty."""
    start_offsets = json.dumps({topic.name: offsets}) if offsets else "earliest"
    try:
        records = topic.load(
            spark.read, includeHeaders="true", startingOffsets=start_offsets
        )
        position_exprs = "partition AS partition_no", "offset AS log_offset"
        return materialize(records.selectExpr(*position_exprs, "headers"))
    except (Py4JJavaError, PySparkException):
        if not offsets:
            raise
        # The connector rejects offsets that have expired or that omit a newly added partition.
        _log.warning(
            "Cannot read from %s; searching the whole topic",
            start_offsets,
            exc_info=True,
        )
        return _read_headers(spark, topic, {})
