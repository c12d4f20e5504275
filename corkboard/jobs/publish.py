"""Validate endpoint requests and publish them to the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.files import join_path
from corkboard.functions.documents import encode_pin
from corkboard.functions.keys import landing_key
from corkboard.operators.validation import (
    REJECTED_REQUEST_SCHEMA,
    get_rejected_requests,
    validate_requests,
)
from corkboard.schemas import REQUEST_SCHEMA
from corkboard.scratch import materialize, short_lived_scratch
from corkboard.session import run_concurrently
from corkboard.sources.daily import DailyTable
from corkboard.sources.log import publish
from corkboard.sources.parquet import read_table, stream_table
from corkboard.streaming.sinks import for_each_batch


def publish_requests(
    spark: SparkSession,
    requests: str,
    log: str,
    quarantine: str,
    ledger: str | None = None,
) -> None:
    """Validate posted pins, quarantine the invalid ones and publish the rest as ASCII JSON.

    Both outputs skip requests they already contain, so reruns are idempotent. With a ``ledger``,
    the duplicate check scans a Kafka topic only from the earliest offsets the requests could have.
    """
    _publish_valid_requests(
        read_table(spark, requests, REQUEST_SCHEMA), log, quarantine, ledger
    )


def start_publishing(
    spark: SparkSession,
    requests: str,
    log: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Validate and publish requests as they arrive, reading each input file only once."""

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        _publish_valid_requests(
            batch_df, log, quarantine, join_path(checkpoint, "ledger")
        )

    return for_each_batch(
        stream_table(spark, requests, REQUEST_SCHEMA), publish_batch, checkpoint, every
    )


def request_quarantine(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of rejected requests, with their raw body and invalid fields."""
    return DailyTable(
        spark,
        path,
        REJECTED_REQUEST_SCHEMA,
        ["request_id"],
        "received_ts",
        "received_date",
    )


def encode_records(records: DataFrame) -> DataFrame:
    """Serialize archived records back into message payloads, each with its landing key."""
    object_key = landing_key(F.col("pin_index"), F.col("ingest_ts"))
    return records.select(
        "seq", object_key.alias("object_key"), encode_pin().alias("payload")
    )


def _publish_valid_requests(
    requests: DataFrame, log: str, quarantine: str, ledger: str | None
) -> None:
    """Publish valid requests and quarantine the rest.

    Validation runs once and is materialized to shared storage, which allows column pruning on read.
    """
    spark = requests.sparkSession
    is_accepted = F.col("accepted")
    content_columns = {
        "payload": F.when(is_accepted, encode_pin()),
        "body": F.when(~is_accepted, F.col("body")),
    }
    validated_df = (
        validate_requests(requests)
        .withColumns(content_columns)
        .select(*REJECTED_REQUEST_SCHEMA, "accepted", "payload")
    )
    with short_lived_scratch():
        validated_df = materialize(validated_df)
        run_concurrently(
            spark,
            lambda: publish(validated_df.filter(is_accepted), log, ledger),
            lambda: request_quarantine(spark, quarantine).add(
                get_rejected_requests(validated_df)
            ),
        )
