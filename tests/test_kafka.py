"""Tests for jobs using a fake Kafka connector that stores each topic in a directory."""

import json
import pickle
from datetime import datetime, timezone
from pathlib import Path
from time import time_ns

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from corkboard.jobs.publish import publish_requests, start_publishing
from corkboard.schemas import REQUEST_SCHEMA
from corkboard.sources import log
from corkboard.streaming.cleaning import start_cleaning
from corkboard.streaming.sinks import await_queries
from tests.support import add_parquet_file, to_json_document, make_pin, make_request

SENT_AT = datetime(2025, 3, 9, 2, 30)


def stand_in(root_dir):
    """Mimic the Kafka connector's schema and options, using local classes so Spark pickles them by value."""

    def read_records(options):
        starting_offsets = options["startingOffsets"]
        start_offset = (
            0
            if starting_offsets == "earliest"
            else json.loads(starting_offsets)[options["subscribe"]]["0"]
        )
        Path(f"{root_dir}-read-from-{start_offset}").touch()
        topic_dir = Path(
            root_dir, options["kafka.bootstrap.servers"], options["subscribe"]
        )
        for offset, file in enumerate(
            sorted(topic_dir.glob("*"))[start_offset:], start_offset
        ):
            yield 0, offset, SENT_AT.replace(tzinfo=timezone.utc), *pickle.loads(
                file.read_bytes()
            )

    class Client:
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            topic_dir = Path(
                root_dir, self.options["kafka.bootstrap.servers"], self.options["topic"]
            )
            topic_dir.mkdir(parents=True, exist_ok=True)
            for row in rows:
                value = row.value.encode() if isinstance(row.value, str) else row.value
                record = value, row.asDict().get("headers")
                (topic_dir / str(time_ns())).write_bytes(pickle.dumps(record))
            return WriterCommitMessage()

    class Writer(Client, DataSourceWriter):
        pass

    class StreamWriter(Client, DataSourceStreamWriter):
        pass

    class Reader(Client, DataSourceReader):
        def read(self, partition):
            return read_records(self.options)

    class StreamReader(Client, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            records = list(read_records(self.options))
            return iter(records[start["offset"] :]), {"offset": len(records)}

    class StandIn(DataSource):
        def schema(self):
            return """partition int, offset bigint, timestamp timestamp, value binary,
                      headers array<struct<key string, value binary>>"""

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options)

    return StandIn


@pytest.fixture(autouse=True)
def broker(spark, tmp_path, monkeypatch):
    spark.dataSource.register(stand_in(str(tmp_path / "brokers")))
    monkeypatch.setattr(log, "KAFKA_FORMAT", "StandIn")


def test_requests_are_published_once_and_cleaned_into_output_topic(spark, tmp_path):
    raw_topic = "kafka://broker:9092/raw"
    clean_topic = "kafka://broker:9092/clean"
    requests_path = str(tmp_path / "requests")
    quarantine_path = str(tmp_path / "quarantine")
    add_parquet_file(
        requests_path,
        REQUEST_SCHEMA,
        [make_request(1, 0, to_json_document(make_pin(1))), make_request(2, 0, "{}")],
    )
    publish_requests(spark, requests_path, raw_topic, quarantine_path)
    add_parquet_file(
        requests_path,
        REQUEST_SCHEMA,
        [make_request(3, 1, to_json_document(make_pin(3)))],
    )
    await_queries(
        start_publishing(
            spark,
            requests_path,
            raw_topic,
            quarantine_path,
            str(tmp_path / "published"),
        )
    )

    messages = log.read_log(spark, raw_topic).collect()
    assert [json.loads(row.payload)["index"] for row in messages] == [1, 3]
    assert [row[:3] for row in messages] == [(0, 0, SENT_AT), (0, 1, SENT_AT)]

    await_queries(
        start_cleaning(spark, raw_topic, clean_topic, str(tmp_path / "cleaned"))
    )
    cleaned_pins = [
        json.loads(row.payload) for row in log.read_log(spark, clean_topic).collect()
    ]
    assert [(row["pin_index"], row["follower_count"]) for row in cleaned_pins] == [
        (1, 2000),
        (3, 2000),
    ]


def test_ledger_bounds_deduplication_scan_despite_clock_skew(spark, tmp_path):
    def publish_and_get_scan_start_offset(request_id):
        for marker_file in tmp_path.glob("brokers-read-from-*"):
            marker_file.unlink()
        future_requests = [
            make_request(request_id, 365 * 1440, to_json_document(make_pin(request_id)))
        ]
        requests_path = add_parquet_file(
            tmp_path / f"requests-{time_ns()}", REQUEST_SCHEMA, future_requests
        )
        publish_requests(
            spark, requests_path, topic, str(tmp_path / "bad"), str(tmp_path / "ledger")
        )
        return min(
            int(marker_file.name[-1])
            for marker_file in tmp_path.glob("brokers-read-from-*")
        )

    topic = "kafka://broker:9092/raw"
    assert [
        publish_and_get_scan_start_offset(request_id) for request_id in (1, 2, 3, 2)
    ] == [0, 0, 1, 1]
    assert log.read_log(spark, topic).count() == 3
