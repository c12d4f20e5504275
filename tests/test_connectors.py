"""Tests for the object storage and Cassandra connectors, limited to what runs without those services."""

import json
import os
from datetime import datetime

import pytest

from corkboard.operators.decoding import decode_objects
from corkboard.schemas import CLEAN_PIN_SCHEMA, JSON_FIELD_NAMES
from corkboard.sources.bucket import read_bucket, read_inferred
from corkboard.sources.log import Topic, parse_topic
from corkboard.sources.serving import (
    SERVED_PIN_SCHEMA,
    CassandraTable,
    get_serving_table,
)
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    to_json_document,
    make_df,
    make_pin,
    make_pin_id,
    get_physical_plan,
    served,
)


@pytest.fixture
def bucket(tmp_path):
    (tmp_path / "retry").mkdir()
    files = {
        "1_2025-03-08.json": json.dumps(
            json.loads(to_json_document(make_pin(1, board="é"))), indent=2
        ),
        "-2_2025-03-08 copy.json": to_json_document(make_pin(2)),
        "3_2025-03-08.json.tmp": to_json_document(make_pin(3)),
        "4_2025-03-08.JSON": to_json_document(make_pin(4)),
        "retry/5_2025-03-08.json": to_json_document(make_pin(5)),
    }
    for name, body in files.items():
        (tmp_path / name).write_text(body)
        os.utime(tmp_path / name, (86_400, 86_400))
    return tmp_path


def test_reads_json_directory_as_object_table(spark, bucket):
    # Simulate a truncated upload.
    (bucket / "6.json").write_text('{"index": 6')
    pins = decode_objects(read_bucket(spark, str(bucket), "files"))
    assert_rows_equal(
        pins.select("object_key", "pin_index", "corrupt_record"),
        [
            ("1_2025-03-08.json", 1, None),
            ("-2_2025-03-08 copy.json", 2, None),
            ("6.json", None, '{"index": 6'),
        ],
    )
    assert pins.filter("pin_index = 1").first().modified_ts == datetime(1970, 1, 2)


def test_read_bucket_includes_empty_and_hidden_json_files(spark, tmp_path):
    names = [
        "1.json",
        "_3.json",
        ".4.json",
        ".json",
        "_a=b %41 ${x}.json",
        "_metadata.json",
    ]
    bodies = {name: to_json_document(make_pin(n)) for n, name in enumerate(names)} | {
        "2.json": "",
        "_.json": "",
    }
    bucket_dir = tmp_path / "a bucket"
    (bucket_dir / "_folder.json").mkdir(parents=True)
    for name, body in (bodies | {"_SUCCESS": "", ".5.json.tmp": "{}"}).items():
        (bucket_dir / name).write_text(body)
        os.utime(bucket_dir / name, (86_400, 86_400))
    expected = [(name, datetime(1970, 1, 2), body) for name, body in bodies.items()]
    assert_rows_equal(read_bucket(spark, str(bucket_dir), "files"), expected)


def test_modification_time_filter_is_pushed_down_to_scan(spark, bucket):
    os.utime(bucket / "1_2025-03-08.json", (86_401, 86_401))
    recent_df = read_bucket(spark, str(bucket), "files", since="1970-01-02 00:00:01")
    assert "GreaterThanOrEqual(modificationTime" in get_physical_plan(recent_df)
    assert_rows_equal(recent_df.select("object_key"), [("1_2025-03-08.json",)])


def test_reads_json_directory_with_inferred_schema(spark, bucket):
    assert_rows_equal(
        read_inferred(spark, str(bucket)).select("index", "board"),
        [(1, "é"), (2, None)],
    )


def test_read_bucket_rejects_unknown_layout(spark, bucket):
    with pytest.raises(ValueError, match="layout"):
        read_bucket(spark, str(bucket), "lines")


def test_parses_and_validates_connector_uris(spark):
    assert parse_topic("s3a://logs/pins") is None
    assert parse_topic("kafka://a:1,b:2/pins") == Topic("a:1,b:2", "pins")
    assert (
        get_serving_table(spark, "cassandra://main/social/pins").name
        == "`main`.`social`.`pins`"
    )
    with pytest.raises(ValueError, match="TOPIC"):
        parse_topic("kafka://a:1")
    with pytest.raises(ValueError, match="KEYSPACE"):
        get_serving_table(spark, "cassandra://social/pins")


def test_cassandra_table_has_expected_schema_and_partition_key(spark):
    table = CassandraTable(
        spark, "spark_catalog", "default", "pins", provider="parquet"
    )
    assert not table.exists()
    table.create()
    table.create()
    assert table.exists()
    assert dict(table.read().dtypes) == SERVED_PIN_SCHEMA
    partition_keys = [
        column.name
        for column in spark.catalog.listColumns("pins")
        if column.isPartition
    ]
    assert partition_keys == ["unique_id"]


def stand_in(spark, schema):
    """Create an in-memory fake of an existing Cassandra table that has the given schema and upserts by key."""
    rows_by_key = {}

    class FakeCassandraTable(CassandraTable):
        def _scan(self):
            return make_df(spark, schema, rows_by_key.values())

        def _write(self, df):
            assert dict(df.dtypes) == schema
            rows_by_key.update({row.unique_id: row.asDict() for row in df.collect()})

    return FakeCassandraTable(
        spark, "spark_catalog", "default", "stand_in", provider="parquet"
    )


def test_cassandra_upsert_keeps_entire_latest_row_and_breaks_ties_by_source_key(spark):
    def make_version(number, minutes, key, **changes):
        return served(number, **changes) | {
            "source_ts": timestamp_at(minutes),
            "source_key": key,
        }

    table = stand_in(spark, SERVED_PIN_SCHEMA)
    batches = [
        [
            served(1),
            make_version(2, 0, "a", title="a", category=None),
            make_version(3, 0, "b", title="b"),
        ],
        [
            make_version(1, 0, "a", title=None),
            make_version(2, 0, "b", title=None),
            make_version(3, 0, "a"),
        ],
        [make_version(1, -5, "z", title="late"), make_version(4, 0, "a", title="new")],
    ]
    for batch in batches:
        table.upsert(make_df(spark, SERVED_PIN_SCHEMA, batch))
    expected = [(1, None, "tea"), (2, None, "tea"), (3, "b", "tea"), (4, "new", "tea")]
    assert_rows_equal(table.read().select("pin_index", "title", "category"), expected)


def test_cassandra_table_without_source_columns_uses_last_write_wins(spark):
    table = stand_in(
        spark,
        {
            JSON_FIELD_NAMES[name]: sql_type
            for name, sql_type in CLEAN_PIN_SCHEMA.items()
        },
    )
    for minutes, title in (5, "first"), (0, None):
        table.upsert(
            make_df(
                spark,
                SERVED_PIN_SCHEMA,
                [served(7, title=title, source_ts=timestamp_at(minutes))],
            )
        )
    assert_rows_equal(
        table.read().select("unique_id", "pin_index", "title"),
        [(make_pin_id(7), 7, None)],
    )


def test_cassandra_upsert_stores_null_on_integer_overflow(spark):
    table = stand_in(spark, CLEAN_PIN_SCHEMA | {"follower_count": "int"})
    rows = [served(1, follower_count=2**31 - 1), served(2, follower_count=2**31)]
    table.upsert(make_df(spark, SERVED_PIN_SCHEMA, rows))
    assert_rows_equal(
        table.read().select("pin_index", "follower_count"), [(1, 2**31 - 1), (2, None)]
    )
