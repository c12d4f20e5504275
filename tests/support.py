"""Helpers for building small test inputs and comparing results. All pin data is synthetic."""

import json
import math
import re
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from corkboard.plans.inputs import INPUTS
from corkboard.schemas import JSON_FIELD_NAMES

START_TIME = datetime(2025, 3, 8, 22, 0)

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def timestamp_at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def make_pin_id(number):
    return f"{number * 2654435761 % 2**32:08x}-abcd-4000-8000-{number:012x}"


def make_pin(number=1, **changes):
    return {
        "category": "tea",
        "pin_index": number,
        "unique_id": make_pin_id(number),
        "title": f"Pin {number}",
        "description": "Green leaves",
        "follower_count": "2k",
        "tag_list": "green,leaves",
        "is_image_or_video": "image",
        "image_src": f"https://img.example/{number}.jpg",
        "downloaded": 1,
        "save_location": "Local save in /vault/tea",
    } | changes


def served(number=1, **changes):
    return (
        make_pin(
            number, follower_count=2000, downloaded=True, save_location="/vault/tea"
        )
        | changes
    )


def to_json_document(fields):
    return json.dumps(
        {JSON_FIELD_NAMES.get(name, name): value for name, value in fields.items()}
    )


def make_record(seq, minutes, fields):
    return {"seq": seq, "ingest_ts": timestamp_at(minutes)} | fields


def make_request(request_id, minutes, body):
    return {
        "request_id": request_id,
        "received_ts": timestamp_at(minutes),
        "body": body,
    }


def make_message(offset, minutes, text, partition=0):
    metadata = {
        "partition_no": partition,
        "log_offset": offset,
        "ingest_ts": timestamp_at(minutes),
    }
    return metadata | {"payload": None if text is None else text.encode()}


def make_landed_object(key, minutes, body):
    return {"object_key": key, "modified_ts": timestamp_at(minutes), "body": body}


def make_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: ARROW_TYPES[t] for n, t in schema.items()})
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from rows given as dictionaries or tuples."""
    schema_ddl = ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
    return spark.createDataFrame(make_arrow_table(schema, rows), schema_ddl)


def add_parquet_file(table_dir, schema, rows):
    """Atomically add the rows to a table directory as a new Parquet file."""
    Path(table_dir).mkdir(parents=True, exist_ok=True)
    staging_path = Path(table_dir) / ".incoming"
    pq.write_table(make_arrow_table(schema, rows), staging_path)
    staging_path.rename(Path(table_dir) / f"part-{uuid4().hex}.parquet")
    return str(table_dir)


def load(table, data_dir):
    return pq.read_table(table.path(str(data_dir))).to_pylist()


def run_duckdb_sql(statement, data_dir):
    """Run a DuckDB statement and return its (column name, Spark type) pairs and result rows."""
    with duckdb.connect() as connection:
        for table in INPUTS:
            connection.register(table.name, pq.read_table(table.path(str(data_dir))))
        result = connection.sql(statement)
        types = (
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def normalize_key(unique_id):
    is_uuid = re.fullmatch(
        r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", unique_id or ""
    )
    return unique_id.lower() if is_uuid else None


def parse_tag_set(tag_list):
    return {tag.strip(" ").lower() for tag in (tag_list or "").split(",")} - {""}


def assert_rows_equal(actual, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order, with a 1e-9 float tolerance."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(actual, statement, data_dir):
    expected_dtypes, expected_rows = run_duckdb_sql(statement, data_dir)
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_rows_equal(actual, expected_rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def is_snapshot_shuffled(df):
    """Return whether the bucketed scan's output is shuffled before a semi join filters it."""
    plan_prefix, scan_marker, _ = get_physical_plan(df).partition("Bucketed: true")
    assert scan_marker, "No scan is bucketed"
    depth = math.inf
    for line in reversed(plan_prefix.splitlines()):
        plan_node = line.lstrip(" :+-")
        if len(line) - len(plan_node) < depth:
            depth = len(line) - len(plan_node)
            if "LeftSemi" in plan_node or plan_node.startswith("Exchange"):
                return plan_node.startswith("Exchange")
    return False
