"""Pin schemas for each pipeline stage, from the collectors to the serving table.

A schema is an ordered mapping from column name to Spark SQL type, so schemas merge with ``|``.
"""

from pyspark.sql import DataFrame

Schema = dict[str, str]

# A raw pin as posted by a collector.
RAW_PIN_SCHEMA: Schema = {
    "category": "string",
    "pin_index": "bigint",
    "unique_id": "string",
    "title": "string",
    "description": "string",
    "follower_count": "string",
    "tag_list": "string",
    "is_image_or_video": "string",
    "image_src": "string",
    "downloaded": "int",
    "save_location": "string",
}
CLEAN_PIN_SCHEMA = RAW_PIN_SCHEMA | {
    "pin_index": "int",
    "follower_count": "bigint",
    "downloaded": "boolean",
}

PIN_FIELDS = tuple(RAW_PIN_SCHEMA)
CONTENT_FIELDS = tuple(field for field in PIN_FIELDS if field != "unique_id")
INTEGER_FIELDS = tuple(
    field for field in PIN_FIELDS if RAW_PIN_SCHEMA[field] != "string"
)

# Maps each column name to its field name in a pin's JSON document.
JSON_FIELD_NAMES = {field: field for field in PIN_FIELDS} | {"pin_index": "index"}

# Schemas of the five input datasets. All timestamps are UTC, stored without a time zone.
REQUEST_SCHEMA: Schema = {
    "request_id": "bigint",
    "received_ts": "timestamp_ntz",
    "body": "string",
}
LOG_POSITION_SCHEMA: Schema = {
    "partition_no": "int",
    "log_offset": "bigint",
    "ingest_ts": "timestamp_ntz",
}
MESSAGE_SCHEMA = LOG_POSITION_SCHEMA | {"payload": "binary"}
OBJECT_VERSION_SCHEMA: Schema = {"object_key": "string", "modified_ts": "timestamp_ntz"}
OBJECT_SCHEMA = OBJECT_VERSION_SCHEMA | {"body": "string"}
RECORD_SCHEMA = {"seq": "bigint", "ingest_ts": "timestamp_ntz"} | RAW_PIN_SCHEMA
EXPORTED_PIN_SCHEMA = CLEAN_PIN_SCHEMA | {"pin_index": "bigint"}

# Ordering columns for each input. The row with the greater tuple is the more recent.
REQUEST_ORDER = ("received_ts", "request_id")
MESSAGE_ORDER = ("ingest_ts", "partition_no", "log_offset")
OBJECT_ORDER = ("modified_ts", "object_key")
RECORD_ORDER = ("ingest_ts", "seq")


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the columns in ``schema``, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )
