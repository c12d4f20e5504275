"""Decode JSON text into the 11 raw pin columns. Corrupt records are retained and flagged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.documents import (
    extract_json_integer,
    parse_with_sentinels,
    payload_text,
    unwrap_parsed_object,
)
from corkboard.functions.keys import is_pin_object
from corkboard.operators.barrier import with_columns_once
from corkboard.schemas import (
    INTEGER_FIELDS,
    JSON_FIELD_NAMES,
    PIN_FIELDS,
    RAW_PIN_SCHEMA,
    Schema,
    to_ddl,
)

DOCUMENT_COLUMN = "document"


def with_parsed_document(
    df: DataFrame, text: Column, fields: Schema | None = None
) -> DataFrame:
    """Parse ``text`` into a ``document`` column: a struct of ``fields`` if given, else a map.

    The column is null unless the text is a single, strictly valid JSON object.
    """
    object_type = (
        f"struct<{to_ddl(fields | {'seal': 'string'})}>"
        if fields
        else "map<string,string>"
    )
    parsed = with_columns_once(
        df, **{DOCUMENT_COLUMN: parse_with_sentinels(text, object_type)}
    )
    return parsed.withColumn(
        DOCUMENT_COLUMN, unwrap_parsed_object(F.col(DOCUMENT_COLUMN))
    )


def decode(
    df: DataFrame, text: Column, fields: Sequence[str] = PIN_FIELDS
) -> DataFrame:
    """Add the raw pin ``fields`` parsed from ``text``, plus ``is_corrupt`` and ``corrupt_record``.

    Parsing is permissive: missing fields and mistyped integer fields become null, numbers in
    string fields are read as strings, and extra fields are ignored. Text that is not a JSON
    object is flagged as corrupt: its fields are null and the text is kept in ``corrupt_record``.
    """
    integer_fields = [field for field in fields if field in INTEGER_FIELDS]
    json_schema = {
        JSON_FIELD_NAMES[field]: "variant" if field in integer_fields else "string"
        for field in fields
    }
    document = F.col(DOCUMENT_COLUMN)
    columns = {field: document[JSON_FIELD_NAMES[field]] for field in fields}
    columns |= {
        field: extract_json_integer(columns[field], RAW_PIN_SCHEMA[field])
        for field in integer_fields
    }
    columns |= {
        "is_corrupt": document.isNull(),
        "corrupt_record": F.when(document.isNull(), text),
    }
    return (
        with_parsed_document(df, text, json_schema)
        .withColumns(columns)
        .drop(DOCUMENT_COLUMN)
    )


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = PIN_FIELDS
) -> DataFrame:
    """Replace each log message's UTF-8 ``payload`` with the decoded pin columns."""
    return decode(messages, payload_text(), fields).drop("payload")


def filter_pin_objects(objects: DataFrame) -> DataFrame:
    """Filter bucket objects to pin objects, excluding others such as incomplete uploads."""
    return objects.filter(is_pin_object(F.col("object_key")))


def decode_objects(objects: DataFrame, fields: Sequence[str] = PIN_FIELDS) -> DataFrame:
    """Return a bucket's pin objects with ``body`` replaced by the decoded pin columns."""
    return decode(filter_pin_objects(objects), F.col("body"), fields).drop("body")
