"""Validate requests before they enter the log: all 11 pin fields must be present and well typed."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.documents import (
    MARKED_NULL,
    mark_values,
    parse_marked_integer,
    parse_marked_string,
)
from corkboard.operators.barrier import with_columns_once
from corkboard.operators.decoding import DOCUMENT_COLUMN, with_parsed_document
from corkboard.schemas import (
    INTEGER_FIELDS,
    JSON_FIELD_NAMES,
    PIN_FIELDS,
    RAW_PIN_SCHEMA,
    REQUEST_SCHEMA,
)

REJECTED_REQUEST_SCHEMA = REQUEST_SCHEMA | {"errors": "string"}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each request's ``body`` and add the results as columns.

    The added columns are the 11 typed pin fields (null if invalid), ``accepted``,
    ``failures`` (an array of ``field_name`` and ``reason``) and ``errors`` (the invalid fields'
    JSON names in alphabetical order, or ``malformed``). The last two are null when accepted.

    Text fields must be JSON strings, with any content. Integer fields also accept values that
    unambiguously coerce to an integer. Extra fields are ignored; duplicate keys use the last value.
    """
    marked_fields = {f"~{name}": "string" for name in JSON_FIELD_NAMES.values()}
    parsed = with_parsed_document(requests, mark_values(F.col("body")), marked_fields)
    integer_columns = {
        field: parse_marked_integer(_get_raw_value(field), RAW_PIN_SCHEMA[field])
        for field in INTEGER_FIELDS
    }
    string_columns = {
        field: parse_marked_string(_get_raw_value(field))
        for field in PIN_FIELDS
        if field not in integer_columns
    }
    typed = with_columns_once(parsed, **integer_columns).withColumns(string_columns)

    is_malformed = F.col(DOCUMENT_COLUMN).isNull()
    is_accepted = reduce(and_, map(_is_valid, PIN_FIELDS))
    sorted_fields = sorted(PIN_FIELDS, key=JSON_FIELD_NAMES.get)
    failures = F.when(
        is_malformed, F.array(_build_failure_struct("body", F.lit("malformed")))
    ).when(~is_accepted, F.array_compact(F.array(*map(_check_field, sorted_fields))))
    errors = F.when(is_malformed, "malformed").otherwise(
        F.array_join("failures.field_name", ",")
    )
    return (
        typed.withColumns({"accepted": is_accepted, "failures": failures})
        .withColumn("errors", errors)
        .drop(DOCUMENT_COLUMN)
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return requests that passed :func:`validate_requests` as typed, uncleaned pins."""
    return validated.filter("accepted").select("request_id", "received_ts", *PIN_FIELDS)


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return requests that failed :func:`validate_requests`, with their raw body and errors."""
    return validated.filter("NOT accepted").select(*REJECTED_REQUEST_SCHEMA)


def _get_raw_value(field: str) -> Column:
    return F.col(DOCUMENT_COLUMN)[f"~{JSON_FIELD_NAMES[field]}"]


def _is_valid(field: str) -> Column:
    is_string = _get_raw_value(field).startswith("~").eqNullSafe(True)
    return F.isnotnull(field) if field in INTEGER_FIELDS else is_string


def _check_field(field: str) -> Column:
    value = _get_raw_value(field)
    reason = (
        F.when(value.isNull(), "missing")
        .when(value == MARKED_NULL, "null")
        .otherwise("wrong_type")
    )
    return F.when(
        ~_is_valid(field), _build_failure_struct(JSON_FIELD_NAMES[field], reason)
    )


def _build_failure_struct(field_name: str, reason: Column) -> Column:
    return F.struct(F.lit(field_name).alias("field_name"), reason.alias("reason"))
