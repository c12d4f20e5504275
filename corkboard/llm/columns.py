"""Helpers for transforming a caller's DataFrame without affecting its other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(column).cast("binary")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text hash, as ids may be null or duplicated. Sorts by id."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of ``struct_expr`` as a top-level column."""
    temp_column = unique_column_name(df, "_values")
    struct_df = df.withColumn(temp_column, struct_expr)
    fields = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def join_findings(
    docs: DataFrame,
    key: Column,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching row as a struct, or null if there is no match.
    ``findings`` must have one row per ``key``. Materialize it first so adaptive query execution can
    split the skewed join if one document has many duplicates.
    """
    key_column = unique_column_name(docs, "_key")
    finding_column = unique_column_name(docs, "_found")
    lookup_df = findings.select(
        F.col("key").alias(key_column), F.struct("*").alias(finding_column)
    )
    joined_df = docs.withColumn(key_column, key).join(lookup_df, key_column, "left")
    return joined_df.withColumns(build_columns(F.col(finding_column))).drop(
        key_column, finding_column
    )
