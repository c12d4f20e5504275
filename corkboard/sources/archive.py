"""Archive tables for decoded records, raw or cleaned."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.schemas import CLEAN_PIN_SCHEMA, RECORD_SCHEMA
from corkboard.sources.keyed import Table
from corkboard.sources.parquet import read_table


def raw_archive(spark: SparkSession, path: str) -> Table:
    """Return the append-only table of raw records, which supports pin erasure."""
    return Table(spark, path, RECORD_SCHEMA)


def cleaned_archive(spark: SparkSession, path: str) -> Table:
    """Return the append-only table of cleaned records, including duplicates and invalid IDs."""
    return Table(spark, path, RECORD_SCHEMA | CLEAN_PIN_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the current records of a :func:`raw_archive`, falling back to plain Parquet."""
    archive = raw_archive(spark, path)
    return (
        archive.read() if archive.exists() else read_table(spark, path, RECORD_SCHEMA)
    )
