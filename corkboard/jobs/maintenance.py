"""Table maintenance: import tables, compact small commits and expire superseded data."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corkboard.sources.archive import cleaned_archive, raw_archive
from corkboard.sources.bucket import keyed_bucket
from corkboard.sources.keyed import KeyedTable, Table
from corkboard.sources.log import sending_ledger
from corkboard.sources.serving import existing_folder, rejects_table, serving_folder
from corkboard.streaming import totals
from corkboard.streaming.current_totals import pin_shares
from corkboard.streaming.publish_confirm import confirmations
from corkboard.streaming.resend_sessions import session_table
from corkboard.streaming.serving_lookup import marked_records

_category_keyed_table = partial(KeyedTable, key=["category"], is_large=False)

# Tables that gain a commit per run or micro-batch. Streaming tables are keyed by command name.
TABLE_KINDS: dict[str, Callable[[SparkSession, str], Table]] = {
    "serving": serving_folder,
    "existing": existing_folder,
    "rejects": rejects_table,
    "bucket": keyed_bucket,
    "records": raw_archive,
    "cleaned-records": cleaned_archive,
    "ledger": sending_ledger,
    "stream-count": partial(_category_keyed_table, schema=totals.CATEGORY_COUNT_SCHEMA),
    "stream-mean": partial(_category_keyed_table, schema=totals.CATEGORY_MEAN_SCHEMA),
    "stream-windows": partial(
        KeyedTable, schema=totals.WINDOW_METRICS_SCHEMA, key=totals.WINDOW_KEY
    ),
    "stream-totals": pin_shares,
    "stream-sessions": session_table,
    "stream-lookup": marked_records,
    "stream-confirm": confirmations,
}


def open_table(spark: SparkSession, path: str, kind: str) -> Table:
    """Open a table and check that its columns match ``kind``, so a rewrite cannot drop any."""
    target = _get_table_for_kind(spark, path, kind)
    if not target.exists():
        raise FileNotFoundError(f"There is no {kind} table at {path}")
    if list(target.stored_schema()) != list(target.schema):
        raise ValueError(
            f"The table at {path} does not have the columns of a {kind} table"
        )
    return target


def import_table(spark: SparkSession, source: str, table: str, kind: str) -> None:
    """Create a table, such as a bucket or a record archive, from plain Parquet files.

    Neither an existing table nor the source is modified.
    """
    _get_table_for_kind(spark, table, kind).create(spark.read.parquet(source))


def compact_table(spark: SparkSession, table: str, kind: str = "serving") -> DataFrame:
    """Compact a table's commits into one snapshot and return the superseded folders.

    For a stream, ``table`` is its sink or output folder. The table's writer may keep running. The
    superseded folders are not deleted, since a reader may still be using them.
    """
    target = open_table(spark, table, kind)
    target.compact()
    return spark.createDataFrame(zip(target.expired_folders()), "expired_folder string")


def maintain_table(
    spark: SparkSession, table: str, kind: str = "serving", retention_hours: float = 24
) -> DataFrame:
    """Compact a table and expire data superseded at least ``retention_hours`` ago.

    The retention period should exceed the longest-running read. The writer may keep running. The
    report gives each superseded folder's ``outcome``: retained for now, removed, or left to the
    owner. Only folders written by this application are deleted. Folders from earlier runs are
    reported until the owner deletes them.
    """
    if retention_hours < 0:
        raise ValueError("The retention period cannot be negative")
    target = open_table(spark, table, kind)
    target.compact()
    outcomes = target.expire(timedelta(hours=retention_hours))
    return spark.createDataFrame(outcomes.items(), "folder string, outcome string")


def _get_table_for_kind(spark: SparkSession, path: str, kind: str) -> Table:
    if kind not in TABLE_KINDS:
        raise ValueError(
            f"A table's kind is one of {', '.join(TABLE_KINDS)}, not {kind!r}"
        )
    return TABLE_KINDS[kind](spark, path)
