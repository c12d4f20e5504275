"""Tables derived from the archive and the serving table, and the jobs that maintain them."""

from pyspark.sql import SparkSession

from corkboard.analytics import history, tags, trends
from corkboard.schemas import EXPORTED_PIN_SCHEMA, conform_to_schema
from corkboard.sources.archive import read_records
from corkboard.sources.keyed import Table
from corkboard.sources.parquet import read_table
from corkboard.sources.serving import get_serving_table


def export_serving_table(spark: SparkSession, table: str, export: str) -> None:
    """Export the serving table to a new folder as plain Parquet, in the schema reports expect."""
    source_table = get_serving_table(spark, table)
    if not source_table.exists():
        raise FileNotFoundError(f"There is no serving table at {table}")
    conform_to_schema(source_table.read(), EXPORTED_PIN_SCHEMA).write.parquet(export)


def history_table(spark: SparkSession, path: str) -> Table:
    """Return the history table, with one row per pin version."""
    return Table(spark, path, history.PIN_VERSION_SCHEMA)


def build_history(spark: SparkSession, records: str, table: str) -> None:
    """Rebuild the history table with every version of each pin and its validity interval."""
    history_table(spark, table).replace(
        history.build_version_history(read_records(spark, records))
    )


def tag_table(spark: SparkSession, path: str) -> Table:
    """Return the tag index table, with one row per tag and pin."""
    return Table(spark, path, tags.TAGGED_PIN_SCHEMA)


def build_tag_table(spark: SparkSession, export: str, table: str) -> None:
    """Rebuild the inverted index for tag lookups, since the serving table is keyed by pin ID."""
    postings_df = tags.rank_pins_by_tag(read_table(spark, export, EXPORTED_PIN_SCHEMA))
    # Sort by tag so that lookups can skip Parquet pages for other tags.
    tag_table(spark, table).replace(postings_df.sortWithinPartitions("tag", "place"))


def sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the sketch table, with one sketch of a few kilobytes per day and category."""
    return Table(spark, path, trends.PIN_SKETCH_SCHEMA)


def update_pin_sketches(spark: SparkSession, records: str, table: str) -> None:
    """Merge records into the daily sketches that estimate distinct pins over any date range.

    Updates are incremental, so only new records are needed. Late or replayed records are safe.
    """
    target_table = sketch_table(spark, table)
    new_sketches_df = trends.build_daily_pin_sketches(read_records(spark, records))
    target_table.replace(
        trends.merge_sketches(new_sketches_df.unionByName(target_table.read()))
    )
