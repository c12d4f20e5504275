"""The landing zone: raw pins stored as JSON Lines, partitioned by day.

One file per pin would mean billions of files, so writers append to shared files and readers
deduplicate by object key, keeping the latest write.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.operators.narrowing import filter_by_keys
from corkboard.operators.ranking import latest_per_key
from corkboard.schemas import LOG_POSITION_SCHEMA, MESSAGE_ORDER, RAW_PIN_SCHEMA
from corkboard.scratch import cached
from corkboard.sources.daily import DailyTable
from corkboard.sources.parquet import create_empty_df

LANDED_PIN_SCHEMA = {"object_key": "string"} | LOG_POSITION_SCHEMA | RAW_PIN_SCHEMA

_FILE_PATH_COLUMN = "_metadata.file_path"


def get_landing_writes_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of all landing zone writes, including superseded ones."""
    key_columns = ["partition_no", "log_offset"]
    return DailyTable(
        spark,
        path,
        LANDED_PIN_SCHEMA,
        key_columns,
        "ingest_ts",
        "ingest_date",
        file_format="json",
        regroup=False,
    )


def read_landing_zone(
    spark: SparkSession, path: str, since: str | None = None
) -> DataFrame:
    """Read the latest pin per object key, optionally only those ingested at or after ``since`` (UTC)."""
    writes = get_landing_writes_table(spark, path).read()
    if since:
        start_ts = F.lit(since).cast("timestamp_ntz")
        pruned_writes = writes.filter(F.col("ingest_date") >= start_ts.cast("date"))
        writes = pruned_writes.filter(F.col("ingest_ts") >= start_ts)
    return latest_per_key(writes, ["object_key"], MESSAGE_ORDER)


def stream_landing_writes(spark: SparkSession, path: str) -> DataFrame:
    """Stream landing zone writes, adding a ``file`` column with the hash of the source file path.

    ``file`` is null for invalid records: those with no object key or in the wrong date partition.
    """
    zone = get_landing_writes_table(spark, path)
    partition_dir = F.concat(
        F.lit(f"/{zone.day}="), F.col(zone.time).cast("date"), F.lit("/")
    )
    is_valid = F.isnotnull("object_key") & F.col(_FILE_PATH_COLUMN).contains(
        partition_dir
    )
    return zone.stream().withColumn(
        "file", F.when(is_valid, F.xxhash64(_FILE_PATH_COLUMN))
    )


@contextmanager
def current_objects(writes: DataFrame, path: str) -> Iterator[DataFrame]:
    """Yield the zone's latest record for each object key in a :func:`stream_landing_writes` micro-batch.

    The batch is parsed once. An object key includes its date, so only the other files in the batch's
    date partitions are scanned for newer writes. The result is backed by cached data, so using it
    inside the ``with`` block does not re-read any files.
    """
    zone = get_landing_writes_table(writes.sparkSession, path)
    position = F.struct(*MESSAGE_ORDER)
    with cached(latest_per_key(writes, ["object_key"], MESSAGE_ORDER)) as deduped_batch:
        keys_per_file = dict(deduped_batch.groupBy("file").count().collect())
        other_writes = _read_writes_excluding_files(
            zone, zone.days_of(deduped_batch), list(keys_per_file)
        )
        matching_writes = filter_by_keys(
            other_writes,
            deduped_batch.select("object_key"),
            sum(keys_per_file.values()),
        )
        valid_batch = deduped_batch.filter(F.isnotnull("file")).select(
            *LANDED_PIN_SCHEMA
        )
        batch_positions = valid_batch.select(
            F.col("object_key").alias("own_key"), position.alias("own_position")
        )
        is_stale = (F.col("object_key") == F.col("own_key")) & (
            position <= F.col("own_position")
        )
        newer_writes = latest_per_key(
            matching_writes, ["object_key"], MESSAGE_ORDER
        ).join(batch_positions, is_stale, "anti")
        with cached(newer_writes.select(*LANDED_PIN_SCHEMA)) as newer_writes:
            yield valid_batch.join(newer_writes, "object_key", "anti").unionByName(
                newer_writes
            )


def _read_writes_excluding_files(
    zone: DailyTable, days: list[date], file_hashes: list[int | None]
) -> DataFrame:
    """Read the writes for ``days``, skipping the files in ``file_hashes`` without opening them.

    A ``None`` hash marks an invalid record, which may have displaced a valid one during
    deduplication, so in that case no files are skipped.
    """
    writes = zone.read(days)
    if file_hashes and None not in file_hashes:
        writes = writes.filter(~F.xxhash64(_FILE_PATH_COLUMN).isin(file_hashes))
    return (
        create_empty_df(zone.spark, LANDED_PIN_SCHEMA) if writes.isEmpty() else writes
    )
