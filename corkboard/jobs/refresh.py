"""Refresh the serving table from landed pins, as a one-off batch or on a schedule."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.files import join_path
from corkboard.jobs.loading import load_pins, with_message_origin, start_loading
from corkboard.operators.decoding import decode_objects
from corkboard.operators.narrowing import filter_by_keys
from corkboard.schemas import (
    OBJECT_SCHEMA,
    OBJECT_ORDER,
    OBJECT_VERSION_SCHEMA,
    PIN_FIELDS,
)
from corkboard.scratch import materialize, short_lived_scratch
from corkboard.sources.bucket import read_bucket
from corkboard.sources.daily import DailyTable
from corkboard.sources.landing import (
    current_objects,
    read_landing_zone,
    stream_landing_writes,
)
from corkboard.sources.parquet import stream_table
from corkboard.sources.serving import get_existing_table, with_lineage
from corkboard.streaming.sinks import for_each_batch, on_each_trigger

REFRESH_INTERVAL = "5 minutes"


def refresh(
    spark: SparkSession,
    bucket: str,
    table: str,
    rejects: str,
    layout: str = "table",
    since: str | None = None,
) -> None:
    """Scan the landed pins, clean them and upsert them into the serving table by pin id.

    ``layout`` is a bucket layout (table, files, keyed) or ``zone`` for a landing zone. ``since``
    excludes pins that landed before that UTC time. The table is created if it does not exist.
    """
    load_pins(_read_landed_pins(spark, bucket, layout, since), table, rejects)


def refresh_existing(
    spark: SparkSession,
    bucket: str,
    table: str,
    rejects: str,
    mapping: str = "pin_index=index",
    layout: str = "table",
) -> None:
    """Refresh an existing serving table without changing its schema.

    ``mapping`` maps pin fields to differently named table columns, as ``field=column,...``. A
    number that overflows its column is stored as null. Without lineage columns there is no way to
    tell which row is newer, so each pin's latest object in the bucket overwrites the stored row.
    """
    target = get_existing_table(spark, table, _parse_mapping(mapping))
    load_pins(_read_landed_pins(spark, bucket, layout), target, rejects)


def start_scheduled_refresh(
    spark: SparkSession,
    bucket: str,
    table: str,
    rejects: str,
    checkpoint: str,
    layout: str = "table",
    every: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Refresh the serving table incrementally, loading only what has landed since the last run.

    The checkpoint tracks what has been processed. The table keeps each pin's latest object
    regardless of run order, so a late-arriving object or a retry cannot overwrite newer data.

    Each run loads what :func:`refresh` would at that moment. A pin whose object is overwritten
    before any run reads it is therefore never loaded, while one already loaded stays in the table.
    """
    if layout == "zone":
        load_batch = partial(
            _refresh_new_writes, zone=bucket, table=table, rejects=rejects
        )
        writes = stream_landing_writes(spark, bucket)
        return for_each_batch(
            writes, lambda batch_df, _: load_batch(batch_df), checkpoint, every
        )
    if layout == "table":
        pins = _decode_object_pins(stream_table(spark, bucket, OBJECT_SCHEMA))
        return start_loading(pins, table, rejects, checkpoint, every)

    # The other layouts overwrite objects in place, which a file stream would not detect.
    ledger_path = join_path(checkpoint, "handled")
    run_refresh = partial(
        _refresh_new_versions, spark, bucket, layout, table, rejects, ledger_path
    )
    return on_each_trigger(spark, run_refresh, checkpoint, every)


def _refresh_new_writes(writes: DataFrame, zone: str, table: str, rejects: str) -> None:
    with current_objects(writes, zone) as objects:
        load_pins(_prepare_zone_pins(objects), table, rejects)


def _refresh_new_versions(
    spark: SparkSession,
    bucket: str,
    layout: str,
    table: str,
    rejects: str,
    handled: str,
) -> None:
    """Load object versions (key and timestamp) not in the ``handled`` ledger, then record them."""
    ledger = DailyTable(
        spark,
        handled,
        OBJECT_VERSION_SCHEMA,
        OBJECT_ORDER,
        "modified_ts",
        "landed_date",
    )
    with short_lived_scratch():
        versions = materialize(
            read_bucket(spark, bucket, layout).select(*OBJECT_VERSION_SCHEMA)
        )
        new_versions = materialize(ledger.missing(versions))
        (min_modified_ts,) = new_versions.agg(F.min("modified_ts")).first()
        if min_modified_ts:
            recent_objects = read_bucket(
                spark, bucket, layout, since=str(min_modified_ts)
            )
            load_pins(
                _decode_object_pins(
                    filter_by_keys(recent_objects, new_versions.select("object_key"))
                ),
                table,
                rejects,
            )
            ledger.append(new_versions)


def _parse_mapping(mapping: str) -> dict[str, str]:
    pairs = [
        [name.strip() for name in pair.split("=")]
        for pair in mapping.split(",")
        if pair
    ]
    if not all(len(pair) == 2 and pair[0] in PIN_FIELDS for pair in pairs):
        raise ValueError(f"Expected pairs of a pin field and a column, got {mapping!r}")
    return dict(pairs)


def _read_landed_pins(
    spark: SparkSession, bucket: str, layout: str, since: str | None = None
) -> DataFrame:
    if layout == "zone":
        return _prepare_zone_pins(read_landing_zone(spark, bucket, since))
    return _decode_object_pins(read_bucket(spark, bucket, layout, since))


def _prepare_zone_pins(landed_pins: DataFrame) -> DataFrame:
    corruption_defaults = {
        "is_corrupt": F.lit(False),
        "corrupt_record": F.lit(None).cast("string"),
    }
    return with_message_origin(landed_pins).withColumns(corruption_defaults)


def _decode_object_pins(objects: DataFrame) -> DataFrame:
    return with_lineage(
        decode_objects(objects), source_ts="modified_ts", source_key="object_key"
    )
