"""Pin change history, which upserts to the serving table do not retain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.aggregates import EXACT_SUM_TYPE, safe_divide
from corkboard.functions.times import MICROS_PER_DAY, micros_between
from corkboard.operators.blocks import (
    WindowEvaluator,
    lead_value,
    apply_skew_aware_windows,
    lag_value,
    running_total,
    total,
)
from corkboard.operators.cleaning import clean_for_serving
from corkboard.operators.pins import get_latest_clean_pins, filter_valid_keys
from corkboard.schemas import CLEAN_PIN_SCHEMA, CONTENT_FIELDS, RECORD_ORDER

PIN_VERSION_SCHEMA = CLEAN_PIN_SCHEMA | {
    "version_no": "bigint",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "n_records": "bigint",
}


def get_field_changes(records: DataFrame, served: DataFrame) -> DataFrame:
    """Return one row per field that upserting the records would populate, nullify or change."""
    stored = served.select("unique_id", F.struct(*CONTENT_FIELDS).alias("stored"))

    def build_comparison(field: str) -> Column:
        return F.struct(
            F.lit(field).alias("field_name"),
            F.col(f"stored.{field}").cast("string").alias("old_value"),
            F.col(field).cast("string").alias("new_value"),
        )

    old, new = F.col("old_value"), F.col("new_value")
    change_kind = (
        F.when(old.isNull(), "filled").when(new.isNull(), "erased").otherwise("changed")
    )
    return (
        get_latest_clean_pins(records)
        .join(stored, "unique_id")
        .select("unique_id", F.inline(F.array(*map(build_comparison, CONTENT_FIELDS))))
        .filter(~old.eqNullSafe(new))
        .withColumn("change_kind", change_kind)
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 version history of each pin.

    A version is a run of consecutive records with the same cleaned content. It is represented by
    its first record and is valid until the next version starts.
    """
    one = F.lit(1)
    position = F.col("position")
    content = F.struct(*CONTENT_FIELDS)

    def build_versions(pins: DataFrame, apply_windows: WindowEvaluator) -> DataFrame:
        numbered = apply_windows(
            pins.dropDuplicates(["unique_id", *RECORD_ORDER]),
            content_before=lag_value(content),
            position=running_total(one),
            n_pin_records=total(one),
        )
        versions = apply_windows(
            numbered.filter(~content.eqNullSafe(F.col("content_before"))).drop(
                "content_before"
            ),
            version_no=running_total(one),
            valid_to=lead_value(F.col("ingest_ts")),
            next_position=lead_value(position),
        )
        end = F.coalesce("next_position", F.col("n_pin_records") + 1)
        return versions.withColumns(
            {"valid_from": F.col("ingest_ts"), "n_records": end - position}
        )

    pins = clean_for_serving(filter_valid_keys(records))
    return apply_skew_aware_windows(
        pins, ["unique_id"], RECORD_ORDER, build_versions
    ).select(*PIN_VERSION_SCHEMA)


def compute_follower_growth(records: DataFrame) -> DataFrame:
    """Compute each pin's first, last and peak follower count and its growth per day.

    Pins with fewer than two parseable counts are excluded.
    """
    columns = (*RECORD_ORDER, "follower_count")
    readings = clean_for_serving(
        filter_valid_keys(records.select("unique_id", *columns))
    ).distinct()
    reading = F.when(F.isnotnull("follower_count"), F.struct(*columns))
    pin_stats = readings.groupBy("unique_id").agg(
        F.count("follower_count").alias("n_readings"),
        F.min(reading).alias("first"),
        F.max(reading).alias("last"),
        F.max("follower_count").alias("peak_followers"),
    )
    growth = F.col("last.follower_count").cast(EXACT_SUM_TYPE) - F.col(
        "first.follower_count"
    )
    elapsed_days = (
        micros_between(F.col("first.ingest_ts"), F.col("last.ingest_ts"))
        / MICROS_PER_DAY
    )
    return pin_stats.filter("n_readings >= 2").select(
        "unique_id",
        "n_readings",
        F.col("first.ingest_ts").alias("first_ts"),
        F.col("first.follower_count").alias("first_followers"),
        F.col("last.ingest_ts").alias("last_ts"),
        F.col("last.follower_count").alias("last_followers"),
        "peak_followers",
        safe_divide(growth, elapsed_days).alias("growth_per_day"),
    )
