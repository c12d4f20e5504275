"""Landing bucket audits: contents, data loss and superseded objects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.documents import infer_json_type, mark_strings, unmark
from corkboard.functions.keys import (
    LANDING_KEY_PATTERN,
    fingerprint,
    is_pin_object,
    pin_key,
)
from corkboard.functions.times import add_minutes, floor_to_interval
from corkboard.operators.blocks import BLOCK_COLUMN, apply_block_windows, running_total
from corkboard.operators.decoding import (
    DOCUMENT_COLUMN,
    decode,
    decode_messages,
    decode_objects,
    filter_pin_objects,
    with_parsed_document,
)
from corkboard.operators.pins import (
    with_landing_keys,
    filter_valid_keys,
    get_latest_writes,
)
from corkboard.operators.ranking import latest_per_key
from corkboard.operators.skew import skew_join
from corkboard.schemas import (
    LOG_POSITION_SCHEMA,
    MESSAGE_ORDER,
    OBJECT_ORDER,
    PIN_FIELDS,
    RECORD_ORDER,
)
from corkboard.scratch import materialize

JSON_TYPES = ("null", "string", "integer", "fraction", "boolean", "array", "object")


def profile_field_types(objects: DataFrame) -> DataFrame:
    """Count JSON types and infer a column type for each top-level field of the landed documents."""
    parsed = with_parsed_document(
        filter_pin_objects(objects), mark_strings(F.col("body"))
    )
    # The parsed map retains duplicate keys. Reverse it so lookups find the last occurrence.
    reversed_entries = parsed.select(
        F.reverse(F.map_keys(DOCUMENT_COLUMN)).alias("names"),
        F.reverse(F.map_values(DOCUMENT_COLUMN)).alias("values"),
    )
    fields = reversed_entries.select(
        "*", F.explode(F.array_distinct("names")).alias("name")
    )
    value = F.element_at("values", F.array_position("names", F.col("name")).cast("int"))
    type_counts = fields.groupBy("name", infer_json_type(value).alias("kind")).count()
    profile = type_counts.groupBy(unmark(F.col("name")).alias("field_name")).agg(
        F.sum("count").alias("n_present"),
        *(
            F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0)).alias(
                f"n_{kind}"
            )
            for kind in JSON_TYPES
        ),
    )

    def has_only_types(*allowed: str) -> Column:
        return sum((F.col(f"n_{kind}") for kind in allowed), F.col("n_null")) == F.col(
            "n_present"
        )

    inferred_type = (
        F.when(has_only_types(), "string")
        .when(has_only_types("integer"), "bigint")
        .when(has_only_types("integer", "fraction"), "double")
        .when(has_only_types("boolean"), "boolean")
        .when(has_only_types("array"), "array")
        .when(has_only_types("object"), "struct")
        .otherwise("string")
    )
    return profile.select(
        "field_name", inferred_type.alias("inferred_type"), *profile.columns[1:]
    )


def get_landed_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record and the write count for each object key."""
    return (
        with_landing_keys(records)
        .groupBy("object_key", "ingest_date")
        .agg(
            F.count("*").alias("n_writes"),
            F.max_by(F.struct("seq", *PIN_FIELDS), F.struct(*RECORD_ORDER)).alias(
                "last"
            ),
        )
        .select(
            "object_key",
            "ingest_date",
            "last.seq",
            "n_writes",
            *(f"last.{field}" for field in PIN_FIELDS),
        )
    )


def find_overwritten_pins(records: DataFrame) -> DataFrame:
    """Find pins whose records were all overwritten in the landing bucket.

    Each pin is returned with the final write to the object key of its latest record.
    """
    writes = materialize(
        with_landing_keys(records)
        .select("object_key", "unique_id", *RECORD_ORDER)
        .distinct()
        .groupBy("object_key", "unique_id")
        .agg(
            F.count("*").alias("n_records"),
            F.max(F.struct(*RECORD_ORDER)).alias("last"),
        )
        .select("object_key", "unique_id", "n_records", "last.*")
    )
    latest_writes = latest_per_key(writes, ["object_key"], RECORD_ORDER)
    pins = (
        filter_valid_keys(writes)
        .groupBy("unique_id")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.max(F.struct(*RECORD_ORDER, "object_key")).alias("last"),
        )
        .select("unique_id", "n_records", "last.seq", "last.object_key")
    )
    retained_pins = filter_valid_keys(latest_writes).select("unique_id").distinct()
    overwritten_pins = materialize(pins.join(retained_pins, "unique_id", "anti"))
    replacements = latest_writes.selectExpr(
        "object_key", "seq AS winner_seq", "unique_id AS winner_id"
    )
    return skew_join(
        overwritten_pins, replacements, on=["object_key"], spread_by=["seq"]
    ).select(*overwritten_pins.columns, "winner_seq", "winner_id")


def find_index_collisions(records: DataFrame) -> DataFrame:
    """Find indexes shared by multiple pins and count the days their object keys collide."""
    index_usage = (
        filter_valid_keys(with_landing_keys(records))
        .select("pin_index", "ingest_date", "unique_id")
        .distinct()
    )
    index_usage = materialize(index_usage)
    pin_counts = index_usage.groupBy("pin_index").agg(
        F.count_distinct("unique_id").alias("n_pins")
    )
    collisions = (
        index_usage.groupBy("pin_index", "ingest_date").count().filter("count > 1")
    )
    collision_days = collisions.groupBy("pin_index").agg(
        F.count("*").alias("n_contested_days")
    )
    shared_indexes = pin_counts.filter("n_pins > 1").join(
        collision_days, "pin_index", "left"
    )
    return shared_indexes.fillna({"n_contested_days": 0})


def audit_object_keys(objects: DataFrame) -> DataFrame:
    """Validate object keys against content, counting objects and bytes by write date and finding.

    The first matching finding applies: ``stray`` (not read by any refresh), ``odd_name``,
    ``corrupt``, ``wrong_index`` (the body's index differs or is missing), ``wrong_day`` or ``ok``.
    """
    key = F.col("object_key")
    landed_date = F.col("modified_ts").cast("date")
    key_index, key_date = (
        F.regexp_extract(key, LANDING_KEY_PATTERN, group) for group in (1, 2)
    )
    finding = (
        F.when(~is_pin_object(key), "stray")
        .when(key_index == "", "odd_name")
        .when(F.col("is_corrupt"), "corrupt")
        .when(~key_index.eqNullSafe(F.col("pin_index").cast("string")), "wrong_index")
        .when(key_date != landed_date.cast("string"), "wrong_day")
        .otherwise("ok")
    )
    return (
        decode(objects, F.col("body"), ["pin_index"])
        .groupBy(landed_date.alias("landed_date"), finding.alias("finding"))
        .agg(
            F.count("*").alias("n_objects"),
            F.sum(F.octet_length("body")).alias("n_bytes"),
        )
    )


def reconcile_log_with_bucket(messages: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the reconciliation status of each object expected from the log or in the bucket."""
    content_hash = fingerprint(*PIN_FIELDS)
    logged = decode_messages(messages).select(
        *LOG_POSITION_SCHEMA,
        "pin_index",
        F.col("unique_id").alias("log_id"),
        content_hash.alias("expected"),
    )
    landed = decode_objects(objects).select(
        "object_key",
        "is_corrupt",
        F.col("unique_id").alias("landed_id"),
        content_hash.alias("actual"),
    )
    status = (
        F.when(F.isnull("actual"), "not_landed")
        .when(F.isnull("expected"), "not_in_log")
        .when(F.col("is_corrupt"), "corrupt")
        .when(F.col("expected") == F.col("actual"), "same")
        .otherwise("different")
    )
    joined = get_latest_writes(logged, MESSAGE_ORDER).join(landed, "object_key", "full")
    return joined.select("object_key", status.alias("status"), "log_id", "landed_id")


def find_superseded_objects(objects: DataFrame) -> DataFrame:
    """Return objects superseded by a newer object for the same pin, with their size in bytes."""
    with_size = objects.withColumn("n_bytes", F.octet_length("body").cast("bigint"))
    pins = filter_valid_keys(decode_objects(with_size, ["unique_id"]))
    pins = materialize(pins.select("unique_id", *OBJECT_ORDER, "n_bytes"))
    current_keys = latest_per_key(pins, ["unique_id"], OBJECT_ORDER).selectExpr(
        "unique_id", "object_key AS current_key"
    )
    return (
        skew_join(pins, current_keys, on=["unique_id"], spread_by=["object_key"])
        .filter("object_key != current_key")
        .select("object_key", "unique_id", "current_key", "n_bytes")
    )


def summarize_refresh_runs(
    objects: DataFrame, served: DataFrame, minutes: int = 5
) -> DataFrame:
    """Count input objects, rejects, inserts, updates and table rows for each scheduled refresh."""
    run_ts = add_minutes(floor_to_interval(F.col("modified_ts"), minutes), minutes)
    pin_runs = (
        decode_objects(objects, ["unique_id"])
        .groupBy(pin_key(F.col("unique_id")).alias("unique_id"), run_ts.alias("run_ts"))
        .count()
        .withColumn("first_run", F.min("run_ts").over(Window.partitionBy("unique_id")))
        .join(
            served.select("unique_id", F.lit(True).alias("is_stored")),
            "unique_id",
            "left",
        )
    )
    has_key = F.isnotnull("unique_id")
    is_new = F.isnull("is_stored") & (F.col("run_ts") == F.col("first_run"))
    runs = materialize(
        pin_runs.groupBy("run_ts").agg(
            F.sum("count").alias("n_objects"),
            F.sum(F.when(has_key, 0).otherwise(F.col("count"))).alias("n_rejected"),
            F.count_if(has_key & is_new).alias("n_inserted"),
            F.count_if(has_key & ~is_new).alias("n_rewritten"),
        )
    )
    blocks = runs.withColumn(BLOCK_COLUMN, F.col("run_ts").cast("date"))
    cumulative = apply_block_windows(
        blocks, [], ["run_ts"], n_added=running_total(F.col("n_inserted"))
    )
    n_stored = served.agg(F.count("*")).scalar()
    return cumulative.select(
        *runs.columns, (n_stored + F.col("n_added")).alias("table_rows")
    )
