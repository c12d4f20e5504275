"""Data quality reports on collector input and the effects of validation and cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.aggregates import safe_divide
from corkboard.functions.cleaning import fits_int32, followers
from corkboard.functions.keys import pin_key
from corkboard.operators.cleaning import clean_for_serving
from corkboard.operators.validation import validate_requests
from corkboard.schemas import PIN_FIELDS, RAW_PIN_SCHEMA, REQUEST_ORDER


def summarize_reject_reasons(requests: DataFrame) -> DataFrame:
    """Count rejected requests by day, field and reason, with their share of the day's requests."""
    validated = validate_requests(requests).withColumn(
        "received_date", F.col("received_ts").cast("date")
    )
    # Pre-aggregate by the full list of failures, which has low cardinality.
    failure_counts = validated.groupBy("received_date", "failures").agg(
        F.count("*").alias("n"), F.min("request_id").alias("first_id")
    )
    return (
        failure_counts.withColumn(
            "n_day", F.sum("n").over(Window.partitionBy("received_date"))
        )
        .select("*", F.inline("failures"))
        .groupBy("received_date", "field_name", "reason")
        .agg(
            F.sum("n").alias("n_requests"),
            safe_divide(F.sum("n"), F.max("n_day")).alias("day_share"),
            F.min("first_id").alias("first_request_id"),
        )
    )


def count_request_outcomes(requests: DataFrame) -> DataFrame:
    """Count the requests per day that are invalid, overwritten, unkeyed, superseded or served.

    Each deduplication stage carries request counts along with the rows it retains, which avoids
    joining back to the original requests.
    """
    is_accepted = F.col("accepted")
    request = F.struct(*REQUEST_ORDER, "unique_id")
    objects = (
        validate_requests(requests)
        .groupBy(
            F.when(is_accepted, F.col("pin_index")).alias("pin_index"),
            F.col("received_ts").cast("date").alias("received_date"),
        )
        .agg(F.count("*").alias("n"), F.max(F.when(is_accepted, request)).alias("last"))
    )
    is_landed = F.isnotnull("pin_index")
    pins = objects.groupBy(
        pin_key(F.col("last.unique_id")).alias("key"), "received_date"
    ).agg(
        F.sum("n").alias("n_received"),
        F.sum(F.when(is_landed, 0).otherwise(F.col("n"))).alias("n_invalid"),
        F.count_if(is_landed).alias("n_landed"),
    )
    has_key = F.isnotnull("key")
    latest_date = F.max("received_date").over(Window.partitionBy("key"))
    n_keyed = F.sum(F.when(has_key, F.col("n_landed")).otherwise(0))
    return (
        pins.withColumn("is_served", has_key & (F.col("received_date") == latest_date))
        .groupBy("received_date")
        .agg(
            F.sum("n_received").alias("n_received"),
            F.sum("n_invalid").alias("n_invalid"),
            F.expr("sum(n_received - n_invalid - n_landed)").alias("n_overwritten"),
            (F.sum("n_landed") - n_keyed).alias("n_bad_key"),
            (n_keyed - F.count_if("is_served")).alias("n_superseded"),
            F.count_if("is_served").alias("n_served"),
        )
    )


def get_earliest_cleaned_records(records: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` earliest records, cleaned.

    The cutoff is computed from ``seq`` alone, so the other columns are read from only a few files.
    """
    (max_seq,) = records.select("seq").orderBy("seq").limit(n).agg(F.max("seq")).first()
    return (
        clean_for_serving(records.filter(F.col("seq") <= F.lit(max_seq)))
        .orderBy("seq")
        .limit(n)
    )


def with_parsed_follower_counts(records: DataFrame) -> DataFrame:
    """Parse the raw follower count in both modes, adding ``followers`` and ``followers_exact``."""
    raw = F.col("follower_count")
    return records.withColumns(
        {"followers": followers(raw), "followers_exact": followers(raw, exact=True)}
    )


def profile_follower_formats(records: DataFrame) -> DataFrame:
    """Count parse failures, truncations and int32 overflows for each raw follower count format."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value_counts = with_parsed_follower_counts(
        records.groupBy("follower_count").count()
    )
    parsed = F.col("followers")
    return value_counts.groupBy(
        F.regexp_replace("follower_count", "[0-9]+", "9").alias("shape")
    ).agg(
        F.sum("count").alias("n_rows"),
        count_rows_where(parsed.isNull()).alias("n_unreadable"),
        count_rows_where(parsed != F.col("followers_exact")).alias("n_truncated"),
        count_rows_where(~fits_int32(parsed)).alias("n_over_32_bits"),
        F.min("follower_count").alias("example"),
    )


def summarize_cleaning_effects(records: DataFrame) -> DataFrame:
    """Count cleaning outcomes per day and field: already null, nulled, rewritten or unchanged."""
    outcomes = ("n_null_before", "n_nulled", "n_rewritten", "n_unchanged")

    def classify_outcome(field: str) -> Column:
        before = F.col(f"raw_{field}")
        after = F.col(field)
        is_rewritten = after.cast(RAW_PIN_SCHEMA[field]) != before
        return (
            F.when(before.isNull(), 0)
            .when(after.isNull(), 1)
            .when(is_rewritten, 2)
            .otherwise(3)
        )

    cleaned = clean_for_serving(
        records.withColumns({f"raw_{f}": F.col(f) for f in PIN_FIELDS})
    )
    # Pre-aggregate by outcome combination before the unpivot expands each row into 11.
    outcome_counts = cleaned.groupBy(
        F.col("ingest_ts").cast("date").alias("ingest_date"),
        *(classify_outcome(field).alias(field) for field in PIN_FIELDS),
    ).count()
    return (
        outcome_counts.unpivot(
            ["ingest_date", "count"], list(PIN_FIELDS), "field_name", "outcome"
        )
        .groupBy("ingest_date", "field_name")
        .agg(
            *(
                F.sum(
                    F.when(F.col("outcome") == code, F.col("count")).otherwise(0)
                ).alias(name)
                for code, name in enumerate(outcomes)
            )
        )
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Return the null, blank and distinct counts and the maximum string length of each column."""
    columns = table.columns
    is_string = F.col("field_name").isin(
        [name for name, dtype in table.dtypes if dtype == "string"]
    )
    value, n = F.col("value"), F.col("count")
    value_counts = (
        table.select(*(F.col(name).cast("string") for name in columns))
        .unpivot([], columns, "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    zero_counts = table.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)).alias("field_name"), F.lit(0).alias("count")
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(value.isNull(), n).otherwise(0)).alias("n_null"),
            F.sum(F.when(F.trim(value) == "", n).otherwise(0)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.max(F.when(is_string, F.length(value))).alias("max_length"),
        )
    )
