"""Daily and hourly traffic trends, computed from raw archived records."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from corkboard.functions.aggregates import EXACT_SUM_TYPE, safe_divide
from corkboard.functions.cleaning import followers
from corkboard.functions.times import add_minutes, floor_to_interval
from corkboard.operators.cleaning import clean_for_serving
from corkboard.operators.pins import filter_valid_keys
from corkboard.operators.ranking import latest_per_key
from corkboard.schemas import RECORD_ORDER, Schema
from corkboard.scratch import materialize

BASELINE_HOURS = 24

# 2 ** 14 registers estimate a distinct count with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A KLL sketch of this size estimates quantiles with a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384

# KLL sketches are large, so each day's are merged in this many buckets before the final merge.
SKETCH_MERGE_BUCKETS = 256

PIN_SKETCH_SCHEMA: Schema = {
    "ingest_date": "date",
    "category": "string",
    "sketch": "binary",
}


def with_ingest_date(records: DataFrame) -> DataFrame:
    """Add an ``ingest_date`` column derived from ``ingest_ts``."""
    return records.withColumn("ingest_date", F.col("ingest_ts").cast("date"))


def day_range_window(group_col: str, start: int, end: int) -> WindowSpec:
    """Return a per-group window from ``start`` to ``end`` calendar days after ``ingest_date``."""
    return (
        Window.partitionBy(group_col)
        .orderBy(F.unix_date("ingest_date"))
        .rangeBetween(start, end)
    )


def compute_category_trend(records: DataFrame) -> DataFrame:
    """Count daily records, distinct pins and new pins per category, with a 7-day record total."""
    distinct_records = filter_valid_keys(
        records.select("unique_id", "category", *RECORD_ORDER)
    ).distinct()
    daily_pins = (
        with_ingest_date(clean_for_serving(distinct_records))
        .groupBy("unique_id", "ingest_date", "category")
        .agg(
            F.count("*").alias("n_records"),
            F.min(F.struct(*RECORD_ORDER)).alias("arrival"),
        )
    )
    is_first = (
        F.row_number().over(Window.partitionBy("unique_id").orderBy("arrival")) == 1
    )
    return (
        daily_pins.withColumn("is_first", is_first)
        .groupBy("ingest_date", "category")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_pins"),
            F.count_if("is_first").alias("n_new_pins"),
        )
        .withColumn(
            "records_7d", F.sum("n_records").over(day_range_window("category", -6, 0))
        )
    )


def compute_daily_category_snapshots(records: DataFrame) -> DataFrame:
    """Compute per-category metrics of the keyed table as of the end of each day.

    A pin's last record of a day emits a positive delta on that day and a negative delta when it is
    superseded. Metrics are running totals of the deltas, so cost does not grow as pins times days.
    """
    columns = ("unique_id", "category", "follower_count", "downloaded", *RECORD_ORDER)
    valid_records = with_ingest_date(filter_valid_keys(records.select(*columns)))
    daily_states = clean_for_serving(
        latest_per_key(valid_records, ["unique_id", "ingest_date"], RECORD_ORDER)
    )
    next_change = F.lead("ingest_date").over(
        Window.partitionBy("unique_id").orderBy("ingest_date")
    )
    sign = F.col("sign")
    follower_count = F.col("follower_count")
    delta_exprs = {
        "n_pins": sign,
        "n_downloaded": F.when(F.col("downloaded"), sign).otherwise(0),
        "n_counts": F.when(follower_count.isNotNull(), sign),
        "sum_followers": sign * follower_count.cast(EXACT_SUM_TYPE),
    }
    deltas = materialize(
        daily_states.withColumn("next_change", next_change)
        .selectExpr("*", "stack(2, ingest_date, 1, next_change, -1) AS (day, sign)")
        .dropna(subset="day")
        .groupBy("category", "day")
        .agg(*(F.sum(expr).alias(name) for name, expr in delta_exprs.items()))
    )

    window = Window.partitionBy("category").orderBy("day")
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(window) for name in delta_exprs}
    )
    end_date = F.coalesce(
        F.date_sub(F.lead("day").over(window), 1), deltas.agg(F.max("day")).scalar()
    )
    return (
        running_totals.withColumn("until", end_date)
        .filter("n_pins > 0")
        .select(
            F.explode(F.sequence("day", "until")).alias("as_of_date"),
            "category",
            "n_pins",
            "n_downloaded",
            safe_divide(F.col("sum_followers"), F.col("n_counts")).alias(
                "avg_followers"
            ),
        )
    )


def detect_hourly_anomalies(records: DataFrame) -> DataFrame:
    """Compute the z-score of each hour's record count against the preceding 24 hours.

    Hours without records are included because they indicate outages. Each count is exploded to the
    later hours whose baseline includes it, so no single task needs the whole series.
    """
    hour = floor_to_interval(F.col("ingest_ts"), 60).alias("hour_start")
    counts = materialize(records.groupBy(hour).agg(F.count_distinct("seq").alias("n")))
    bounds = counts.agg(
        F.min("hour_start").alias("start"), F.max("hour_start").alias("stop")
    )
    hours = bounds.selectExpr(
        "*", "explode(sequence(start, stop, INTERVAL 1 HOUR)) AS hour_start"
    )

    hour_offset, n = F.col("ahead"), F.col("n")
    prior_count = F.when(hour_offset > 0, n.cast(EXACT_SUM_TYPE))
    rolling_sums = (
        counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_HOURS)))
        )
        .groupBy(add_minutes(F.col("hour_start"), hour_offset * 60).alias("hour_start"))
        .agg(
            F.sum(F.when(hour_offset == 0, n)).alias("n_records"),
            F.sum(prior_count).alias("total"),
            F.sum(prior_count * prior_count).alias("squares"),
        )
    )
    # Exact integer sums ensure that 24 equal counts have a standard deviation of exactly 0.
    n_records, total, sum_squares = map(F.zeroifnull, ("n_records", "total", "squares"))
    scaled_stddev = F.sqrt(sum_squares * BASELINE_HOURS - total * total)
    has_baseline = F.col("hour_start") >= add_minutes(
        F.col("start"), BASELINE_HOURS * 60
    )
    return hours.join(rolling_sums, "hour_start", "left").select(
        "hour_start",
        n_records.alias("n_records"),
        F.when(has_baseline, safe_divide(total, F.lit(BASELINE_HOURS))).alias(
            "baseline"
        ),
        F.when(
            has_baseline, safe_divide(n_records * BASELINE_HOURS - total, scaled_stddev)
        ).alias("z_score"),
    )


def estimate_daily_follower_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each day's follower counts.

    Unlike ``percentile_approx``, the KLL sketch preserves 64-bit values exactly, so every estimate
    is a value that occurs in the data.
    """
    follower_counts = with_ingest_date(records).withColumn(
        "count", followers(F.col("follower_count"))
    )
    sketches = (
        follower_counts.withColumn(
            "lane", F.spark_partition_id() % SKETCH_MERGE_BUCKETS
        )
        .groupBy("ingest_date", "lane")
        .agg(
            F.count("count").alias("n_values"),
            F.kll_sketch_agg_bigint("count", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("ingest_date")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}")
        for p in (50, 90, 99)
    )
    return sketches.filter("n_values > 0").select("ingest_date", "n_values", *quantiles)


def build_daily_pin_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of pin IDs for each day and category."""
    pins = with_ingest_date(
        clean_for_serving(
            filter_valid_keys(records.select("ingest_ts", "category", "unique_id"))
        )
    )
    sketch = F.hll_sketch_agg("unique_id", HLL_LG_CONFIG_K)
    return pins.groupBy("ingest_date", "category").agg(sketch.alias("sketch"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per day and category without double-counting pins."""
    union = F.hll_union_agg("sketch")
    return sketches.groupBy("ingest_date", "category").agg(union.alias("sketch"))


def estimate_distinct_pins(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct pin counts per category."""

    def estimate_since(start_offset: int) -> Column:
        union = F.hll_union_agg("sketch").over(
            day_range_window("category", start_offset, 0)
        )
        return F.hll_sketch_estimate(union)

    return sketches.select(
        "ingest_date",
        "category",
        F.hll_sketch_estimate("sketch").alias("pins_1d"),
        estimate_since(-6).alias("pins_7d"),
        estimate_since(Window.unboundedPreceding).alias("pins_to_date"),
    )
