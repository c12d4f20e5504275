"""Message log health checks: offset gaps, late messages and duplicates.

The log has a few very large partitions, so order-dependent reports run over blocks of offsets
instead of processing each partition in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corkboard.functions.times import MICROS_PER_MINUTE, micros_between
from corkboard.operators.blocks import (
    WindowMeasure,
    preceding_max,
    with_integer_blocks,
    apply_block_windows,
    lag_value,
)
from corkboard.schemas import LOG_POSITION_SCHEMA


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges, with the timestamps before and after each."""
    offset = F.col("log_offset")
    prev_offset = F.col("below")
    with_previous = _apply_partition_windows(
        messages, below=lag_value(offset), before_ts=lag_value(F.col("ingest_ts"))
    )
    return with_previous.filter(prev_offset + 1 < offset).select(
        "partition_no",
        (prev_offset + 1).alias("gap_start"),
        (offset - 1).alias("gap_end"),
        (offset - 1 - prev_offset).alias("n_missing"),
        "before_ts",
        F.col("ingest_ts").alias("after_ts"),
    )


def summarize_late_messages(messages: DataFrame) -> DataFrame:
    """Return out-of-order message counts and the maximum lateness per partition and day."""
    ingest_ts = F.col("ingest_ts")
    lateness_us = F.col("late_us")
    return (
        _apply_partition_windows(messages, newest=preceding_max(ingest_ts))
        .withColumn(
            "late_us", micros_between(ingest_ts, F.greatest("newest", ingest_ts))
        )
        .groupBy("partition_no", ingest_ts.cast("date").alias("ingest_date"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(lateness_us > 0).alias("n_late"),
            F.count_if(lateness_us > 5 * MICROS_PER_MINUTE).alias("n_over_5min"),
            F.max(lateness_us).alias("max_late_us"),
        )
    )


def summarize_duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Count the messages and bytes per day that duplicate an earlier payload."""
    payload_counts = messages.groupBy(
        F.sha2("payload", 256).alias("content"),
        F.octet_length("payload").alias("size"),
        F.col("ingest_ts").cast("date").alias("ingest_date"),
    ).count()
    is_first_day = F.col("ingest_date") == F.min("ingest_date").over(
        Window.partitionBy("content")
    )
    n_duplicates = F.when(F.isnull("content"), 0).otherwise(
        F.col("count") - is_first_day.cast("int")
    )
    return (
        payload_counts.withColumn("n_repeats", n_duplicates)
        .groupBy("ingest_date")
        .agg(
            F.sum("count").alias("n_messages"),
            F.sum("n_repeats").alias("n_repeats"),
            F.sum(F.col("n_repeats") * F.zeroifnull("size")).alias("repeated_bytes"),
        )
    )


def _apply_partition_windows(
    messages: DataFrame, **measures: WindowMeasure
) -> DataFrame:
    blocks = with_integer_blocks(messages.select(*LOG_POSITION_SCHEMA), "log_offset")
    return apply_block_windows(blocks, ["partition_no"], ["log_offset"], **measures)
