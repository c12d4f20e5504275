"""Estimate the stream's most frequent tags (heavy hitters) with a fixed number of counters.

The counters are a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012).
Counts are never overestimated, and are underestimated by at most ``n_total / MAX_COUNTERS``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.files import join_path
from corkboard.functions.cleaning import real_tags
from corkboard.functions.text import tag_set
from corkboard.schemas import RECORD_SCHEMA, Schema
from corkboard.scratch import cached
from corkboard.sources.keyed import Table
from corkboard.sources.parquet import stream_table
from corkboard.streaming.sinks import for_each_batch

MAX_COUNTERS = 4_000

# Report a tag once its estimated count reaches the total tag occurrences divided by this value.
REPORT_THRESHOLD_DIVISOR = 1_000

HEAVY_TAG_SCHEMA: Schema = {"tag": "string", "est_count": "bigint", "n_total": "bigint"}


def start_heavy_tags(
    spark: SparkSession, records: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Track the most frequent tags with bounded state, regardless of tag cardinality.

    ``output`` is the directory for the counters and the checkpoint.
    """
    return for_each_batch(
        stream_table(spark, records, RECORD_SCHEMA).select("tag_list"),
        lambda batch, batch_id: update_heavy_tags(batch, batch_id, output),
        join_path(output, "checkpoint"),
        every,
    )


def update_heavy_tags(
    records: DataFrame, batch_id: int, output: str, max_counters: int = MAX_COUNTERS
) -> None:
    """Merge a batch's exact counts into the summary and prune it to ``max_counters`` rows."""
    summary = _get_summary_table(records.sparkSession, output)
    if summary.has_batch(batch_id):
        return
    tags = records.select(F.explode(tag_set(real_tags(F.col("tag_list")))).alias("tag"))
    occurrences = tags.withColumns({"est_count": F.lit(1), "n_new": F.lit(1)})
    merged_counts = (
        occurrences.unionByName(summary.read(), allowMissingColumns=True)
        .groupBy("tag")
        .agg(*(F.sum(name).alias(name) for name in ("est_count", "n_new", "n_total")))
    )
    with cached(merged_counts):
        n_new, n_previous = merged_counts.agg(F.sum("n_new"), F.max("n_total")).first()
        top_tags = merged_counts.orderBy(F.desc("est_count"), "tag").limit(max_counters)
        n_top_tags, min_count = top_tags.agg(F.count("*"), F.min("est_count")).first()
        # Decrement every counter by the smallest retained count to account for evicted tags.
        estimate = F.col("est_count") - (min_count if n_top_tags == max_counters else 0)
        n_total = F.lit((n_previous or 0) + (n_new or 0))
        summary.replace(
            top_tags.withColumns({"est_count": estimate, "n_total": n_total}), batch_id
        )


def read_heavy_tags(spark: SparkSession, output: str) -> DataFrame:
    """Return the tags guaranteed to account for at least 0.1% of all tag occurrences."""
    is_heavy_hitter = F.col("est_count") * REPORT_THRESHOLD_DIVISOR >= F.col("n_total")
    return _get_summary_table(spark, output).read().filter(is_heavy_hitter)


def _get_summary_table(spark: SparkSession, output: str) -> Table:
    return Table(spark, join_path(output, "counters"), HEAVY_TAG_SCHEMA)
