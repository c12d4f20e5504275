"""Incremental per-category aggregates over the latest record of each pin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corkboard.files import join_path
from corkboard.functions.aggregates import EXACT_SUM_TYPE, safe_divide
from corkboard.operators.pins import get_latest_clean_pins
from corkboard.schemas import RECORD_SCHEMA, Schema
from corkboard.scratch import cached
from corkboard.sources.keyed import KeyedTable, Table
from corkboard.sources.parquet import stream_table
from corkboard.streaming.sinks import for_each_batch

# A pin's contribution to the totals. Ordering columns come first so structs compare by recency.
_CONTRIBUTION_SCHEMA: Schema = {
    "ingest_ts": "timestamp_ntz",
    "seq": "bigint",
    "category": "string",
    "follower_count": "bigint",
}
_SUMS_SCHEMA: Schema = {
    "n_pins": "bigint",
    "n_counts": "bigint",
    "sum_followers": EXACT_SUM_TYPE,
}


def start_current_totals(
    spark: SparkSession, records: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the pin count and mean follower count per category, counting each pin once.

    ``output`` is the directory for the totals, the per-pin contributions and the checkpoint.
    """
    stream = stream_table(spark, records, RECORD_SCHEMA).select(
        "unique_id", *_CONTRIBUTION_SCHEMA
    )
    return for_each_batch(
        stream,
        lambda batch, batch_id: update_current_totals(batch, batch_id, output),
        join_path(output, "checkpoint"),
        every,
    )


def update_current_totals(records: DataFrame, batch_id: int, output: str) -> None:
    """For each pin with a newer record, retract its old contribution and add the new one.

    Totals are written before contributions to keep retries idempotent: a replayed batch sees either
    the old contributions needed to compute the totals, or totals that already include it.
    """
    spark = records.sparkSession
    totals = _get_totals_table(spark, output)
    contributions = pin_shares(spark, output)
    contribution = F.struct(*_CONTRIBUTION_SCHEMA)
    with cached(
        get_latest_clean_pins(records).select("unique_id", contribution.alias("new")),
        eager=True,
    ) as pins:
        stored_pins = contributions.read(pins.select("unique_id")).select(
            "unique_id", contribution.alias("old")
        )
        is_newer = F.isnull("old") | (F.col("new") > F.col("old"))
        with cached(
            pins.join(stored_pins, "unique_id", "left").filter(is_newer)
        ) as changes:
            if not totals.has_batch(batch_id):
                totals_and_deltas = totals.read().unionByName(
                    _changes_to_deltas(changes)
                )
                sums = (F.sum(name).alias(name) for name in _SUMS_SCHEMA)
                totals.replace(
                    totals_and_deltas.groupBy("category")
                    .agg(*sums)
                    .filter("n_pins > 0"),
                    batch_id,
                )
            contributions.upsert(changes.select("unique_id", "new.*"))


def read_current_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return ``n_pins`` and ``avg_followers`` for each category that currently has pins."""
    mean = safe_divide(F.col("sum_followers"), F.col("n_counts"))
    return (
        _get_totals_table(spark, output)
        .read()
        .select("category", "n_pins", mean.alias("avg_followers"))
    )


def pin_shares(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of each pin's current contribution to the totals."""
    schema = {"unique_id": "string"} | _CONTRIBUTION_SCHEMA
    return KeyedTable(spark, join_path(output, "pins"), schema, ["unique_id"])


def _get_totals_table(spark: SparkSession, output: str) -> Table:
    return Table(
        spark, join_path(output, "totals"), {"category": "string"} | _SUMS_SCHEMA
    )


def _changes_to_deltas(changes: DataFrame) -> DataFrame:
    """Return a positive delta for each new contribution and a negative delta for each old one."""
    signed_contributions = changes.selectExpr(
        "stack(2, 1, new, -1, old) AS (sign, share)"
    )
    sign = F.col("sign")
    follower_count = F.col("share.follower_count")
    return signed_contributions.filter("share IS NOT NULL").select(
        "share.category",
        sign.alias("n_pins"),
        F.when(follower_count.isNotNull(), sign).alias("n_counts"),
        (sign * follower_count.cast(EXACT_SUM_TYPE)).alias("sum_followers"),
    )
