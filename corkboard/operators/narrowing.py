"""Prefilter a large table to the rows matching a batch's keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are broadcast as 8-byte hashes, so the default caps the broadcast at about 200 MB.
BROADCAST_KEYS_SETTING = "spark.corkboard.maxBroadcastKeys"
DEFAULT_BROADCAST_KEYS = 5_000_000


def filter_by_keys(
    df: DataFrame, keys: DataFrame, n_keys: int | None = None
) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all key columns, treating nulls as equal.

    Key sets within the broadcast limit need only a table scan; larger ones require a shuffle.
    Keys are compared by hash, so the downstream exact join or merge must tolerate rare false
    positives from collisions. ``keys`` is evaluated twice unless its distinct count is passed
    as ``n_keys``.
    """
    key_hash = F.xxhash64(*keys.columns)
    distinct_hashes = keys.select(key_hash.alias("_wanted")).distinct()
    n_keys = distinct_hashes.count() if n_keys is None else n_keys
    return df.join(
        broadcast_if_small(distinct_hashes, n_keys),
        key_hash == F.col("_wanted"),
        "semi",
    )


def broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint if ``n_keys`` is within the limit. Assumes a few numeric columns."""
    limit = keys.sparkSession.conf.get(
        BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS)
    )
    return F.broadcast(keys) if n_keys <= int(limit) else keys
