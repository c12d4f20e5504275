"""Test that skew-aware operators match their native Spark equivalents and split hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corkboard.operators import blocks
from corkboard.operators.narrowing import BROADCAST_KEYS_SETTING, filter_by_keys
from corkboard.operators.skew import HotKeys, skew_join
from tests.support import assert_rows_equal, make_df, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def rows(spark):
    """Return 600 skewed rows: half share one hot key and a sixth have a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 100 + [f"cold{n % 50}" for n in range(200)]
    steps = rng.sample(range(-(2**22), 2**22), len(keys))
    values = [
        (key, step, rng.randrange(-9, 99))
        for key, step in zip(keys, steps, strict=True)
    ]
    return make_df(
        spark, {"key": "string", "step": "bigint", "value": "bigint"}, values
    )


def build_window_measures():
    value = F.col("value")
    return {
        "so_far": blocks.running_total(value),
        "overall": blocks.total(value),
        "record": blocks.preceding_max(value),
        "trough": blocks.preceding_min(value),
        "before": blocks.lag_value(value),
        "after": blocks.lead_value(value),
    }


def compute_with_native_windows(df):
    ordered_window = Window.partitionBy("key").orderBy("step")
    return df.select(
        "*",
        F.sum("value").over(ordered_window),
        F.sum("value").over(Window.partitionBy("key")),
        F.max("value").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("value").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag("value").over(ordered_window),
        F.lead("value").over(ordered_window),
    ).collect()


def test_integer_block_windows_match_native_windows(rows):
    blocked_df = blocks.with_integer_blocks(rows, "step")
    result_df = blocks.apply_block_windows(
        blocked_df, ["key"], ["step"], **build_window_measures()
    )
    assert_rows_equal(
        result_df.drop(blocks.BLOCK_COLUMN), compute_with_native_windows(rows)
    )


def test_skew_aware_windows_match_native_windows(rows):
    def compute_measures(df, apply_windows):
        return apply_windows(df, **build_window_measures())

    assert_rows_equal(
        blocks.apply_skew_aware_windows(rows, ["key"], ["step"], compute_measures),
        compute_with_native_windows(rows),
    )


def test_range_blocks_split_hot_key_into_small_blocks(rows):
    block_sizes_df = (
        blocks.with_range_blocks(rows, ["key"], ["step"])
        .groupBy("key", blocks.BLOCK_COLUMN)
        .count()
    )
    assert max(row["count"] for row in block_sizes_df.collect()) <= 100


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_keys", [0, 1000])
def test_skew_join_matches_native_join(spark, rows, how, max_broadcast_keys):
    spark.conf.set(BROADCAST_KEYS_SETTING, max_broadcast_keys)
    notes = [("hot", "a"), ("hot", "b"), ("cold1", "c"), (None, "d"), ("unused", "e")]
    notes_df = make_df(spark, {"key": "string", "note": "string"}, notes)
    joined_df = skew_join(rows, notes_df, ["key"], ["step"], how)
    assert_rows_equal(joined_df, rows.join(notes_df, "key", how).collect())


def test_salt_buckets_stay_within_size_limit(rows):
    hot_keys = HotKeys.of(rows, ["key"])
    bucket_sizes_df = (
        hot_keys.salted(rows, ["step"]).groupBy(*hot_keys.join_columns).count()
    )
    assert hot_keys.pieces.count() == 2
    assert max(row["count"] for row in bucket_sizes_df.collect()) <= 20


def test_many_hot_keys_are_salted_without_collecting_to_driver(spark, monkeypatch):
    df = spark.range(1500 * 40).selectExpr("id % 1500 AS key", "id AS step")
    with monkeypatch.context() as patch:
        patch.setattr(type(df), "collect", lambda _: pytest.fail("Keys were collected"))
        hot_keys = HotKeys.of(df, ["key"])
    bucket_sizes_df = (
        hot_keys.salted(df, ["step"]).groupBy(*hot_keys.join_columns).count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 20
    assert [split_df.count() for split_df in hot_keys.split(df)] == [0, 1500 * 40]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1, False), (2, True)])
def test_distinct_keys_are_broadcast_only_within_threshold(
    spark, rows, limit, is_broadcast
):
    spark.conf.set(BROADCAST_KEYS_SETTING, limit)
    filtered_df = filter_by_keys(
        rows, make_df(spark, {"key": "string"}, [("cold1",), ("cold1",), (None,)])
    )
    assert ("BroadcastExchange" in get_physical_plan(filtered_df)) == is_broadcast
    assert_rows_equal(
        filtered_df, rows.filter("key = 'cold1' OR key IS NULL").collect()
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1, False), (2, True)])
def test_filter_by_keys_skips_count_when_n_keys_is_given(
    spark, rows, monkeypatch, limit, is_broadcast
):
    spark.conf.set(BROADCAST_KEYS_SETTING, limit)
    monkeypatch.setattr(
        type(rows), "count", lambda _: pytest.fail("The keys were counted")
    )
    filtered_df = filter_by_keys(
        rows, make_df(spark, {"key": "string"}, [("cold1",), (None,)]), n_keys=2
    )
    assert ("BroadcastExchange" in get_physical_plan(filtered_df)) == is_broadcast
    assert_rows_equal(
        filtered_df, rows.filter("key = 'cold1' OR key IS NULL").collect()
    )
