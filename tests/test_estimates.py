"""Tests that approximate aggregates stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from corkboard.analytics import trends
from corkboard.jobs.derived import sketch_table, update_pin_sketches
from corkboard.plans import shared_sql
from corkboard.plans.inputs import RECORDS
from corkboard.plans.trends import approx_distinct_pins, approx_follower_quantiles
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    timestamp_at,
    make_df,
    normalize_key,
    load,
    run_duckdb_sql,
)


def assert_distinct_counts(rows, records):
    pins_by_category = defaultdict(lambda: defaultdict(set))
    for row in records:
        if key := normalize_key(row["unique_id"]):
            pins_by_category[row["category"] or None][row["ingest_ts"].date()].add(key)
    assert len(rows) == sum(map(len, pins_by_category.values()))
    for row in rows:
        for estimate, window_days in (
            (row.pins_1d, 1),
            (row.pins_7d, 7),
            (row.pins_to_date, 9999),
        ):
            pins_by_day = pins_by_category[row.category]
            window_pin_sets = (
                pins_by_day[day]
                for day in pins_by_day
                if 0 <= (row.ingest_date - day).days < window_days
            )
            distinct_pins = set().union(*window_pin_sets)
            assert estimate == pytest.approx(len(distinct_pins), rel=0.05, abs=2)


def test_approx_distinct_pins_on_largest_sample(spark, data_root):
    rows = approx_distinct_pins(spark, str(data_root / "sf0.1")).collect()
    assert_distinct_counts(rows, load(RECORDS, data_root / "sf0.1"))


def test_sketches_handle_late_and_duplicate_records(spark, awkward_dir, tmp_path):
    records = load(RECORDS, awkward_dir)
    table_path = str(tmp_path / "table")
    for name, batch in ("first", records[300:]), ("second", records[:600]):
        update_pin_sketches(
            spark, add_parquet_file(tmp_path / name, RECORDS.schema, batch), table_path
        )
    rows = trends.estimate_distinct_pins(
        sketch_table(spark, table_path).read()
    ).collect()
    assert_distinct_counts(rows, records)


def assert_quantiles(row, values):
    values = sorted(values)
    rank_tolerance = 0.001 * len(values) + 1
    assert row.n_values == len(values)
    for estimate, quantile in (row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank, "the estimate is none of the values"
        assert (
            min_rank - rank_tolerance
            <= quantile * len(values)
            <= max_rank + rank_tolerance
        )


def test_daily_quantiles(spark, awkward_dir):
    query = f"""SELECT ingest_ts::DATE, list(follower_count) FROM {shared_sql.STREAM_CLEAN_RECORDS}
                    WHERE follower_count IS NOT NULL GROUP BY 1"""
    values_by_date = dict(run_duckdb_sql(query, awkward_dir)[1])
    result_df = approx_follower_quantiles(spark, str(awkward_dir))
    assert_rows_equal(result_df.select("ingest_date"), zip(values_by_date))
    for row in result_df.collect():
        assert_quantiles(row, values_by_date[row.ingest_date])


def test_quantiles_beyond_sketch_size_and_double_precision(spark):
    rng = random.Random(2)
    values = [rng.randrange(2**62) for _ in range(10 * trends.QUANTILE_SKETCH_SIZE)]
    rows = [(timestamp_at(0), str(value)) for value in values] + [
        (timestamp_at(5000), "hidden")
    ]
    records_df = make_df(
        spark, {"ingest_ts": "timestamp_ntz", "follower_count": "string"}, rows
    )
    (row,) = trends.estimate_daily_follower_quantiles(
        records_df.repartition(8)
    ).collect()
    assert_quantiles(row, values)
