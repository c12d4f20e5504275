"""Test reports on small inputs with hand-computed results. Malformed documents are synthetic.

Minute 0 is 22:00 on 8 March, so the 9th begins at minute 120.
"""

from datetime import date

import pytest

from corkboard.plans.catalog import QUERIES
from corkboard.plans.inputs import INPUTS
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    timestamp_at,
    to_json_document,
    make_landed_object,
    make_message,
    make_pin,
    make_pin_id,
    make_record,
    make_request,
    served,
)

MINUTES_PER_DAY = 1440


def march_date(day):
    return date(2025, 3, day)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        for table in INPUTS:
            add_parquet_file(
                table.path(str(tmp_path)), table.schema, tables.get(table.name, [])
            )
        return QUERIES[name].run(spark, str(tmp_path))

    return run_report


def test_ingest_funnel_assigns_first_matching_outcome(report):
    requests = [
        make_request(
            1,
            0,
            to_json_document(
                make_pin(1, unique_id="overwritten before its key is looked at")
            ),
        ),
        make_request(2, 0, to_json_document(make_pin(2, pin_index="1"))),
        make_request(3, 1, to_json_document(make_pin(1, title=None))),
        make_request(4, 2, to_json_document(make_pin(4, unique_id="junk"))),
        make_request(5, 3, to_json_document(make_pin(5))),
        make_request(
            6, 120, to_json_document(make_pin(2, unique_id=make_pin_id(2).upper()))
        ),
        make_request(7, 121, to_json_document(make_pin(5))),
        make_request(8, 122, to_json_document(make_pin(8, pin_index=5))),
    ]
    expected = [(march_date(8), 5, 1, 1, 1, 1, 1), (march_date(9), 3, 0, 1, 0, 0, 2)]
    assert_rows_equal(report("ingest_funnel", pin_requests=requests), expected)


def test_refresh_report_assigns_objects_to_first_run_strictly_after_arrival(report):
    arrivals = [
        (0, make_pin(1)),
        (4, make_pin(2)),
        (4, make_pin(2)),
        (5, make_pin(2)),
        (5, {}),
        (21, make_pin(3)),
    ]
    objects = [
        make_landed_object(f"{n}.json", minutes, to_json_document(fields))
        for n, (minutes, fields) in enumerate(arrivals)
    ]
    objects += [
        make_landed_object("cut.json", 1, "{"),
        make_landed_object("stray.tmp", 11, to_json_document(make_pin(4))),
    ]
    runs_df = report(
        "refresh_run_report", landed_objects=objects, served_pins=[served(1), served(9)]
    )
    assert_rows_equal(
        runs_df,
        [
            (timestamp_at(5), 4, 1, 1, 1, 3),
            (timestamp_at(10), 2, 1, 0, 1, 3),
            (timestamp_at(25), 1, 0, 1, 0, 4),
        ],
    )


def test_daily_stock_forward_fills_gaps_and_tracks_category_changes(report):
    records = [
        make_record(1, 0, make_pin(1, category="outdated")),
        make_record(2, 0, make_pin(1, follower_count="1k")),
        *[make_record(3, 5, make_pin(2, follower_count="3k", downloaded=0))] * 2,
        make_record(
            4, 120 + MINUTES_PER_DAY, make_pin(1, category="", follower_count="many")
        ),
        make_record(5, 9 * MINUTES_PER_DAY, make_pin(3, unique_id="junk")),
    ]
    assert_rows_equal(
        report("daily_category_stock", pin_records=records),
        [
            (march_date(8), "tea", 2, 1, 2000.0),
            (march_date(9), "tea", 2, 1, 2000.0),
            (march_date(10), "tea", 1, 0, 3000.0),
            (march_date(10), None, 1, 1, None),
        ],
    )


def test_version_history_collapses_consecutive_identical_cleaned_records(report):
    records = [
        make_record(9, 0, make_pin(follower_count="2k")),
        *[make_record(2, 5, make_pin(follower_count="2000"))] * 2,
        make_record(3, 10, make_pin(title=None)),
        make_record(4, 10, make_pin()),
    ]
    versions_df = report("pin_version_history", pin_records=records)
    assert_rows_equal(
        versions_df.select(
            "version_no", "title", "valid_from", "valid_to", "n_records"
        ),
        [
            (1, "Pin 1", timestamp_at(0), timestamp_at(10), 2),
            (2, None, timestamp_at(10), timestamp_at(10), 1),
            (3, "Pin 1", timestamp_at(10), None, 1),
        ],
    )


def test_pin_is_reported_lost_only_if_all_its_records_are_overwritten(report):
    records = [
        *[make_record(1, 0, make_pin(1, pin_index=7))] * 2,
        make_record(2, 1, make_pin(2, pin_index=7)),
        make_record(3, 120, make_pin(2, pin_index=7)),
        make_record(4, 121, make_pin(1, pin_index=7)),
        make_record(5, 121, make_pin(3, pin_index=7, unique_id="JUNK")),
        make_record(6, 122, make_pin(4, pin_index=None)),
    ]
    lost_pins_df = report("landing_overwrite_loss", pin_records=records)
    assert_rows_equal(
        lost_pins_df, [(make_pin_id(1), 2, 4, "7_2025-03-09.json", 5, "JUNK")]
    )


def test_reconciles_landed_objects_with_latest_message_per_key(report):
    messages = [make_message(n, 1, to_json_document(make_pin(n))) for n in (1, 2, 3, 4)]
    messages.append(make_message(5, 0, to_json_document(make_pin(1, title="earlier"))))
    bodies = {
        1: to_json_document(make_pin(1, extra=1)),
        2: to_json_document(make_pin(2, title="pin 2")),
        3: "{",
        5: "{",
    }
    objects = [
        make_landed_object(f"{n}_2025-03-08.json", 0, body)
        for n, body in bodies.items()
    ]
    assert_rows_equal(
        report("log_landing_reconcile", pin_messages=messages, landed_objects=objects),
        [
            ("1_2025-03-08.json", "same", make_pin_id(1), make_pin_id(1)),
            ("2_2025-03-08.json", "different", make_pin_id(2), make_pin_id(2)),
            ("3_2025-03-08.json", "corrupt", make_pin_id(3), None),
            ("4_2025-03-08.json", "not_landed", make_pin_id(4), None),
            ("5_2025-03-08.json", "not_in_log", None, None),
        ],
    )


def test_lateness_uses_max_preceding_timestamp_across_days(report):
    messages = [
        make_message(offset, minutes, None)
        for offset, minutes in enumerate([100, 95, 125, 119, 125])
    ]
    messages.append(make_message(9, 0, None, partition=1))
    assert_rows_equal(
        report("log_lateness", pin_messages=messages),
        [
            (0, march_date(8), 3, 2, 1, 360_000_000),
            (0, march_date(9), 2, 0, 0, 0),
            (1, march_date(8), 1, 0, 0, 0),
        ],
    )


def test_anomaly_score_uses_previous_24_hours_including_empty_hours(report):
    hourly_counts = [2, 0] * 12 + [4]
    arrival_minutes = [
        60 * hour for hour, count in enumerate(hourly_counts) for _ in range(count)
    ]
    records = [
        make_record(seq, minutes, make_pin())
        for seq, minutes in enumerate(arrival_minutes)
    ] * 2
    expected_first_day = [
        (timestamp_at(60 * hour), hourly_counts[hour], None, None) for hour in range(24)
    ]
    hourly_df = report("arrival_anomalies", pin_records=records)
    assert_rows_equal(
        hourly_df, [*expected_first_day, (timestamp_at(MINUTES_PER_DAY), 4, 1.0, 3.0)]
    )


def test_trending_tags_use_exact_seven_day_lookback(report):
    tag_events = [(0, number, "old") for number in range(7)]
    tag_events += [
        (7, 1, "old,b, A"),
        (7, 1, "a"),
        (7, 2, "N,o, ,T,a,g,s,"),
        (8, 1, "old,a"),
    ]
    records = [
        make_record(seq, day * MINUTES_PER_DAY, make_pin(n, tag_list=tags))
        for seq, (day, n, tags) in enumerate(tag_events)
    ]
    assert_rows_equal(
        report("trending_tags", pin_records=records),
        [
            (march_date(8), 1, "old", 7, 0, 49),
            (march_date(15), 1, "a", 1, 0, 7),
            (march_date(15), 2, "b", 1, 0, 7),
            (march_date(16), 1, "a", 1, 1, 6),
            (march_date(16), 2, "old", 1, 1, 6),
        ],
    )
