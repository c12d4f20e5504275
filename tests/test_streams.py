"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from corkboard.plans import landing, serving, streams
from corkboard.plans.catalog import QUERIES
from corkboard.plans.inputs import INPUTS, RECORDS, SERVED
from corkboard.schemas import (
    EXPORTED_PIN_SCHEMA,
    MESSAGE_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
)
from corkboard.session import default_settings
from corkboard.sources.keyed import KeyedTable
from corkboard.sources.parquet import BATCH_BYTES_SETTING, stream_table
from corkboard.streaming import heavy_tags, totals
from corkboard.streaming.cleaning import start_fanout
from corkboard.streaming.current_totals import (
    read_current_totals,
    update_current_totals,
)
from corkboard.streaming.publish_confirm import confirmations, start_publish_confirm
from corkboard.streaming.resend_sessions import read_resend_sessions, update_sessions
from corkboard.streaming.serving_lookup import enrich_from_serving_table
from corkboard.streaming.sinks import for_each_batch, read_update_sink, await_queries
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    to_json_document,
    make_df,
    is_snapshot_shuffled,
    load,
    make_message,
    make_pin,
    make_record,
    make_request,
    served,
    parse_tag_set,
)

STATEFUL_STREAMS = [
    "raw_landing_job",
    "scheduled_refresh_job",
    *(
        name
        for name, query in QUERIES.items()
        if name.startswith("stream_") and query.sql
    ),
]


@pytest.fixture
def run_in_instalments(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a query twice in one working directory, adding a random half of the input each time.

    Checkpoint commit files are deleted between runs to simulate a crash after the output is
    written but before it is committed, so the second run starts by replaying that micro-batch.
    """
    data_dir = str(tmp_path / "data")
    work_dir = tmp_path / "work"
    for module in landing, serving, streams:
        monkeypatch.setattr(module, "scratch_folder", lambda *_: str(work_dir))

    def write_input_split(split_index):
        for table in INPUTS:
            rows = load(table, awkward_dir)
            random.Random(1).shuffle(rows)
            if table is not SERVED:
                add_parquet_file(
                    table.path(data_dir), table.schema, rows[split_index::2]
                )
            elif split_index == 0:
                add_parquet_file(table.path(data_dir), table.schema, rows)

    def run_with_restart(name):
        write_input_split(0)
        QUERIES[name].run(spark, data_dir)
        commit_files = list(work_dir.glob("**/commits/*"))
        assert commit_files
        for file in commit_files:
            file.unlink()
        write_input_split(1)
        return QUERIES[name].run(spark, data_dir)

    return run_with_restart


@pytest.mark.parametrize("name", STATEFUL_STREAMS)
def test_stream_matches_reference_sql_after_restart(
    run_in_instalments, awkward_dir, name
):
    assert_matches_sql(run_in_instalments(name), QUERIES[name].sql, awkward_dir)


def test_heavy_tags_stay_within_error_bounds_after_restart(
    run_in_instalments, awkward_dir
):
    tag_lists = (row["tag_list"] or "" for row in load(RECORDS, awkward_dir))
    valid_tag_lists = (
        text for text in tag_lists if not text.startswith("N,o, ,T,a,g,s,")
    )
    exact_counts = Counter(
        tag for text in valid_tag_lists for tag in parse_tag_set(text)
    )
    assert_heavy_hitter_tags(
        run_in_instalments("stream_heavy_tags").collect(), exact_counts
    )


def test_heavy_tags_stay_within_error_bounds_with_more_tags_than_counters(
    spark, tmp_path
):
    exact_counts = Counter()
    for batch_id in range(3):
        rare_tag_lists = [
            ",".join(f"{batch_id}-{row}-{n}" for n in range(100)) for row in range(60)
        ]
        tag_lists = (
            rare_tag_lists
            + ["steady"] * 15
            + ["faint"] * 5
            + ["late"] * (45 if batch_id == 2 else 0)
        )
        exact_counts.update(tag for text in tag_lists for tag in parse_tag_set(text))
        batch_df = make_df(
            spark, {"tag_list": "string"}, [(text,) for text in tag_lists]
        )
        heavy_tags.update_heavy_tags(batch_df, batch_id, str(tmp_path))

    heavy_tags_df = heavy_tags.read_heavy_tags(spark, str(tmp_path))
    assert_heavy_hitter_tags(heavy_tags_df.collect(), exact_counts)
    assert (
        spark.read.parquet(*heavy_tags_df.inputFiles()).count()
        == heavy_tags.MAX_COUNTERS
    )


def assert_heavy_hitter_tags(rows, exact_counts):
    n_total = exact_counts.total()
    assert {row.tag for row in rows} >= {
        tag for tag, n in exact_counts.items() if n >= 0.002 * n_total
    }
    for row in rows:
        assert row.n_total == n_total and exact_counts[row.tag] >= 0.001 * n_total
        assert abs(row.est_count - exact_counts[row.tag]) <= 0.0005 * n_total


def test_backlog_is_split_into_micro_batches_that_emit_only_updated_groups(
    spark, tmp_path
):
    records_path = str(tmp_path / "records")
    sink_path = tmp_path / "sink"
    for seq, category in enumerate(["tea", "kites"]):
        add_parquet_file(
            records_path,
            RECORD_SCHEMA,
            [make_record(seq, 0, make_pin(category=category))],
        )
    with default_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        await_queries(
            totals.start_category_count(
                spark, records_path, str(sink_path), str(tmp_path / "progress")
            )
        )
    assert [
        spark.read.parquet(str(commit_dir)).count()
        for commit_dir in sink_path.iterdir()
    ] == [1, 1]


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path):
    records_path = add_parquet_file(tmp_path / "records", RECORD_SCHEMA, [])
    sink_path = str(tmp_path / "sink")
    query = totals.start_largest_following(
        spark, records_path, sink_path, str(tmp_path / "c"), "1 second"
    )
    try:
        for follower_count, expected_max in ("3k", 3000), ("5", 3000):
            add_parquet_file(
                records_path,
                RECORD_SCHEMA,
                [make_record(0, 0, make_pin(follower_count=follower_count))],
            )
            query.processAllAvailable()
            assert_rows_equal(
                read_update_sink(spark, sink_path, totals.MAX_FOLLOWERS_SCHEMA, []),
                [(expected_max,)],
            )
    finally:
        query.stop()


def test_fanout_supports_console_sink_for_all_outputs(spark, tmp_path):
    log_path = add_parquet_file(
        tmp_path / "log",
        MESSAGE_SCHEMA,
        [make_message(0, 0, to_json_document(make_pin()))],
    )
    queries = start_fanout(
        spark, log_path, *["console"] * 4, str(tmp_path / "checkpoint")
    )
    await_queries(*queries)
    assert [query.lastProgress.sink.numOutputRows for query in queries] == [1] * 4


def test_query_failure_stops_other_queries(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("sink is down")

    stream_df = stream_table(
        spark,
        add_parquet_file(
            tmp_path / "in", RECORD_SCHEMA, [make_record(0, 0, make_pin())]
        ),
        RECORD_SCHEMA,
    )
    healthy_query = for_each_batch(
        stream_df, lambda *_: None, str(tmp_path / "a"), "1 second"
    )
    with pytest.raises(StreamingQueryException, match="sink is down"):
        await_queries(
            healthy_query,
            for_each_batch(stream_df, fail_batch, str(tmp_path / "b"), "1 second"),
        )
    assert not healthy_query.isActive


def test_category_change_retracts_old_totals_after_partial_batch_retry(spark, tmp_path):
    def process_batch(batch_id, minutes, **overrides):
        batch_df = make_df(
            spark,
            RECORD_SCHEMA,
            [make_record(batch_id, minutes, make_pin(**overrides))],
        )
        update_current_totals(batch_df, batch_id, str(tmp_path))

    process_batch(0, 10, category="tea")
    process_batch(1, 20, category="kites", follower_count="7")
    (max((tmp_path / "pins").iterdir()) / "_SUCCESS").unlink()
    process_batch(1, 20, category="kites", follower_count="7")
    process_batch(2, 15, category="late")
    assert_rows_equal(read_current_totals(spark, str(tmp_path)), [("kites", 1, 7.0)])


def test_late_record_merges_two_sessions(spark, tmp_path):
    def update_and_read_sessions(batch_id, *event_minutes):
        events = enumerate(event_minutes, start=100 * batch_id)
        batch_df = make_df(
            spark,
            RECORD_SCHEMA,
            [make_record(seq, minutes, make_pin()) for seq, minutes in events],
        )
        update_sessions(batch_df, batch_id, str(tmp_path))
        return read_resend_sessions(spark, str(tmp_path)).drop("unique_id")

    assert_rows_equal(
        update_and_read_sessions(0, 0, 30, 90, 95, 126),
        [
            (timestamp_at(0), timestamp_at(30), 2),
            (timestamp_at(90), timestamp_at(95), 2),
        ],
    )
    assert_rows_equal(
        update_and_read_sessions(1, 60), [(timestamp_at(0), timestamp_at(95), 5)]
    )
    assert_rows_equal(
        update_and_read_sessions(2, -30, 90), [(timestamp_at(-30), timestamp_at(95), 7)]
    )


def test_late_message_confirms_pending_request_and_earliest_match_takes_precedence(
    spark, tmp_path
):
    body = to_json_document(make_pin())
    output_path = str(tmp_path / "output")
    requests_path = add_parquet_file(
        tmp_path / "requests", REQUEST_SCHEMA, [make_request(1, 118, body)]
    )
    for offset, (minutes, expected_offset) in enumerate(
        [(124, None), (123, 1), (118, 2), (121, 2)]
    ):
        log_path = add_parquet_file(
            tmp_path / "log", MESSAGE_SCHEMA, [make_message(offset, minutes, body)]
        )
        await_queries(
            start_publish_confirm(spark, requests_path, log_path, output_path)
        )
        assert_rows_equal(
            confirmations(spark, output_path).read().select("log_offset"),
            [(expected_offset,)],
        )


@pytest.mark.usefixtures("as_if_huge")
def test_serving_lookup_does_not_shuffle_snapshot(spark, tmp_path):
    serving_table = KeyedTable(spark, str(tmp_path), EXPORTED_PIN_SCHEMA, ["unique_id"])
    serving_table.create(make_df(spark, EXPORTED_PIN_SCHEMA, map(served, range(50))))
    batch_df = make_df(spark, EXPORTED_PIN_SCHEMA, [served(1), served(99)]).selectExpr(
        "*", "pin_index AS seq"
    )
    enriched_df = enrich_from_serving_table(batch_df, serving_table)
    assert not is_snapshot_shuffled(enriched_df)
    assert_rows_equal(enriched_df.select("seq", "is_known"), [(1, True), (99, False)])


@pytest.mark.usefixtures("as_if_huge")
def test_session_merge_does_not_shuffle_snapshot(spark, tmp_path, monkeypatch):
    update_sessions(
        make_df(spark, RECORD_SCHEMA, [make_record(0, 0, make_pin())]), 0, str(tmp_path)
    )
    upserted_dfs = []
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda table, df, batch_id: upserted_dfs.append(df)
    )
    update_sessions(
        make_df(spark, RECORD_SCHEMA, [make_record(1, 5, make_pin())]), 1, str(tmp_path)
    )
    assert not is_snapshot_shuffled(*upserted_dfs)
