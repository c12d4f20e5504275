"""Tests for job side outputs and rerun behaviour.

The malformed documents are synthetic.
"""

import json
import os

import pytest

from corkboard.analytics.log_health import find_offset_gaps
from corkboard.jobs.backfill import backfill
from corkboard.jobs.compaction import compact_bucket, object_archive, object_quarantine
from corkboard.jobs.derived import build_tag_table, tag_table
from corkboard.jobs.end_to_end import run_end_to_end
from corkboard.jobs.landing import replay_log, start_landing
from corkboard.jobs.loading import create_serving_table
from corkboard.jobs.maintenance import compact_table
from corkboard.jobs.publish import publish_requests, request_quarantine
from corkboard.jobs.refresh import refresh, start_scheduled_refresh
from corkboard.operators.pins import with_landing_keys
from corkboard.schemas import (
    EXPORTED_PIN_SCHEMA,
    MESSAGE_SCHEMA,
    OBJECT_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
)
from corkboard.session import default_settings
from corkboard.sources.daily import DailyTable
from corkboard.sources.keyed import KeyedTable
from corkboard.sources.landing import (
    LANDED_PIN_SCHEMA,
    get_landing_writes_table,
    read_landing_zone,
)
from corkboard.sources.log import (
    FOLDER_PARTITIONS,
    get_message_table,
    get_published_messages_table,
    read_log,
)
from corkboard.sources.parquet import BATCH_BYTES_SETTING
from corkboard.sources.serving import rejects_table, get_serving_table
from corkboard.streaming.sinks import await_queries
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    timestamp_at,
    to_json_document,
    make_df,
    make_landed_object,
    make_message,
    make_pin,
    make_pin_id,
    make_record,
    make_request,
    served,
)


@pytest.fixture
def path(tmp_path):
    return lambda name: str(tmp_path / name)


def read_served_titles(spark, table):
    return get_serving_table(spark, table).read().select("unique_id", "title")


def write_landed_pins(spark, zone, *pin_specs):
    """Append pins given as (number, index, timestamp) to the landing zone, one new file per day."""
    rows = [
        make_pin(
            pin_number,
            pin_index=pin_index,
            partition_no=0,
            log_offset=pin_number,
            ingest_ts=ingest_ts,
        )
        for pin_number, pin_index, ingest_ts in pin_specs
    ]
    get_landing_writes_table(spark, zone).append(
        with_landing_keys(make_df(spark, LANDED_PIN_SCHEMA, rows)).coalesce(1)
    )


def refresh_from_zone(spark, path):
    """Run one scheduled refresh and return the serving table's sorted source positions (pin numbers)."""
    paths = map(path, ("zone", "table", "rejects", "refreshed"))
    await_queries(start_scheduled_refresh(spark, *paths, layout="zone", every=None))
    pins = get_serving_table(spark, path("table")).read().collect()
    return sorted(row.source_position for row in pins)


def test_publishing_sends_each_request_once(spark, path):
    body = to_json_document(make_pin(title="é 🍵", pin_index="1", extra=5))
    for batch in [make_request(1, 0, body), make_request(2, 0, "{bad")], [
        make_request(3, 1, body)
    ]:
        add_parquet_file(path("requests"), REQUEST_SCHEMA, batch)
        publish_requests(spark, path("requests"), path("log"), path("quarantine"))

    messages = get_published_messages_table(spark, path("log")).read().collect()
    assert sorted(row.request_id for row in messages) == [1, 3]
    for row in messages:
        assert json.loads(row.payload.decode("ascii")) == json.loads(
            to_json_document(make_pin(title="é 🍵"))
        )
    quarantined_df = request_quarantine(spark, path("quarantine")).read()
    assert_rows_equal(
        quarantined_df.select("request_id", "body", "errors"),
        [(2, "{bad", "malformed")],
    )


def test_publishing_to_shared_log_has_no_data_loss_or_offset_gaps(spark, path):
    add_parquet_file(
        path("log"),
        MESSAGE_SCHEMA,
        [make_message(offset, 0, "from elsewhere") for offset in (6, 7)],
    )
    for request_ids in range(7, 400, 13), range(2**20, 2**23, 2**18):
        add_parquet_file(
            path("requests"),
            REQUEST_SCHEMA,
            [
                make_request(n, n % 997, to_json_document(make_pin(n)))
                for n in request_ids
            ],
        )
        publish_requests(spark, path("requests"), path("log"), path("quarantine"))

    log_df = read_log(spark, path("log"))
    assert (
        log_df.count()
        == log_df.select("partition_no", "log_offset").distinct().count()
        == 2 + 31 + 28
    )
    assert log_df.select("partition_no").distinct().count() == FOLDER_PARTITIONS
    assert find_offset_gaps(log_df).isEmpty()


def test_full_and_scheduled_refresh_keep_latest_write_per_object_key(spark, path):
    batches = [(1, 10), (2, 20)], [(3, 15)]
    for batch in batches:
        messages = [
            make_message(n, minutes, to_json_document(make_pin(n, pin_index=1)))
            for n, minutes in batch
        ]
        add_parquet_file(path("log"), MESSAGE_SCHEMA, messages)
        await_queries(
            start_landing(spark, *map(path, ("log", "zone", "bad", "landed")))
        )
        paths = map(path, ("zone", "scheduled", "rejects", "refreshed"))
        await_queries(start_scheduled_refresh(spark, *paths, layout="zone", every=None))
    refresh(spark, path("zone"), path("whole"), path("rejects"), layout="zone")
    for table in "scheduled", "whole":
        assert_rows_equal(
            read_served_titles(spark, path(table)), [(make_pin_id(2), "Pin 2")]
        )


def test_scheduled_refresh_scans_affected_partitions_once(spark, path, tmp_path):
    def get_bytes_read():
        statistics = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    for pin_numbers in range(5000), range(5000, 10_000):
        write_landed_pins(
            spark,
            path("zone"),
            *((pin_number, 1, timestamp_at(0)) for pin_number in pin_numbers),
        )
        stored_bytes = sum(
            file.stat().st_size for file in (tmp_path / "zone").rglob("*.json")
        )
        bytes_before = get_bytes_read()
        assert refresh_from_zone(spark, path)[-1] == pin_numbers[-1]
        assert stored_bytes <= get_bytes_read() - bytes_before < 1.25 * stored_bytes


@pytest.mark.usefixtures("as_if_huge")
def test_scheduled_refresh_deduplicates_new_writes_across_files(spark, path):
    write_landed_pins(
        spark,
        path("zone"),
        (1, 1, timestamp_at(10)),
        (2, 2, timestamp_at(10)),
        (3, 3, timestamp_at(10)),
        (3, 3, timestamp_at(10)),
    )
    assert refresh_from_zone(spark, path) == [1, 2, 3]
    write_landed_pins(
        spark,
        path("zone"),
        (4, 1, timestamp_at(5)),
        (5, 2, timestamp_at(20)),
        (3, 3, timestamp_at(10)),
        (6, 1, timestamp_at(1440)),
    )
    write_landed_pins(spark, path("zone"), (7, 2, timestamp_at(15)))
    assert refresh_from_zone(spark, path) == [1, 2, 3, 5, 6]


def test_scheduled_refresh_skips_write_superseded_by_later_micro_batch(spark, path):
    write_landed_pins(
        spark, path("zone"), (1, 1, timestamp_at(10)), (2, 2, timestamp_at(10))
    )
    write_landed_pins(spark, path("zone"), (3, 1, timestamp_at(20)))
    with default_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert refresh_from_zone(spark, path) == [2, 3]


def test_scheduled_refresh_processes_only_date_partitions(spark, path, tmp_path):
    write_landed_pins(spark, path("zone"), (1, 1, None))
    assert refresh_from_zone(spark, path) == []
    write_landed_pins(spark, path("zone"), (2, 2, timestamp_at(0)), (3, 3, None))
    write_landed_pins(spark, path("elsewhere"), (4, 2, timestamp_at(1)))
    next((tmp_path / "elsewhere").rglob("*.json")).rename(
        tmp_path / "zone" / "stray.json"
    )
    partition_dir = tmp_path / "zone" / f"ingest_date={timestamp_at(0).date()}"
    # Simulate a corrupt record with a truncated JSON line.
    (partition_dir / "damaged.json").write_text("{cut off\n")
    assert refresh_from_zone(spark, path) == [2]
    (partition_dir / "blank.json").write_text("\n")
    assert refresh_from_zone(spark, path) == [2]
    rejects_df = rejects_table(spark, path("rejects")).read()
    assert_rows_equal(rejects_df.select("reason", "source_position"), [("null", None)])


def test_empty_file_is_rejected_and_quarantined(spark, path, tmp_path):
    (tmp_path / "bucket").mkdir()
    (tmp_path / "bucket" / "2.json").touch()
    refresh(spark, *map(path, ("bucket", "table", "rejects")), layout="files")
    paths = map(path, ("bucket", "table", "scheduled", "checkpoint"))
    await_queries(start_scheduled_refresh(spark, *paths, layout="files", every=None))
    compact_bucket(spark, *map(path, ("bucket", "archive", "bad")), layout="files")

    for table in "rejects", "scheduled":
        rejects_df = rejects_table(spark, path(table)).read()
        assert_rows_equal(
            rejects_df.select("source_key", "reason"), [("2.json", "corrupt")]
        )
    assert_rows_equal(
        object_quarantine(spark, path("bad")).read().select("body"), [("",)]
    )


@pytest.mark.parametrize(
    ("job", "schema", "row"),
    [
        (
            publish_requests,
            REQUEST_SCHEMA,
            make_request(1, 0, to_json_document(make_pin())),
        ),
        (
            refresh,
            OBJECT_SCHEMA,
            make_landed_object("1.json", 0, to_json_document(make_pin())),
        ),
        (
            compact_bucket,
            OBJECT_SCHEMA,
            make_landed_object("1.json", 0, to_json_document(make_pin())),
        ),
        (replay_log, MESSAGE_SCHEMA, make_message(1, 0, to_json_document(make_pin()))),
    ],
)
def test_batch_jobs_do_not_cache_input_even_on_rerun(
    spark, path, monkeypatch, job, schema, row
):
    for method in "cache", "persist":
        monkeypatch.setattr(
            type(spark.range(0)), method, lambda *_: pytest.fail("It was cached")
        )
    source_path = add_parquet_file(path("source"), schema, [row])
    for _ in range(2):
        job(spark, source_path, path("target"), path("bad"))


def test_table_compaction_preserves_rows_and_old_commits(spark, path, tmp_path):
    create_serving_table(
        spark,
        path("table"),
        add_parquet_file(path("old"), EXPORTED_PIN_SCHEMA, [served(1)]),
    )
    bucket_path = add_parquet_file(
        path("bucket"),
        OBJECT_SCHEMA,
        [make_landed_object("2.json", 0, to_json_document(make_pin(2)))],
    )
    refresh(spark, bucket_path, path("table"), path("rejects"))
    commits = [(str(commit_dir),) for commit_dir in (tmp_path / "table").iterdir()]
    with pytest.raises(ValueError, match="columns of a bucket table"):
        compact_table(spark, path("table"), kind="bucket")

    assert_rows_equal(compact_table(spark, path("table")), commits)
    assert all(os.path.exists(commit_dir) for (commit_dir,) in commits)
    assert_rows_equal(
        read_served_titles(spark, path("table")),
        [(make_pin_id(1), "Pin 1"), (make_pin_id(2), "Pin 2")],
    )


def test_landing_writes_date_partitioned_raw_json_for_scheduled_refresh(
    spark, path, tmp_path
):
    payloads = [
        to_json_document(make_pin(1)),
        to_json_document(make_pin(2)),
        "{bad",
        None,
        "{}",
    ]
    add_parquet_file(
        path("log"),
        MESSAGE_SCHEMA,
        [make_message(n, n * 200, payload) for n, payload in enumerate(payloads)],
    )
    for checkpoint in "first", "lost":
        await_queries(
            start_landing(
                spark, path("log"), path("zone"), path("bad"), path(checkpoint)
            )
        )

    partitions = sorted(
        partition_dir.name
        for partition_dir in (tmp_path / "zone").glob("ingest_date=*")
    )
    assert partitions == ["ingest_date=2025-03-08", "ingest_date=2025-03-09"]
    line = next((tmp_path / "zone" / partitions[0]).glob("*.json")).read_text()
    assert json.loads(line)["follower_count"] == "2k"
    recent_df = read_landing_zone(spark, path("zone"), since=str(timestamp_at(200)))
    assert_rows_equal(recent_df.select("object_key"), [("2_2025-03-09.json",)])
    quarantined_df = (
        get_message_table(spark, path("bad")).read().select("log_offset", "payload")
    )
    assert_rows_equal(quarantined_df, [(2, b"{bad"), (3, None), (4, b"{}")])

    paths = map(path, ("zone", "table", "rejects", "refreshed"))
    await_queries(start_scheduled_refresh(spark, *paths, layout="zone", every=None))
    assert_rows_equal(
        read_served_titles(spark, path("table")),
        [(make_pin_id(1), "Pin 1"), (make_pin_id(2), "Pin 2")],
    )


def test_replay_overwrites_newer_objects_and_is_idempotent(spark, path):
    first_body = to_json_document(make_pin(1))
    second_body = to_json_document(make_pin(2))
    add_parquet_file(
        path("old"),
        OBJECT_SCHEMA,
        [
            make_landed_object("1_2025-03-08.json", 99, "{}"),
            make_landed_object("x.tmp", 0, ""),
        ],
    )
    messages = [
        make_message(0, 1, first_body),
        make_message(1, 2, second_body),
        make_message(2, 3, "7"),
    ]
    add_parquet_file(path("log"), MESSAGE_SCHEMA, messages)
    for action in "added", "replaced":
        assert_rows_equal(
            replay_log(
                spark, path("log"), path("bucket"), path("bad"), existing=path("old")
            ),
            [
                ("1_2025-03-08.json", timestamp_at(1), first_body, "replaced"),
                ("2_2025-03-08.json", timestamp_at(2), second_body, action),
                ("x.tmp", timestamp_at(0), "", "kept"),
            ],
        )
    assert get_message_table(spark, path("bad")).read().count() == 1
    refresh(spark, path("bucket"), path("table"), path("rejects"), layout="keyed")
    assert read_served_titles(spark, path("table")).count() == 2


def test_refresh_is_idempotent_for_serving_table_and_rejects(spark, path):
    objects = [
        make_landed_object(
            "a.json",
            0,
            to_json_document(make_pin(1, title="", unique_id=make_pin_id(1).upper())),
        ),
        make_landed_object(
            "b.json", 0, to_json_document(make_pin(3, unique_id="junk"))
        ),
        make_landed_object("c.json", 0, "{bad"),
    ]
    add_parquet_file(path("bucket"), OBJECT_SCHEMA, objects)
    add_parquet_file(path("export"), EXPORTED_PIN_SCHEMA, [served(1), served(2)])
    for _ in range(2):
        create_serving_table(spark, path("table"), path("export"))
        refresh(spark, path("bucket"), path("table"), path("rejects"))
        assert_rows_equal(
            read_served_titles(spark, path("table")),
            [(make_pin_id(1), None), (make_pin_id(2), "Pin 2")],
        )
        rejects_df = rejects_table(spark, path("rejects")).read()
        assert_rows_equal(
            rejects_df.select("source_key", "reason", "unique_id", "corrupt_record"),
            [
                ("b.json", "malformed", "junk", None),
                ("c.json", "corrupt", None, "{bad"),
            ],
        )


def test_refresh_with_since_skips_older_objects(spark, path):
    add_parquet_file(
        path("bucket"),
        OBJECT_SCHEMA,
        [
            make_landed_object(f"{n}.json", n, to_json_document(make_pin(n)))
            for n in (1, 2)
        ],
    )
    refresh(
        spark,
        path("bucket"),
        path("table"),
        path("rejects"),
        since=str(timestamp_at(2)),
    )
    assert_rows_equal(
        read_served_titles(spark, path("table")), [(make_pin_id(2), "Pin 2")]
    )


def test_scheduled_refresh_processes_only_new_and_modified_files(spark, path, tmp_path):
    (tmp_path / "bucket").mkdir()
    for pin_number, title, mtime in (
        (1, "first", 2000),
        (2, "late", 1000),
        (1, "rewritten", 3000),
    ):
        file = tmp_path / "bucket" / f"{pin_number}.json"
        file.write_text(to_json_document(make_pin(pin_number, title=title)))
        os.utime(file, (mtime, mtime))
        paths = map(path, ("bucket", "table", "rejects", "checkpoint"))
        await_queries(
            start_scheduled_refresh(spark, *paths, layout="files", every=None)
        )

    commit_dirs = sorted((tmp_path / "table").iterdir())[:3]
    assert [
        spark.read.parquet(str(commit_dir)).count() for commit_dir in commit_dirs
    ] == [1, 1, 1]
    assert_rows_equal(
        read_served_titles(spark, path("table")),
        [(make_pin_id(1), "rewritten"), (make_pin_id(2), "late")],
    )


def test_backfill_reports_action_per_pin_and_is_idempotent(spark, path):
    pins = [
        make_pin(1),
        make_pin(2, title=None),
        make_pin(4),
        make_pin(5, unique_id=""),
    ]
    add_parquet_file(
        path("records"),
        RECORD_SCHEMA,
        [make_record(n, 0, fields) for n, fields in enumerate(pins)] * 2,
    )
    add_parquet_file(
        path("export"), EXPORTED_PIN_SCHEMA, [served(1), served(2), served(3)]
    )
    create_serving_table(spark, path("table"), path("export"))
    for changed_pin_action, new_pin_action in ("updated", "inserted"), (
        "unchanged",
        "unchanged",
    ):
        report_df = backfill(spark, path("records"), path("table"), path("rejects"))
        expected = [
            (1, "unchanged"),
            (2, changed_pin_action),
            (3, "kept"),
            (4, new_pin_action),
        ]
        assert_rows_equal(report_df.select("pin_index", "action"), expected)
    assert_rows_equal(
        rejects_table(spark, path("rejects")).read().select("reason"), [("empty",)]
    )


def test_bucket_compaction_writes_one_file_per_day_and_is_idempotent(
    spark, path, tmp_path
):
    for pin_number in range(4):
        add_parquet_file(
            path("bucket"),
            OBJECT_SCHEMA,
            [
                make_landed_object(
                    f"{pin_number}.json", 0, to_json_document(make_pin(pin_number))
                )
            ],
        )
    add_parquet_file(
        path("bucket"), OBJECT_SCHEMA, [make_landed_object("bad.json", 0, "[]")]
    )
    for _ in range(2):
        report_df = compact_bucket(spark, path("bucket"), path("archive"), path("bad"))
        assert_rows_equal(
            report_df, [(timestamp_at(0).date(), 4, 1, 4, "0.json", "3.json")]
        )

    assert len(list((tmp_path / "archive").rglob("*.parquet"))) == 1
    assert len(list((tmp_path / "bucket").iterdir())) == 5
    assert_rows_equal(
        object_archive(spark, path("archive")).read().drop("landed_date"),
        [(f"{n}.json", timestamp_at(0), *make_pin(n).values()) for n in range(4)],
    )
    assert_rows_equal(
        object_quarantine(spark, path("bad")).read().select("body"), [("[]",)]
    )


def test_tag_table_rebuild_overwrites_existing_rows(spark, path):
    for tags in "old", "new":
        export_path = add_parquet_file(
            path(tags), EXPORTED_PIN_SCHEMA, [served(tag_list=tags)]
        )
        build_tag_table(spark, export_path, path("table"))
    assert_rows_equal(
        tag_table(spark, path("table")).read().select("tag", "place"), [("new", 1)]
    )


def test_pipeline_recovers_from_failure_after_each_stage(spark, path, monkeypatch):
    bodies = [
        make_pin(1),
        make_pin(2, pin_index=1),
        make_pin(3),
        make_pin(3, title="newer"),
        make_pin(4, unique_id="x"),
        {},
    ]
    add_parquet_file(
        path("requests"),
        REQUEST_SCHEMA,
        [make_request(n, 0, to_json_document(body)) for n, body in enumerate(bodies)],
    )
    names = (
        "requests",
        "log",
        "landing",
        "table",
        "quarantine",
        "rejects",
        "checkpoint",
    )
    paths = {name: path(name) for name in names}
    paths_to_fail = [path("log"), path("landing"), path("table")]

    def inject_failure_after(write):
        def write_then_fail(table, rows):
            write(table, rows)
            if table.path in paths_to_fail:
                paths_to_fail.remove(table.path)
                raise RuntimeError("power cut")

        return write_then_fail

    monkeypatch.setattr(DailyTable, "append", inject_failure_after(DailyTable.append))
    monkeypatch.setattr(KeyedTable, "upsert", inject_failure_after(KeyedTable.upsert))
    while paths_to_fail:
        with pytest.raises(Exception, match="power cut"):
            run_end_to_end(spark, **paths)
    run_end_to_end(spark, **paths)

    assert_rows_equal(
        read_served_titles(spark, path("table")),
        [(make_pin_id(2), "Pin 2"), (make_pin_id(3), "newer")],
    )
    assert read_log(spark, path("log")).count() == 5
    assert rejects_table(spark, path("rejects")).read().count() == 1
    assert request_quarantine(spark, path("quarantine/requests")).read().count() == 1
