import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corkboard import scratch
from corkboard.session import default_settings
from corkboard.sources.daily import DailyTable
from corkboard.sources.keyed import KeyedTable, Table
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    is_snapshot_shuffled,
    get_physical_plan,
)

ENTRY_SCHEMA = {"key": "string", "version": "int", "text": "string"}
EVENT_SCHEMA = {"id": "bigint", "ts": "timestamp_ntz"}


def entries(spark, *rows):
    return make_df(spark, ENTRY_SCHEMA, rows)


def list_files(directory):
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def test_table_is_empty_until_created_and_second_create_is_noop(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"), ENTRY_SCHEMA)
    assert dict(table.read().dtypes) == ENTRY_SCHEMA and table.read().isEmpty()
    table.create(entries(spark, ("a", 1, "first")))
    table.create(entries(spark, ("b", 1, "second")))
    assert_rows_equal(table.read(), [("a", 1, "first")])


def test_replace_does_not_affect_existing_readers_or_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), ENTRY_SCHEMA)
    table.append(entries(spark, ("a", 1, "old")))
    original_df = table.read()
    original_files = list_files(tmp_path)
    table.replace(original_df.withColumn("text", F.lit("new")))
    assert_rows_equal(table.read(), [("a", 1, "new")])
    assert_rows_equal(original_df, [("a", 1, "old")])
    assert original_files < list_files(tmp_path)
    assert [list_files(directory) for directory in table.expired_folders()] == [
        original_files
    ]


def test_latest_upsert_replaces_entire_row_including_null_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    table.upsert(entries(spark, ("a", 9, "x"), ("b", 1, "y"), (None, 1, "z")))
    table.upsert(entries(spark, ("a", 2, None), (None, 2, "w")))
    assert_rows_equal(table.read(), [("a", 2, None), ("b", 1, "y"), (None, 2, "w")])
    assert_rows_equal(
        table.read(entries(spark, ("a", 0, "")).select("key")), [("a", 2, None)]
    )


def test_precedence_overrides_write_order_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"], [F.desc("version")])
    for batch_id, version in enumerate([None, 5, 3, 4]):
        table.upsert(
            entries(spark, ("a", version, "x"), (f"k{batch_id}", 0, "y")), batch_id
        )
        table.compact()
        assert table.has_batch(batch_id) and not table.has_batch(batch_id + 1)
    assert table.expired_folders()
    assert_rows_equal(
        table.read(), [("a", 5, "x"), *((f"k{n}", 0, "y") for n in range(4))]
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("is_lookup", [False, True])
def test_read_after_upsert_does_not_shuffle_snapshot(spark, tmp_path, is_lookup):
    table = KeyedTable(spark, str(tmp_path / "it's a $table"), ENTRY_SCHEMA, ["key"])
    table.upsert(entries(spark, *((f"k{n}", 1, "old") for n in range(100))))
    table.upsert(entries(spark, ("k7", 2, "new")))
    result_df = table.read(
        entries(spark, ("k7", 0, ""), ("k8", 0, "")) if is_lookup else None
    )
    assert not is_snapshot_shuffled(result_df) and not is_snapshot_shuffled(
        result_df.filter("key > 'k'")
    )
    assert_rows_equal(
        result_df.groupBy("text").count(), [("new", 1), ("old", 1 if is_lookup else 99)]
    )


def test_upsert_does_not_rewrite_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    for n_rows in 1, 500, 500:
        table.upsert(entries(spark, *((f"k{n}", n_rows, "x") for n in range(n_rows))))
    assert len(list(tmp_path.iterdir())) == 3 and not table.expired_folders()


@pytest.mark.parametrize(
    ("settings", "n_files"),
    [({}, 1), ({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}, 4)],
)
def test_appends_are_compacted_by_size_without_shuffle(
    spark, tmp_path, monkeypatch, settings, n_files
):
    def capture_plan_and_write(self, df, commit):
        plans.append(get_physical_plan(df))
        original_write(self, df, commit)

    table = Table(spark, str(tmp_path), ENTRY_SCHEMA)
    original_write = Table._write
    plans = []
    rows = [("a", 1, "x"), ("a", 1, "x"), (None, None, None), ("", 2, "")]
    for row in rows:
        table.append(entries(spark, row).coalesce(1))
    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    with default_settings(spark, settings):
        table.compact()
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert len(table.read().inputFiles()) == n_files
    assert_rows_equal(table.read(), rows)


def test_compacting_empty_appends_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), ENTRY_SCHEMA)
    table.create()
    table.append(entries(spark))
    table.compact()
    assert (
        table.is_compact()
        and table.stored_schema() == ENTRY_SCHEMA
        and table.read().isEmpty()
    )


def test_compaction_preserves_concurrent_append(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), ENTRY_SCHEMA)
    original_write = Table._write
    rows = [("a", n, "x") for n in range(3)]

    def write_after_concurrent_append(self, *args):
        monkeypatch.setattr(Table, "_write", original_write)
        table.append(entries(spark, rows[2]), batch_id=2)
        original_write(self, *args)

    for batch_id in 0, 1:
        table.append(entries(spark, rows[batch_id]), batch_id)
    monkeypatch.setattr(Table, "_write", write_after_concurrent_append)
    table.compact()
    assert table.has_batch(2) and len(table.expired_folders()) == 2
    assert_rows_equal(table.read(), rows)


def test_failed_or_uncommitted_writes_are_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    table.upsert(entries(spark, ("a", 1, "kept")))
    failing_df = entries(spark, ("a", 2, "lost")).withColumn(
        "text", F.raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(failing_df)
    table.upsert(entries(spark, ("a", 3, "unfinished")), batch_id=3)
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()

    assert not table.has_batch(3)
    assert_rows_equal(table.read(), [("a", 1, "kept")])
    table.upsert(entries(spark, ("a", 3, "retried")), batch_id=3)
    assert_rows_equal(table.read(), [("a", 3, "retried")])


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_daily_table_inserts_only_new_rows(spark, tmp_path, file_format):
    table = DailyTable(
        spark, str(tmp_path / "t"), EVENT_SCHEMA, ["id"], "ts", "day", file_format
    )
    rows = [
        (1, timestamp_at(0.0000001)),
        (None, timestamp_at(0)),
        (2, timestamp_at(200)),
        (3, timestamp_at(5000)),
    ]
    for batch in rows[:2], rows, rows[2:], []:
        table.add(make_df(spark, EVENT_SCHEMA, batch))
    assert_rows_equal(table.read().drop("day"), rows)

    single_day_df = table.read([date(2025, 3, 9), date(2025, 3, 10)])
    assert all("day=2025-03-09" in file for file in single_day_df.inputFiles())
    assert_rows_equal(single_day_df.drop("day"), [rows[2]])


def test_late_row_does_not_trigger_scan_of_intervening_partitions(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path / "t"), EVENT_SCHEMA, ["id"], "ts", "day")
    table.add(
        make_df(spark, EVENT_SCHEMA, [(n, timestamp_at(n * 1440)) for n in range(6)])
    )
    new_rows_df = table.missing(
        make_df(
            spark,
            EVENT_SCHEMA,
            [(0, timestamp_at(0)), (8, timestamp_at(1)), (9, timestamp_at(5 * 1440))],
        )
    )
    scanned_partitions = {Path(file).parent.name for file in new_rows_df.inputFiles()}
    assert scanned_partitions == {"day=2025-03-08", "day=2025-03-13"}
    assert "GreaterThanOrEqual(ts" in get_physical_plan(new_rows_df)
    assert_rows_equal(new_rows_df.select("id"), [(8,), (9,)])


def test_files_staged_by_crashed_write_are_not_published(spark, tmp_path):
    events_df = make_df(spark, EVENT_SCHEMA, [(1, timestamp_at(0))])
    DailyTable(spark, str(tmp_path / "other"), EVENT_SCHEMA, ["id"], "ts", "day").add(
        events_df
    )
    shutil.copytree(
        tmp_path / "other", tmp_path / "t" / "_temporary" / "0" / "task_1_0_m_0"
    )
    table = DailyTable(spark, str(tmp_path / "t"), EVENT_SCHEMA, ["id"], "ts", "day")
    table.add(events_df)
    assert table.read().count() == 1


@pytest.fixture
def shared_folder_setting(spark, monkeypatch):
    """Yield a substitute config key, since the real one cannot be changed in a running session."""
    config_key = "spark.corkboard.test.sharedFolder"
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", config_key)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    yield config_key
    spark.conf.unset(config_key)


def test_materialize_writes_to_shared_folder(spark, tmp_path, shared_folder_setting):
    spark.conf.set(shared_folder_setting, str(tmp_path))
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_short_lived_scratch_removes_only_its_own_directories(
    spark, tmp_path, shared_folder_setting
):
    spark.conf.set(shared_folder_setting, str(tmp_path))
    before_dir = scratch.scratch_folder(spark, "before")
    with scratch.short_lived_scratch():
        assert scratch.materialize(spark.range(3)).count() == 3
    after_dir = scratch.scratch_folder(spark, "after")
    assert set(map(str, tmp_path.iterdir())) == {before_dir, after_dir}


def test_retained_result_outlives_scratch_context_until_released(
    spark, tmp_path, shared_folder_setting
):
    spark.conf.set(shared_folder_setting, str(tmp_path))
    with scratch.short_lived_scratch() as retain:
        retained_df = retain(scratch.materialize(spark.range(3)))
    assert retained_df.count() == 3 and len(list(tmp_path.iterdir())) == 1
    scratch.release_materialized(spark.read.parquet(*map(str, tmp_path.iterdir())))
    assert retained_df.count() == 3
    scratch.release_materialized(retained_df)
    assert not list(tmp_path.iterdir())


@pytest.mark.usefixtures("shared_folder_setting")
def test_shared_folder_is_required_outside_local_mode(spark, monkeypatch):
    assert Path(scratch.scratch_folder(spark, "test")).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="all executors share"):
        scratch.scratch_folder(spark, "test")
