"""Tests for custom table schemas, retention, redrives and erasure, including failure recovery.

The malformed IDs and corrupt documents are synthetic test data.
"""

import os
import shutil
import time
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from corkboard.cli import main
from corkboard.functions.keys import extract_uuid_keys, repair_uuid_key
from corkboard.jobs.backfill import backfill, redrive_rejects
from corkboard.jobs.erasure import erase_pins
from corkboard.jobs.loading import create_serving_table
from corkboard.jobs.maintenance import import_table, maintain_table
from corkboard.jobs.refresh import refresh, refresh_existing
from corkboard.plans.inputs import INPUTS
from corkboard.plans.upkeep import (
    FIXED_LAYOUT,
    N_LOADS,
    TABLE_MAINTENANCE_JOB_SQL,
    table_maintenance_job,
)
from corkboard.schemas import EXPORTED_PIN_SCHEMA, OBJECT_SCHEMA, RECORD_SCHEMA
from corkboard.sources.archive import raw_archive
from corkboard.sources.bucket import keyed_bucket
from corkboard.sources.keyed import (
    STATUS_LEFT_TO_OWNER,
    STATUS_REMOVED,
    STATUS_RETAINED,
    KeyedTable,
    Table,
)
from corkboard.sources.parquet import read_table
from corkboard.sources.serving import rejects_table, get_serving_table
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    to_json_document,
    make_df,
    make_landed_object,
    make_pin,
    make_pin_id,
    make_record,
    served,
)

ID_SCHEMA = {"unique_id": "string"}


@pytest.fixture
def path(tmp_path):
    return lambda name: str(tmp_path / name)


@contextmanager
def stopped_before_replacing(monkeypatch, location):
    original_replace = Table.replace

    def failing_replace(table, df):
        should_fail = table.path == location
        original_replace(
            table, df.filter(F.raise_error("stopped").isNull()) if should_fail else df
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Table, "replace", failing_replace)
        yield


def read_all_files(spark, folder, **columns):
    return read_table(spark, folder, columns)


def files_in(folder):
    return {file for file in Path(folder).rglob("*") if file.is_file()}


def create_populated_archive(spark, location, *seqs):
    table = raw_archive(spark, location)
    for seq in seqs:
        table.append(
            make_df(spark, RECORD_SCHEMA, [make_record(seq, 0, make_pin(seq))])
        )
    return table


def test_only_ids_with_32_hex_digits_are_repaired(spark):
    key = make_pin_id(1)
    repairable_ids = [
        key,
        f"{{{key.upper()}}}",
        f" \t{key}\r\n",
        key.replace("-", ""),
        "-".join(key),
    ]
    invalid_ids = [
        None,
        "",
        key[:-1],
        f"{key}0",
        f"({key})",
        f"{key}\u2028",
        f"\uff11{key[1:]}",
    ]
    ids_df = make_df(spark, ID_SCHEMA, list(zip(repairable_ids + invalid_ids)))
    expected = [
        (raw_id, key if raw_id in repairable_ids else None)
        for raw_id in repairable_ids + invalid_ids
    ]
    assert_rows_equal(ids_df.select("*", repair_uuid_key(F.col("unique_id"))), expected)


def test_extracts_overlapping_uuids_from_text(spark):
    first = make_pin_id(1)
    second = first[-8:] + make_pin_id(2)[8:]
    texts_df = make_df(
        spark,
        ID_SCHEMA,
        [(f"ff{first.upper()}{second[8:]}ff",), (first[:-1],), (None,)],
    )
    extracted_df = texts_df.select(extract_uuid_keys(F.col("unique_id")))
    assert_rows_equal(extracted_df, [(f"{first},{second}",), ("",), ("",)])


def test_refresh_existing_preserves_column_names_and_types(spark, path):
    column_mapping = {"unique_id": "id", "follower_count": "fans"}
    schema = {
        column_mapping.get(name, name): data_type
        for name, data_type in FIXED_LAYOUT.items()
    }
    table = KeyedTable(spark, path("table"), schema, ["id"])
    table.create(
        make_df(spark, schema, [{"id": make_pin_id(n), "title": "old"} for n in (1, 9)])
    )
    objects = [
        make_landed_object("a.json", 0, to_json_document(make_pin(1, title="tied"))),
        make_landed_object(
            "b.json", 0, to_json_document(make_pin(1, title=None, follower_count="2B"))
        ),
        make_landed_object(
            "c.json",
            0,
            to_json_document(
                make_pin(2**31, unique_id=make_pin_id(2).upper(), follower_count="3B")
            ),
        ),
        make_landed_object("d.json", 0, "{cut"),
    ]
    job_paths = (
        add_parquet_file(path("bucket"), OBJECT_SCHEMA, objects),
        table.path,
        path("rejects"),
    )
    expected = [
        (make_pin_id(1), None, 2_000_000_000, 1),
        (make_pin_id(2), f"Pin {2**31}", None, None),
        (make_pin_id(9), "old", None, None),
    ]
    for _ in range(2):
        refresh_existing(
            spark, *job_paths, "unique_id=id, follower_count=fans, pin_index=index"
        )
        assert table.stored_schema() == schema
        assert_rows_equal(table.read().select("id", "title", "fans", "index"), expected)
        assert_rows_equal(
            rejects_table(spark, path("rejects")).read().select("reason"),
            [("corrupt",)],
        )

    with pytest.raises(ValueError, match="no column for unique_id, follower_count"):
        refresh_existing(spark, *job_paths)
    with pytest.raises(ValueError, match="Expected pairs"):
        refresh_existing(spark, *job_paths, "number=index")
    with pytest.raises(FileNotFoundError, match="no serving table"):
        refresh_existing(spark, path("bucket"), path("absent"), path("rejects"))


def test_each_load_is_read_and_cleaned_once_for_both_tables(spark, path, monkeypatch):
    def spy_write(self, df, commit):
        input_files.append(" ".join(df.inputFiles()))
        original_write(self, df, commit)

    pins = [
        make_pin(1),
        make_pin(2),
        make_pin(3, unique_id=None),
        make_pin(4, unique_id=""),
        make_pin(5, unique_id="5"),
    ]
    pins += [
        make_pin(2, unique_id=make_pin_id(2).upper(), title="", follower_count=None),
        make_pin(6),
    ]
    records = [make_record(seq, seq, fields) for seq, fields in enumerate(pins)]
    records += [records[-1], make_record(7, -1, make_pin(1, title="Late"))]
    data_dir = path("data")
    rows_by_table = {"pin_records": records, "served_pins": [served(2), served(9)]}
    for table in INPUTS:
        add_parquet_file(
            table.path(data_dir), table.schema, rows_by_table.get(table.name, [])
        )
    input_files, original_write = [], Table._write
    monkeypatch.setattr(Table, "_write", spy_write)

    assert_matches_sql(
        table_maintenance_job(spark, data_dir), TABLE_MAINTENANCE_JOB_SQL, data_dir
    )
    assert sum("pin_records.parquet" in files for files in input_files) == N_LOADS


def test_retention_period_starts_when_folder_is_replaced(spark, path):
    def run_maintenance(retention_hours):
        report_df = maintain_table(spark, table.path, "records", retention_hours)
        return [row.outcome for row in report_df.orderBy("folder").collect()]

    def backdate_by_two_hours():
        for file in files_in(table.path):
            os.utime(file, (time.time() - 7200,) * 2)

    table = create_populated_archive(spark, path("table"), 1, 1)
    backdate_by_two_hours()
    assert run_maintenance(1) == [STATUS_RETAINED, STATUS_RETAINED]
    backdate_by_two_hours()
    create_populated_archive(spark, table.path, 2)
    assert run_maintenance(1) == [
        STATUS_REMOVED,
        STATUS_REMOVED,
        STATUS_RETAINED,
        STATUS_RETAINED,
    ]
    main(
        [
            "maintain-table",
            f"--table={table.path}",
            "--kind=records",
            "--retention-hours=0",
        ]
    )
    assert run_maintenance(0) == []
    assert_rows_equal(
        read_all_files(spark, table.path, seq="bigint"), [(1,), (1,), (2,)]
    )


def test_expiry_preserves_files_not_written_by_this_application(spark, path):
    shutil.copytree(
        create_populated_archive(spark, path("original"), 1, 2).path, path("table")
    )
    files_before = files_in(path("table"))
    report_df = maintain_table(spark, path("table"), "records", 0)
    assert_rows_equal(report_df.select("outcome"), [(STATUS_LEFT_TO_OWNER,)] * 2)
    assert files_before < files_in(path("table"))
    assert_rows_equal(
        raw_archive(spark, path("table")).read().select("seq"), [(1,), (2,)]
    )


@pytest.mark.parametrize("is_stopped", [False, True])
def test_redrive_upserts_repaired_rows_unless_stale(
    spark, path, monkeypatch, is_stopped
):
    records = [
        make_record(1, 0, make_pin(1, unique_id=f"{{{make_pin_id(1)}}}", title=None)),
        make_record(2, 5, make_pin(2)),
        make_record(3, 4, make_pin(2, unique_id=f" {make_pin_id(2)}", title="older")),
        make_record(4, 0, make_pin(3, unique_id=f"{make_pin_id(3)}\n", title="tied")),
        make_record(
            5, 0, make_pin(3, unique_id=make_pin_id(3).replace("-", "").upper())
        ),
        make_record(6, 0, make_pin(4, unique_id="junk")),
        make_record(7, 0, make_pin(5, unique_id=None)),
    ]
    table_path = path("table")
    rejects = rejects_table(spark, path("rejects"))
    create_serving_table(
        spark,
        table_path,
        add_parquet_file(path("export"), EXPORTED_PIN_SCHEMA, [served(1)]),
    )
    backfill(
        spark,
        add_parquet_file(path("records"), RECORD_SCHEMA, records * 2),
        table_path,
        rejects.path,
    )
    unrepairable_rows = (
        rejects.read().filter("source_position > 5").select(*rejects.schema).collect()
    )
    if is_stopped:
        with stopped_before_replacing(monkeypatch, rejects.path):
            redrive_rejects(spark, rejects.path, table_path)
        assert rejects.read().count() == 6

    report_df = redrive_rejects(spark, rejects.path, table_path)
    expected = [
        (make_pin_id(1), None, 1),
        (make_pin_id(2), "Pin 2", 2),
        (make_pin_id(3), "Pin 3", 5),
    ]
    expected_actions = ["kept"] * 3 if is_stopped else ["replaced", "kept", "inserted"]
    assert_rows_equal(report_df.select("unique_id", "title", "seq"), expected)
    assert_rows_equal(
        report_df.select("seq", "action"), zip([1, 2, 5], expected_actions, strict=True)
    )
    serving_df = get_serving_table(spark, table_path).read()
    assert_rows_equal(
        serving_df.select("unique_id", "title", "source_position"), expected
    )
    assert_rows_equal(rejects.read().select(*rejects.schema), unrepairable_rows)
    assert_rows_equal(
        read_all_files(spark, rejects.path, **rejects.schema), unrepairable_rows
    )


@pytest.fixture
def stores(spark, path):
    """Create a takedown list with pin 1 and stores containing its ID in several formats."""
    key = make_pin_id(1)
    ids = [key, f"{{{key.upper()}}}", key[:-1], None, make_pin_id(2)]
    records = [
        make_record(seq, 0, make_pin(unique_id=raw_id))
        for seq, raw_id in enumerate(ids)
    ]
    objects = [
        make_landed_object("1.json", 0, to_json_document(make_pin(1))),
        make_landed_object("retry/1.tmp", 0, to_json_document(make_pin(1))),
        make_landed_object("cut.json", 0, to_json_document(make_pin(1))[:-5]),
        make_landed_object("two.json", 0, f"{make_pin_id(2)} and {key} and {key}"),
        make_landed_object(
            "2.json", 0, to_json_document(make_pin(2, description=f"Like {key}"))
        ),
    ]
    import_table(
        spark,
        add_parquet_file(path("a"), RECORD_SCHEMA, records * 2),
        path("records"),
        "records",
    )
    import_table(
        spark,
        add_parquet_file(path("b"), OBJECT_SCHEMA, objects),
        path("bucket"),
        "bucket",
    )
    backfill(spark, path("records"), path("table"), path("rejects"))
    add_parquet_file(
        path("takedowns"), ID_SCHEMA, [(key.upper(),), (key,), (make_pin_id(7),)]
    )
    return {
        name: path(name)
        for name in ("takedowns", "table", "bucket", "records", "rejects")
    }


@pytest.mark.usefixtures("as_if_huge")
def test_erased_pins_are_purged_from_all_files_and_not_reingested(spark, stores):
    _, table_path, bucket_path, records_path, rejects_path = stores.values()
    erased_counts = {"archive": 4, "landing": 4, "rejects": 1, "serving": 1}
    assert_rows_equal(
        erase_pins(spark, **stores),
        [(name, n, []) for name, n in erased_counts.items()],
    )
    assert_rows_equal(
        read_all_files(spark, records_path, seq="bigint"), [(2,), (3,), (4,)] * 2
    )
    assert_rows_equal(
        read_all_files(spark, bucket_path, object_key="string"), [("2.json",)]
    )
    assert_rows_equal(
        read_all_files(spark, rejects_path, source_position="bigint"), [(2,), (3,)]
    )
    assert_rows_equal(
        read_all_files(spark, table_path, **ID_SCHEMA), [(make_pin_id(2),)]
    )

    files_before = list(map(files_in, stores.values()))
    assert_rows_equal(
        erase_pins(spark, **stores), [(name, 0, []) for name in erased_counts]
    )
    assert files_before == list(map(files_in, stores.values()))

    refresh(spark, bucket_path, table_path, rejects_path, layout="keyed")
    backfill(spark, records_path, table_path, rejects_path)
    assert_rows_equal(
        redrive_rejects(spark, rejects_path, table_path).select(*ID_SCHEMA),
        [(make_pin_id(2),)],
    )


def test_interrupted_erasure_completes_on_retry_and_purges_overwritten_versions(
    spark, stores, monkeypatch
):
    with stopped_before_replacing(monkeypatch, stores["table"]):
        erase_pins(spark, **stores)
    for pin_number in 1, 3:
        objects_df = make_df(
            spark,
            OBJECT_SCHEMA,
            [
                make_landed_object(
                    "3.json", pin_number, to_json_document(make_pin(pin_number))
                )
            ],
        )
        keyed_bucket(spark, stores["bucket"]).upsert(objects_df)
    assert_rows_equal(
        erase_pins(spark, **stores).filter("n_erased > 0"), [("serving", 1, [])]
    )
    objects_df = read_all_files(spark, stores["bucket"], object_key="string")
    assert_rows_equal(objects_df, [("2.json",), ("3.json",)])
    assert_rows_equal(
        read_all_files(spark, stores["table"], **ID_SCHEMA), [(make_pin_id(2),)]
    )


def test_erasure_reports_old_folders_it_is_not_allowed_to_delete(
    spark, stores, path, caplog
):
    copy_path = shutil.copytree(stores["records"], path("copy"))
    (old_folder,) = map(str, Path(copy_path).iterdir())
    report_df = erase_pins(spark, **stores | {"records": copy_path})
    assert_rows_equal(
        report_df.filter("store_name = 'archive'"), [("archive", 4, [old_folder])]
    )
    assert old_folder in caplog.text and files_in(old_folder)
    backfilled_df = backfill(spark, copy_path, stores["table"], stores["rejects"])
    assert_rows_equal(backfilled_df.select(*ID_SCHEMA), [(make_pin_id(2),)])


def test_erasure_rejects_invalid_takedown_id_before_modifying_stores(spark, stores):
    add_parquet_file(stores["takedowns"], ID_SCHEMA, [("junk",)])
    files_before = list(map(files_in, stores.values()))
    with pytest.raises(ValueError, match="no UUIDs"):
        erase_pins(spark, **stores)
    assert files_before == list(map(files_in, stores.values()))
