import pytest

from corkboard.cli import COMMANDS, main
from corkboard.plans.catalog import QUERIES
from corkboard.schemas import OBJECT_SCHEMA
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    to_json_document,
    make_landed_object,
    make_pin,
    served,
)


def test_list_command_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


@pytest.mark.parametrize("command", COMMANDS)
def test_command_reports_missing_required_options(capsys, command):
    with pytest.raises(SystemExit):
        main([command])
    assert "arguments are required: --" in capsys.readouterr().err


def test_query_command_saves_full_result(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    report_path = str(tmp_path / "report")
    main(
        [
            "query",
            "--name",
            "category_count",
            "--data-dir",
            str(data_dir),
            "--save",
            report_path,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(report_path), QUERIES["category_count"].sql, data_dir
    )


@pytest.mark.usefixtures("spark")
def test_preview_shows_rows_and_schema(data_root, capsys, caplog):
    main(["query", "--name", "preview", "--data-dir", str(data_root / "sf0.001")])
    assert "follower_count bigint" in caplog.text
    assert capsys.readouterr().out.count("\n|") == 1 + 20


def test_exports_serving_table_after_single_refresh(spark, tmp_path):
    add_parquet_file(
        tmp_path / "bucket",
        OBJECT_SCHEMA,
        [make_landed_object("1.json", 0, to_json_document(make_pin()))],
    )

    def make_path_options(*names):
        return [f"--{name}={tmp_path / name}" for name in names]

    refresh_options = make_path_options("bucket", "table", "rejects", "checkpoint")
    main(["scheduled-refresh", *refresh_options, "--every=once"])
    main(["export", *make_path_options("table", "export")])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "export")), [served().values()])


@pytest.mark.usefixtures("spark")
def test_export_fails_when_table_is_missing(tmp_path):
    with pytest.raises(FileNotFoundError, match="no serving table"):
        main(["export", f"--table={tmp_path}", f"--export={tmp_path / 'export'}"])
