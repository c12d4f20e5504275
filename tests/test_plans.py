"""Test physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest

from corkboard.plans.catalog import QUERIES
from corkboard.session import default_settings
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, data_root):
    def get_query_plan(name):
        return get_physical_plan(QUERIES[name].run(spark, str(data_root / "sf0.001")))

    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield get_query_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("request_validation", 0),
        ("log_decode", 0),
        ("json_encode", 0),
        ("clean_batch_profile", 0),
        ("preview", 0),
        ("category_summary", 1),
        ("latest_by_id", 1),
        ("landing_last_write", 1),
    ],
)
def test_number_of_shuffles(plan, name, shuffles):
    assert plan(name).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "validate_accepted",
        "validate_rejected",
        "ingest_funnel",
        "landing_schema_inference",
    ],
)
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("category_summary", {"category", "follower_count"}),
        ("log_lateness", {"partition_no", "log_offset", "ingest_ts"}),
        ("trending_tags", {"ingest_ts", "unique_id", "tag_list"}),
        (
            "batch_stream_divergence",
            {"seq", "ingest_ts", "unique_id", "category", "follower_count"},
        ),
    ],
)
def test_unused_columns_are_pruned(plan, name, columns):
    read_schemas = "".join(re.findall(r"ReadSchema: struct(<.*>)", plan(name)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


@pytest.mark.parametrize(
    "name", ["latest_by_id", "top_pins_per_category", "top_tags_per_category"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [("landing_scan", "StringEndsWith(object_key"), ("preview", "OrEqual(seq")],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name).partition("PushedFilters")[2]
