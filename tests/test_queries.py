"""Test each query against its reference SQL."""

import pytest

from corkboard.plans.catalog import QUERIES
from corkboard.plans.inputs import INPUTS
from tests.support import add_parquet_file, assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
SKEW_HANDLING_QUERIES = [
    "landing_overwrite_loss",
    "superseded_objects",
    "pin_version_history",
    "tag_lookup_table",
    "tag_cooccurrence",
    "stream_serving_lookup",
    "stream_publish_confirm",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUTS:
        add_parquet_file(table.path(str(data_dir)), table.schema, [])
    return data_dir


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    result_df = QUERIES[name].run(spark, str(awkward_dir))
    assert_matches_sql(result_df, QUERIES[name].sql, awkward_dir)
    for slow_operator in ("EvalPython", "CartesianProduct", "NestedLoopJoin"):
        assert slow_operator not in get_physical_plan(result_df)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_skew_handling_preserves_results(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name].run(spark, str(awkward_dir)), QUERIES[name].sql, awkward_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name].run(spark, str(empty_dir))
    if QUERIES[name].sql:
        assert_matches_sql(result_df, QUERIES[name].sql, empty_dir)
    else:
        assert result_df.collect() == []
