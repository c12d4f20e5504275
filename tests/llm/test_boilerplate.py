import pytest

from corkboard.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.support import (
    SOURCED_DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


@pytest.mark.usefixtures("as_if_huge")
def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    unique_text = "\n".join(f"line {n}" for n in range(30_000))
    cases = [
        (1, "Cookies\nown\n\n Cookies\r", "a", "own\n", 2),
        (2, "Cookies\n \nMenu\nMenu", "b", " \nMenu\nMenu", 1),
        (2, "Cookies\n \nMenu\nMenu", "b", " \nMenu\nMenu", 1),
        (2, "cookies\nMenu\n", "c", "cookies\nMenu\n", 0),
        (None, "Cookies", "c", "", 1),
        (3, "Menu\nCookies", None, "Menu", 1),
        (4, None, "d", None, 0),
        (5, "", "", "", 0),
        (6, unique_text.replace("\n", "\nCookies\n"), "a", unique_text, 29_999),
    ]
    docs = with_conflicting_columns(
        make_df(spark, SOURCED_DOCUMENT_SCHEMA, [case[:3] for case in cases])
    )
    result_df = remove_boilerplate(docs, min_sites=3)
    expected = [(doc_id, *expected_values) for doc_id, _, *expected_values in cases]
    assert_rows_equal(
        result_df.select("doc_id", "source", "text", "n_lines_removed"), expected
    )
    assert_conflicting_columns_preserved(result_df.drop("text").collect())


def test_uses_exact_counts_near_threshold(spark):
    site_counts = [10, 700, *range(980, 1020), 5000]
    line_sites_df = make_df(spark, {"line": "bigint"}, zip(site_counts * 2)).selectExpr(
        "line", "explode(sequence(line * 10000 + 1, line * 10000 + line)) AS site"
    )
    rows_by_line = {
        row.line: row for row in find_boilerplate_lines(line_sites_df, 1000).collect()
    }
    assert not rows_by_line.pop(5000).is_exact
    assert sorted(rows_by_line.values()) == [(n, n, True) for n in range(1000, 1020)]
