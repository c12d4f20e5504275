"""HTML text extraction tests. All pages, including the malformed ones, are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corkboard.llm.html_text import extract_text, render_page
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_df

LAYOUT_CASES = {
    "<h1>Title</h1>\n<p> one\n two <b>th</b>ree </p>": "Title\n\none two three",
    "<div>a</div><div><div>b</div></div>c<br>d<br><br>e": "a\nb\nc\nd\n\ne",
    "<p><b>open<br><p>next</p></p>end": "open\n\nnext\n\nend",
    "<b>a<div>b</b>c</div>d": "a\nbc\nd",
    "<pre>\n a  b\n\n  c</pre>": " a  b\n\n  c",
    "<blockquote>a<br>b</blockquote>c": "  a\n  b\n\nc",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li><p>e</ul>": "* a\n  9. b\n     c\n  10. d\n\n* e",
    "<ol reversed><li>a<li hidden>x<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<dl><dt>a<dd>b<dt>c</dl>": "a\n  b\nc",
    "a<span style='display: block'>b</span><div style='display:inline'>c</div>d": "a\nb\ncd",
    "1 < 2 &amp;&nbsp;&#x1F375; &unknown; <a title='>'>x</a>": "1 < 2 & 🍵 &unknown; x",
    "<td>stray</td> cell": "stray cell",
}
TABLE_CASES = {
    "<tr><th>Name<th>N<tr><td>tea<td align=right>5<tr><td>漢字x<td>100": [
        "Name   N",
        "tea      5",
        "漢字x  100",
    ],
    "<caption>Cap<td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide one": [
        "Cap",
        "a  b  c",
        "   wide one",
    ],
    "<tfoot><tr><td>z<tbody>lost<tr><td>a<br>bb<td><table><td>c<td>d</table>": [
        "lost",
        "",
        "a   c  d",
        "bb",
        "z",
    ],
}
INVISIBLE_HTML_CASES = [
    "<!DOCTYPE html><head><title>x</title><style>p{}</style><meta charset=utf-8></head>",
    '<script>var a = "</p><!--";</SCRIPT >',
    "<!-- <p>x</p> --><?x y?><![CDATA[x]]>",
    "<template><table><td>x</template>",
    "<span hidden><b>x</b></span>",
    "<i style='color:red; DISPLAY: none !important'><b style='display:block'>x</b></i>",
    "<svg><title/><defs/><desc>x</desc></svg><dialog>x</dialog><noscript>x</noscript>",
]


@pytest.mark.parametrize("markup", LAYOUT_CASES)
def test_preserves_block_and_list_layout(markup):
    assert render_page(markup)[1] == LAYOUT_CASES[markup]


@pytest.mark.parametrize("rows", TABLE_CASES)
def test_aligns_table_cells(rows):
    assert render_page(f"<table>{rows}</table>")[1].split("\n") == TABLE_CASES[rows]


@pytest.mark.parametrize("markup", INVISIBLE_HTML_CASES)
def test_omits_hidden_content(markup):
    assert render_page(f"a{markup}b")[1] == "ab"


def test_visibility_scope_matches_browser_rules():
    assert render_page("<p hidden>x<p>a<ul><li hidden>x<li>b</ul>")[1] == "a\n\n* b"
    assert (
        render_page("<p style=visibility:hidden>x<b style=visibility:visible>a")[1]
        == "a"
    )
    assert (
        render_page("<details><summary>a</summary>x</details><details open>b")[1]
        == "a\nb"
    )


VISIBLE_TAGS = (
    "a b br caption dd div h1 li ol option p pre svg table tbody td tr ul".split()
)
TAG_STRATEGY = st.builds(
    "<{}{}>".format, st.sampled_from(["", "", "/"]), st.sampled_from(VISIBLE_TAGS)
)


@settings(max_examples=300)
@given(st.lists(TAG_STRATEGY, max_size=30), st.integers(0, 140))
def test_malformed_html_does_not_drop_or_duplicate_words(tags, depth):
    markup = "<div>" * depth + "".join(f"{tag}w{n}w" for n, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)w", render_page(markup)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<table><td>", "<ul><li>", "<p><b>", "&#" + "9" * 50]
)
def test_renders_deeply_nested_markup_without_truncation(opening):
    assert render_page(f"{opening}x" * 3000)[1].count("x") == 3000


@pytest.mark.parametrize("unfinished", ["<a ", "<!--", "<a b='", "<script>", "<!["])
def test_unterminated_markup_consumes_rest_of_page(unfinished):
    assert render_page("kept" + unfinished * 100_000)[1] == "kept"


def test_extracts_title_and_text_for_each_page(spark):
    pages = [
        None,
        "",
        "<title> A &lt;b&gt; </title>x",
        "twice",
        "twice",
        "<p>word" * 30_000,
    ]
    result_df = extract_text(
        with_conflicting_columns(make_df(spark, {"html": "string"}, zip(pages)))
    )
    expected_texts = [None, "", "x", "twice", "twice", "\n\n".join(["word"] * 30_000)]
    rows = result_df.collect()
    assert [row.text for row in rows] == expected_texts
    assert [row.title for row in rows] == [None, None, "A <b>", None, None, None]
    assert_conflicting_columns_preserved(rows)
