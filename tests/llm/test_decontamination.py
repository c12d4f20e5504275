import random
import re

import pytest

from corkboard.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    BENCHMARK_ITEM_SCHEMA,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan


def extract_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, window_words):
    words = extract_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = extract_words(item_text)
        width = min(len(item_words), window_words)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(item_ids),
        bool(hit_positions),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 1000])
def test_single_and_multi_pass_results_match_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(3)
    items = [
        (2, "A b, c d a"),
        (10, "b-c d a a"),
        (10, "c c c c"),
        (None, "É x"),
        (4, "solo"),
    ]
    items += [(5, None), (6, "?!"), (7, "d d b"), (7, "d d b")]
    texts = [
        None,
        "",
        "é x",
        "É_X",
        "(SOLO)",
        "solos",
        "d d",
        f"{random_text(1, 50_000)} a b c d",
    ]
    texts += [" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(60)]
    rows = [*enumerate(texts), (None, "solo"), (4, "(SOLO)"), (4, "clean")]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    options = {"window_words": 4, "max_broadcast_bytes": max_broadcast_bytes}
    result_rows = find_contamination(
        docs, make_df(spark, BENCHMARK_ITEM_SCHEMA, items), **options
    ).collect()

    assert len(result_rows) == len(rows)
    for row in result_rows:
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        actual = row.n_words, row.n_hit, hit_positions, row.item_ids, row.contaminated
        assert actual == brute_force_contamination(row.text, items, 4)
    assert_conflicting_columns_preserved(result_rows)


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    chars = [
        *map(chr, range(0x100)),
        "\u0663",
        "\u2028",
        "\u3000",
        "\ufffd",
        "\U0001f600",
    ]
    texts = [f"a{char}b{char}c" for char in chars]
    docs = make_documents_df(spark, texts)
    benchmark = make_df(spark, BENCHMARK_ITEM_SCHEMA, [(1, "a b")])
    delimiter_flags = [char.isascii() and not char.isalnum() for char in chars]
    result_df = find_contamination(docs, benchmark).select("doc_id", "n_words", "n_hit")
    assert_rows_equal(
        result_df,
        [
            (n, 3, 2) if is_delim else (n, 1, 0)
            for n, is_delim in enumerate(delimiter_flags)
        ],
    )
    expected_cleaned = [
        (n, "c" if is_delim else texts[n]) for n, is_delim in enumerate(delimiter_flags)
    ]
    assert_rows_equal(remove_contaminated_spans(docs, benchmark), expected_cleaned)


def test_word_regex_uses_named_character_classes_instead_of_ranges(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(
        find_contamination(docs, make_df(spark, BENCHMARK_ITEM_SCHEMA, []))
    )
    assert r"\p{Alnum}" in plan and not re.search(r"\\x\w\w-", plan)


def test_removes_contaminated_spans_or_drops_documents(spark):
    benchmark = make_df(spark, BENCHMARK_ITEM_SCHEMA, [(1, "the right answer")])
    texts = ['"The right\nanswer," he said. THE RIGHT ANSWER', "the wrong answer", None]
    docs = make_documents_df(spark, texts).selectExpr("*", "7 AS n_words")
    clean_rows = [(1, texts[1], 7), (2, None, 7)]
    assert_rows_equal(
        remove_contaminated_spans(docs, benchmark), [(0, '"he said. ', 7), *clean_rows]
    )
    assert_rows_equal(drop_contaminated(docs, benchmark), clean_rows)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents_df(spark, ["two words"]),
        make_df(spark, BENCHMARK_ITEM_SCHEMA, []),
    )
    assert_rows_equal(result_df, [(0, "two words", 2, 0, [], [], False)])
