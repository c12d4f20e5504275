import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corkboard.llm import suffixes
from corkboard.llm.repeats import remove_duplicate_substrings
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    brute_force_remove_repeats,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df

SMALL_ALPHABET_BYTES_STRATEGY = st.lists(
    st.sampled_from(b"\0a\xff"), min_size=1, max_size=80
).map(bytes)


def collect_removal_results(df):
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    return [(row.removed_spans, row.kept_bytes) for row in rows]


@given(SMALL_ALPHABET_BYTES_STRATEGY, st.integers(1, 9))
def test_longest_previous_factors_match_brute_force(text, depth):
    prefixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    if prefixes:
        suffix_array, lcp = suffixes.build_suffix_array(
            text, np.arange(len(prefixes)), depth
        )
        assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
        lengths, sources = suffixes.find_longest_previous_factors(suffix_array, lcp)
        for start, prefix in enumerate(prefixes):
            match_lengths = [
                len(commonprefix([prefix, earlier])) for earlier in prefixes[:start]
            ]
            assert lengths[start] == max(match_lengths, default=0)
            assert not lengths[start] or match_lengths[sources[start]] == lengths[start]


@given(SMALL_ALPHABET_BYTES_STRATEGY, st.integers(1, 9))
def test_duplicate_windows_share_a_repeated_anchor(text, length):
    anchors, weights = [], defaultdict(int)
    for anchor, start, end, weight in zip(
        *suffixes.anchored_pieces(text, length).values()
    ):
        assert start == len(anchors) and end - start < 3 * length
        anchors += [anchor] * (end - start - length + 1)
        weights[anchor] += weight
    assert len(anchors) == max(len(text) - length + 1, 0)
    for start, anchor in enumerate(anchors):
        if (first_start := text.index(text[start : start + length])) < start:
            assert anchors[first_start] == anchor and weights[anchor] > 1


@pytest.mark.parametrize("keep_first", [True, False])
def test_removal_matches_brute_force_for_small_and_oversized_buckets(spark, keep_first):
    rng = random.Random(1)
    shared_text = random_text(0, 9)
    texts = [
        None,
        "",
        "a" * 12,
        "b" * 13,
        "ab" * 90,
        "é" * 9 + "\0" * 20,
        "xé0123456789è",
    ]
    texts += ["yĩ0123456789é", *[random_text(1, 20)] * 9]
    texts += [
        f"{random_text(n, 2)}{shared_text}{random_text(-n, 2)}" for n in range(2, 30)
    ]
    texts += ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)]
    texts += [random_text(n // 2, 6)[n % 2 * 5 :] for n in range(100, 140)]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    result = remove_duplicate_substrings(
        docs, min_length=12, keep_first=keep_first, max_bucket=6
    )
    assert collect_removal_results(result) == list(
        brute_force_remove_repeats(texts, 12, keep_first)
    )

    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert [rows_by_id[doc_id].text for doc_id in (0, 1, 7)] == [None, "", "y"]
    assert_conflicting_columns_preserved(list(rows_by_id.values()))


def test_long_texts_are_scanned_without_truncation(spark):
    long_text = random_text(1, 40_000)
    texts = [
        long_text,
        long_text[32_500:33_100] + long_text[-400:],
        long_text[1000:1399],
        "z" * 300_000,
    ]
    result = remove_duplicate_substrings(
        make_documents_df(spark, texts), keep_first=False
    )
    assert collect_removal_results(result) == list(
        brute_force_remove_repeats(texts, 400, keep_first=False)
    )


def test_keep_first_preserves_tied_rows_and_orders_null_ids_first(spark):
    duplicate_text = random_text(1, 5)
    null_id_text = random_text(2, 5)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, duplicate_text),
        (1, null_id_text),
        (None, null_id_text),
    ]
    result = remove_duplicate_substrings(
        make_df(spark, DOCUMENT_SCHEMA, rows), min_length=20
    ).select(*DOCUMENT_SCHEMA)
    expected = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, ""),
        (1, ""),
        (None, null_id_text),
    ]
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)
