import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corkboard.analytics.quality import with_parsed_follower_counts
from corkboard.functions.aggregates import exact_mean, exact_sum
from corkboard.functions.keys import fingerprint, pin_key
from corkboard.functions.text import link_host, tag_set
from corkboard.operators.cleaning import clean_for_serving, clean_for_stream
from corkboard.schemas import CLEAN_PIN_SCHEMA, RAW_PIN_SCHEMA
from tests.support import assert_rows_equal, make_df, make_pin, make_pin_id

# Each case is (raw count, value truncated before scaling, value scaled exactly and then truncated).
FOLLOWER_COUNT_CASES = [
    ("742", 742, 742),
    ("25k", 25_000, 25_000),
    ("3M", 3_000_000, 3_000_000),
    ("3B", 3_000_000_000, 3_000_000_000),
    ("1.5k", 1_000, 1_500),
    ("1.23456k", 1_000, 1_234),
    ("-0.5k", 0, -500),
    ("7.", 7, 7),
    ("12 000", 12_000, 12_000),
    ("12 k", 12_000, 12_000),
    ("1kk", 1_000, 1_000),
    ("1k2k", 12_000, 12_000),
    ("+5k", 5_000, 5_000),
    ("0" * 50 + "1k", 1_000, 1_000),
    ("9223372036854775807", 2**63 - 1, 2**63 - 1),
    ("-9223372036854775808", -(2**63), -(2**63)),
    ("9223372036.9B", 9_223_372_036_000_000_000, None),
]
UNPARSEABLE_COUNTS = [
    None,
    "",
    "k",
    "25K",
    ".5k",
    "1,200",
    "1 200k",
    "5k ",
    "1e3",
    "5\n",
    "\t5",
    "１２k",
]

# Each case is (raw value, expected serving profile output, expected stream profile output).
RULE_CASES = {
    "image_src": [
        ("https://a.example/x", "https://a.example/x", "https://a.example/x"),
        ("http://a.example/x", None, "http://a.example/x"),
        ("HTTPS://a.example/x", None, "HTTPS://a.example/x"),
    ],
    "save_location": [
        ("Local save in /data/art", "/data/art", "/data/art"),
        ("Local save in Local save in /art", "/art", "/art"),
        ("/data/art", None, None),
        ("Local save in ", None, ""),
        ("Local save in", "Local save in", "Local save in"),
    ],
    "tag_list": [("N,o, ,T,a,g,s, ,A", None, "N,o, ,T,a,g,s, ,A"), ("No Tags",) * 3],
    "is_image_or_video": [
        ("multi(story)", "multi-video", "multi(story)"),
        ("Multi",) * 3,
    ],
    "downloaded": [
        (0, False, False),
        (1, True, True),
        (2, True, True),
        (-1, True, True),
    ],
    "pin_index": [(2**31 - 1,) * 3, (-(2**31),) * 3, (2**31, None, None)],
    "title": [("", None, ""), (" ", " ", " ")],
}


def parse_counts(spark, counts):
    return with_parsed_follower_counts(
        make_df(spark, {"follower_count": "string"}, [(c,) for c in counts])
    )


def read_with_fractions(count):
    scale = {"k": 10**3, "M": 10**6, "B": 10**9}.get(count[-1:], 1)
    number = (
        count.replace(" ", "")
        if scale == 1
        else count.replace(count[-1], "").strip(" ")
    )
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", number):
        return count, None, None
    parsed_values = int(Fraction(number)) * scale, int(Fraction(number) * scale)
    return count, *(
        value if -(2**63) <= value < 2**63 else None for value in parsed_values
    )


def test_parses_follower_counts(spark):
    expected = FOLLOWER_COUNT_CASES + [
        (count, None, None) for count in [*UNPARSEABLE_COUNTS, "9223372036854775808"]
    ]
    assert_rows_equal(parse_counts(spark, [case[0] for case in expected]), expected)


@settings(max_examples=10)
@given(
    st.lists(
        st.from_regex(r"[ +-]?[0-9]{0,20}[. k]?[0-9]{0,12} ?[kMB]?", fullmatch=True)
        | st.text("01.kMB +-", max_size=6),
        min_size=30,
        max_size=60,
    )
)
def test_follower_counts_match_exact_arithmetic(spark, counts):
    assert_rows_equal(parse_counts(spark, counts), map(read_with_fractions, counts))


@pytest.mark.parametrize("field", RULE_CASES)
def test_cleaning_rule_in_serving_and_stream_profiles(spark, field):
    raw_values, expected_serving, expected_stream = zip(
        *RULE_CASES[field], (None, None, None), strict=True
    )
    df = make_df(
        spark, {field: RAW_PIN_SCHEMA[field]}, [(value,) for value in raw_values]
    )
    assert tuple(row[0] for row in clean_for_serving(df).collect()) == expected_serving
    assert tuple(row[0] for row in clean_for_stream(df).collect()) == expected_stream


@pytest.mark.parametrize("clean", [clean_for_serving, clean_for_stream])
def test_cleaning_profiles_produce_clean_pin_schema(spark, clean):
    assert (
        dict(clean(make_df(spark, RAW_PIN_SCHEMA, [make_pin()])).dtypes)
        == CLEAN_PIN_SCHEMA
    )


def apply_column_function(spark, function, texts):
    df = make_df(spark, {"text": "string"}, [(text,) for text in texts])
    return [row[0] for row in df.select(function(F.col("text"))).collect()]


def test_pin_key_accepts_only_plain_hyphenated_uuids(spark):
    valid_id = make_pin_id(5)
    invalid_ids = [
        None,
        "",
        valid_id + "\n",
        " " + valid_id,
        f"{{{valid_id}}}",
        valid_id.replace("-", ""),
        "٣" + valid_id[1:],
    ]
    assert apply_column_function(
        spark, pin_key, [valid_id, valid_id.upper(), *invalid_ids]
    ) == [valid_id, valid_id] + [None] * len(invalid_ids)


def test_tags_are_trimmed_lowercased_and_deduplicated(spark):
    tag_lists = [None, "", " , ", "B, a ,b,,É,é", "\ta"]
    assert apply_column_function(spark, tag_set, tag_lists) == [
        [],
        [],
        [],
        ["b", "a", "é"],
        ["\ta"],
    ]


def test_extracts_host_from_url(spark):
    urls = [
        "https://A.example:8/x",
        "https://b.example?q",
        "https:///x",
        "HTTPS://c.example",
    ]
    assert apply_column_function(spark, link_host, urls) == [
        "a.example",
        "b.example",
        None,
        None,
    ]


def test_fingerprints_distinguish_nulls_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a,b", "c"),
        ("a", "b,c"),
    ]
    df = make_df(spark, {"x": "string", "y": "string"}, pairs * 2)
    assert df.select(fingerprint("x", "y")).distinct().count() == len(pairs)


@pytest.mark.parametrize(
    "values", [[2**63 - 1] * 5, [-(2**63)] * 5, [2**63 - 1, 3, 1 - 2**63, -1]]
)
def test_exact_aggregates_avoid_overflow_and_precision_loss(spark, values):
    df = make_df(spark, {"n": "bigint"}, [(value,) for value in [*values, None]])
    total = sum(values)
    assert_rows_equal(
        df.agg(exact_sum("n"), exact_mean("n")), [(total, total / len(values))]
    )
