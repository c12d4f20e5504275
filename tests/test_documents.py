"""Tests for JSON validation, decoding and encoding. The malformed documents are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corkboard.analytics.landing_audit import profile_field_types
from corkboard.jobs.publish import encode_records
from corkboard.operators.decoding import decode, decode_messages
from corkboard.operators.validation import (
    accepted,
    get_rejected_requests,
    validate_requests,
)
from corkboard.plans.ingest import json_encode
from corkboard.plans.inputs import RECORDS
from corkboard.schemas import (
    JSON_FIELD_NAMES,
    MESSAGE_SCHEMA,
    OBJECT_SCHEMA,
    PIN_FIELDS,
    RAW_PIN_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
)
from tests.support import (
    assert_rows_equal,
    to_json_document,
    make_df,
    make_landed_object,
    load,
    make_message,
    make_pin,
    make_record,
    make_request,
)

VALID_DOCUMENT = to_json_document(make_pin())

MALFORMED_DOCUMENTS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"ok"',
    f"[{VALID_DOCUMENT}]",
    VALID_DOCUMENT[:-1],
    VALID_DOCUMENT[:-1] + ",}",
    VALID_DOCUMENT + " x",
    VALID_DOCUMENT + VALID_DOCUMENT,
    f"{VALID_DOCUMENT},{VALID_DOCUMENT}",
    VALID_DOCUMENT + "]}",
    f'{{}}],"items":[{{}},{VALID_DOCUMENT}',
    VALID_DOCUMENT.replace('"', "'"),
    VALID_DOCUMENT.replace('"Pin 1"', '"Pin\n'),
    VALID_DOCUMENT.replace("Pin 1", "Pin \\q"),
    VALID_DOCUMENT[:-1] + ', "extra": NaN}',
    VALID_DOCUMENT[:-1] + ', "extra": 012}',
    VALID_DOCUMENT[:-1] + ', "extra": 1.}',
    VALID_DOCUMENT[:-1] + ", 12: 1}",
    VALID_DOCUMENT[:-1] + ", null : 1}",
]

# Maps each JSON literal for the index to its validated value (None if rejected).
INDEX_CASES = {
    "12": 12,
    "-0": 0,
    "12.0": 12,
    "100.00": 100,
    "0.0": 0,
    "1e3": 1000,
    "1.5E1": 15,
    '"+12"': 12,
    '"-007"': -7,
    "true": 1,
    "false": 0,
    "9223372036854775807": 2**63 - 1,
    "9223372036854775807.0": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "9223372036854775808": None,
    "9.223372036854775808e18": None,
    '"9223372036854775808"': None,
    "12.5": None,
    "12.000000000000000000001": None,
    "1e-1": None,
    "1e400": None,
    "1e-400": None,
    "1.00000000000000000001e0": None,
    f"12.{'0' * 40}1": None,
    f"12.{'0' * 2000}": 12,
    "9007199254740993e0": 2**53 + 1,
    "9.223372036854775807e18": 2**63 - 1,
    "-0.09223372036854775808E+20": -(2**63),
    "1200e-2": 12,
    "1230e-2": None,
    "0e99999999999": 0,
    "1e99999999999": None,
    '"12~"': None,
    '"~12"': None,
    '"12.0"': None,
    '" 12"': None,
    '"12\\n"': None,
    '"true"': None,
    '""': None,
    "[12]": None,
    "null": None,
}


def with_extra(members):
    return f"{VALID_DOCUMENT[:-1]}, {members}}}"


def validate_bodies(spark, bodies):
    return validate_requests(
        make_df(
            spark,
            REQUEST_SCHEMA,
            [make_request(n, 0, body) for n, body in enumerate(bodies)],
        )
    )


def decode_texts(spark, texts):
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message(n, 0, text) for n, text in enumerate(texts)],
    )
    return decode_messages(messages_df).collect()


def test_validation_requires_single_strict_json_object(spark):
    errors = [
        row.errors for row in validate_bodies(spark, MALFORMED_DOCUMENTS).collect()
    ]
    assert errors == ["malformed"] * len(MALFORMED_DOCUMENTS)


def test_validation_coerces_integers_and_uses_last_duplicate_key(spark):
    rows = validate_bodies(
        spark, [with_extra(f'"index": {literal}') for literal in INDEX_CASES]
    ).collect()
    assert (
        dict(zip(INDEX_CASES, (row.pin_index for row in rows), strict=True))
        == INDEX_CASES
    )
    assert all(
        row.errors == ("index" if row.pin_index is None else None) for row in rows
    )


def test_validation_reports_sorted_invalid_fields_with_reasons(spark):
    fields = make_pin(
        title=None, follower_count=500, tag_list=["a"], downloaded=2**31, pin_index="x"
    )
    fields["Category"] = fields.pop("category")
    (row,) = validate_bodies(spark, [to_json_document(fields)]).collect()
    assert row.errors == "category,downloaded,follower_count,index,tag_list,title"
    assert [failure.reason for failure in row.failures] == [
        "missing",
        *["wrong_type"] * 4,
        "null",
    ]


def test_nested_duplicate_key_affects_only_parent_field(spark):
    nested_member = '"title": {"a":1,"a":2}'
    extra_members = [
        nested_member,
        f'{nested_member}, "title": "ok"',
        '"title": "null~"',
        '"title": null',
    ]
    rows = (
        validate_bodies(spark, map(with_extra, extra_members))
        .select("errors", "title")
        .collect()
    )
    assert rows == [("title", None), (None, "ok"), (None, "null~"), ("title", None)]


def test_validation_ignores_formatting_string_content_and_extra_fields(spark):
    bodies = [
        f"\n {json.dumps(json.loads(VALID_DOCUMENT), indent=2, sort_keys=True)}\r\n",
        VALID_DOCUMENT.replace('"title"', '"\\u0074itle"'),
        with_extra(
            '"seal": [1], "damage": "x", "items": 2, "deep": {"a": 1, "a": {"title": 5}}'
        ),
        to_json_document(make_pin(title="", unique_id="not-a-uuid")),
    ]
    assert [row.accepted for row in validate_bodies(spark, bodies).collect()] == [
        True
    ] * len(bodies)


def test_requests_are_split_into_accepted_and_rejected(spark):
    validated_df = validate_bodies(
        spark, [to_json_document(make_pin(downloaded="1")), "{bad"]
    )
    assert_rows_equal(
        accepted(validated_df).drop("received_ts"), [(0, *make_pin().values())]
    )
    assert_rows_equal(
        get_rejected_requests(validated_df).drop("received_ts"),
        [(1, "{bad", "malformed")],
    )


def test_corrupt_messages_retain_raw_text(spark):
    for row, text in zip(
        decode_texts(spark, MALFORMED_DOCUMENTS), MALFORMED_DOCUMENTS, strict=True
    ):
        assert (row.is_corrupt, row.corrupt_record) == (True, text)
        assert {row[field] for field in PIN_FIELDS} == {None}


def test_type_mismatch_does_not_affect_other_fields(spark):
    input_pin = make_pin(
        pin_index="12", downloaded=True, follower_count=500, title=False
    )
    mismatched_row, empty_row = decode_texts(spark, [to_json_document(input_pin), "{}"])
    expected_pin = make_pin(
        pin_index=None, downloaded=None, follower_count="500", title="false"
    )
    assert {field: mismatched_row[field] for field in PIN_FIELDS} == expected_pin
    assert not mismatched_row.is_corrupt and not empty_row.is_corrupt


def test_decoding_tolerates_invalid_utf8(spark):
    rows = [
        make_message(0, 0, None) | {"payload": b"\xff\xfe\x00{"},
        make_message(1, 0, VALID_DOCUMENT),
    ]
    decoded_df = decode_messages(make_df(spark, MESSAGE_SCHEMA, rows))
    result_df = decoded_df.select("is_corrupt", F.col("corrupt_record").cast("binary"))
    assert_rows_equal(result_df, [(True, "\ufffd\ufffd\x00{".encode()), (False, None)])


STRATEGIES_BY_TYPE = {
    "string": st.text(),
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "int": st.integers(-(2**31), 2**31 - 1),
}
PIN_STRATEGY = st.fixed_dictionaries(
    {
        name: st.none() | STRATEGIES_BY_TYPE[data_type]
        for name, data_type in RAW_PIN_SCHEMA.items()
    }
)


@settings(max_examples=8)
@given(st.lists(PIN_STRATEGY, min_size=10, max_size=20))
def test_encode_decode_round_trip(spark, pins):
    encoded_df = encode_records(
        make_df(spark, RECORD_SCHEMA, [make_record(0, 0, fields) for fields in pins])
    )
    rows = decode(encoded_df, F.col("payload")).select(*PIN_FIELDS).collect()
    assert [row.asDict() for row in rows] == pins


def test_encoded_records_are_ascii_and_complete(spark, awkward_dir):
    rows = sorted(
        json_encode(spark, str(awkward_dir)).collect(), key=lambda row: row.seq
    )
    records = sorted(load(RECORDS, awkward_dir), key=lambda row: row["seq"])
    for row, source in zip(rows, records, strict=True):
        assert row.payload.isascii() and "\n" not in row.payload
        expected_fields = [
            (name, source[column]) for column, name in JSON_FIELD_NAMES.items()
        ]
        assert list(json.loads(row.payload).items()) == expected_fields
        expected_key = f"{source['pin_index']}_{source['ingest_ts']:%Y-%m-%d}.json"
        assert row.object_key == (None if source["pin_index"] is None else expected_key)


def test_field_types_are_inferred_from_json_literals(spark):
    bodies = [
        '{"whole": 1, "mixed": 1, "digits": "12", "twice": "x", "twice": true, "a\\"b": null}',
        f'{{"whole": {"9" * 45}, "mixed": 12.0, "digits": "[", "list": []}}',
        '{"mixed": 1e999, "clash": [], "Whole": "\\\\"}',
        '{"clash": {}, "": {"k": 1, "k": 2}}',
        '{"lost": 1} x',
    ]
    objects_df = make_df(
        spark,
        OBJECT_SCHEMA,
        [make_landed_object(f"{n}.json", 0, body) for n, body in enumerate(bodies)],
    )
    assert_rows_equal(
        profile_field_types(objects_df),
        [
            ("whole", "bigint", 2, 0, 0, 2, 0, 0, 0, 0),
            ("Whole", "string", 1, 0, 1, 0, 0, 0, 0, 0),
            ("mixed", "double", 3, 0, 0, 1, 2, 0, 0, 0),
            ("digits", "string", 2, 0, 2, 0, 0, 0, 0, 0),
            ("twice", "boolean", 1, 0, 0, 0, 0, 1, 0, 0),
            ('a"b', "string", 1, 1, 0, 0, 0, 0, 0, 0),
            ("list", "array", 1, 0, 0, 0, 0, 0, 1, 0),
            ("", "struct", 1, 0, 0, 0, 0, 0, 0, 1),
            ("clash", "string", 2, 0, 0, 0, 0, 0, 1, 1),
        ],
    )
