"""Edge cases for all five tables: ties, duplicates, nulls, extremes, a hot key and malformed JSON.

All data here, including the malformed records, is synthetic.
"""

import random
from functools import partial

from corkboard.plans.inputs import MESSAGES, OBJECTS, RECORDS, REQUESTS, SERVED
from corkboard.schemas import PIN_FIELDS
from tests import support
from tests.support import timestamp_at, to_json_document, make_pin, make_pin_id

# Covers tied timestamps, window and day boundaries, and New York's daylight saving time gap.
MINUTE_OFFSETS = (
    0,
    0,
    4.999,
    5,
    10,
    30,
    60,
    90.001,
    119,
    120,
    124,
    250,
    275,
    305,
    1560,
    9000,
    11000,
)

EDGE_CASE_VALUES = {
    "category": [
        None,
        "",
        " ",
        "Tea",
        "tea ",
        "d\u00e9cor",
        "de\u0301cor",
        "\U0001f375",
        "\uff41",
    ],
    "pin_index": [None, 1, 1, -7, 2**31 - 1, 2**31, -(2**31) - 1, 2**63 - 1],
    "title": [None, "", " ", 'say "hi" \\', "two\nlines", "null", "Copied"],
    "description": [None, "", "long " * 3000, "\U0001f9f6,}"],
    "follower_count": [
        None,
        "",
        "0",
        "-5k",
        "1.5k",
        "1kk",
        "3B",
        "25K",
        "9223372036B",
        "9" * 20,
    ],
    "tag_list": [
        None,
        "",
        " , ,",
        "N,o, ,T,a,g,s, ,X",
        "A, a ,É,é",
        "\uff41,\U0001f375,a",
    ],
    "is_image_or_video": [None, "", "Multi", "multi(2)"],
    "image_src": [
        None,
        "",
        "http://a.example",
        "https://",
        "https://A.example:1/x",
        "httpsx",
    ],
    "downloaded": [None, 0, 2, -1],
    "save_location": [None, "", "/vault/tea", "Local save in", "Local save in "],
}
EDGE_CASE_SERVED_VALUES = EDGE_CASE_VALUES | {
    "follower_count": [None, 0, -1, 2**40, 2**63 - 1, -(2**63)],
    "downloaded": [None, False],
    "save_location": [None, "", "/", "tea", "/vault/tea//", "/vault/Tea"],
}


def write_edge_case_tables(sample_dir, output_dir):
    rng = random.Random(7)
    random_minutes = partial(rng.choice, MINUTE_OFFSETS)

    records = [
        support.make_record(seq, random_minutes(), _random_raw_pin(rng))
        for seq in range(400)
    ]
    records += rng.choices(records, k=40) + [records[3]] * 30
    requests = [
        support.make_request(number, random_minutes(), _random_body(rng))
        for number in range(300)
    ]

    forwarded_requests = [
        (
            (request["received_ts"] - timestamp_at(0)).total_seconds() / 60 + delay,
            request["body"],
        )
        for request in rng.choices(requests, k=250)
        for delay in [rng.choice((-1, 0, 2, 5, 5.001))]
    ]
    dense = range(2**18 - 90, 2**18 + 90)
    sparse = range(0, 2**25, 2**18 - 99)
    offsets = rng.sample([*dense, *sparse], len(forwarded_requests))
    messages = [
        support.make_message(offset, *request, partition=rng.choice((7, 7, 8)))
        for offset, request in zip(offsets, forwarded_requests, strict=True)
    ]

    keys = [
        f"{index}_2025-03-{day:02d}.json"
        for index in range(-7, 60)
        for day in (8, 9, 10)
    ]
    keys += [
        "retry/1_2025-03-08.json",
        "1_2025-03-08.json.tmp",
        "1.JSON",
        "1 copy.json",
    ]
    objects = [
        support.make_landed_object(key, random_minutes(), _random_body(rng) or "")
        for key in keys
    ]
    served = [
        support.served(n, **_sample_edge_case_values(rng, EDGE_CASE_SERVED_VALUES, 0.3))
        for n in range(1, 240, 2)
    ]

    edge_case_rows = (records, requests, messages, objects, served)
    for table, rows in zip(
        (RECORDS, REQUESTS, MESSAGES, OBJECTS, SERVED), edge_case_rows, strict=True
    ):
        for batch in support.load(table, sample_dir), rows:
            support.add_parquet_file(table.path(str(output_dir)), table.schema, batch)


def _sample_edge_case_values(rng, values_by_field, share):
    return {
        field: rng.choice(values)
        for field, values in values_by_field.items()
        if rng.random() < share
    }


def _random_raw_pin(rng):
    if rng.random() < 0.02:
        return dict.fromkeys(PIN_FIELDS)
    number = 1 if rng.random() < 0.35 else rng.randrange(60)
    pin_id = make_pin_id(number)
    id_variants = (
        [pin_id] * 20
        + [pin_id.upper()] * 4
        + [None, "", pin_id + "\n", f"{{{pin_id}}}", pin_id[1:]]
    )
    return make_pin(
        number,
        unique_id=rng.choice(id_variants),
        **_sample_edge_case_values(rng, EDGE_CASE_VALUES, 0.12),
    )


def _random_body(rng):
    fields = _random_raw_pin(rng)
    text = to_json_document(fields)
    if rng.random() < 0.75:
        return text
    schema_mismatches = [
        {"pin_index": "12"},
        {"pin_index": 12.0},
        {"pin_index": 12.5},
        {"pin_index": 2**63},
        {"downloaded": True},
        {"downloaded": 2**31},
        {"follower_count": 500, "title": False},
        {"Title": "x", "extra": {"index": 3}, "mixed": rng.choice((1, 1.5, None))},
    ]
    malformed_bodies = [None, "", " ", "null", "7", "{}"]
    malformed_bodies += [f"[{text}]", text[:-9], text[:-1] + ",}", text + "x"]
    return rng.choice(
        malformed_bodies
        + [to_json_document(fields | overrides) for overrides in schema_mismatches]
    )
