"""Input tables sampled from small pools of edge-case values to make ties and collisions common.

All data is synthetic, and the malformed JSON is intentional.
"""

import json
import random
from datetime import date, datetime, timedelta

from hoplake.schema import RECORD_FIELDS
from hoplake.sources import inputs
from tests.rows import line, make_response

SNAPSHOT_DATES = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 9),
    date(2024, 2, 29),
]

_FIELD_VALUES = {
    "name": [
        "Kettle",
        "kettle ",
        "Kettles",
        "Kett😀e",
        "Étoile",
        "ÉTOILE",
        'a "b": 1,',
        "",
        " ",
    ],
    "brewery_type": ["micro", "micro", "Micro", "brewpub", "closed", "nano", ""],
    "address_1": [
        "1 Quay",
        "1 QUAY ",
        "2 Row",
        "3 Row",
        "line\nbreak\r\tand \\",
        " ",
        "",
    ],
    "address_2": ["Unit 2"],
    "address_3": [""],
    "city": ["Port", "Port", " port", "Dale", "😀", "\uffee", ""],
    "state_province": ["N", ""],
    "postal_code": ["007", " 007 ", "\t007", "\xa0007", "R9 X3", " ", ""],
    "country": [
        "X",
        "X",
        "X",
        "x",
        "",
        "007",
        "a/b=c",
        "Côte",
        "__HIVE_DEFAULT_PARTITION__",
    ],
    "phone": [
        "5550100123",
        "(555) 010-0123",
        "5550100999",
        "0000000",
        "n/a",
        "١٢3",
        "",
    ],
    "website_url": [
        "http://a.example",
        "https://",
        "HTTP://a.example",
        " http://a.example",
        "",
    ],
    "state": ["North", "North", "NORTH", "..", "long " * 80, ""],
    "street": ["1 Quay", ""],
}
_COORDINATES = [
    ("10.5", "20.5"),
    (" 10.5", "2.05e1\t"),
    ("10.5009", "+20.5004"),
    ("10.61", "20.63"),
    ("10.74", "20.77"),
    ("-16.06", "179.9996"),
    ("-16.0603", "-179.9991"),
    ("-16.07", "180"),
    ("89.9996", "10"),
    ("89.9993", "-171"),
    ("0", "0"),
    ("-0.0", ".0"),
    ("90.1", "5"),
    ("NaN", "Infinity"),
    ("10,5", "20.5"),
    ("1d", "0x1p3"),
    ("10.5", None),
    (None, None),
]
_MALFORMED_LINES = [
    "",
    " ",
    "null",
    "[]",
    '[{"id":"a"}]',
    "{'id':'a'}",
    '{"id":"a',
    '{"id":"a"} x',
]
_MALFORMED_LINES += ['malformed {"line_id":1,"record":{}}', '{},"line_id":1']
_EDGE_CASE_LINES = [
    "{}",
    ' { "name" : "Kettle",\n"brewery_type":true, "country":7, "id":12.25 } ',
    '{"Phone":"1","tags":["a",{"id":"inner"}],"address_2":{"floor":[1,null]},"":0}',
    '{"_source_position":"x","record":{"id":"inner"},"line_id":"x","id":"a"}',
    '{"_source_position":null,"record":null,"line_id":null}',
    '{"_source_position":{"line_id":1},"page":1,"pos":1,"line_id":1,"record":"x"}',
]
_BAD_PAGES = [
    (None, None),
    (503, "[]"),
    (200, None),
    (200, '{"message":"later"}'),
    (200, '[{"id":"a"}'),
    (200, '[{"id":"a"},null]'),
    (200, '["{}"]'),
    (200, '[{"id":"a"}]]'),
]


def generate_edge_case_tables(seed):
    """Return a mapping from each input table to its generated rows."""
    rng = random.Random(seed)
    listings = [_generate_record(rng, f"id-{index:x}") for index in range(60)]

    def sample_record():
        record = dict(rng.choice(listings) if rng.random() < 0.8 else listings[0])
        if rng.random() < 0.4:
            field = rng.choice(RECORD_FIELDS)
            record[field] = _generate_record(rng, rng.choice([None, ""]))[field]
        return record

    def sample_records(count):
        return [sample_record() for _ in range(count)]

    snapshots = [
        {"snapshot_date": day, **row}
        for day in SNAPSHOT_DATES
        for row in sample_records(70)
    ]
    snapshots = [
        x
        for x in snapshots
        if x["snapshot_date"] < SNAPSHOT_DATES[-1] or x["country"] != ""
    ]
    snapshots.append(
        {**sample_record(), "snapshot_date": date(2024, 1, 20), "name": None}
    )
    silver_rows = [{**sample_record(), "country": "Gone"}, *sample_records(150)]
    legacy_rows = [
        {**sample_record(), "id": rng.choice(["id-0", "old-1", "old-2", ""])}
        for _ in range(30)
    ]
    return {
        inputs.API_PAGES: _generate_responses(rng, sample_records),
        inputs.BRONZE_LINES: _build_raw_lines(sample_records),
        inputs.SNAPSHOTS: snapshots,
        inputs.SILVER_STORE: [
            row
            for row in silver_rows
            if None not in (row["name"], row["brewery_type"], row["country"])
        ],
        inputs.SILVER_LEGACY: [
            _to_legacy_schema(row, county) for row in legacy_rows for county in "AB"
        ],
        inputs.CHANGES: _generate_changes(rng, sample_record),
        inputs.MATCH_LABELS: _generate_labelled_pairs(rng),
    }


def _generate_record(rng, listing_id):
    record = {"id": listing_id}
    for field, values in _FIELD_VALUES.items():
        record[field] = None if rng.random() < 0.1 else rng.choice(values)
    record["latitude"], record["longitude"] = rng.choice(_COORDINATES)
    return record


def _to_legacy_schema(record, county):
    legacy_fields = (
        field for field in reversed(RECORD_FIELDS) if not field.startswith("address")
    )
    return {"county": county, **{field: record[field] for field in legacy_fields}}


def _build_raw_lines(sample_records):
    contents = [
        (day, content)
        for day in SNAPSHOT_DATES
        for content in sample_records(40) + _EDGE_CASE_LINES
    ]
    contents += [
        (day, text) for day in SNAPSHOT_DATES[1::2] for text in _MALFORMED_LINES
    ]
    return [line(index - 5, *content) for index, content in enumerate(contents)]


def _generate_responses(rng, sample_records):
    """Generate responses from one code per page: r = records, e = empty, b = bad, - = missing."""
    attempts_by_date = {
        SNAPSHOT_DATES[0]: ["rb", "rr-re", "rbe"],
        SNAPSHOT_DATES[1]: ["b", "rrb", "br", "rbr"],
        SNAPSHOT_DATES[2]: ["rrerb", "--rr"],
        SNAPSHOT_DATES[3]: ["re", "-erb"],
    }
    bad_pages, rows = iter(_BAD_PAGES), []
    for day, attempts in attempts_by_date.items():
        for attempt, page_codes in enumerate(attempts, start=1):
            for page, page_code in enumerate(page_codes, start=1):
                if page_code == "r":
                    json_records = [
                        *map(json.dumps, sample_records(12)),
                        *_EDGE_CASE_LINES,
                    ]
                    status, body = 200, f"[{','.join(json_records)}]"
                elif page_code == "b":
                    status, body = next(bad_pages)
                elif page_code == "e":
                    status, body = 200, " [ ]\n"
                else:
                    continue
                rows += [make_response(page, body, status, attempt, day)] * rng.choice(
                    [1, 1, 3]
                )
    rng.shuffle(rows)
    return rows


def _generate_changes(rng, sample_record):
    rows = []
    for change_id in rng.sample(range(1000), 120):
        midnight = datetime.combine(rng.choice(SNAPSHOT_DATES), datetime.min.time())
        changed_at = midnight + timedelta(
            microseconds=rng.choice([-1, 0, 3_600_000_000])
        )
        delay = timedelta(hours=24, microseconds=rng.choice([-1, 0, 1]))
        record = sample_record()
        is_delete = rng.random() < 0.25
        row = {} if is_delete else dict(record)
        row.update(
            change_id=change_id, changed_at=changed_at, received_at=changed_at + delay
        )
        row.update(is_delete=is_delete, id=record["id"] or "")
        rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_labelled_pairs(rng):
    return [
        {
            "pair_id": pair_id,
            "left_id": f"id-{rng.randrange(64):x}",
            "right_id": f"id-{rng.randrange(64):x}",
            "same_site": rng.choice([True, False, None]),
        }
        for pair_id in range(-4, 60)
    ]
