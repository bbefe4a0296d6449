"""Generate small, shuffled, multi-file input tables with ties, duplicates, nulls and malformed text.

All names, addresses, document numbers and corrupted records are synthetic test data.
"""

import json
import random
from pathlib import Path

from rollcall.model import CUSTOMER_COLUMNS, PAYLOAD_FIELDS
from tests.support import at, append_input_file, event, record, response

FILES_PER_TABLE = 3
DAY = 86_400

_USERS = [
    "",
    " ",
    "7",
    "ann",
    "Ann",
    "ann ",
    "é",
    "é",
    "😀",
    "￿",
    *(f"u{n}" for n in range(50)),
]
_TIMES = [
    None,
    0,
    0.1,
    0.9,
    1.1,
    60,
    60.000001,
    1_800,
    3_600.000001,
    -3 * DAY,
    DAY,
    8 * DAY - 1,
    21 * DAY,
]
_BATCH_TIMES = [
    -2 * DAY,
    -DAY,
    0,
    0.5,
    3_599.999999,
    DAY - 1,
    DAY,
    DAY + 0.000001,
    2 * DAY,
    9 * DAY,
    22 * DAY,
]
_VALUES = {
    "gender": ["female", "male", "FEMALE"],
    "first_name": ["Mira", "Mara", "Míra", "M😀ra", 'Mi"ra\\', ""],
    "last_name": ["Oka", "Okafor", "Okafo", "O'ka", " "],
    "street_info": [
        "12, Mill Road",
        "007, A, b\nc",
        "1234567890, Long Way",
        "12b, Mill Road",
        "3, ",
        ", x",
        "٣, x",
    ],
    "country": ["Aland", "Borland", "Aland ", ""],
    "state": ["North", "South"],
    "city": ["Ayr", "ayr", "Bex", "Éze", "Zug", "😀", "￿"],
    "latitude": [-90.0, 90.0, 90.01, 1e-7, 12.5],
    "longitude": [-180.0, 180.5, 0.0],
    "email": [
        "a@x.test",
        " A@X.test ",
        "É@x.test",
        "é@x.test",
        "@x",
        "a@",
        "a@@x",
        "a@x\n",
        "  ",
        "",
    ],
    "birth_date": [
        "1990-02-28T10:00:00Z",
        "1990-02-28",
        "1990-02-30",
        "28/02/1990",
        "0000-00-00",
        "1990-2-28",
        "",
    ],
    "age": [
        -1,
        0,
        17,
        18,
        25,
        26,
        34,
        35,
        36,
        37,
        50,
        51,
        120,
        121,
        2**31 - 1,
        -(2**31),
    ],
    "registered_age": [0, 9],
    "id_name": ["ID", ""],
    "id_value": [*map(str, range(400)), ""],
    "nationality": ["AL", "BO", ""],
}
_MALFORMED_VALUES = [
    None,
    b"",
    b" ",
    b"\xff\xfe{",
    b"{oops",
    b"404 not found",
    b"null",
    b"17",
    b'"ping"',
    b'[{"login":{"uuid":"a"}}]',
    b"{}",
    b'{"login":"x"}',
    b'{"Login":{"uuid":"a"}}',
    b'{"login":{"uuid":null}}',
    b'{"login":{"uuid":"a\xff"}}',
    b'{"login":{"uuid":"a"},"dob":{"age":',
    b'{"a.b":1,"a":{"b":2,"":{"c":{"d":[{"e":1}],"f\\":":"-1"}}}}',
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"error":"busy"}',
    '{"results":[]}',
    '{"results":{"0":1}}',
    '{"results":"[1]"}',
    '{"Results":[1]}',
    '{"results":[{"a":1}]',
    '{"results":[1]} x',
    "{'results':[1]}",
    '[{"results":[1]}]',
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    tables = {
        "profile_events": _random_events(rng),
        "topic_records": _random_records(rng),
        "api_responses": _random_responses(rng),
        "customer_snapshot": _random_gold_rows(rng),
        "demographic_state": _random_gold_rows(rng),
        "geography_state": _random_gold_rows(rng),
        "demographic_counters": _random_gold_rows(rng) * 2,
        "geography_counters": _random_gold_rows(rng) + _random_gold_rows(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for file_index in range(FILES_PER_TABLE):
            append_input_file(data_dir, name, rows[file_index::FILES_PER_TABLE])


def _random_user_id(rng: random.Random) -> str:
    return "hot" if rng.random() < 1 / 3 else rng.choice(_USERS)


def _random_profile(rng: random.Random) -> dict:
    null_rate = rng.choice([0, 0.1, 0.7])
    fields = (
        name
        for name in CUSTOMER_COLUMNS
        if name not in ("user_id", "full_name") and "timestamp" not in name
    )
    return {
        name: (
            None
            if rng.random() < null_rate
            else rng.choice(_VALUES.get(name, [name, ""]))
        )
        for name in fields
    }


def _random_events(rng: random.Random) -> list[dict]:
    rows = [
        event(
            _random_user_id(rng),
            rng.choice(_TIMES),
            2 * n,
            rng.choice(_BATCH_TIMES),
            rng.randrange(3),
            **_random_profile(rng),
        )
        for n in range(400)
    ]
    resent_rows = [
        {**row, "record_offset": row["record_offset"] + 1} for row in rows[:40]
    ]
    reprocessed_rows = [
        {**row, "processing_timestamp": at(3 * DAY)} for row in rows[30:70]
    ]
    return rows + resent_rows + reprocessed_rows + rows[60:90] + rows[:1] * 200


def _payload(rng: random.Random) -> dict:
    values = {
        **_random_profile(rng),
        "street_number": rng.choice([12, "12b", None]),
        "street_name": "Mill Road",
    }
    values["user_id"] = rng.choice(
        [_random_user_id(rng), _random_user_id(rng), 7, f"new{rng.randrange(9)}"]
    )
    values["latitude"] = rng.choice(["12.5", 12.5, "n/a", "", "1e2", None])
    values[rng.choice(["age", "postcode", "registered_age"])] = rng.choice(
        [30, "30", 30.5, 2**31, True, [1]]
    )
    payload = {}
    for name, field in PAYLOAD_FIELDS.items():
        *parents, leaf = field.path.split(".")
        node = payload
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = values[name]
    payload["login"]["username"] = rng.choice(["mira1", 5, None])
    payload["consent"] = {
        "newsletter": rng.choice([True, False, "true"]),
        "revision": rng.choice([2, "2", 2.5]),
    }
    payload["tags"] = rng.choice([[], ["a", "a"], [None, {"b": [1]}], "a", {}])
    payload[rng.choice(["dob", "location", "consent", *["extra"] * 9])] = rng.choice(
        ["withheld", [], 0, None]
    )
    return payload


def _random_records(rng: random.Random) -> list[dict]:
    values = [
        json.dumps(_payload(rng), ensure_ascii=rng.random() < 0.5) for _ in range(250)
    ] + _MALFORMED_VALUES * 2
    offsets = rng.sample([*range(300), *range(2**32 - 70, 2**32 + 70)], len(values))
    rows = [
        record(value, offset, rng.choice(_TIMES), rng.choice([0, 0, 0, 1]))
        for value, offset in zip(values, offsets)
    ]
    return rows + rows[:20] + [{**row, "record_partition": 2} for row in rows[10:40]]


def _random_responses(rng: random.Random) -> list[dict]:
    def generate_body() -> dict | str | None:
        first_result = (
            rng.choice([None, "text", 1, {}]) if rng.random() < 0.1 else _payload(rng)
        )
        return (
            rng.choice(_MALFORMED_BODIES)
            if rng.random() < 0.3
            else {"results": [first_result, _payload(rng)]}
        )

    statuses = [200] * 9 + [None, 399, 400, 599, 600]
    return [
        response(
            generate_body(),
            response_id,
            rng.choice(_TIMES[1:]),
            rng.choice(statuses),
            rng.choice([1, 1, 2, 3]),
        )
        for response_id in range(250)
    ]


def _random_gold_rows(rng: random.Random) -> list[dict]:
    """Generate rows compatible with the schema of every stored Gold table."""
    return [
        event(
            user_id,
            rng.choice(_TIMES[:1] + _TIMES[-4:]),
            0,
            rng.choice(_BATCH_TIMES),
            **_random_profile(rng),
        )
        | {
            "full_name": "As Stored",
            "age_group": rng.choice(["18-25", "51+"]),
            "customer_count": rng.randint(-1, 2),
        }
        for user_id in rng.sample([*_USERS, "hot", "gone1", "gone2", "new0"], 50)
    ]
