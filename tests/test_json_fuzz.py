"""Fuzz tests that check parsing of randomly corrupted JSON against Python's json module. All data is synthetic."""

import copy
import json
import random
from collections import Counter

import pytest

from rollcall.model import PAYLOAD_FIELDS
from rollcall.operators.records import valid_records
from rollcall.operators.responses import with_payload
from rollcall.operators.shapes import extract_json_fields
from rollcall.plans.ingest import UNDECLARED_FIELDS
from tests.support import (
    FULL_PAYLOAD,
    record,
    create_records_df,
    response,
    create_responses_df,
    collect_dicts,
    count_row_tuples,
)

NUM_CASES = 40_000
FIELDS = PAYLOAD_FIELDS | UNDECLARED_FIELDS
MIXED_TYPE_VALUES = [
    None,
    "",
    "text",
    "30",
    0,
    -7,
    2**31,
    2**70,
    30.5,
    True,
    [],
    {},
    [[]],
    [1, [2, {"age": 3}]],
    [{"uuid": "inner"}],
    {"uuid": "inner", "age": {"age": 1}},
    {"a": [{"b": None}]},
    'quote " and \\ and }',
    "é😀\n",
]


def walk_members(value, path=()):
    """Recursively yield (parent, path) for each member of a nested JSON object."""
    for name, member in value.items() if isinstance(value, dict) else ():
        yield value, (*path, name)
        yield from walk_members(member, (*path, name))


def make_retyped_payload(rng):
    payload = copy.deepcopy(FULL_PAYLOAD) | {
        "consent": {"newsletter": True, "revision": 2},
        "tags": ["a"],
    }
    payload = dict(rng.sample(list(payload.items()), len(payload)))
    for _ in range(rng.randrange(5)):
        parent, path = rng.choice(list(walk_members(payload)))
        parent[path[-1]] = copy.deepcopy(rng.choice(MIXED_TYPE_VALUES))
    return payload


def corrupt_json(value, rng):
    text = json.dumps(
        value,
        ensure_ascii=rng.random() < 0.5,
        separators=rng.choice([None, (",", ":")]),
    )
    position = rng.randrange(len(text))
    injected_char = rng.choice(["", *'{}[]",:x\\'])
    return rng.choice(
        [
            text,
            text[:position],
            text[:position] + injected_char + text[position + rng.randrange(2) :],
        ]
    )


def parse_leading_object(text):
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def is_encodable(text):
    """Check that corruption has not split an escaped surrogate pair, since UTF-8 cannot encode lone surrogates."""
    return (
        text.count("\\ud83d\\ude00") == text.count("\\ud83d") == text.count("\\ude00")
    )


def expected_leaf(payload, field):
    value = payload
    for name in field.path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    match field.type:
        case "int":
            return value if type(value) is int and -(2**31) <= value < 2**31 else None
        case "boolean":
            return value if isinstance(value, bool) else None
        case "array<string>":
            return list(map(as_text, value)) if isinstance(value, list) else None
    return as_text(value)


def as_text(value):
    """Return the value as Spark reads it into a string field. Spark serializes emoji in JSON as escaped surrogate pairs."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False).replace(
        "😀", "\\uD83D\\uDE00"
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return list(
        filter(
            is_encodable,
            (corrupt_json(make_retyped_payload(rng), rng) for _ in range(NUM_CASES)),
        )
    )


@pytest.fixture(scope="module")
def records(spark, texts):
    return create_records_df(
        spark, [record(text, offset) for offset, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    "names", [["user_id"], ["user_id", "age", "street_number"], list(FIELDS)], ids=len
)
def test_parsed_fields_match_python_parser_regardless_of_projection(
    records, texts, names
):
    rows = collect_dicts(valid_records(records, {name: FIELDS[name] for name in names}))
    actual = {row["record_offset"]: [row[name] for name in names] for row in rows}
    assert len(texts) / 3 < len(actual) < len(texts)
    for offset, text in enumerate(texts):
        payload = parse_leading_object(text)
        has_key = expected_leaf(payload, FIELDS["user_id"]) is not None
        expected = (
            [expected_leaf(payload, FIELDS[name]) for name in names]
            if has_key
            else None
        )
        assert actual.get(offset) == expected, text


def test_extracts_all_json_paths_and_types(records, texts):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }
    expected = Counter(
        (".".join(path), json_types.get(type(parent[path[-1]]), "null"))
        for text in texts
        for parent, path in walk_members(parse_leading_object(text))
    )
    actual = count_row_tuples(
        extract_json_fields(records).select("json_path", "json_type", "record_count")
    )
    assert {(path, json_type): count for path, json_type, count in actual} == expected


def test_response_is_good_iff_body_is_valid_json_with_results(spark):
    rng = random.Random(1)
    results = [
        [make_retyped_payload(rng), rng.choice(MIXED_TYPE_VALUES)]
        for _ in range(NUM_CASES // 2)
    ]
    envelopes = (
        {"results": rng.choice([pair, pair[::-1], pair[1]]), "info": pair[1]}
        for pair in results
    )
    bodies = list(
        filter(is_encodable, (corrupt_json(envelope, rng) for envelope in envelopes))
    )
    responses_df = create_responses_df(
        spark, [response(body, index) for index, body in enumerate(bodies)]
    )
    for row in collect_dicts(with_payload(responses_df)):
        try:
            expected = json.loads(row["response_body"]).get("results")
        except ValueError:
            expected = None
        assert row["is_good"] == bool(isinstance(expected, list) and expected), row[
            "response_body"
        ]
        assert not row["is_good"] or json.loads(row["payload"]) == expected[0], row[
            "response_body"
        ]
