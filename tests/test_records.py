"""Tests for parsing, rejecting and encoding raw records. All payloads, valid and malformed, are synthetic."""

import json

from pyspark.sql import functions as F

from rollcall.functions.payload import declared_paths
from rollcall.model import (
    CUSTOMER_COLUMNS,
    EVENT_COLUMNS,
    PAYLOAD_FIELDS,
    PROFILE_COLUMNS,
)
from rollcall.operators.records import (
    clean_events,
    encode_profiles,
    flatten_records,
    rejections,
    valid_records,
)
from rollcall.operators.shapes import extract_json_fields
from rollcall.plans import ingest
from tests.support import (
    FULL_PAYLOAD,
    at,
    create_df,
    payload,
    record,
    create_records_df,
    collect_dicts,
    run_sql,
    count_row_tuples,
)


def records_df_from_values(spark, values):
    return create_records_df(
        spark, [record(value, offset) for offset, value in enumerate(values)]
    )


def collect_flattened_rows(spark, values, *columns):
    flattened_df = (
        flatten_records(records_df_from_values(spark, values))
        .orderBy("record_offset")
        .select(*columns)
    )
    return [tuple(row) for row in flattened_df.collect()]


def test_maps_every_leaf_field_to_its_column(spark):
    records_df = create_records_df(
        spark, [record(FULL_PAYLOAD, offset=2**40, time=5, partition=3)]
    )
    cleaned_df = clean_events(records_df, clock=F.lit(at(9)))
    assert cleaned_df.columns == list(EVENT_COLUMNS)
    assert list(count_row_tuples(cleaned_df)) == [
        (
            "female",
            "Dr",
            "Mira",
            "Okafor",
            "12, Mill Road",
            "Nelson",
            "Tasman",
            "New Zealand",
            "7010",
            -41.25,
            173.25,
            "+12:00",
            "Wellington",
            "mira@example.com",
            "u-1",
            "1993-04-02T08:00:00.000Z",
            30,
            "2019-06-01T10:00:00.000Z",
            4,
            "555-0101",
            "555-0102",
            "",
            None,
            "l.jpg",
            "m.jpg",
            "t.jpg",
            "NZ",
            at(5),
            at(9),
            3,
            2**40,
        )
    ]


def test_rejects_json_truncated_at_any_position(spark):
    json_text = json.dumps(FULL_PAYLOAD)
    records_df = records_df_from_values(
        spark, [json_text[:end] for end in range(1, len(json_text))]
    )
    assert clean_events(records_df).isEmpty()
    assert valid_records(records_df).isEmpty()
    assert count_row_tuples(rejections(records_df).select("reason")) == {
        ("malformed",): len(json_text) - 1
    }


def test_rejections_report_first_matching_reason(spark):
    cases = [
        (None, "empty"),
        (b"", "empty"),
        (b"  ", "malformed"),
        (b"\x01\xff\xfe", "malformed"),
        (b'{"login":{"uuid":"a\xff"}}', "malformed"),
        (b'{"login":{"uuid":"a"},"dob":{"age":1,},"nat":"x"}', "malformed"),
        (b'{"login":{"uuid":"a"},"name":{"first":"line\nbreak"}}', "malformed"),
        (b"404 not found", "malformed"),
        (b"1,2", "malformed"),
        (b"[1,", "malformed"),
        (b'[{"login":{"uuid":"a"}}]', "not_object"),
        (b'"{}"', "not_object"),
        (b" 17 ", "not_object"),
        (b"null", "not_object"),
        (b"{}", "missing_key"),
        (b'{"Login":{"uuid":"a"}}', "missing_key"),
        (b'{"login":"a"}', "missing_key"),
        (b'{"login":[{"uuid":"a"}]}', "missing_key"),
        (b"{'login':{'uuid':null}} and more", "missing_key"),
    ]
    rejected_df = rejections(
        records_df_from_values(spark, [value for value, _ in cases])
    ).orderBy("record_offset")
    assert [
        (row["record_value"], row["reason"]) for row in collect_dicts(rejected_df)
    ] == cases


def test_keeps_unusual_but_parseable_records(spark):
    values = [
        payload(""),
        payload(7),
        "{'login':{'uuid':'quoted'}}",
        '{"login":{"uuid":"junk"}} }x',
        payload("f", _fault=1),
    ]
    assert collect_flattened_rows(spark, values, "user_id") == [
        ("",),
        ("7",),
        ("quoted",),
        ("junk",),
        ("f",),
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    ages = ["30", 30.5, 30.0, 2**31, True, [30], {"age": 30}]
    values = [
        {"dob": {"age": age, "date": "d"}, **payload("a", nat="NZ")} for age in ages
    ]
    assert collect_flattened_rows(
        spark, values, "age", "birth_date", "nationality"
    ) == [(None, "d", "NZ")] * len(ages)
    mistyped_payload = {"dob": "withheld", **payload("a", nat={"b": 1})}
    assert collect_flattened_rows(spark, [mistyped_payload], "age", "nationality") == [
        (None, '{"b":1}')
    ]


def test_street_info_requires_number_and_name(spark):
    streets = [
        {"number": 1, "name": ""},
        {"name": "Mill Road"},
        {"number": 1},
        {"number": "1b", "name": "Mill Road"},
    ]
    values = [payload("a", location={"street": street}) for street in streets]
    assert collect_flattened_rows(spark, values, "street_info") == [
        ("1, ",),
        (None,),
        (None,),
        (None,),
    ]


def test_coordinates_must_be_decimal_numbers(spark):
    cases = {"-1.5": -1.5, " 2 ": 2.0, "1e2": 100.0, ".5": 0.5} | dict.fromkeys(
        ["n/a", "1,5", "NaN", "12d", ""]
    )
    values = [
        payload("a", location={"coordinates": {"latitude": text}}) for text in cases
    ]
    assert collect_flattened_rows(spark, values, "latitude") == [
        (number,) for number in cases.values()
    ]


def test_profile_round_trips_through_encode_and_flatten(spark):
    special_chars = 'a "quoted"\\ line\nbreak \x00  😀 é'
    profile = dict.fromkeys(PROFILE_COLUMNS, special_chars) | {
        "street_info": f"12, {special_chars}, again",
        "latitude": 0.1 + 0.2,
        "longitude": -1e-300,
        "age": -(2**31),
        "registered_age": 0,
    }
    empty_profile = dict.fromkeys(PROFILE_COLUMNS) | {"user_id": ""}
    records_df = encode_profiles(
        create_df(spark, [profile, empty_profile], CUSTOMER_COLUMNS), "replay"
    )
    assert collect_dicts(
        flatten_records(records_df).orderBy("user_id").select(*PROFILE_COLUMNS)
    ) == [empty_profile, profile]


def test_encoded_records_contain_exactly_the_declared_leaf_fields(spark, odd_dir):
    def iter_leaves(obj, prefix=""):
        for name, value in obj.items():
            yield from (
                iter_leaves(value, f"{prefix}{name}.")
                if isinstance(value, dict)
                else [(prefix + name, value)]
            )

    snapshot_by_user = {
        row["user_id"]: row
        for row in collect_dicts(run_sql("FROM customer_snapshot", odd_dir))
    }
    for row in collect_dicts(ingest.record_encode(spark, odd_dir)):
        encoded_fields = dict(iter_leaves(json.loads(row["payload"])))
        assert list(encoded_fields) == [field.path for field in PAYLOAD_FIELDS.values()]
        for name in PAYLOAD_FIELDS.keys() & set(PROFILE_COLUMNS):
            value, expected = (
                encoded_fields[PAYLOAD_FIELDS[name].path],
                snapshot_by_user[row["user_id"]][name],
            )
            assert (
                float(value.strip()) if isinstance(expected, float) else value
            ) == expected


def test_json_fields_are_extracted_at_any_depth_and_counted_once_per_record(spark):
    values = [
        '{"a.b": 1, "a": {"b": -2.5e3}, "k\\":": "x\\": 1", "list": [{"inner": 1}], "t": true, "n": null}',
        "{'a' : {'b': '1', 'c': {'d': {'e': {'f': {}}}}}, \"it's\": 'say \"{\"'} trailing \"text",
        json.dumps({"gender": "\\" * 50_000}),
        '{"cut": 1',
    ]
    fields_df = extract_json_fields(records_df_from_values(spark, values))
    assert count_row_tuples(
        fields_df.select("json_path", "json_type", "record_count", "is_declared")
    ).keys() == {
        ("a", "object", 2, False),
        ("a.b", "number", 1, False),
        ("a.b", "string", 1, False),
        ("a.c", "object", 1, False),
        ("a.c.d", "object", 1, False),
        ("a.c.d.e", "object", 1, False),
        ("a.c.d.e.f", "object", 1, False),
        ('k":', "string", 1, False),
        ("it's", "string", 1, False),
        ("list", "array", 1, False),
        ("t", "boolean", 1, False),
        ("n", "null", 1, False),
        ("gender", "string", 1, True),
    }


def test_declared_paths_include_parent_objects():
    assert {"location", "location.street", "location.street.number"} < set(
        declared_paths()
    )
    assert len(PAYLOAD_FIELDS) == 28 and len(PROFILE_COLUMNS) == 27


def test_preserves_numeric_literals_in_string_fields(spark):
    numbers = [
        "1.50",
        "1.5",
        "12345678.90",
        "12345678901234567890.5",
        "1e400",
        "-1E+2",
        "-0",
        '[0.10,{"a":1e0}]',
    ]
    values = [
        f"{{'picture':{{'large':'{'x' * 200_000}'}},'nat':'\":1.0,','login':{{'uuid': {n} }}}}"
        for n in numbers
    ]
    profiles_df = flatten_records(create_records_df(spark, map(record, values)))
    assert count_row_tuples(profiles_df.select("user_id", "nationality")) == {
        (number, '":1.0,'): 1 for number in numbers
    }
