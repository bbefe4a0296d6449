"""Tests for unwrapping and publishing API responses. All response bodies, valid and malformed, are synthetic."""

import json

import pytest

from rollcall.operators.responses import match_deliveries, detect_outages, with_payload
from rollcall.plans import ingest
from rollcall.sources.tables import stream_table
from rollcall.sources.topics import FolderTopic
from rollcall.streaming.publisher import PublishTotals, publish
from tests.support import (
    at,
    append_input_file,
    payload,
    record,
    create_records_df,
    response,
    create_responses_df,
    collect_dicts,
    run_sql,
    count_row_tuples,
)

VALID_BODY = {"results": [payload("a")]}


def extract_payloads(spark, bodies):
    responses_df = create_responses_df(
        spark, [response(body, response_id) for response_id, body in enumerate(bodies)]
    )
    return [
        row.payload
        for row in with_payload(responses_df).orderBy("response_id").collect()
    ]


def test_payload_preserves_values_and_types_of_first_result(spark):
    first_results = [
        {"a": None, "b": [30.0, 30, "30", 10**30], "é\n": {"😀": '"\\'}, "tags": ["x"]},
        None,
        "null",
        "17",
        17,
        True,
        '{"login":{"uuid":"a"}}',
        "",
        ["a"],
        {},
    ]
    payloads = extract_payloads(
        spark,
        [{"info": ["x"], "results": [result, "second"]} for result in first_results],
    )
    assert [repr(json.loads(text)) for text in payloads] == [
        repr(result) for result in first_results
    ]


def test_payload_preserves_numeric_literals(spark):
    result = '{"a":[12345678901234567890.5,1e400,1.50,-0,-2E-7],"b\\":1.0,":"it\'s :2.50}","c":0.10}'
    bodies = [
        f'{{"info":1.0,"results":[{result}]}}',
        '{"results":[ 1.10 ]}',
        '{"results":[01.5]}',
        '{"results":[1.]}',
    ]
    assert extract_payloads(spark, bodies) == [result, "1.10", None, None]


def test_body_must_be_strict_json_with_non_empty_results(spark):
    invalid_bodies = [
        None,
        "",
        "<html>",
        "{}",
        "null",
        '{"results":[]}',
        '{"results":null}',
        '{"results":{"0":1}}',
        '{"results":"[1]"}',
        '{"Results":[1]}',
        '[{"results":[1]}]',
        "{'results':[1]}",
        '{"results":[1]} x',
        '{"results":[1]}]}',
        '{"results":[1]},{"results":[1]}',
        '{"results":[{"a":1,}]}',
        '{"results":[1],"info":{"a":',
        '{"results":[NaN]}',
    ]
    assert extract_payloads(spark, [*invalid_bodies, ' {"results" : [ 1 ]}\n']) == [
        None
    ] * len(invalid_bodies) + ["1"]


def test_http_error_or_timeout_is_rejected_despite_valid_body(spark):
    responses_df = create_responses_df(
        spark,
        [
            response(VALID_BODY, status=status)
            for status in (None, 200, 399, 400, 599, 600)
        ],
    )
    assert count_row_tuples(
        with_payload(responses_df).filter("is_good").select("status_code")
    ).keys() == {(200,), (399,), (600,)}


def test_published_and_previewed_payloads_match_first_result(spark, sample_dir):
    bodies = {
        row["response_id"]: row["response_body"]
        for row in collect_dicts(run_sql("FROM api_responses", sample_dir))
    }
    for job in (
        ingest.publish_responses,
        ingest.envelope_unwrap,
        ingest.resend_lost_profiles,
    ):
        for row in job(spark, sample_dir).collect():
            assert (
                json.loads(row.payload)
                == json.loads(bodies[row.response_id])["results"][0]
            )


def test_publish_reports_totals_and_resumes_from_checkpoint(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))

    def run_publisher():
        return publish(
            stream_table(spark, tmp_path, "api_responses", files_per_batch=1),
            topic,
            str(tmp_path / "job"),
        )

    append_input_file(
        tmp_path,
        "api_responses",
        [response(VALID_BODY, 1), response(VALID_BODY, 2), response("<html>", 3)],
    )
    append_input_file(tmp_path, "api_responses", [response(VALID_BODY, 4, status=None)])
    assert run_publisher() == PublishTotals(sent_count=2, error_count=2)
    assert run_publisher() == PublishTotals()
    append_input_file(tmp_path, "api_responses", [response(VALID_BODY, 5)])
    assert run_publisher() == PublishTotals(sent_count=1, error_count=0)
    published_df = topic.read(spark).select("record_offset", "record_key")
    assert count_row_tuples(published_df) == {(1, None): 1, (2, None): 1, (5, None): 1}


def test_reencoding_publishes_only_changed_profiles(spark, tmp_path):
    def encode_snapshot(subdir, names):
        append_input_file(
            tmp_path / subdir,
            "customer_snapshot",
            [{"user_id": user, "first_name": name} for user, name in names],
        )
        encoded_df = ingest.record_encode(spark, tmp_path / subdir, tmp_path / "job")
        return count_row_tuples(encoded_df.select("user_id", "first_name"))

    before = [("a", "Ada"), ("b", "Bo")]
    after = [("a", "Ada"), ("b", "Bea")]
    assert (
        encode_snapshot("first", before)
        == encode_snapshot("again", before)
        == dict.fromkeys(before, 1)
    )
    assert encode_snapshot("later", after) == dict.fromkeys(after, 1)
    offsets_df = (
        FolderTopic(f"{tmp_path}/job/topic").read(spark).select("record_offset")
    )
    assert list(count_row_tuples(offsets_df).values()) == [1, 1, 1]


def test_resend_is_idempotent(spark, tmp_path):
    append_input_file(tmp_path, "api_responses", [response(VALID_BODY, 1, time=50)])
    append_input_file(tmp_path, "topic_records", [record(payload("a"), time=10)])
    assert [
        ingest.resend_lost_profiles(spark, tmp_path, tmp_path / "job").count()
        for _ in range(2)
    ] == [1, 0]
    assert FolderTopic(f"{tmp_path}/job/topic").read(spark).count() == 1


def test_topic_rejects_conflicting_writers(spark, tmp_path):
    append_input_file(tmp_path, "api_responses", [response(VALID_BODY, 1)])
    stream_topic = FolderTopic(f"{tmp_path}/streamed")
    batch_topic = FolderTopic(f"{tmp_path}/batched")
    ingest.publish_responses(spark, tmp_path, destination=stream_topic)
    batch_topic.write(stream_topic.read(spark))
    with pytest.raises(RuntimeError, match="no reader would see"):
        stream_topic.write(batch_topic.read(spark))
    for topic in (stream_topic, batch_topic):
        with pytest.raises(RuntimeError, match="Another writer"):
            ingest.publish_responses(spark, tmp_path, destination=topic)
        assert topic.read(spark).count() == 1


def test_outage_requires_three_consecutive_errors_in_same_run(spark):
    outcomes_by_run = {1: "xx.xxx.xxxx", 2: "xx."}
    rows = [
        (
            response(VALID_BODY, 100 * run_id + index, index, run=run_id)
            if outcome == "."
            else response(
                None,
                100 * run_id + index,
                index,
                status=200 if index % 2 else None,
                run=run_id,
            )
        )
        for run_id, outcomes in outcomes_by_run.items()
        for index, outcome in enumerate(outcomes)
    ]
    assert count_row_tuples(
        detect_outages(create_responses_df(spark, rows))
    ).keys() == {
        (103, 1, at(3), at(5), 3, 1, at(6)),
        (107, 1, at(7), at(10), 4, 2, None),
    }


def test_one_minute_delivery_window_has_inclusive_bounds(spark):
    arrival_times = {
        "early": -0.000001,
        "at once": 0,
        "just in time": 60,
        "late": 60.000001,
        "untimed": None,
    }
    responses_df = create_responses_df(
        spark,
        [
            response({"results": [payload(user)]}, n)
            for n, user in enumerate(arrival_times)
        ],
    )
    records_df = create_records_df(
        spark,
        [record(payload(user), time=time) for user, time in arrival_times.items()],
    )
    delivered_df = (
        match_deliveries(responses_df, records_df)
        .filter("delivered")
        .select("user_id", "delivered_at")
    )
    assert count_row_tuples(delivered_df).keys() == {
        ("at once", at(0)),
        ("just in time", at(60)),
    }
