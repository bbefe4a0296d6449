"""Ingestion jobs that publish profiles to the topic and load them into Bronze and Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.payload import get_source_fields
from rollcall.model import (
    EVENT_COLUMNS,
    PROFILE_COLUMNS,
    PROFILE_TOPIC,
    RECORD_COLUMNS,
    RECORD_ORDER,
    USER_KEY,
    PayloadField,
)
from rollcall.operators.latest import latest_per_key
from rollcall.operators.records import (
    clean_events,
    encode_profiles,
    flatten_records,
    latest_records,
    rejections,
    unsent_profiles,
    valid_records,
    with_payload_fields,
)
from rollcall.operators.responses import (
    missing_updates,
    run_totals,
    to_records,
    with_payload,
)
from rollcall.plans.common import saved_topic, stored
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.tables import read_table, stream_table
from rollcall.sources.topics import FolderTopic, Topic
from rollcall.streaming.messages import MessageDeduplicationFlow
from rollcall.streaming.publisher import publish
from rollcall.streaming.runner import await_all
from rollcall.streaming.sinks import AggregateTable, AppendTable

# Payload fields that producers send but the Silver schema does not include.
UNDECLARED_FIELDS = {
    "username": PayloadField("login.username"),
    "newsletter": PayloadField("consent.newsletter", "boolean"),
    "consent_revision": PayloadField("consent.revision", "int"),
    "tags": PayloadField("tags", "array<string>"),
}


def envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the payloads that would be published, without writing to the topic.

    Returns one row per valid API response, with its first result as a JSON string in ``payload``.
    """
    parsed_responses = with_payload(read_table(spark, data_dir, "api_responses"))
    return parsed_responses.filter("is_good").select(
        "response_id", "run_id", "requested_at", "payload"
    )


def publish_responses(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    destination: Topic | None = None,
) -> DataFrame:
    """Publish saved API responses to the profile topic and return the topic's contents.

    Each valid response becomes one keyless record whose value is its first result. No field is dropped or cast, so
    Bronze receives the original API data. Invalid responses are counted and logged. ``destination`` defaults to a
    folder topic, which uses ``response_id`` as the offset; a broker assigns its own offsets.
    """
    root = target or new_scratch_path(spark, "published")
    topic = destination or FolderTopic(f"{root}/topic")
    publish(stream_table(spark, data_dir, "api_responses"), topic, f"{root}/progress")
    return with_payload_fields(topic.read(spark)).selectExpr(
        "record_offset AS response_id",
        "topic",
        "record_key",
        "string(record_value) AS payload",
        "user_id",
    )


def ingest_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain streaming metrics for each poller run: sent count, error counts, and start and end times.

    Errors are split into ``request_errors`` (timeouts and HTTP errors) and ``body_errors`` (responses without a
    valid result).
    """
    responses = stream_table(spark, data_dir, "api_responses")
    totals = AggregateTable(
        run_totals(responses),
        target or new_scratch_path(spark, "ingest_totals"),
        ["run_id"],
    )
    await_all(totals.start())
    return totals.read(spark)


def resend_lost_profiles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    destination: Topic | None = None,
) -> DataFrame:
    """Republish profiles that never reached the topic and left a customer's data stale.

    Only a customer's last sent profile is republished, and only if the topic has no valid record for them at or after
    that time. Older missing profiles are skipped because a broker would assign new timestamps, letting them overwrite
    newer profiles. The records are persisted, sent to ``destination`` (a folder topic by default) and returned.
    Records already in the destination count as delivered, so the job is idempotent.
    """
    root = target or new_scratch_path(spark, "resent")
    topic = destination or FolderTopic(f"{root}/topic")
    responses = read_table(spark, data_dir, "api_responses")
    topic.create(spark)
    delivered_records = read_table(spark, data_dir, "topic_records").unionByName(
        topic.read(spark)
    )
    missing_records = stored(
        missing_updates(responses, delivered_records, topic.name), "resent", root
    )
    topic.write(missing_records)
    return missing_records.selectExpr(
        "user_id",
        "record_offset AS response_id",
        "record_timestamp",
        "string(record_value) AS payload",
    )


def record_encode(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    destination: Topic | None = None,
) -> DataFrame:
    """Serialize the customer snapshot as JSON records, to seed a new topic or replay them to a consumer.

    Every declared leaf field is written, including nulls. Profiles already in ``destination`` (a folder topic by
    default) are skipped. Returns each customer's latest record in the destination, with a few decoded fields to
    verify the round trip.
    """
    topic = destination or FolderTopic(
        f"{target or new_scratch_path(spark, 'encoded')}/topic"
    )
    topic.create(spark)
    existing_records = topic.read(spark)
    (next_offset,) = existing_records.agg(
        F.coalesce(F.max("record_offset") + 1, F.lit(0))
    ).first()
    unsent = unsent_profiles(
        read_table(spark, data_dir, "customer_snapshot"), existing_records
    )
    topic.write(encode_profiles(unsent, topic.name, next_offset))
    payload_fields = get_source_fields(
        ["user_id", "first_name", "street_info", "age", "latitude"]
    )
    return latest_records(topic.read(spark), payload_fields).selectExpr(
        "user_id",
        "topic",
        "record_key",
        "record_timestamp",
        "string(record_value) AS payload",
        "first_name",
        "street_number",
        "street_name",
        "age",
        "try_cast(latitude AS double) AS latitude",
    )


def raw_landing(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: Topic | None = None,
) -> DataFrame:
    """Append every topic record to Bronze unchanged, so that all downstream layers can be rebuilt.

    Nothing is parsed, dropped or deduplicated. ``source`` is the topic to read and defaults to the saved records.
    Rerunning with the same ``target`` appends only new records.
    """
    bronze = AppendTable(
        spark, target or new_scratch_path(spark, "bronze"), RECORD_COLUMNS
    )
    await_all(bronze.start((source or saved_topic(data_dir)).stream(spark)))
    return bronze.read()


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw records that pass validation, for looking up a customer's records in Bronze.

    Returns the customer key, record time, partition and offset of each valid record. Only the key is decoded.
    """
    return valid_records(read_table(spark, data_dir, "topic_records"))


def flat_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaned records without adding a processing timestamp or writing any output.

    Returns one flattened profile per valid record, with its record time, partition and offset.
    """
    return flatten_records(read_table(spark, data_dir, "topic_records"))


def stream_clean_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean the raw records into Silver, writing one flattened, timestamped profile event per valid record.

    A record is valid if it is a well-formed JSON object with a customer key. Fields of the wrong type become null and
    the row is kept. ``processing_timestamp`` is the micro-batch timestamp and is stable across restarts.
    """
    silver = AppendTable(
        spark, target or new_scratch_path(spark, "silver"), EVENT_COLUMNS
    )
    await_all(
        silver.start(clean_events(stream_table(spark, data_dir, "topic_records")))
    )
    return silver.read()


def stream_dedup_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate and persist the raw stream, so that consumers see no redelivered or resent messages.

    Records with the same value and record time are duplicates, however far apart they arrive. Returns each stored
    message's digest, with the partition and offset of one of its records.
    """
    flow = MessageDeduplicationFlow(
        spark, target or new_scratch_path(spark, "messages")
    )
    flow.run(stream_table(spark, data_dir, "topic_records"))
    messages = flow.messages()
    return messages.select(
        "value_sha256",
        "record_timestamp",
        "value_bytes",
        "record_partition",
        "record_offset",
    )


def rejected_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine records that fail validation, so that they can be inspected and replayed.

    Each keeps its original bytes and gets a ``reason``: 'empty', 'malformed', 'not_object' or 'missing_key'.
    """
    return stored(
        rejections(read_table(spark, data_dir, "topic_records")), "quarantine", target
    )


def backfill_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill flattened profiles from saved API responses after the topic's retention period has expired.

    Returns one row per valid response whose first result has a customer key, cleaned by the same rules as Silver. The
    request time is used as the record time. A rerun overwrites the stored profiles.
    """
    records = to_records(
        with_payload(read_table(spark, data_dir, "api_responses")), PROFILE_TOPIC
    )
    profiles = flatten_records(records).withColumnRenamed(
        "record_offset", "response_id"
    )
    return stored(
        profiles.select("response_id", *PROFILE_COLUMNS, "injection_timestamp"),
        "profiles",
        target,
    )


def reparse_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the username, consent and tag fields that producers send but the Silver schema omits.

    Reparses Bronze with an extended schema. Returns one row per customer, taken from their latest valid record; nulls
    are not filled from older records.
    """
    reparsed = valid_records(
        read_table(spark, data_dir, "topic_records"), UNDECLARED_FIELDS
    )
    return latest_per_key(
        reparsed.withColumn("tag_count", F.array_size("tags")), USER_KEY, RECORD_ORDER
    ).select(
        "user_id",
        "username",
        "newsletter",
        "consent_revision",
        "tag_count",
        "injection_timestamp",
    )
