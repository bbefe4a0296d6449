"""From raw topic records to flat profile events, and back."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.json_text import (
    CORRUPT_RECORD_FIELD,
    is_complete_object,
    is_single_value,
    may_be_rounded,
    parse_object,
    parse_object_lossless,
)
from rollcall.functions.payload import (
    encode_profile,
    get_source_fields,
    payload_schema,
    profile_column,
)
from rollcall.model import (
    COORDINATES,
    EVENT_COLUMNS,
    PROFILE_COLUMNS,
    USER_KEY,
    PayloadField,
)
from rollcall.operators.latest import latest_per_key

KEY_FIELDS = get_source_fields(USER_KEY)


def with_payload_fields(
    records: DataFrame, fields: Mapping[str, PayloadField] = KEY_FIELDS
) -> DataFrame:
    """Add a column for each of these payload leaves. All are null unless the value is a complete JSON object.

    A leaf of the wrong type is null and spoils nothing else. An ordinary record is parsed once. It is read again only
    if the parser reported a fault, to tell a wrong type from broken syntax, or if a text leaf may hold a decimal.
    """
    text = F.col("record_value").cast("string")

    def is_sound(payload: Column) -> Column:
        return F.when(
            payload[CORRUPT_RECORD_FIELD].isNull(), F.is_valid_utf8(text)
        ).otherwise(is_complete_object(text))

    # A generator's output is computed once. As a plain column, the parse would be copied into each later filter.
    schema = payload_schema(fields.values())
    parsed = records.withColumn(
        "_payload",
        F.explode_outer(F.filter(F.array(parse_object(text, schema)), is_sound)),
    )
    leaves = {name: f"_payload.{field.path}" for name, field in fields.items()}
    if texts := [
        leaves[name]
        for name, field in fields.items()
        if "string" in field.type and name not in COORDINATES
    ]:
        exact = F.when(
            may_be_rounded(texts), parse_object_lossless(text, schema)
        ).otherwise(F.col("_payload"))
        parsed = parsed.withColumn("_payload", F.explode_outer(F.array(exact)))
    return parsed.selectExpr(
        "*", *(f"{leaf} AS {name}" for name, leaf in leaves.items())
    ).drop("_payload")


def valid_records(
    records: DataFrame, fields: Mapping[str, PayloadField] = KEY_FIELDS
) -> DataFrame:
    """The records that are complete JSON objects with a customer key: ``user_id``, these leaves, time and position."""
    fields = {**KEY_FIELDS, **fields}
    return (
        with_payload_fields(records, fields)
        .filter(F.col("user_id").isNotNull())
        .select(
            *fields,
            F.col("record_timestamp").alias("injection_timestamp"),
            "record_partition",
            "record_offset",
        )
    )


def flatten_records(
    records: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """These profile columns of each valid record, with its time and position. Other leaves are not decoded."""
    return valid_records(records, get_source_fields(columns)).select(
        *map(profile_column, columns),
        "injection_timestamp",
        "record_partition",
        "record_offset",
    )


def clean_events(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """Silver rows: flat profiles stamped with ``clock``, by default the time at which their batch is cleaned."""
    stamp = F.current_timestamp() if clock is None else clock
    return (
        flatten_records(records)
        .withColumn("processing_timestamp", stamp)
        .select(*EVENT_COLUMNS)
    )


def rejections(records: DataFrame) -> DataFrame:
    """The records that cleaning drops, with their original bytes and the first reason that applies."""
    text = F.col("record_value").cast("string")
    reason = (
        F.when(text.isNull() | (text == ""), "empty")
        .when(is_complete_object(text), "missing_key")
        .when(is_single_value(text), "not_object")
        .otherwise("malformed")
    )
    return (
        with_payload_fields(records)
        .filter(F.col("user_id").isNull())
        .select(
            "record_partition",
            "record_offset",
            "record_timestamp",
            reason.alias("reason"),
            "record_value",
        )
    )


def as_records(
    rows: DataFrame, topic: str, value: Column, timestamp: Column, offset: Column
) -> DataFrame:
    """Keyless topic records. A broker gives them positions of its own; a folder keeps ``offset``, in partition 0."""
    return rows.select(
        F.lit(None).cast("binary").alias("record_key"),
        value.cast("binary").alias("record_value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("record_partition"),
        offset.alias("record_offset"),
        timestamp.alias("record_timestamp"),
        F.when(timestamp.isNull(), -1).otherwise(0).alias("timestamp_type"),
    )


def encode_profiles(
    profiles: DataFrame, topic: str, first_offset: int = 0
) -> DataFrame:
    """One record per flat profile, timed with the profile's own record time."""
    offset = F.monotonically_increasing_id() + first_offset
    return as_records(
        profiles, topic, encode_profile(), F.col("injection_timestamp"), offset
    )


def latest_records(
    records: DataFrame, fields: Mapping[str, PayloadField] = KEY_FIELDS
) -> DataFrame:
    """The record of each customer that a reader of the topic takes as current, with these leaves."""
    valid = with_payload_fields(records, fields).filter(F.col("user_id").isNotNull())
    return latest_per_key(
        valid, USER_KEY, ("record_timestamp", "record_partition", "record_offset")
    )


def unsent_profiles(profiles: DataFrame, records: DataFrame) -> DataFrame:
    """The profiles that differ from their customer's last record, or whose customer has none."""
    sent = latest_records(records).select(
        *USER_KEY, F.sha2("record_value", 256).alias("_sent")
    )
    differs = F.col("_sent").isNull() | (
        F.col("_sent") != F.sha2(encode_profile(), 256)
    )
    return profiles.join(sent, list(USER_KEY), "left").filter(differs).drop("_sent")
