"""The customer data model: payload layout, table schemas and event ordering keys."""

from collections.abc import Iterable
from typing import NamedTuple

PROFILE_TOPIC = "users_created"
USER_KEY = ("user_id",)

# A customer's current event is the last in this order; null record timestamps sort first.
EVENT_ORDER = (
    "injection_timestamp",
    "processing_timestamp",
    "record_partition",
    "record_offset",
)
# EVENT_ORDER without processing time, so the latest record does not depend on batch boundaries.
RECORD_ORDER = ("injection_timestamp", "record_partition", "record_offset")
# The order in which events arrived, by processing time.
ARRIVAL_ORDER = ("processing_timestamp", "record_partition", "record_offset")
# Deduplication key: Silver rows that match on these columns are duplicates of the same event.
EVENT_ID = ("record_partition", "record_offset", "processing_timestamp")

DEMOGRAPHICS = ("gender", "age_group", "nationality")
GEOGRAPHY = ("country", "state", "city")


class PayloadField(NamedTuple):
    """A leaf field of the JSON payload: its dotted path and SQL type."""

    path: str
    type: str = "string"


# The declared leaf fields of a profile payload, keyed by column name, in the order producers write them.
PAYLOAD_FIELDS = {
    "gender": PayloadField("gender"),
    "title": PayloadField("name.title"),
    "first_name": PayloadField("name.first"),
    "last_name": PayloadField("name.last"),
    "street_number": PayloadField("location.street.number", "int"),
    "street_name": PayloadField("location.street.name"),
    "city": PayloadField("location.city"),
    "state": PayloadField("location.state"),
    "country": PayloadField("location.country"),
    "postcode": PayloadField("location.postcode"),
    "latitude": PayloadField("location.coordinates.latitude"),
    "longitude": PayloadField("location.coordinates.longitude"),
    "timezone_offset": PayloadField("location.timezone.offset"),
    "timezone_description": PayloadField("location.timezone.description"),
    "email": PayloadField("email"),
    "user_id": PayloadField("login.uuid"),
    "birth_date": PayloadField("dob.date"),
    "age": PayloadField("dob.age", "int"),
    "registered_date": PayloadField("registered.date"),
    "registered_age": PayloadField("registered.age", "int"),
    "phone_number": PayloadField("phone"),
    "cell_number": PayloadField("cell"),
    "id_name": PayloadField("id.name"),
    "id_value": PayloadField("id.value"),
    "picture_large": PayloadField("picture.large"),
    "picture_medium": PayloadField("picture.medium"),
    "picture_thumbnail": PayloadField("picture.thumbnail"),
    "nationality": PayloadField("nat"),
}

# A flattened profile combines these two fields into the street_info column.
STREET_FIELDS = ("street_number", "street_name")
PROFILE_COLUMNS = tuple(
    dict.fromkeys(
        "street_info" if name in STREET_FIELDS else name for name in PAYLOAD_FIELDS
    )
)
COORDINATES = ("latitude", "longitude")
# The fields that count towards a profile's completeness score.
SCORED_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "country",
    "city",
    "age",
)
TIMESTAMPS = ("injection_timestamp", "processing_timestamp")

RESPONSE_COLUMNS = (
    "response_id",
    "run_id",
    "requested_at",
    "status_code",
    "response_body",
)
RECORD_COLUMNS = (
    "record_key",
    "record_value",
    "topic",
    "record_partition",
    "record_offset",
    "record_timestamp",
    "timestamp_type",
)
EVENT_COLUMNS = (*PROFILE_COLUMNS, *EVENT_ORDER)
# The columns of the customer view, in the order downstream consumers expect.
CUSTOMER_COLUMNS = (
    "user_id",
    "gender",
    "title",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "street_info",
    "city",
    "state",
    "country",
    "postcode",
    "latitude",
    "longitude",
    "timezone_offset",
    "timezone_description",
    "nationality",
    "age",
    "birth_date",
    "registered_date",
    "registered_age",
    "phone_number",
    "cell_number",
    "id_name",
    "id_value",
    "picture_large",
    "picture_medium",
    "picture_thumbnail",
    *TIMESTAMPS,
)

INPUT_TABLES = {
    "api_responses": RESPONSE_COLUMNS,
    "topic_records": RECORD_COLUMNS,
    "profile_events": EVENT_COLUMNS,
    "customer_snapshot": CUSTOMER_COLUMNS,
    "demographic_state": (*USER_KEY, *DEMOGRAPHICS, "injection_timestamp"),
    "geography_state": (*USER_KEY, *GEOGRAPHY, "injection_timestamp"),
    "demographic_counters": (*DEMOGRAPHICS, "customer_count"),
    "geography_counters": (*GEOGRAPHY, "customer_count"),
}

# A column has the same type in every table. Unlisted columns are strings.
COLUMN_TYPES = {
    "response_id": "bigint",
    "run_id": "bigint",
    "requested_at": "timestamp",
    "status_code": "int",
    "record_key": "binary",
    "record_value": "binary",
    "record_partition": "int",
    "record_offset": "bigint",
    "record_timestamp": "timestamp",
    "timestamp_type": "int",
    "latitude": "double",
    "longitude": "double",
    "age": "int",
    "registered_age": "int",
    "injection_timestamp": "timestamp",
    "processing_timestamp": "timestamp",
    "customer_count": "bigint",
    "delta": "bigint",
    "profile_completeness_score": "int",
}


def build_ddl_schema(columns: Iterable[str]) -> str:
    """Build the DDL schema string for the given columns."""
    return ", ".join(f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in columns)
