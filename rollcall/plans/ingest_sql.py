"""DuckDB SQL reference queries for the ingestion jobs."""

from rollcall.plans.common_sql import (
    CLEANED_RECORDS,
    NEWEST_RECORD_FIRST,
    PARSED_RECORDS,
    PARSED_RESPONSES,
    PROFILE_FROM_DOC,
    integer_at,
)

ENVELOPE_UNWRAP_FIXED_PART = (
    f"SELECT response_id, run_id, requested_at FROM {PARSED_RESPONSES} WHERE is_good"
)

PUBLISH_RESPONSES_FIXED_PART = f"""
SELECT response_id, 'users_created' AS topic, NULL::BLOB AS record_key, doc ->> '$.login.uuid' AS user_id
FROM {PARSED_RESPONSES} WHERE is_good
"""

INGEST_TOTALS = f"""
SELECT run_id, count(*) FILTER (is_good) AS sent_count, count(*) FILTER (NOT is_good) AS error_count,
       count(*) FILTER (request_failed) AS request_errors, error_count - request_errors AS body_errors,
       min(requested_at) AS started_at, max(requested_at) AS ended_at
FROM {PARSED_RESPONSES} GROUP BY run_id
"""

RESEND_LOST_PROFILES_FIXED_PART = f"""
WITH last_sent AS (
    SELECT doc ->> '$.login.uuid' AS user_id, response_id, requested_at AS record_timestamp
    FROM {PARSED_RESPONSES} WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT s.* FROM last_sent s
ANTI JOIN {PARSED_RECORDS} r ON r.user_id = s.user_id AND r.record_timestamp >= s.record_timestamp
"""

RECORD_ENCODE_FIXED_PART = """
SELECT user_id, 'users_created' AS topic, NULL::BLOB AS record_key, injection_timestamp AS record_timestamp, first_name,
       CASE WHEN numbered THEN split_part(street_info, ', ', 1)::INT END AS street_number,
       CASE WHEN numbered THEN substr(street_info, strpos(street_info, ', ') + 2) END AS street_name, age, latitude
FROM (SELECT *, regexp_matches(street_info, '^[0-9]{1,9}, ') AS numbered FROM customer_snapshot)
"""

RAW_LANDING = """
SELECT record_key, record_value, topic, record_partition, record_offset, record_timestamp, timestamp_type
FROM topic_records
"""

VALID_EVENTS = f"SELECT user_id, injection_timestamp, record_partition, record_offset FROM {CLEANED_RECORDS}"

FLAT_PROFILES = f"SELECT * FROM {CLEANED_RECORDS}"

STREAM_CLEAN_EVENTS_FIXED_PART = FLAT_PROFILES

STREAM_DEDUP_RECORDS_FIXED_PART = """
SELECT sha256(record_value) AS value_sha256, record_timestamp, octet_length(record_value)::INT AS value_bytes
FROM (SELECT DISTINCT record_value, record_timestamp FROM topic_records)
"""

REJECTED_RECORDS = f"""
SELECT record_partition, record_offset, record_timestamp,
       CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty' WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object' ELSE 'missing_key' END AS reason,
       record_value
FROM {PARSED_RECORDS} WHERE user_id IS NULL
"""

BACKFILL_PROFILES = f"""
SELECT * FROM (SELECT response_id, {PROFILE_FROM_DOC}, requested_at AS injection_timestamp FROM {PARSED_RESPONSES})
WHERE user_id IS NOT NULL
"""

REPARSE_NEW_FIELDS = f"""
SELECT user_id, doc ->> '$.login.username' AS username,
       CASE WHEN json_type(doc, '$.consent.newsletter') = 'BOOLEAN'
            THEN (doc ->> '$.consent.newsletter') = 'true' END AS newsletter,
       {integer_at("$.consent.revision")} AS consent_revision,
       CASE WHEN json_type(doc, '$.tags') = 'ARRAY' THEN json_array_length(doc, '$.tags')::INT END AS tag_count,
       injection_timestamp
FROM {PARSED_RECORDS} WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_RECORD_FIRST}) = 1
"""
