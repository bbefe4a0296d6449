"""DuckDB SQL reference queries for the customer view jobs."""

from rollcall.plans.common_sql import (
    CLEANED_RECORDS,
    CURRENT_EVENTS,
    CUSTOMER_VIEW_COLUMNS,
    FULL_NAME,
    LATENCY,
    PARSED_RECORDS,
    QUALITY,
    SCORE,
)

WINNING_EVENTS = f"""
SELECT user_id, injection_timestamp, processing_timestamp, record_partition, record_offset FROM {CURRENT_EVENTS}
"""

AGE_GROUPS = f"SELECT user_id, age, age_group FROM {CURRENT_EVENTS}"

CURRENT_CUSTOMERS = f"SELECT {CUSTOMER_VIEW_COLUMNS} FROM {CURRENT_EVENTS}"

PROFILE_QUALITY = f"""
SELECT user_id, first_name, last_name, email, phone_number, country, city, age,
       {SCORE} AS profile_completeness_score, {QUALITY} AS profile_quality, injection_timestamp, processing_timestamp
FROM {CURRENT_EVENTS}
"""

PROCESSING_LATENCY = f"""
SELECT user_id, injection_timestamp, processing_timestamp, {LATENCY} AS processing_latency_seconds FROM {CURRENT_EVENTS}
"""

REFRESHED_CUSTOMERS = f"""
SELECT user_id, {FULL_NAME} AS full_name, email, country, city, age, {SCORE} AS profile_completeness_score,
       injection_timestamp, from_topic
FROM (
    SELECT *, false AS from_topic FROM profile_events
    UNION ALL BY NAME
    SELECT *, true AS from_topic FROM {CLEANED_RECORDS}
)
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY injection_timestamp DESC NULLS LAST, from_topic DESC, processing_timestamp DESC,
             record_partition DESC, record_offset DESC
) = 1
"""

STREAM_CUSTOMER_UPSERT = f"""
SELECT * EXCLUDE (is_stored)
FROM (
    SELECT *, false AS is_stored FROM ({CURRENT_CUSTOMERS})
    UNION ALL BY NAME
    SELECT *, true AS is_stored FROM customer_snapshot
)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY injection_timestamp DESC NULLS LAST, processing_timestamp DESC, is_stored DESC
) = 1
"""

STREAM_NEW_CUSTOMERS = f"""
SELECT user_id, count(*) AS record_count, min(record_timestamp) AS first_seen, max(record_timestamp) AS last_seen
FROM {PARSED_RECORDS} ANTI JOIN customer_snapshot USING (user_id) ANTI JOIN profile_events USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
"""
