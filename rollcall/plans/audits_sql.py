"""DuckDB reference queries for the audit jobs."""

from rollcall.plans.common_sql import (
    AGE_GROUP,
    BIRTH_DAY,
    CURRENT_EVENTS,
    DISTINCT_EVENTS,
    OLDEST_FIRST,
    PARSED_RECORDS,
    PARSED_RESPONSES,
    RAW_LATENCY,
    RECORD_DATE,
)

AUDIT_INVENTORY = """
SELECT unnest(names) AS table_name, record_count, latest_timestamp, 'PASS' AS status
FROM (
    SELECT ['users_bronze'], count(*), max(record_timestamp) FROM topic_records
    UNION ALL SELECT ['users_silver'], count(*), max(processing_timestamp) FROM profile_events
    UNION ALL SELECT ['gold_customers', 'gold_data_quality', 'gold_metrics'], count(*), max(processing_timestamp)
              FROM customer_snapshot
    UNION ALL SELECT ['gold_demographic_state'], count(*), max(injection_timestamp) FROM demographic_state
    UNION ALL SELECT ['gold_geography_state'], count(*), max(injection_timestamp) FROM geography_state
    UNION ALL SELECT ['gold_demographics'], count(*), NULL FROM demographic_counters
    UNION ALL SELECT ['gold_geography'], count(*), NULL FROM geography_counters
) AS sizes (names, record_count, latest_timestamp)
ORDER BY 1
"""

AUDIT_DUPLICATES = """
SELECT count(*) FILTER (n > 1) AS duplicate_user_id_groups
FROM (SELECT count(*) AS n FROM profile_events GROUP BY user_id)
"""

AUDIT_NULL_KEYS = f"""
SELECT count(*) AS raw_records, count(*) - count(user_id) AS raw_null_records,
       (SELECT count(*) - count(e.user_id) FROM profile_events e) AS critical_null_records
FROM {PARSED_RECORDS}
"""

AUDIT_NEGATIVE_LATENCY = f"""
SELECT min(skew) AS min_latency, max(skew) AS max_latency, avg(skew) AS avg_latency, count(skew) AS negative_records
FROM (SELECT CASE WHEN {RAW_LATENCY} < 0 THEN {RAW_LATENCY} END AS skew FROM {CURRENT_EVENTS})
"""

AUDIT_RECONCILIATION = """
SELECT (SELECT count(*) FROM topic_records) AS bronze_count, (SELECT count(*) FROM profile_events) AS silver_count,
       customers AS gold_customer_count, customers AS quality_count, customers AS metrics_count,
       * EXCLUDE (customers),
       list_unique([customers, demographic_state_count, geography_state_count, demographic_total, geography_total]) = 1
           AS gold_in_sync
FROM (
    SELECT (SELECT count(*) FROM customer_snapshot) AS customers,
           (SELECT count(*) FROM demographic_state) AS demographic_state_count,
           (SELECT count(*) FROM geography_state) AS geography_state_count,
           (SELECT coalesce(sum(customer_count), 0)::BIGINT FROM demographic_counters) AS demographic_total,
           (SELECT coalesce(sum(customer_count), 0)::BIGINT FROM geography_counters) AS geography_total
)
"""

COUNTER_DRIFT_REPAIR = """
SELECT flow, dim1, dim2, dim3, count(stored) AS stored_rows, coalesce(sum(stored), 0)::BIGINT AS stored_count,
       count(*) - count(stored) AS true_count, stored_count - true_count AS drift
FROM (
    SELECT 'demographics', gender, age_group, nationality, customer_count FROM demographic_counters
    UNION ALL SELECT 'demographics', gender, age_group, nationality, NULL FROM demographic_state
    UNION ALL SELECT 'geography', country, state, city, customer_count FROM geography_counters
    UNION ALL SELECT 'geography', country, state, city, NULL FROM geography_state
) AS entries (flow, dim1, dim2, dim3, stored)
GROUP BY flow, dim1, dim2, dim3 HAVING drift <> 0 OR stored_rows > 1
"""

STATE_AGREEMENT_AUDIT = f"""
SELECT * FROM (
    SELECT user_id, c.user_id IS NOT NULL AS in_snapshot, d.user_id IS NOT NULL AS in_demographics,
           g.user_id IS NOT NULL AS in_geography,
           in_snapshot AND in_demographics AND c.injection_timestamp IS DISTINCT FROM d.injection_timestamp
           OR in_snapshot AND in_geography AND c.injection_timestamp IS DISTINCT FROM g.injection_timestamp
           OR in_demographics AND in_geography AND d.injection_timestamp IS DISTINCT FROM g.injection_timestamp
               AS time_differs,
           in_snapshot AND in_demographics
           AND [c.gender, c.age_group, c.nationality] IS DISTINCT FROM [d.gender, d.age_group, d.nationality]
               AS demographics_differ,
           in_snapshot AND in_geography AND [c.country, c.state, c.city] IS DISTINCT FROM [g.country, g.state, g.city]
               AS geography_differs
    FROM (SELECT *, {AGE_GROUP} AS age_group FROM customer_snapshot) c
    FULL JOIN demographic_state d USING (user_id) FULL JOIN geography_state g USING (user_id)
)
WHERE NOT in_snapshot OR NOT in_demographics OR NOT in_geography
   OR time_differs OR demographics_differ OR geography_differs
"""

VALUE_RULE_AUDIT = f"""
SELECT * FROM (
    SELECT user_id,
           (age < 0 OR age > 120) IS TRUE AS bad_age,
           birth_date IS NOT NULL AND {BIRTH_DAY} IS NULL AS bad_birth_date,
           (abs(age - (year({RECORD_DATE}) - year({BIRTH_DAY}))) > 1) IS TRUE AS age_mismatch,
           (abs(latitude) > 90 OR abs(longitude) > 180) IS TRUE AS bad_coordinates,
           (email LIKE '% %' OR email NOT LIKE '_%@%_' OR email LIKE '%@%@%') IS TRUE AS bad_email
    FROM {CURRENT_EVENTS}
)
WHERE bad_age OR bad_birth_date OR age_mismatch OR bad_coordinates OR bad_email
"""

TIE_CONFLICT_AUDIT = f"""
SELECT user_id, injection_timestamp, count(*) AS tied_events,
       count(DISTINCT (gender, age, nationality, country, state, city)) AS variants,
       first(record_partition ORDER BY {OLDEST_FIRST}) AS first_partition,
       first(record_offset ORDER BY {OLDEST_FIRST}) AS first_offset,
       last(record_partition ORDER BY {OLDEST_FIRST}) AS winning_partition,
       last(record_offset ORDER BY {OLDEST_FIRST}) AS winning_offset
FROM (
    SELECT * FROM {DISTINCT_EVENTS}
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY injection_timestamp DESC NULLS LAST) = 1
)
GROUP BY user_id, injection_timestamp HAVING variants > 1
"""

OFFSET_GAP_AUDIT = """
SELECT record_partition, min(record_offset) AS first_offset, max(record_offset) AS last_offset, count(*) AS row_count,
       count(*) - count(DISTINCT record_offset) AS repeated_rows, count(*) FILTER (gap > 0) AS gap_count,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap
FROM (
    SELECT *, greatest(record_offset - 1 - lag(record_offset) OVER offsets, 0) AS gap
    FROM topic_records WINDOW offsets AS (PARTITION BY record_partition ORDER BY record_offset)
)
GROUP BY record_partition
"""

REPEAT_BREAKDOWN = f"""
WITH packed AS (
    SELECT *, (record_partition, record_offset) AS record,
           struct_pack(*COLUMNS(* EXCLUDE (injection_timestamp, processing_timestamp, record_partition, record_offset)))
               AS profile
    FROM profile_events
), explained AS (
    SELECT user_id,
           CASE WHEN row_number() OVER history = 1 THEN 'first'
                WHEN record = lag(record) OVER history
                THEN if(processing_timestamp = lag(processing_timestamp) OVER history, 'copy', 'reprocessed')
                WHEN profile IS NOT DISTINCT FROM lag(profile) OVER history THEN 'unchanged'
                ELSE 'changed' END AS kind
    FROM packed WINDOW history AS (PARTITION BY user_id ORDER BY {OLDEST_FIRST})
)
SELECT user_id, count(*) AS row_count, count(*) FILTER (kind = 'copy') AS copies,
       count(*) FILTER (kind = 'reprocessed') AS reprocessed, count(*) FILTER (kind = 'unchanged') AS unchanged,
       count(*) FILTER (kind = 'changed') AS changed
FROM explained GROUP BY user_id HAVING row_count > 1
"""

LATE_EVENTS = f"""
SELECT *, (floor(epoch(newest_known)) - floor(epoch(injection_timestamp)))::BIGINT AS seconds_behind
FROM (
    SELECT record_partition, record_offset, processing_timestamp, user_id, injection_timestamp,
           max(injection_timestamp) OVER (
               PARTITION BY user_id ORDER BY epoch_us(processing_timestamp)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_known
    FROM {DISTINCT_EVENTS}
)
WHERE coalesce(injection_timestamp, '-infinity') < newest_known
"""

SCHEMA_DRIFT_REPORT = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT record_partition, record_offset, record_timestamp, NULL::VARCHAR AS json_path, doc AS member
    FROM {PARSED_RECORDS}
    UNION ALL
    SELECT record_partition, record_offset, record_timestamp, concat_ws('.', json_path, child.key), child.value
    FROM members, json_each(member) AS child WHERE json_type(member) = 'OBJECT'
)
SELECT json_path,
       CASE coalesce(json_type(member), 'NULL')
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT (record_partition, record_offset)) AS record_count,
       min(record_timestamp) AS first_seen, max(record_timestamp) AS last_seen,
       json_path IN (
           'gender', 'name', 'name.title', 'name.first', 'name.last', 'location', 'location.street',
           'location.street.number', 'location.street.name', 'location.city', 'location.state', 'location.country',
           'location.postcode', 'location.coordinates', 'location.coordinates.latitude',
           'location.coordinates.longitude', 'location.timezone', 'location.timezone.offset',
           'location.timezone.description', 'email', 'login', 'login.uuid', 'dob', 'dob.date', 'dob.age', 'registered',
           'registered.date', 'registered.age', 'phone', 'cell', 'id', 'id.name', 'id.value', 'picture',
           'picture.large', 'picture.medium', 'picture.thumbnail', 'nat'
       ) AS is_declared
FROM members WHERE json_path IS NOT NULL GROUP BY 1, 2
"""

DELIVERY_RECONCILIATION = f"""
SELECT response_id, run_id, sent.user_id, requested_at, min(record_timestamp) AS delivered_at,
       delivered_at IS NOT NULL AS delivered
FROM (SELECT *, doc ->> '$.login.uuid' AS user_id FROM {PARSED_RESPONSES}) sent
LEFT JOIN {PARSED_RECORDS} arrived
  ON arrived.user_id = sent.user_id AND epoch_us(record_timestamp) - epoch_us(requested_at) BETWEEN 0 AND 60000000
WHERE sent.user_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""

POLLER_OUTAGES = f"""
SELECT first(response_id ORDER BY requested_at, response_id) AS first_response_id, run_id,
       min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS error_count,
       count(*) - count(status_code) AS timeout_count, last(next_at ORDER BY requested_at, response_id) AS recovered_at
FROM (
    SELECT *, count(*) FILTER (is_good) OVER run AS successes, lead(requested_at) OVER run AS next_at
    FROM {PARSED_RESPONSES} WINDOW run AS (PARTITION BY run_id ORDER BY requested_at, response_id)
)
WHERE NOT is_good GROUP BY run_id, successes HAVING error_count >= 3
"""
