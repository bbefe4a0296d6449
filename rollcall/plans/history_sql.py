"""DuckDB SQL reference queries for the history jobs."""

from rollcall.model import EVENT_COLUMNS
from rollcall.plans.common_sql import (
    AGE_GROUP,
    CURRENT_EVENTS,
    DISTINCT_EVENTS,
    FULL_NAME,
    NEWEST_FIRST,
    OLDEST_FIRST,
    PROCESS_DATE,
    RECORD_DATE,
    SCORE,
)

CUSTOMER_HISTORY = f"""
WITH moments AS (
    SELECT user_id, injection_timestamp AS valid_from,
           struct_pack(gender, age_group := {AGE_GROUP}, nationality, country, state, city) AS tracked
    FROM profile_events WHERE injection_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, injection_timestamp ORDER BY {NEWEST_FIRST}) = 1
), starts AS (
    SELECT * FROM moments QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, row_number() OVER life AS version_number, tracked.*, valid_from, lead(valid_from) OVER life AS valid_to
FROM starts WINDOW life AS (PARTITION BY user_id ORDER BY valid_from)
"""

CUSTOMERS_AS_OF = f"""
SELECT user_id, {FULL_NAME} AS full_name, email, country, state, city, age, injection_timestamp, processing_timestamp,
       recency > 1 AS superseded
FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY {NEWEST_FIRST}) AS recency FROM profile_events)
WHERE epoch_us(processing_timestamp) <= epoch_us(TIMESTAMP '2025-04-01')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY recency) = 1
"""

DAILY_DEMOGRAPHIC_COUNTS = f"""
SELECT count_date, gender, {AGE_GROUP} AS age_group, nationality, count(*) AS customer_count
FROM (
    SELECT count_date, gender, age, nationality
    FROM (SELECT DISTINCT {PROCESS_DATE} AS count_date FROM profile_events)
    JOIN profile_events ON {PROCESS_DATE} <= count_date
    QUALIFY row_number() OVER (PARTITION BY count_date, user_id ORDER BY {NEWEST_FIRST}) = 1
)
GROUP BY ALL
"""

FIELD_CHANGE_LOG = f"""
SELECT record_partition, record_offset, processing_timestamp, field_name, user_id, injection_timestamp,
       lag(new_value) OVER history AS old_value, new_value
FROM {DISTINCT_EVENTS} UNPIVOT INCLUDE NULLS (
    new_value FOR field_name IN (first_name, last_name, email, phone_number, street_info, city, state, country)
)
WINDOW history AS (PARTITION BY user_id, field_name ORDER BY {OLDEST_FIRST})
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
"""

MIGRATION_FLOWS = f"""
WITH flows AS (
    SELECT from_country, to_country, count(*) AS move_count, count(DISTINCT user_id) AS customer_count
    FROM (
        SELECT user_id, lag(country) OVER (PARTITION BY user_id ORDER BY {OLDEST_FIRST}) AS from_country,
               country AS to_country
        FROM profile_events WHERE country IS NOT NULL
    )
    WHERE from_country <> to_country GROUP BY ALL
)
SELECT there.*, there.move_count - coalesce(back.move_count, 0) AS net_moves
FROM flows there LEFT JOIN flows back ON back.from_country = there.to_country AND back.to_country = there.from_country
"""

SNAPSHOT_DIFF = f"""
WITH rebuilt AS (
    SELECT COLUMNS(* EXCLUDE (age_group, injection_timestamp, processing_timestamp, record_partition, record_offset))
               ::VARCHAR
    FROM {CURRENT_EVENTS}
), stored AS (
    SELECT COLUMNS(* EXCLUDE (full_name, injection_timestamp, processing_timestamp))::VARCHAR FROM customer_snapshot
)
SELECT user_id,
       CASE WHEN s.user_id IS NULL THEN 'added' WHEN r.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       string_agg(field, ',' ORDER BY field) FILTER (s.user_id = r.user_id) AS changed_columns
FROM (FROM stored UNPIVOT INCLUDE NULLS (old_value FOR field IN (COLUMNS(* EXCLUDE (user_id))))) s
FULL JOIN (FROM rebuilt UNPIVOT INCLUDE NULLS (new_value FOR field IN (COLUMNS(* EXCLUDE (user_id))))) r
    USING (user_id, field)
WHERE s.user_id IS NULL OR r.user_id IS NULL OR old_value IS DISTINCT FROM new_value
GROUP BY 1, 2
"""

LAST_KNOWN_VALUES = f"""
SELECT *, {SCORE} AS filled_score
FROM (
    SELECT user_id,
           any_value(
               COLUMNS(['first_name', 'last_name', 'email', 'phone_number', 'country', 'city', 'age'])
               ORDER BY {NEWEST_FIRST}
           ),
           first({SCORE} ORDER BY {NEWEST_FIRST}) AS current_score
    FROM (SELECT user_id, first_name, last_name, email, phone_number, country, city, age, injection_timestamp,
                 processing_timestamp, record_partition, record_offset FROM profile_events)
    GROUP BY user_id
)
"""

SIGNUP_COHORTS = f"""
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', {RECORD_DATE})::DATE AS monday
    FROM profile_events WHERE injection_timestamp IS NOT NULL
), members AS (
    SELECT user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM active GROUP BY user_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_customers, cohort_size,
       count(*) / cohort_size AS active_share
FROM active JOIN members USING (user_id) GROUP BY cohort_week, weeks_since, cohort_size
"""

TRIM_HISTORY = f"""
SELECT {", ".join(EVENT_COLUMNS)}
FROM (
    SELECT *, processing_timestamp > max(processing_timestamp) OVER () - INTERVAL (28 * 24) HOUR AS is_recent
    FROM profile_events
)
QUALIFY is_recent OR row_number() OVER (PARTITION BY user_id, is_recent ORDER BY {NEWEST_FIRST}) = 1
"""
