"""DuckDB reference queries for the correction jobs, computed directly from the input tables."""

from rollcall.plans.common_sql import (
    AGE_GROUP,
    CURRENT_EVENTS,
    NEWEST_FIRST,
    PARSED_RECORDS,
)


def _final_counter_sql(role: str, *dimensions: str) -> str:
    group_predicate = " AND ".join(
        f"other.{column} IS NOT DISTINCT FROM own.{column}" for column in dimensions
    )
    return f"""(
    SELECT user_id,
           ((SELECT coalesce(sum(customer_count), 0) FROM {role}_counters other WHERE {group_predicate})
            - (SELECT count(*) FROM {role}_state other SEMI JOIN erased USING (user_id) WHERE {group_predicate})
           )::BIGINT AS {role}_count
    FROM {role}_state own
)"""


ERASE_INACTIVE_CUSTOMERS = f"""
WITH sightings AS (
    SELECT user_id, injection_timestamp, 'bronze' AS layer FROM {PARSED_RECORDS} WHERE user_id IS NOT NULL
    UNION ALL SELECT user_id, injection_timestamp, 'silver' FROM profile_events
    UNION ALL SELECT user_id, injection_timestamp, 'snapshot' FROM customer_snapshot
    UNION ALL SELECT user_id, injection_timestamp, 'state' FROM demographic_state
    UNION ALL SELECT user_id, injection_timestamp, 'state' FROM geography_state
), erased AS (
    SELECT user_id, max(injection_timestamp) AS last_seen, count(*) FILTER (layer = 'bronze') AS bronze_rows,
           count(*) FILTER (layer = 'silver') AS silver_rows, count(*) FILTER (layer = 'snapshot') AS snapshot_rows
    FROM sightings GROUP BY user_id HAVING last_seen < TIMESTAMPTZ '2025-05-01 00:00:00+00'
)
FROM erased
LEFT JOIN {_final_counter_sql("demographic", "gender", "age_group", "nationality")} USING (user_id)
LEFT JOIN {_final_counter_sql("geography", "country", "state", "city")} USING (user_id)
"""

_IS_FAULTY = "make_timestamp(epoch_us(processing_timestamp))::DATE = DATE '2025-04-13'"
WITHDRAW_BAD_BATCHES = f"""
WITH remaining AS (
    SELECT *, {AGE_GROUP} AS age_group FROM profile_events WHERE NOT ({_IS_FAULTY})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_FIRST}) = 1
), recounted AS (
    SELECT *, count(*) OVER (PARTITION BY gender, age_group, nationality) AS demographic_count,
           count(*) OVER (PARTITION BY country, state, city) AS geography_count
    FROM remaining
), affected AS (
    SELECT user_id, count(*) AS withdrawn_rows FROM profile_events
    WHERE {_IS_FAULTY} AND user_id IN (SELECT user_id FROM {CURRENT_EVENTS} WHERE {_IS_FAULTY})
    GROUP BY user_id
)
SELECT user_id, withdrawn_rows, if(geography_count IS NULL, 'removed', 'restored') AS outcome, injection_timestamp,
       gender, age_group, nationality, country, state, city, demographic_count, geography_count
FROM affected LEFT JOIN recounted USING (user_id)
"""
