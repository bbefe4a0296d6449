"""DuckDB reference queries for the counter jobs. Streaming results are recomputed from the full input."""

from rollcall.plans.common_sql import (
    CURRENT_EVENTS,
    CURRENT_RECORDS,
    DISTINCT_EVENTS,
    QUALITY,
)

_GROUP = "gender, age_group, nationality"
_PLACE = "country, state, city"


def _accepted_updates_sql(state_table: str) -> str:
    return f"""(
        SELECT e.* FROM {CURRENT_EVENTS} e LEFT JOIN {state_table} s ON e.user_id = s.user_id
        WHERE s.user_id IS NULL OR e.injection_timestamp > coalesce(s.injection_timestamp, '-infinity')
    )"""


def _signed_changes_sql(state_table: str, dimensions: str) -> str:
    return f"""(
        SELECT user_id, 1::BIGINT AS delta, {dimensions} FROM {_accepted_updates_sql(state_table)}
        UNION ALL
        SELECT user_id, -1, {dimensions} FROM {state_table} SEMI JOIN {_accepted_updates_sql(state_table)} USING (user_id)
    )"""


def _state_upsert_sql(state_table: str, dimensions: str) -> str:
    return f"""(
        SELECT user_id, {dimensions}, injection_timestamp FROM {_accepted_updates_sql(state_table)}
        UNION ALL
        SELECT user_id, {dimensions}, injection_timestamp FROM {state_table} ANTI JOIN {_accepted_updates_sql(state_table)} USING (user_id)
    )"""


def _count_merge_sql(state_table: str, counters_table: str, dimensions: str) -> str:
    return f"""(
        SELECT {dimensions}, sum(stored)::BIGINT AS old_count, coalesce(sum(change), 0)::BIGINT AS delta,
               coalesce(old_count, 0) + delta AS customer_count
        FROM (
            SELECT {dimensions}, customer_count AS stored, NULL AS change FROM {counters_table}
            UNION ALL
            SELECT {dimensions}, NULL, delta FROM {_signed_changes_sql(state_table, dimensions)}
        )
        GROUP BY {dimensions}
    )"""


DEMOGRAPHIC_COUNTS = (
    f"SELECT {_GROUP}, count(*) AS customer_count FROM {CURRENT_RECORDS} GROUP BY ALL"
)

INCREMENTAL_DEMOGRAPHICS = (
    f"SELECT {_GROUP}, count(*) AS customer_count FROM {CURRENT_EVENTS} GROUP BY ALL"
)

INCREMENTAL_GEOGRAPHY = (
    f"SELECT {_PLACE}, count(*) AS customer_count FROM {CURRENT_EVENTS} GROUP BY ALL"
)

RESUME_DEMOGRAPHICS = f"""
SELECT {_GROUP}, customer_count FROM {_count_merge_sql("demographic_state", "demographic_counters", _GROUP)}
WHERE customer_count <> 0
"""

RESUME_GEOGRAPHY = f"""
SELECT s.*, coalesce(c.customer_count, 0) AS customer_count
FROM {_state_upsert_sql("geography_state", _PLACE)} s
LEFT JOIN {_count_merge_sql("geography_state", "geography_counters", _PLACE)} c
  ON s.country IS NOT DISTINCT FROM c.country AND s.state IS NOT DISTINCT FROM c.state
 AND s.city IS NOT DISTINCT FROM c.city
"""

STREAM_QUALITY_COUNTS = f"""
SELECT nationality, {QUALITY} AS profile_quality, count(*) AS customer_count FROM {CURRENT_EVENTS} GROUP BY ALL
"""

STREAM_COUNTRY_AGES = f"""
SELECT country, count(*) AS customer_count, count(age) AS aged_count, avg(age) AS mean_age,
       min(age) AS min_age, max(age) AS max_age
FROM {CURRENT_EVENTS} GROUP BY country
"""

STREAM_CHANGE_FEED = f"""
WITH accepted AS (
    SELECT *, coalesce(injection_timestamp, '-infinity') AS record_time FROM {DISTINCT_EVENTS}
    QUALIFY record_time = max(record_time) OVER (
        PARTITION BY user_id ORDER BY processing_timestamp, record_partition, record_offset
    )
), moves AS (
    SELECT record_partition, record_offset, processing_timestamp, user_id, struct_pack({_PLACE}) AS entered,
           lag(entered) OVER (
               PARTITION BY user_id ORDER BY processing_timestamp, record_partition, record_offset
           ) AS departed
    FROM accepted QUALIFY entered IS DISTINCT FROM departed
)
SELECT record_partition, record_offset, processing_timestamp, 1::BIGINT AS delta, user_id, entered.* FROM moves
UNION ALL
SELECT record_partition, record_offset, processing_timestamp, -1, user_id, departed.* FROM moves
WHERE departed IS NOT NULL
"""

ACCEPTED_UPDATES = f"""
SELECT e.user_id, s.user_id IS NULL AS is_new, s.country AS old_country, s.state AS old_state, s.city AS old_city,
       s.injection_timestamp AS old_timestamp, e.country, e.state, e.city, e.injection_timestamp
FROM {_accepted_updates_sql("geography_state")} e LEFT JOIN geography_state s ON e.user_id = s.user_id
"""

SIGNED_CHANGES = f"SELECT * FROM {_signed_changes_sql('geography_state', _PLACE)}"

NET_DELTAS = f"""
SELECT {_GROUP}, sum(delta)::BIGINT AS delta FROM {_signed_changes_sql("demographic_state", _GROUP)}
GROUP BY ALL HAVING sum(delta) <> 0
"""

STATE_UPSERT = f"SELECT * FROM {_state_upsert_sql('demographic_state', _GROUP)}"

COUNT_MERGE = f"""
SELECT * FROM {_count_merge_sql("geography_state", "geography_counters", _PLACE)} WHERE old_count IS NOT NULL OR delta <> 0
"""
