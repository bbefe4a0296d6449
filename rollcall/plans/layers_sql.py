"""DuckDB SQL reference queries for the end-to-end pipeline, computed directly from the topic."""

from rollcall.plans.common_sql import (
    AGE_GROUP,
    CLEANED_RECORDS,
    CURRENT_RECORDS,
    NEWEST_RECORD_FIRST,
    SCORE,
)

# Excludes latency, which depends on wall-clock time.
BUILD_ALL_LAYERS_FIXED_PART = f"""
SELECT user_id, injection_timestamp, gender, age_group, nationality, country, state, city,
       {SCORE} AS profile_completeness_score,
       count(*) OVER (PARTITION BY gender, age_group, nationality) AS demographic_count,
       count(*) OVER (PARTITION BY country, state, city) AS geography_count
FROM {CURRENT_RECORDS}
"""

_BACKFILL_END = "TIMESTAMPTZ '2025-05-05 00:00:00+00'"
SERVE_NAMED_TABLES = f"""
WITH runs AS (FROM (VALUES (1), (2)) AS numbers(run_number)),
bronze AS (FROM runs LEFT JOIN topic_records ON run_number = 2 OR record_timestamp < {_BACKFILL_END}),
silver AS (
    FROM runs LEFT JOIN {CLEANED_RECORDS} ON run_number = 2 OR injection_timestamp < {_BACKFILL_END}
),
gold AS (
    SELECT *, {AGE_GROUP} AS age_group FROM silver
    QUALIFY row_number() OVER (PARTITION BY run_number, user_id ORDER BY {NEWEST_RECORD_FIRST}) = 1
)
SELECT run_number, 'users_bronze' AS table_name, count(record_offset) AS record_count, NULL::BIGINT AS customer_count,
       max(record_timestamp) AS latest_record_time
FROM bronze GROUP BY run_number
UNION ALL
SELECT run_number, 'users_silver', count(user_id), count(DISTINCT user_id), max(injection_timestamp)
FROM silver GROUP BY run_number
UNION ALL
SELECT run_number, unnest(['gold_customers', 'gold_data_quality', 'gold_pipeline_metrics', 'gold_demographic_state',
                           'gold_geography_state']), count(user_id), count(user_id), max(injection_timestamp)
FROM gold GROUP BY run_number
UNION ALL
SELECT run_number, 'gold_demographics', count(DISTINCT (gender, age_group, nationality)) FILTER (user_id IS NOT NULL),
       count(user_id), NULL
FROM gold GROUP BY run_number
UNION ALL
SELECT run_number, 'gold_geography', count(DISTINCT (country, state, city)) FILTER (user_id IS NOT NULL),
       count(user_id), NULL
FROM gold GROUP BY run_number
"""

QUALITY_GATE = f"""
WITH customers AS {CURRENT_RECORDS}
SELECT 'bronze_count' AS check_name, count(*) AS observed, 'PASS' AS status FROM topic_records
UNION ALL
SELECT 'silver_count', coalesce(sum(silver_rows), 0)::BIGINT, 'PASS' FROM customers
UNION ALL
SELECT unnest(['gold_customer_count', 'quality_count', 'metrics_count', 'demographic_state_count',
               'geography_state_count', 'demographic_total', 'geography_total']), count(*), 'PASS' FROM customers
UNION ALL
SELECT unnest(['critical_null_records', 'negative_records']), 0, 'PASS'
UNION ALL
SELECT 'duplicate_user_id_groups', count(*) FILTER (silver_rows > 1), 'INFO' FROM customers
"""

RESTART_ALL_LAYERS = f"""
SELECT user_id, silver_rows, injection_timestamp, country, state, city,
       count(*) OVER (PARTITION BY country, state, city) AS geography_count
FROM {CURRENT_RECORDS}
"""
