"""DuckDB reference queries for the monitoring jobs, including exact values for validating approximate metrics."""

from rollcall.plans.common_sql import (
    DISTINCT_EVENTS,
    LATENCY,
    PARSED_RECORDS,
    PROCESS_DATE,
    RAW_LATENCY,
    RECORD_DATE,
)

HOURLY_LATENCY = f"""
SELECT hour_start, n AS event_count, clamped_count, list_avg(ascending) AS mean_latency,
       ascending[(50 * n + 99) // 100] AS p50_latency, ascending[(95 * n + 99) // 100] AS p95_latency,
       ascending[(99 * n + 99) // 100] AS p99_latency, ascending[n] AS max_latency
FROM (
    SELECT to_timestamp(floor(epoch(processing_timestamp) / 3600) * 3600) AS hour_start, count(*) AS n,
           count(*) FILTER ({RAW_LATENCY} < 0) AS clamped_count, list_sort(list({LATENCY})) AS ascending
    FROM {DISTINCT_EVENTS} WHERE injection_timestamp IS NOT NULL GROUP BY 1
)
"""

BATCH_THROUGHPUT = """
SELECT processing_timestamp, count(*) AS row_count, count(DISTINCT user_id) AS customer_count,
       count(DISTINCT user_id) FILTER (processing_timestamp = debut) AS new_customers,
       sum(new_customers) OVER batches::BIGINT AS known_customers,
       (epoch_us(processing_timestamp) - epoch_us(lag(processing_timestamp) OVER batches)) / 1e6 AS pause_seconds,
       row_count / pause_seconds AS rows_per_second
FROM (SELECT *, min(processing_timestamp) OVER (PARTITION BY user_id) AS debut FROM profile_events)
GROUP BY processing_timestamp WINDOW batches AS (ORDER BY processing_timestamp)
"""

LATENCY_ALERTS = f"""
SELECT *, CASE WHEN count(*) OVER week >= 3 THEN median(p95_latency::DOUBLE) OVER week END AS baseline,
       (p95_latency > 2 * baseline) IS TRUE AS alert
FROM (
    SELECT {PROCESS_DATE} AS process_date, count(*) AS event_count,
           list_sort(list({LATENCY}))[(95 * count(*) + 99) // 100] AS p95_latency
    FROM {DISTINCT_EVENTS} WHERE injection_timestamp IS NOT NULL GROUP BY 1
)
WINDOW week AS (ORDER BY process_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

QUALITY_ALERTS = f"""
SELECT *, null_count / event_count AS null_rate,
       sum(null_count) OVER week / sum(event_count) OVER week AS baseline_rate,
       (null_count >= 10 AND null_count * sum(event_count) OVER week > 2 * event_count * sum(null_count) OVER week)
           IS TRUE AS alert
FROM (
    SELECT {PROCESS_DATE} AS process_date, field_name, count(*) AS event_count, count(*) - count(value) AS null_count
    FROM (SELECT * REPLACE (age::VARCHAR AS age) FROM {DISTINCT_EVENTS})
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (first_name, last_name, email, phone_number, country, city, age))
    GROUP BY 1, 2
)
WINDOW week AS (
    PARTITION BY field_name ORDER BY process_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
"""

STREAM_INGEST_WINDOWS = f"""
SELECT to_timestamp(opens) AS window_start, to_timestamp(opens + 3600) AS window_end, count(*) AS record_count,
       count(*) - count(user_id) AS rejected_count, rejected_count / record_count AS rejected_share,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM (
    SELECT *, (floor(epoch(record_timestamp) / 900) - unnest([0, 1, 2, 3])) * 900 AS opens
    FROM {PARSED_RECORDS} WHERE record_timestamp IS NOT NULL
)
GROUP BY opens
"""

STREAM_UPDATE_SESSIONS = """
WITH gaps AS (
    SELECT user_id, injection_timestamp,
           epoch_us(injection_timestamp)
           - epoch_us(lag(injection_timestamp) OVER (PARTITION BY user_id ORDER BY injection_timestamp)) AS gap
    FROM profile_events WHERE injection_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY injection_timestamp) AS burst
    FROM gaps
)
SELECT user_id, min(injection_timestamp) AS first_event, max(injection_timestamp) AS last_event, count(*) AS event_count
FROM numbered GROUP BY user_id, burst
"""

EXACT_ACTIVE_CUSTOMERS = f"""
WITH dated AS (SELECT user_id, {RECORD_DATE} AS day FROM profile_events WHERE injection_timestamp IS NOT NULL)
SELECT event_date, count(*) FILTER (day = event_date) AS event_count,
       count(DISTINCT user_id) FILTER (day = event_date) AS daily_customers,
       count(DISTINCT user_id) FILTER (day >= event_date - 6) AS weekly_customers,
       count(DISTINCT user_id) AS total_customers
FROM (SELECT DISTINCT day AS event_date FROM dated) JOIN dated ON day <= event_date GROUP BY event_date
"""

SORTED_LATENCIES_BY_PARTITION = f"""
SELECT record_partition, list_sort(list({LATENCY})) AS latencies
FROM profile_events WHERE injection_timestamp IS NOT NULL GROUP BY record_partition
"""

ROWS_BY_CUSTOMER = (
    "SELECT user_id, count(*) AS row_count FROM profile_events GROUP BY user_id"
)
