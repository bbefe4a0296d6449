"""DuckDB reference queries for the dashboard reports."""

from rollcall.plans.common_sql import CURRENT_EVENTS, QUALITY, SCORE

DEMOGRAPHIC_CUBE = f"""
SELECT grouping(gender, age_group, nationality)::INT AS rolled_up, gender, age_group, nationality,
       count(*) AS customer_count
FROM {CURRENT_EVENTS} GROUP BY CUBE (gender, age_group, nationality) HAVING customer_count > 0
"""

GEOGRAPHY_ROLLUP = f"""
WITH customers AS {CURRENT_EVENTS}
SELECT 'city' AS geo_level, country, state, city, count(*) AS customer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country, state) AS parent_share
FROM customers GROUP BY country, state, city
UNION ALL
SELECT 'state', country, state, NULL, count(*), count(*) / sum(count(*)) OVER (PARTITION BY country)
FROM customers GROUP BY country, state
UNION ALL
SELECT 'country', country, NULL, NULL, count(*), count(*) / sum(count(*)) OVER () FROM customers GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), NULL FROM customers
"""

TOP_CITIES = f"""
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, state NULLS FIRST, city)::INT AS city_rank,
       state, city, count(*) AS customer_count, count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
FROM {CURRENT_EVENTS} WHERE country IS NOT NULL AND city IS NOT NULL
GROUP BY country, state, city QUALIFY city_rank <= 5
"""

QUALITY_BY_COUNTRY = f"""
SELECT country, count(*) AS customer_count, count(*) FILTER (score = 7) AS complete_count,
       count(*) FILTER (score IN (5, 6)) AS mostly_complete_count,
       count(*) FILTER (score IN (3, 4)) AS partially_complete_count,
       count(*) FILTER (score < 3) AS poor_count, avg(score) AS mean_score
FROM (SELECT country, {SCORE} AS score FROM {CURRENT_EVENTS}) GROUP BY country
"""

FIELD_COMPLETENESS = f"""
WITH fields AS (
    SELECT * EXCLUDE (user_id, age_group, injection_timestamp, processing_timestamp, record_partition, record_offset)
    FROM {CURRENT_EVENTS}
), figures AS (
    SELECT struct_pack(
        null_count := count(*) - count(COLUMNS(*)),
        blank_count := count(CASE WHEN trim(COLUMNS(*)::VARCHAR, ' ') = '' THEN 1 END),
        distinct_count := count(DISTINCT COLUMNS(*)),
        fill_rate := count(COLUMNS(*)) / nullif(count(*), 0)
    )
    FROM fields
)
SELECT field_name, figure.* FROM figures UNPIVOT (figure FOR field_name IN (COLUMNS(*)))
"""

REVIEW_SAMPLE = f"""
SELECT user_id, country, profile_quality, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 10) AS weight
FROM (SELECT user_id, country, {QUALITY} AS profile_quality FROM {CURRENT_EVENTS})
WINDOW stratum AS (PARTITION BY country, profile_quality)
QUALIFY row_number() OVER (stratum ORDER BY sha256(user_id)) <= 10
"""
