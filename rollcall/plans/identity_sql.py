"""Brute-force DuckDB SQL reference queries for the identity jobs."""

from rollcall.plans.common_sql import BIRTH_DAY, CURRENT_EVENTS

# DuckDB's edit distance counts bytes, so each character in a pair of names is first mapped to a single byte.
SIMILAR_CUSTOMERS = f"""
WITH people AS (
    SELECT user_id, {BIRTH_DAY} AS birth_day, nationality, first_name || ' ' || last_name AS name
    FROM {CURRENT_EVENTS} WHERE first_name <> '' AND last_name <> '' AND nationality <> ''
), pairs AS (
    SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, birth_day, nationality, a.name AS name_a, b.name AS name_b,
           array_to_string(list_distinct(regexp_extract_all(a.name || b.name, '(?s).')), '') AS letters,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes (code)) AS single_bytes
    FROM people a JOIN people b USING (birth_day, nationality) WHERE a.user_id < b.user_id
)
SELECT user_id_a, user_id_b, birth_day, nationality,
       levenshtein(translate(name_a, letters, single_bytes), translate(name_b, letters, single_bytes))::INT
           AS name_distance
FROM pairs WHERE name_distance <= 2
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE marks AS (
    SELECT * FROM (
        SELECT user_id,
               [translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')] AS mark
        FROM profile_events WHERE trim(email, ' ') <> ''
        UNION
        SELECT user_id, [id_name, id_value] FROM profile_events WHERE id_name <> '' AND id_value <> ''
    )
    WHERE user_id <> '' QUALIFY count(*) OVER (PARTITION BY mark) <= 50
), links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM marks a JOIN marks b USING (mark)
), reach AS (
    SELECT user_id, user_id AS reached FROM profile_events WHERE user_id <> ''
    UNION
    SELECT user_id, there FROM reach JOIN links ON reached = here
)
SELECT user_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY user_id
"""
