"""DuckDB expressions and subqueries that the ``*_sql`` modules share.

The statements are written for clarity and not for speed, and they share no code with the jobs that they describe.
DuckDB reads only strict JSON, so they do not cover records with single quotes or text after the object.
"""

OLDEST_FIRST = "injection_timestamp NULLS FIRST, processing_timestamp, record_partition, record_offset"
NEWEST_FIRST = "injection_timestamp DESC NULLS LAST, processing_timestamp DESC, record_partition DESC, record_offset DESC"
NEWEST_RECORD_FIRST = (
    "injection_timestamp DESC NULLS LAST, record_partition DESC, record_offset DESC"
)

AGE_GROUP = """CASE WHEN age < 18 THEN 'Under 18' WHEN age < 26 THEN '18-25' WHEN age < 36 THEN '26-35'
                    WHEN age < 51 THEN '36-50' ELSE '51+' END"""
SCORE = "list_count([first_name, last_name, email, phone_number, country, city, age::VARCHAR])::INT"
QUALITY = f"""CASE WHEN {SCORE} < 3 THEN 'Poor' WHEN {SCORE} < 5 THEN 'Partially Complete'
                   WHEN {SCORE} < 7 THEN 'Mostly Complete' ELSE 'Complete' END"""
FULL_NAME = "concat_ws(' ', first_name, last_name)"
RAW_LATENCY = (
    "(floor(epoch(processing_timestamp)) - floor(epoch(injection_timestamp)))::BIGINT"
)
LATENCY = f"CASE WHEN {RAW_LATENCY} < 0 THEN 0 ELSE {RAW_LATENCY} END"
PROCESS_DATE = "make_timestamp(epoch_us(processing_timestamp))::DATE"
RECORD_DATE = "make_timestamp(epoch_us(injection_timestamp))::DATE"
BIRTH_DAY = r"""CASE WHEN regexp_matches(birth_date, '^\d{4}-\d\d-\d\d') AND birth_date NOT LIKE '0000%'
                     THEN try_cast(left(birth_date, 10) AS DATE) END"""

CUSTOMER_VIEW_COLUMNS = f"""
    user_id, gender, title, first_name, last_name, {FULL_NAME} AS full_name, email, street_info, city, state, country,
    postcode, latitude, longitude, timezone_offset, timezone_description, nationality, age, birth_date,
    registered_date, registered_age, phone_number, cell_number, id_name, id_value, picture_large, picture_medium,
    picture_thumbnail, injection_timestamp, processing_timestamp"""

DISTINCT_EVENTS = "(SELECT DISTINCT * FROM profile_events)"
CURRENT_EVENTS = f"""(
    SELECT *, {AGE_GROUP} AS age_group FROM profile_events
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_FIRST}) = 1
)"""

# Every topic record, with its value as JSON in `doc` if it is JSON, and its customer key if it has one.
PARSED_RECORDS = """(
    SELECT *, record_timestamp AS injection_timestamp, doc ->> '$.login.uuid' AS user_id
    FROM (SELECT *, try_cast(try(decode(record_value)) AS JSON) AS doc FROM topic_records)
)"""

# Every response, with its first result in `doc` if it is good.
PARSED_RESPONSES = """(
    SELECT *, CASE WHEN is_good THEN body -> '$.results[0]' END AS doc
    FROM (
        SELECT *, status_code IS NULL OR status_code BETWEEN 400 AND 599 AS request_failed,
               try_cast(response_body AS JSON) AS body,
               NOT request_failed AND coalesce(json_array_length(body, '$.results') > 0, false) AS is_good
        FROM api_responses
    )
)"""


def integer_at(path: str) -> str:
    """The 32-bit JSON integer at a path of ``doc``, or null."""
    return f"CASE WHEN json_type(doc, '{path}') LIKE '%BIGINT' THEN try_cast(doc ->> '{path}' AS INT) END"


PROFILE_FROM_DOC = f"""
    doc ->> '$.gender' AS gender, doc ->> '$.name.title' AS title, doc ->> '$.name.first' AS first_name,
    doc ->> '$.name.last' AS last_name,
    {integer_at("$.location.street.number")} || ', ' || (doc ->> '$.location.street.name') AS street_info,
    doc ->> '$.location.city' AS city, doc ->> '$.location.state' AS state, doc ->> '$.location.country' AS country,
    doc ->> '$.location.postcode' AS postcode,
    try_cast(doc ->> '$.location.coordinates.latitude' AS DOUBLE) AS latitude,
    try_cast(doc ->> '$.location.coordinates.longitude' AS DOUBLE) AS longitude,
    doc ->> '$.location.timezone.offset' AS timezone_offset,
    doc ->> '$.location.timezone.description' AS timezone_description,
    doc ->> '$.email' AS email, doc ->> '$.login.uuid' AS user_id,
    doc ->> '$.dob.date' AS birth_date, {integer_at("$.dob.age")} AS age,
    doc ->> '$.registered.date' AS registered_date, {integer_at("$.registered.age")} AS registered_age,
    doc ->> '$.phone' AS phone_number, doc ->> '$.cell' AS cell_number,
    doc ->> '$.id.name' AS id_name, doc ->> '$.id.value' AS id_value,
    doc ->> '$.picture.large' AS picture_large, doc ->> '$.picture.medium' AS picture_medium,
    doc ->> '$.picture.thumbnail' AS picture_thumbnail, doc ->> '$.nat' AS nationality"""

CLEANED_RECORDS = f"""(
    SELECT {PROFILE_FROM_DOC}, injection_timestamp, record_partition, record_offset
    FROM {PARSED_RECORDS} WHERE user_id IS NOT NULL
)"""
CURRENT_RECORDS = f"""(
    SELECT *, {AGE_GROUP} AS age_group, count(*) OVER (PARTITION BY user_id) AS silver_rows FROM {CLEANED_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {NEWEST_RECORD_FIRST}) = 1
)"""
