"""SQL for the ingestion queries."""

from footfall.queries.inputs_sql import map_to_json_sql

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject these with a regex.
# Blank out string literals first to avoid false matches.
JSON_OBJECTS = r"""
objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') AND NOT regexp_matches(
                       regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
                   THEN line END::JSON AS doc
    FROM feed_lines
)"""


def _string_field_sql(field: str) -> str:
    return f"if(json_type(doc, '$.{field}') = 'VARCHAR', doc->>'$.{field}', NULL)"


def _numeric_field_sql(field: str, sql_type: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    cast_expr = f"try_cast(doc->>'$.{field}' AS {sql_type})"
    return f"if(json_type(doc, '$.{field}') IN ({json_types}), {cast_expr}, NULL) AS {field}"


def _map_field_sql(field: str) -> str:
    cast_expr = f"try_cast(doc->'$.{field}' AS MAP(VARCHAR, VARCHAR))"
    return f"if(json_type(doc, '$.{field}') = 'OBJECT', {cast_expr}, NULL) AS {field}"


REVIEW_LINES = rf"""{JSON_OBJECTS},
review_lines AS (
    SELECT * FROM (
        SELECT line_no, {_string_field_sql("review_id")} AS review_id, {_string_field_sql("user_id")} AS user_id,
               {_string_field_sql("business_id")} AS business_id, {_numeric_field_sql("stars", "DOUBLE")},
               {_numeric_field_sql("useful", "BIGINT")}, {_numeric_field_sql("funny", "BIGINT")},
               {_numeric_field_sql("cool", "BIGINT")}, {_string_field_sql("text")} AS text,
               try_strptime(regexp_extract({_string_field_sql("date")}, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                            '%Y-%m-%d %H:%M:%S') AS date
        FROM objects WHERE feed = 'review'
    ) WHERE review_id IS NOT NULL AND business_id IS NOT NULL
)"""

MERGED_REVIEWS = f"""{REVIEW_LINES},
merged_reviews AS (
    SELECT * FROM (
        SELECT *, NULL::BIGINT AS source_line FROM reviews
        UNION ALL SELECT * EXCLUDE (line_no), line_no FROM review_lines
    ) QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY source_line DESC NULLS LAST) = 1
)"""

INGEST_REVIEW_LINES = f"""
WITH {REVIEW_LINES} SELECT *, epoch(date)::BIGINT AS epoch_seconds FROM review_lines
"""

QUARANTINE_JSON_LINES = f"""
WITH {JSON_OBJECTS}
SELECT line_no, feed, line, if(doc IS NULL, 'malformed', 'missing_key') AS reason
FROM objects
WHERE CASE feed WHEN 'review' THEN {_string_field_sql("review_id")} || {_string_field_sql("business_id")}
                WHEN 'business' THEN {_string_field_sql("business_id")}
                WHEN 'user' THEN {_string_field_sql("user_id")}
                WHEN 'photo' THEN {_string_field_sql("photo_id")}
                ELSE '' END IS NULL
"""

INGEST_VISIT_LINES = r"""
WITH tokens AS (
    SELECT line_no, [if(regexp_full_match(t, '[+-]?[0-9]+'), try_cast(t AS BIGINT), NULL)
                     FOR t IN regexp_extract_all(line, '[^[:space:]]+')] AS v
    FROM feed_lines WHERE feed = 'visit'
)
SELECT line_no, len(v) = 3 AND list_count(v) = 3 AS accepted, if(accepted, v[1], NULL) AS user_id,
       if(accepted, v[2], NULL) AS item_id, if(accepted, v[3], NULL) AS frequency
FROM tokens
"""

SHARD_JSON_LINES = f"""
WITH {JSON_OBJECTS},
records AS (
    SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS position,
           count(*) OVER () // 8 AS size
    FROM objects WHERE feed = 'user' AND doc IS NOT NULL
)
SELECT line_no, position, if(position >= 7 * size, 8, position // size + 1)::INT AS shard
FROM records
"""

UPSERT_REVIEW_FEED = f"WITH {MERGED_REVIEWS} SELECT * FROM merged_reviews"

UPSERT_BUSINESS_FEED = f"""
WITH {JSON_OBJECTS},
versions AS (
    SELECT *, NULL::BIGINT AS source_line FROM businesses
    UNION ALL
    SELECT {_string_field_sql("business_id")}, {_string_field_sql("name")}, {_string_field_sql("city")}, {_string_field_sql("state")},
           {_string_field_sql("postal_code")}, {_numeric_field_sql("latitude", "DOUBLE")},
           {_numeric_field_sql("longitude", "DOUBLE")}, {_numeric_field_sql("stars", "DOUBLE")},
           {_numeric_field_sql("review_count", "BIGINT")}, {_numeric_field_sql("is_open", "INT")}, {_map_field_sql("attributes")},
           {_string_field_sql("categories")}, {_map_field_sql("hours")}, line_no
    FROM objects WHERE feed = 'business'
)
SELECT * REPLACE ({map_to_json_sql("attributes")}, {map_to_json_sql("hours")})
FROM versions WHERE business_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY source_line DESC NULLS LAST) = 1
"""

REVIEW_TEXT_CSV_EXPORT = """
SELECT review_id, user_id, business_id, nullif(text, '') AS text, stars,
       useful + funny + cool AS reactions
FROM reviews
"""
