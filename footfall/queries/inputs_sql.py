"""Common table expressions (CTEs) shared across SQL queries."""

CHECKINS = """
checkins AS (
    SELECT review_id, user_id, business_id, stars, date FROM reviews
    WHERE user_id IS NOT NULL AND date IS NOT NULL
)"""

EDGES = f"""{CHECKINS},
edges AS (
    SELECT *, if(row_number() OVER (ORDER BY date, review_id)
                 <= floor(0.8::DOUBLE * count(*) OVER ()), 'train', 'test') AS split
    FROM checkins WHERE stars >= 4
)"""

COVISITATION_LINKS = """
seen AS (SELECT DISTINCT user_id, item_id FROM visits WHERE split IN ('train', 'validation')),
links AS (
    SELECT DISTINCT a.item_id AS src, b.item_id AS dst FROM seen a JOIN seen b USING (user_id)
),
degrees AS (SELECT src AS item_id, count(*) AS degree FROM links GROUP BY src)"""

COMPLIMENTS = """compliment_hot + compliment_more + compliment_profile + compliment_cute
    + compliment_list + compliment_note + compliment_plain + compliment_cool + compliment_funny
    + compliment_writer + compliment_photos"""


def map_to_json_sql(column: str) -> str:
    """Build a SQL expression that serialises a map column as compact JSON with sorted keys."""
    return f"to_json(map_from_entries(list_sort(map_entries({column}))))::VARCHAR AS {column}"


def trajectory_legs_cte(source: str, name: str = "legs") -> str:
    """Build a CTE that adds per-user trajectory columns to ``source``.

    Each row gets its position, plus the haversine distance (km) and hours since the previous row.
    """
    return f"""
{name} AS (
    SELECT * EXCLUDE (a), 2 * 6371 * atan2(sqrt(a), sqrt(greatest(1 - a, 0))) AS km
    FROM (
        SELECT c.*, row_number() OVER path - 1 AS position,
               date_diff('second', lag(date) OVER path, date) / 3600 AS hours,
               pow(sin(radians(latitude - lag(latitude) OVER path) / 2), 2)
               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER path))
               * pow(sin(radians(longitude - lag(longitude) OVER path) / 2), 2) AS a
        FROM {source} c LEFT JOIN businesses USING (business_id)
        WINDOW path AS (PARTITION BY user_id ORDER BY date, review_id)
    )
)"""
