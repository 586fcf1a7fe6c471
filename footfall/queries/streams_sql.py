"""SQL for the final state of each streaming job after all input has been processed."""

from footfall.queries.graphs_sql import INCIDENT
from footfall.queries.ingestion_sql import REVIEW_LINES
from footfall.queries.inputs_sql import CHECKINS, trajectory_legs_cte

STREAM_REVIEW_FEED = f"""
WITH {REVIEW_LINES}
SELECT * EXCLUDE (line_no), line_no AS source_line, count(*) OVER review AS versions
FROM review_lines WINDOW review AS (PARTITION BY review_id)
QUALIFY line_no = max(line_no) OVER review
"""

STREAM_MONTHLY_COUNTS = """
SELECT last_day(date) AS month_end, count(*) AS reviews,
       count(DISTINCT review_id) AS distinct_reviews
FROM reviews WHERE date IS NOT NULL GROUP BY ALL
"""

STREAM_IMPOSSIBLE_TRAVEL = f"""
WITH {CHECKINS}, {trajectory_legs_cte("checkins")}
SELECT user_id, count(*) AS checkins, count(*) FILTER (km > 900 * hours) AS fast_legs,
       min(date) FILTER (km > 900 * hours) AS first_fast, count(*) > 300 AS is_bot
FROM legs GROUP BY user_id HAVING fast_legs > 0
"""

STREAM_RECENT_NEIGHBORS = f"""
WITH {INCIDENT}
SELECT node_type, node_id,
       (row_number() OVER (PARTITION BY node_type, node_id ORDER BY nth DESC))::INT AS rank,
       review_id, neighbor_id, date
FROM incident QUALIFY rank <= 5
"""

STREAM_BUSINESS_ELIGIBILITY = """
WITH activity AS (
    SELECT business_id, count(*) AS reviews, max(date) AS latest FROM reviews
    WHERE year(date) >= 2008 AND business_id IN (SELECT business_id FROM photos) GROUP BY ALL
)
SELECT *, latest >= max(latest) OVER () - INTERVAL 1 YEAR AS active,
       active AND reviews >= 20 AS eligible
FROM activity
"""
