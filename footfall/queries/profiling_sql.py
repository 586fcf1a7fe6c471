"""SQL for the profiling queries."""

from footfall.queries.inputs_sql import (
    CHECKINS,
    COMPLIMENTS,
    map_to_json_sql,
    trajectory_legs_cte,
)

DATASET_PROFILE = f"""
WITH {CHECKINS}
SELECT count(*) AS checkins, count(DISTINCT user_id) AS users,
       count(DISTINCT business_id) AS businesses, count(DISTINCT (user_id, business_id)) AS pairs,
       1 - pairs / nullif(users * businesses, 0) AS sparsity,
       min(date) AS oldest, max(date) AS latest
FROM checkins
"""

ACTIVITY_HISTOGRAM = """
WITH sizes AS (SELECT count(*) AS n FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT review_count, count(n) AS users
FROM range(299) bins(review_count) LEFT JOIN sizes ON review_count = if(n = 299, 298, n)
WHERE review_count >= (SELECT min(n) FROM sizes)
GROUP BY review_count
"""

MONTHLY_COUNTS = """
WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS month_end
    FROM reviews
)
SELECT month_end, count(date) AS reviews
FROM months LEFT JOIN reviews ON month_end = last_day(date) GROUP BY month_end
"""

PAIR_HISTORY = f"""
WITH {CHECKINS}
SELECT user_id, business_id, list(review_id ORDER BY date, review_id) AS review_ids,
       list(date ORDER BY date) AS dates
FROM checkins GROUP BY ALL
"""

PAIR_HISTORY_PAGES = f"""
WITH {CHECKINS},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id, business_id ORDER BY date, review_id) - 1)
              // 100 AS page
    FROM checkins
)
SELECT user_id, business_id, page, list(review_id ORDER BY date, review_id) AS review_ids,
       list(date ORDER BY date) AS dates
FROM paged GROUP BY ALL
"""

ORPHAN_KEYS = """
SELECT source, missing_id, count(*) AS row_count FROM (
    SELECT 'reviews.user_id' AS source, user_id AS missing_id
    FROM reviews ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT 'reviews.business_id', business_id FROM reviews ANTI JOIN businesses USING (business_id)
    UNION ALL
    SELECT 'photos.business_id', business_id FROM photos ANTI JOIN businesses USING (business_id)
) WHERE missing_id IS NOT NULL GROUP BY ALL
"""

DENORMALIZE_REVIEWS = f"""
SELECT review_id, r.user_id, r.business_id, r.stars, date, b.name AS business_name, city, state,
       postal_code, latitude, longitude, b.stars AS business_stars,
       b.review_count AS business_review_count, {map_to_json_sql("attributes")}, categories,
       {map_to_json_sql("hours")}, u.name AS user_name, u.review_count AS user_review_count,
       yelping_since, u.useful + u.funny + u.cool AS user_reactions, elite, friends, fans,
       average_stars, {COMPLIMENTS} AS user_compliments
FROM reviews r LEFT JOIN businesses b USING (business_id) LEFT JOIN users u USING (user_id)
"""

FRIEND_EDGES = """
SELECT * FROM (
    SELECT user_id, (generate_subscripts(string_split(friends, ', '), 1) - 1)::INT AS place,
           unnest(string_split(friends, ', ')) AS friend_id
    FROM users
) WHERE friend_id IN (SELECT user_id FROM users)
"""

USER_TIMELINES = f"""
WITH {CHECKINS}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY date, review_id) - 1 AS position,
       review_id, business_id, c.stars, date, name, city, state, postal_code, latitude, longitude,
       b.stars AS business_stars, review_count, {map_to_json_sql("attributes")}, categories,
       {map_to_json_sql("hours")}
FROM checkins c LEFT JOIN businesses b USING (business_id)
"""

TRAJECTORY_LEGS = f"""
WITH {CHECKINS}, {trajectory_legs_cte("checkins")}
SELECT user_id, position, review_id, business_id, date, km, hours, km / nullif(hours, 0) AS kmh,
       coalesce(km > 900 * hours, false) AS too_fast
FROM legs
"""

SPEED_VIOLATIONS = f"""
WITH {CHECKINS}, {trajectory_legs_cte("checkins")}
SELECT user_id, count(*) AS checkins,
       count(*) FILTER (km > 900 * hours) / count(*) AS airplane_share,
       count(*) FILTER (km > 400 * hours) / count(*) AS train_share,
       count(*) > 300 AND airplane_share > 0 AS is_bot
FROM legs GROUP BY user_id
"""
