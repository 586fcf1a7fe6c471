"""SQL equivalents of the curation queries, with the filters applied stage by stage."""

from footfall.queries.ingestion_sql import MERGED_REVIEWS
from footfall.queries.inputs_sql import (
    CHECKINS,
    COMPLIMENTS,
    map_to_json_sql,
    trajectory_legs_cte,
)

_COLUMNS = "review_id, user_id, business_id, stars, date"


def stage_ctes(source: str = "reviews", prefix: str = "stage") -> str:
    """Build CTEs ``<prefix>0`` to ``<prefix>7`` with the rows of ``source`` after 0 to 7 stages."""
    return f"""
{prefix}0 AS (SELECT {_COLUMNS} FROM {source}),
{prefix}1 AS (SELECT * FROM {prefix}0 WHERE business_id IN (SELECT business_id FROM photos)),
{prefix}2 AS (SELECT * FROM {prefix}1 WHERE year(date) > 2007),
{prefix}3 AS (
    SELECT * FROM {prefix}2
    QUALIFY max(date) OVER (PARTITION BY business_id) >= max(date) OVER () - INTERVAL 1 YEAR
),
{prefix}4 AS (SELECT * FROM {prefix}3 QUALIFY count(*) OVER (PARTITION BY business_id) >= 20),
{prefix}5 AS (SELECT * FROM {prefix}4 QUALIFY user_id IS NULL OR count(*) OVER (PARTITION BY user_id) >= 20),
{trajectory_legs_cte(f"{prefix}5", f"{prefix}_legs")},
{prefix}6 AS (
    SELECT * FROM {prefix}5 ANTI JOIN (
        SELECT user_id FROM {prefix}_legs GROUP BY user_id
        HAVING count(*) > 300 AND bool_or(km > 900 * hours)
    ) USING (user_id)
),
{prefix}7 AS (SELECT * FROM {prefix}6 WHERE user_id IN (SELECT user_id FROM users))"""


_STAGE_ROWS = " UNION ALL ".join(
    f"SELECT {n} AS stage, * FROM stage{n}" for n in range(8)
)

CURATE_CHECKINS = f"WITH {stage_ctes()} SELECT * FROM stage7"

CURATION_FUNNEL = f"""
WITH {stage_ctes()},
staged AS ({_STAGE_ROWS}),
sizes AS (
    SELECT stage, count(review_id) AS reviews, count(DISTINCT user_id) AS users,
           count(DISTINCT business_id) AS businesses
    FROM range(8) numbers(stage) LEFT JOIN staged USING (stage) GROUP BY stage
),
lengths AS (
    SELECT stage, avg(n) AS mean_length, max(n) AS max_length, min(n) AS min_length
    FROM (SELECT stage, count(*) AS n FROM staged WHERE user_id IS NOT NULL GROUP BY stage, user_id)
    GROUP BY stage
),
totals AS (SELECT * FROM sizes LEFT JOIN lengths USING (stage))
SELECT a.stage::INT AS stage, b.reviews AS reviews_before, a.reviews AS reviews_after,
       b.users AS users_before, a.users AS users_after,
       b.businesses AS businesses_before, a.businesses AS businesses_after,
       100 * a.reviews / nullif(b.reviews, 0) AS reviews_pct,
       100 * a.users / nullif(b.users, 0) AS users_pct,
       100 * a.businesses / nullif(b.businesses, 0) AS businesses_pct,
       b.mean_length AS mean_length_before, a.mean_length AS mean_length_after,
       a.max_length, a.min_length
FROM totals a JOIN totals b ON a.stage = b.stage + 1
"""

CURATION_VERDICTS = f"""
WITH {stage_ctes()},
passed AS (SELECT review_id, max(stage) AS stages_passed FROM ({_STAGE_ROWS}) GROUP BY review_id)
SELECT review_id, user_id, business_id, stages_passed FROM reviews JOIN passed USING (review_id)
"""

CURATED_BUSINESSES = f"""
WITH {stage_ctes()}
SELECT * REPLACE ({map_to_json_sql("attributes")}, {map_to_json_sql("hours")}),
       (SELECT list(photo_id ORDER BY photo_id) FROM photos p
        WHERE p.business_id = b.business_id) AS photo_ids
FROM businesses b WHERE business_id IN (SELECT business_id FROM stage7)
"""

CURATED_PHOTOS = f"""
WITH {stage_ctes()} SELECT * FROM photos WHERE business_id IN (SELECT business_id FROM stage7)
"""

CURATED_USERS = f"""
WITH {stage_ctes()},
survivors AS (SELECT * FROM users WHERE user_id IN (SELECT user_id FROM stage7)),
entries AS (
    SELECT user_id, unnest(string_split(friends, ', ')) AS friend,
           generate_subscripts(string_split(friends, ', '), 1) AS place
    FROM survivors
),
kept AS (
    SELECT user_id, string_agg(friend, ', ' ORDER BY place) AS kept
    FROM entries WHERE friend IN (SELECT user_id FROM survivors) GROUP BY user_id
)
SELECT user_id, name, review_count, yelping_since, useful + funny + cool AS reactions, elite,
       coalesce(kept.kept, '') AS friends, fans, average_stars, {COMPLIMENTS} AS compliments
FROM survivors LEFT JOIN kept USING (user_id)
"""

FRIEND_COUNT_STATS = f"""
WITH lists AS (
    SELECT coalesce(u.friends, '') AS old, c.friends AS new
    FROM ({CURATED_USERS}) c JOIN users u USING (user_id)
)
SELECT count(*) AS users,
       avg(len(string_split(old, ', '))) AS legacy_mean_before,
       avg(len(string_split(new, ', '))) AS legacy_mean_after,
       avg(if(old IN ('', 'None'), 0, len(string_split(old, ', ')))) AS true_mean_before,
       avg(if(new IN ('', 'None'), 0, len(string_split(new, ', ')))) AS true_mean_after
FROM lists
"""

CURATION_REFRESH = f"""
WITH {MERGED_REVIEWS},
{stage_ctes("(SELECT DISTINCT * FROM reviews)", "old")},
{stage_ctes("merged_reviews", "new")}
SELECT *, if(review_id IN (SELECT review_id FROM old7), 'updated', 'added') AS change
FROM (SELECT * FROM new7 EXCEPT SELECT * FROM old7)
UNION ALL SELECT *, 'removed' FROM old7 ANTI JOIN new7 USING (review_id)
"""

DROP_CLOSED_BUSINESSES = f"""
SELECT {_COLUMNS} FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses WHERE is_open = 0)
"""

ACTIVE_BUSINESS_REVIEWS = f"""
SELECT {_COLUMNS} FROM reviews
QUALIFY max(date) OVER (PARTITION BY business_id) >= max(date) OVER () - INTERVAL 1 YEAR
"""

DROP_BOT_REVIEWS = f"""
WITH {CHECKINS}, {trajectory_legs_cte("checkins")},
bots AS (
    SELECT user_id FROM reviews GROUP BY user_id HAVING count(*) > 300
    INTERSECT SELECT user_id FROM legs WHERE km > 900 * hours
)
SELECT {_COLUMNS} FROM reviews ANTI JOIN bots USING (user_id)
"""

SUPPORTED_REVIEWS = f"""
SELECT *
FROM (SELECT {_COLUMNS} FROM reviews QUALIFY count(*) OVER (PARTITION BY business_id) >= 20)
QUALIFY user_id IS NULL OR count(*) OVER (PARTITION BY user_id) >= 20
"""

SUPPORT_CORE = f"""
WITH RECURSIVE peeled AS (
    SELECT {_COLUMNS}, false AS settled FROM reviews WHERE user_id IS NOT NULL
    UNION ALL
    SELECT {_COLUMNS}, all_strong FROM (
        SELECT *, bool_and(strong) OVER () AS all_strong FROM (
            SELECT *, count(*) OVER (PARTITION BY user_id) >= 20
                      AND count(*) OVER (PARTITION BY business_id) >= 20 AS strong
            FROM peeled WHERE NOT settled
        )
    ) WHERE strong
)
SELECT {_COLUMNS} FROM peeled WHERE settled
"""
