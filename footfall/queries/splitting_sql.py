"""SQL for the splitting and encoding queries."""

from footfall.queries.curation_sql import stage_ctes
from footfall.queries.inputs_sql import CHECKINS, EDGES


def _temporal_split_ctes(source: str) -> str:
    return f"""
cut AS (
    SELECT * EXCLUDE (nth, n), if(nth <= floor(0.8::DOUBLE * n), 'train', 'test') AS split
    FROM (SELECT *, row_number() OVER (ORDER BY date, review_id) AS nth, count(*) OVER () AS n
          FROM {source})
    WHERE nth <= floor(0.8::DOUBLE * n) + floor(0.2::DOUBLE * n)
),
positives AS (SELECT * FROM cut WHERE split = 'train' AND stars >= 4),
late AS (
    SELECT * REPLACE (if(user_id IN (SELECT user_id FROM positives), 'test', 'cold') AS split)
    FROM cut WHERE split = 'test'
)"""


_TRIPLES = """
labelled AS (
    SELECT user_id, business_id, date, if(nth <= 7 * m // 8, 0, 1) AS turn
    FROM (SELECT *, row_number() OVER (ORDER BY date, review_id) AS nth, count(*) OVER () AS m
          FROM positives)
    WHERE nth <= 7 * m // 8 + m // 8
    UNION ALL SELECT user_id, business_id, date, 2 FROM late WHERE split = 'test'
),
triples AS (
    SELECT *, row_number() OVER (ORDER BY turn, date, user_id, business_id) AS nth
    FROM (SELECT *, count(*) AS frequency FROM labelled GROUP BY ALL)
),
firsts AS (
    SELECT *, min(nth) OVER (PARTITION BY user_id) AS user_first,
           min(nth) OVER (PARTITION BY business_id) AS business_first
    FROM triples
)
SELECT ['train', 'validation', 'test'][turn + 1] AS split,
       nth - min(nth) OVER (PARTITION BY turn) AS position,
       dense_rank() OVER (ORDER BY user_first) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY business_first) - 1 AS business_idx,
       frequency, user_id, business_id
FROM firsts
"""

SPLIT_CHECKINS = f"""
WITH {CHECKINS}, {_temporal_split_ctes("checkins")} SELECT * FROM positives UNION ALL SELECT * FROM late
"""

ENCODE_SPLIT_TRIPLES = (
    f"WITH {CHECKINS}, {_temporal_split_ctes('checkins')}, {_TRIPLES}"
)

RAW_TO_TRAINING_TRIPLES = (
    f"WITH {stage_ctes()}, {_temporal_split_ctes('stage7')}, {_TRIPLES}"
)

CHECKIN_KG_EXPORT = f"""
WITH {CHECKINS},
grouped AS (
    SELECT *, row_number() OVER (ORDER BY date, user_id, business_id) AS nth,
           (count(*) OVER ())::DOUBLE AS n
    FROM (SELECT user_id, business_id, date, count(*) AS frequency FROM checkins GROUP BY ALL)
),
cut AS (
    SELECT *, CASE WHEN nth <= floor(0.7 * n) THEN 'train'
                   WHEN nth <= floor(0.7 * n) + floor(0.1 * n) THEN 'validation'
                   WHEN nth <= floor(0.7 * n) + floor(0.1 * n) + floor(0.2 * n) THEN 'test'
              END AS split
    FROM grouped
),
kept AS (
    SELECT *, nth + if(split = 'validation', n, 0) AS turn FROM cut
    WHERE split IS NOT NULL AND user_id IN (SELECT user_id FROM cut WHERE split <> 'test')
),
firsts AS (
    SELECT *, min(turn) OVER (PARTITION BY user_id) AS user_first,
           min(turn) OVER (PARTITION BY business_id) AS business_first
    FROM kept
)
SELECT split, dense_rank() OVER (ORDER BY user_first) - 1 AS head, 0::BIGINT AS rel,
       dense_rank() OVER (ORDER BY business_first) - 1
           + (SELECT count(DISTINCT user_id) FROM kept) AS tail,
       user_id AS head_name,
       business_id || if(business_id IN (SELECT user_id FROM kept), '_poi', '') AS tail_name,
       date, frequency
FROM firsts
"""

TEMPORAL_EDGE_SPLIT = f"""
WITH {EDGES}
SELECT review_id, user_id, business_id, split, epoch(date)::BIGINT AS epoch_seconds,
       epoch(if(split = 'train', date, min(date) OVER (PARTITION BY split)))::BIGINT - 1
           AS visible_until
FROM edges
"""
