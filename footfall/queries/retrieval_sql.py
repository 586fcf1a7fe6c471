"""SQL for the retrieval, metric and loss queries, using brute-force scoring of every pair."""

_USER_VECTORS = """
user_vectors AS (SELECT node_id AS user_id, vec FROM node_vectors WHERE kind = 'user')"""

_SCORES = f"""{_USER_VECTORS},
known AS (SELECT DISTINCT user_id, item_id FROM visits WHERE split IN ('train', 'validation')),
scores AS (
    SELECT pairs.*, known.user_id IS NOT NULL AS seen
    FROM (SELECT user_id, item_id, list_inner_product(u.vec, i.vec) AS score
          FROM user_vectors u, item_vectors i) pairs
    LEFT JOIN known USING (user_id, item_id)
)"""

_RECOMMENDATIONS = f"""{_SCORES},
lists AS (
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS rank,
           item_id, score
    FROM scores WHERE NOT seen QUALIFY rank <= 20
)"""

_HITS = f"""{_RECOMMENDATIONS},
truth AS (SELECT * FROM visits WHERE split = 'test'),
found AS (
    SELECT user_id, rank AS r, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS c
    FROM lists SEMI JOIN truth USING (user_id, item_id)
),
hits AS (
    SELECT sizes.user_id, k, t, count(r) AS h, min(r) AS first, coalesce(sum(c / r), 0) AS s,
           coalesce(sum(1 / log2(r + 1)), 0) AS dcg, sum(1 / log2(c + 1)) AS ideal
    FROM (SELECT user_id, count(*) AS t, unnest([1, 5, 10, 20]) AS k
          FROM truth GROUP BY user_id) sizes
    LEFT JOIN found ON found.user_id = sizes.user_id AND r <= k
    GROUP BY ALL
)"""

_NEGATIVE_SAMPLES = f"""{_USER_VECTORS},
ring AS (
    SELECT *, row_number() OVER (ORDER BY item_id) - 1 AS place, count(*) OVER () AS size
    FROM item_vectors
),
draws AS (
    SELECT line_no, split, draw, list_inner_product(u.vec, other.vec) AS score
    FROM (SELECT *, unnest([0, 1, 2]) AS draw FROM visits)
    JOIN user_vectors u USING (user_id) JOIN ring own USING (item_id)
    JOIN ring other ON other.place = (own.place + draw) % own.size
)"""

LABELS = """
labels AS (
    SELECT user_id, item_id, max(if(split = 'validation', 4, 1))::DOUBLE AS y
    FROM (SELECT * FROM visits WHERE split IN ('train', 'validation')
          QUALIFY row_number() OVER (PARTITION BY user_id, split ORDER BY line_no) <= 700)
    GROUP BY ALL
)"""

SCORE_VISITS = f"""
WITH {_USER_VECTORS}
SELECT line_no, user_id, item_id, list_inner_product(u.vec, i.vec) AS score,
       score / greatest(sqrt(list_inner_product(u.vec, u.vec)), 1e-5)
             / greatest(sqrt(list_inner_product(i.vec, i.vec)), 1e-5) AS cosine
FROM visits LEFT JOIN user_vectors u USING (user_id) LEFT JOIN item_vectors i USING (item_id)
"""

TOP_K_UNSEEN = f"WITH {_RECOMMENDATIONS} SELECT * FROM lists"

SEEN_ITEM_POLICIES = f"""
WITH {_SCORES},
candidates AS (
    SELECT 'drop' AS policy, * FROM scores WHERE NOT seen
    UNION ALL SELECT 'zero', * REPLACE (if(seen, 0, score) AS score) FROM scores
    UNION ALL SELECT 'keep', * FROM scores
)
SELECT policy, user_id,
       (row_number() OVER (PARTITION BY policy, user_id ORDER BY score DESC, item_id))::INT AS rank,
       item_id, score, seen
FROM candidates QUALIFY rank <= 20
"""

RANKING_METRICS_PER_USER = f"""
WITH {_HITS}
SELECT user_id, k, h::INT AS hits, h / k AS precision_at_k, h / t AS recall_at_k, s / k AS ap_at_k,
       coalesce(dcg / ideal, 0) AS ndcg_at_k
FROM hits
"""

RANKING_METRIC_VARIANTS = f"""
WITH {_HITS}
SELECT user_id, s / greatest(h, 1) AS ap_by_hits,
       dcg / list_sum([1 / log2(i + 2) FOR i IN range(least(k, t))]) AS ndcg_capped,
       dcg / list_sum([1 / log2(i + 2) FOR i IN range(t)]) AS ndcg_full,
       coalesce(1 / first, 0) AS reciprocal_rank
FROM hits WHERE k = 20
"""

LINK_PREDICTION_REPORT = f"""
WITH {_HITS}
SELECT count(*) AS users, avg(h / k) AS precision_at_k, avg(h / t) AS recall_at_k,
       avg(s / least(k, t)) AS map_at_k
FROM hits WHERE k = 20
"""

LINK_LOG_LOSS = f"""
WITH {_NEGATIVE_SAMPLES}
SELECT split, count(*) AS examples, avg(ln(1 + exp(score)) - if(draw = 0, score, 0)) AS log_loss
FROM draws GROUP BY split
"""

PAIRWISE_LOSSES = f"""
WITH {_NEGATIVE_SAMPLES}
SELECT split, count(*) AS pairs, avg(-ln(1e-7 + 1 / (1 + exp(-x)))) AS bpr_loss,
       avg(greatest(0, 1 - x)) AS margin_loss
FROM (SELECT split, sum(if(draw = 0, score, -score)) AS x FROM draws WHERE draw < 2
      GROUP BY split, line_no)
GROUP BY split
"""

SOFT_TARGET_LOSS = f"""
WITH {_SCORES}, {LABELS}
SELECT user_id,
       sum((coalesce(y, 0) * 0.97
            + (1 - coalesce(y, 0)) * 0.03 / (SELECT count(*) FROM item_vectors))
           * ln(1 + exp(-tanh(score)))) AS loss
FROM scores LEFT JOIN labels USING (user_id, item_id) GROUP BY user_id
"""

INDEXED_TOP_K_UNSEEN = TOP_K_UNSEEN
