"""SQL for the graph and feature queries."""

from footfall.queries.inputs_sql import CHECKINS, EDGES, COVISITATION_LINKS

_NODES = f"""{CHECKINS},
nodes AS (
    SELECT node_type, node_id,
           row_number() OVER (PARTITION BY node_type ORDER BY min((date, review_id))) - 1 AS idx,
           count(*) OVER (PARTITION BY node_type) AS feature_size,
           count(*) FILTER (stars >= 4) AS degree
    FROM (SELECT 'user' AS node_type, user_id AS node_id, * FROM checkins
          UNION ALL SELECT 'business', business_id, * FROM checkins)
    GROUP BY node_type, node_id
)"""

INCIDENT = f"""{EDGES},
incident AS (
    SELECT *, row_number() OVER (PARTITION BY node_type, node_id ORDER BY date, review_id) AS nth
    FROM (SELECT 'user' AS node_type, user_id AS node_id, 'business' AS neighbor_type,
                 business_id AS neighbor_id, review_id, date, split FROM edges
          UNION ALL
          SELECT 'business', business_id, 'user', user_id, review_id, date, split FROM edges)
)"""

_SEED_ROOTS = """
new0 AS (
    SELECT DISTINCT review_id AS root_id, node_type AS root_type, date AS horizon,
           node_type, node_id
    FROM incident WHERE split = 'train'
)"""


def _hop_ctes(hop: int) -> str:
    """Build CTEs for the edges selected at ``hop`` and the unvisited nodes they reach."""
    exclude_visited = " ".join(
        f"EXCEPT SELECT * FROM new{prev_hop}" for prev_hop in range(hop)
    )
    return f"""
picks{hop} AS (
    SELECT root_type, root_id, horizon, {hop} AS hop, (newest - i.nth + 1)::INT AS rank, i.*
    FROM (
        SELECT p.*, m.nth AS newest, unnest(range(m.nth - 4, m.nth + 1)) AS nth
        FROM new{hop - 1} p ASOF JOIN (
            SELECT node_type, node_id, date, max(nth) AS nth FROM incident GROUP BY ALL
        ) m ON p.node_type = m.node_type AND p.node_id = m.node_id AND p.horizon > m.date
    ) JOIN incident i USING (node_type, node_id, nth)
),
new{hop} AS (
    SELECT root_id, root_type, horizon, neighbor_type AS node_type, neighbor_id AS node_id
    FROM picks{hop} {exclude_visited}
)"""


_THREE_HOPS = f"""{_hop_ctes(1)}, {_hop_ctes(2)}, {_hop_ctes(3)},
picks AS (FROM picks1 UNION ALL FROM picks2 UNION ALL FROM picks3)"""

CHECKIN_GRAPH_NODES = f"WITH {_NODES} SELECT * FROM nodes"

CHECKIN_GRAPH_EDGES = f"""
WITH {_NODES}
SELECT unnest(['review', 'rev_review']) AS relation, unnest([u.idx, b.idx]) AS src,
       unnest([b.idx, u.idx]) AS dst, review_id, trunc(stars)::BIGINT AS label,
       epoch(date)::BIGINT AS epoch_seconds
FROM checkins
JOIN nodes u ON u.node_type = 'user' AND u.node_id = user_id
JOIN nodes b ON b.node_type = 'business' AND b.node_id = business_id
WHERE stars >= 4
"""

SORTED_ID_GRAPH = f"""
WITH {CHECKINS}
SELECT review_id, user_id, business_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY business_id) - 1 AS business_idx, stars AS label
FROM checkins
"""

RATING_GRAPH_BUILD = """
SELECT user_idx, title_idx, rating AS label
FROM (SELECT *, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx FROM ratings)
JOIN (SELECT *, row_number() OVER (ORDER BY title_id) - 1 AS title_idx FROM titles) USING (title_id)
WHERE title_id NOT IN (30913, 30924, 20261)
"""

TEMPORAL_NEIGHBORS = f"""
WITH {INCIDENT}, {_SEED_ROOTS}, {_hop_ctes(1)}
SELECT root_id AS seed_id, root_type AS side, rank, review_id, neighbor_id, date FROM picks1
"""

EVALUATION_SUBGRAPHS = f"""
WITH {INCIDENT},
new0 AS (
    SELECT DISTINCT node_id AS root_id, node_type AS root_type,
           (SELECT min(date) FROM edges WHERE split = 'test') AS horizon, node_type, node_id
    FROM incident
),
{_THREE_HOPS}
SELECT root_type, root_id, hop, node_id, rank, review_id, neighbor_id FROM picks
"""

TRAINING_SUBGRAPHS = f"""
WITH {INCIDENT}, {_SEED_ROOTS}, {_THREE_HOPS}
SELECT root_id AS seed_id, root_type AS side, hop, node_id, rank, review_id, neighbor_id FROM picks
"""

TRAINING_SUBGRAPH_SIZES = f"""
WITH {INCIDENT}, {_SEED_ROOTS}, {_THREE_HOPS},
reached AS (
    SELECT root_id, root_type, hop, count(*) AS new_nodes
    FROM (SELECT *, 1 AS hop FROM new1 UNION ALL SELECT *, 2 FROM new2
          UNION ALL SELECT *, 3 FROM new3)
    GROUP BY ALL
)
SELECT root_id AS seed_id, root_type AS side, hop, count(*) AS edges,
       coalesce(max(new_nodes), 0) AS new_nodes, max(date) AS newest
FROM picks LEFT JOIN reached USING (root_id, root_type, hop) GROUP BY ALL
"""

INTERACTION_MATRIX = """
SELECT *, weight / sum(weight) OVER own AS weight_share, 1 / count(*) OVER own AS binary_share
FROM (SELECT user_id, item_id, sum(frequency)::BIGINT AS weight FROM visits
      WHERE split IN ('train', 'validation') GROUP BY ALL)
WINDOW own AS (PARTITION BY user_id)
"""

COVISITATION_BUILD = f"WITH {COVISITATION_LINKS} SELECT * FROM links"

COVISITATION_DEGREES = f"WITH {COVISITATION_LINKS} SELECT * FROM degrees"

COVISITATION_MERGE = """
WITH pairs AS (
    SELECT user_id, item_id, bool_or(split = 'train') AS old FROM visits
    WHERE split IN ('train', 'validation') GROUP BY ALL
)
SELECT a.item_id AS src, b.item_id AS dst, NOT bool_or(a.old AND b.old) AS added
FROM pairs a JOIN pairs b USING (user_id) GROUP BY ALL
"""

NORMALIZED_COVISITATION = f"""
WITH {COVISITATION_LINKS}
SELECT src, dst, 1 / sqrt(a.degree * b.degree) AS weight
FROM links JOIN degrees a ON src = a.item_id JOIN degrees b ON dst = b.item_id
"""


def _propagation_cte(depth: int) -> str:
    bias = "own.bias[j + 1] + other.bias[j + 1]"
    terms = "h.value * own.weight[16 * h.dim + j + 1]"
    terms += " + coalesce(m.value, 0) * other.weight[16 * h.dim + j + 1]"
    pre_activation = f"any_value({bias}) + sum({terms})"
    return f"""
h{depth} AS (
    SELECT h.kind, h.node_id, j::INT AS dim,
           {pre_activation if depth == 3 else f"greatest({pre_activation}, 0)"} AS value
    FROM h{depth - 1} h
    LEFT JOIN (
        SELECT to_kind AS kind, to_id AS node_id, dim, avg(value) AS value
        FROM directed JOIN h{depth - 1} USING (kind, node_id) GROUP BY to_kind, to_id, dim
    ) m USING (kind, node_id, dim)
    JOIN layer_weights own ON own.layer = h.kind || '_self_{depth}'
    JOIN layer_weights other ON other.layer = h.kind || '_neighbor_{depth}', range(16) outputs(j)
    GROUP BY h.kind, h.node_id, j
)"""


# Three rounds of message passing over ``directed``, producing node embeddings in ``h3``.
THREE_ROUNDS = f"""
h0 AS (
    SELECT kind, node_id, unnest(range(16)) AS dim, unnest(vec) AS value
    FROM (SELECT kind, node_id, vec FROM node_vectors WHERE kind = 'user'
          UNION ALL SELECT 'item', item_id, vec FROM item_vectors)
),
{_propagation_cte(1)}, {_propagation_cte(2)}, {_propagation_cte(3)}"""

PROPAGATE_FEATURES = f"""
WITH directed AS (
    SELECT unnest(['user', 'item']) AS kind, unnest([user_id, item_id]) AS node_id,
           unnest(['item', 'user']) AS to_kind, unnest([item_id, user_id]) AS to_id
    FROM visits WHERE split = 'train'
), {THREE_ROUNDS}
SELECT * FROM h3
"""

TITLE_ONE_HOT = """
WITH described AS (SELECT *, string_split(genre, ',')[1] AS main_genre FROM titles),
vocabulary AS (
    SELECT list_sort(list_distinct(list(main_genre))) AS genres,
           list_sort(list_distinct(list(type))) AS types
    FROM described
)
SELECT title_id, row_number() OVER (ORDER BY title_id) - 1 AS title_idx, main_genre, episodes,
       [if(g = main_genre, 1, 0) FOR g IN genres] || [if(t = type, 1, 0) FOR t IN types] AS features
FROM described, vocabulary
"""

USER_RATING_FEATURES = """
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx, avg(rating) AS mean_rating,
       count(rating) AS rating_count
FROM ratings GROUP BY user_id
"""

BUSINESS_FEATURE_VECTORS = """
WITH described AS (SELECT *, string_split(categories, ', ') AS tokens FROM businesses),
vocabulary AS (SELECT list_sort(list_distinct(list(tokens[1]))) AS known FROM described)
SELECT business_id, tokens[1] AS main_category, coalesce(len(tokens), 0)::INT AS category_count,
       [latitude, longitude, stars, review_count, is_open]
       || [if(c = tokens[1], 1, 0)::DOUBLE FOR c IN known] AS features
FROM described, vocabulary
"""
