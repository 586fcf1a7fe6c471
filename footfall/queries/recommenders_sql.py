"""SQL for the recommenders that need no training."""

from footfall.queries.graphs_sql import THREE_ROUNDS

GRAPH_MODEL_RECOMMEND = f"""
WITH train AS (SELECT * FROM visits WHERE split = 'train'),
directed AS (
    SELECT * FROM (
        SELECT unnest(['user', 'item']) AS kind, unnest([user_id, item_id]) AS node_id,
               unnest(['item', 'user']) AS to_kind, unnest([item_id, user_id]) AS to_id, line_no
        FROM train
        WHERE user_id IN (SELECT node_id FROM node_vectors WHERE kind = 'user')
          AND item_id IN (SELECT item_id FROM item_vectors)
    )
    QUALIFY row_number() OVER (PARTITION BY to_kind, to_id ORDER BY line_no DESC) <= 5
), {THREE_ROUNDS},
vectors AS (SELECT kind, node_id, list(value ORDER BY dim) AS vec FROM h3 GROUP BY ALL)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id))::INT
           AS rank,
       item_id, score
FROM (SELECT u.node_id AS user_id, i.node_id AS item_id, list_inner_product(u.vec, i.vec) AS score
      FROM vectors u, vectors i WHERE u.kind = 'user' AND i.kind = 'item')
ANTI JOIN train USING (user_id, item_id)
QUALIFY rank <= 20
"""
