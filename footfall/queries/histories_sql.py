"""SQL for the history queries, explicitly computing every position pair and every score."""

from footfall.queries.inputs_sql import COVISITATION_LINKS
from footfall.queries.retrieval_sql import LABELS

_LENGTHS = """
lengths AS (SELECT user_id, count(*) AS history_length FROM visits GROUP BY user_id),
cold AS (
    SELECT * FROM lengths QUALIFY row_number() OVER (ORDER BY history_length, user_id)
                                  <= floor(0.15::DOUBLE * count(*) OVER ())
)"""

_HISTORY = f"""{COVISITATION_LINKS},
history AS (
    SELECT user_id, item_id, degree, vec,
           row_number() OVER (PARTITION BY user_id ORDER BY split <> 'train', line_no) - 1 AS p
    FROM visits JOIN item_vectors USING (item_id) JOIN degrees USING (item_id)
    WHERE split IN ('train', 'validation') QUALIFY p < 700
),
cells AS (
    SELECT user_id, p, degree, unnest(range(16))::INT AS dim, unnest(vec) AS value FROM history
)"""


def _graph_head_cte(
    name: str, source: str, layer: str, transform: bool, propagate: bool
) -> str:
    features_sql = f"""
        SELECT user_id, p, degree, j::INT AS dim,
               any_value(bias[j + 1]) + sum(value * weight[16 * x.dim + j + 1]) AS value
        FROM {source} x, range(16) outputs(j), layer_weights WHERE layer = '{layer}'
        GROUP BY user_id, p, degree, j"""
    features_sql = features_sql if transform else f"SELECT * FROM {source}"
    propagation_sql = f"""
        SELECT user_id, a.p, a.degree, dim,
               sum((1 / sqrt(a.degree * b.degree) + 1 / b.degree)
                   * if(value > 0, value, exp(value) - 1)) AS value
        FROM history a JOIN ({features_sql}) b USING (user_id) GROUP BY ALL"""
    return f"{name} AS ({propagation_sql if propagate else features_sql})"


def _graph_encoder_ctes(
    name: str, transform: bool = True, propagate: bool = True
) -> str:
    return f"""
{_graph_head_cte(f"{name}_1", "cells", "head_1", transform, propagate)},
{_graph_head_cte(f"{name}_2", f"{name}_1", "head_2", transform, propagate)},
{name} AS (
    SELECT user_id, dim, avg(a.value + b.value) AS value
    FROM {name}_1 a JOIN {name}_2 b USING (user_id, p, dim) GROUP BY ALL
)"""


_ATTENTION = """
attention AS (
    SELECT user_id, dim::INT AS dim, sum(weight * x) / (max(p) + 1) AS value FROM (
        SELECT user_id, a.p, unnest(range(16)) AS dim, unnest(b.vec) AS x,
               if(b.p > a.p, tanh(list_inner_product(a.vec, b.vec) / sqrt(512)), 0) AS weight
        FROM history a JOIN history b USING (user_id) WHERE b.p >= a.p
    ) GROUP BY ALL
)"""

_CONVOLUTION = """
kernel AS (
    SELECT unnest(range(9)) // 3 AS a, unnest(range(9)) % 3 AS b, unnest(weight) AS tap,
           bias[1] AS bias
    FROM layer_weights WHERE layer = 'conv_kernel'
),
places AS (
    SELECT unnest(range(700)) AS place, unnest(weight) AS weight, bias[1] AS bias
    FROM layer_weights WHERE layer = 'conv_position'
),
convolution AS (
    SELECT user_id, (cells.dim - b + 1)::INT AS dim, sum(weight * tap * value)
           + (SELECT max(bias) + sum(weight) * (SELECT max(bias) FROM kernel) FROM places) AS value
    FROM cells, kernel, places WHERE place = p - a + 1 AND cells.dim - b + 1 BETWEEN 0 AND 15
    GROUP BY 1, 2
)"""


def _branch_score_cte(name: str, encoder: str, column: str) -> str:
    return f"""
{name} AS (
    SELECT user_id, item_id,
           raw / greatest(sqrt(sum(raw * raw) OVER (PARTITION BY user_id)), 1e-5) AS {name}_score
    FROM (SELECT user_id, item_id, list_inner_product(encoding, {column}) AS raw
          FROM (SELECT user_id, list(value ORDER BY dim) AS encoding FROM {encoder} GROUP BY ALL),
               item_vectors)
)"""


_BRANCHES = f"""{_HISTORY}, {_graph_encoder_ctes("graph")}, {_ATTENTION}, {_CONVOLUTION},
{_branch_score_cte("m", "graph", "vec")}, {_branch_score_cte("g", "graph", "graph_vec")},
{_branch_score_cte("a", "attention", "attention_vec")}, {_branch_score_cte("c", "convolution", "conv_vec")}"""


def _recommendations_sql(variant: str, **weights: float) -> str:
    first_branch, *other_branches = weights
    from_clause = " ".join(
        [
            first_branch,
            *(f"JOIN {branch} USING (user_id, item_id)" for branch in other_branches),
        ]
    )
    weighted_sum = " + ".join(
        f"{weight} * {branch}_score" for branch, weight in weights.items()
    )
    return f"""
    SELECT '{variant}' AS variant, user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id))::INT
               AS rank,
           item_id, score
    FROM (SELECT user_id, item_id, if(visited, 0, tanh({weighted_sum})) AS score
          FROM {from_clause} LEFT JOIN (SELECT DISTINCT user_id, item_id, true AS visited FROM history)
          USING (user_id, item_id))
    QUALIFY rank <= 20"""


_FULL_MODEL_RECOMMENDATIONS = _recommendations_sql("full", m=1, g=1, a=0.5, c=2)

_USER_METRICS = """
truth AS (
    SELECT * FROM visits WHERE split = 'test'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) <= 700
),
found AS (
    SELECT variant, user_id, rank AS r,
           row_number() OVER (PARTITION BY variant, user_id ORDER BY rank) AS nth
    FROM lists SEMI JOIN truth USING (user_id, item_id)
),
cutoffs AS (SELECT unnest([1, 5, 10, 20]) AS k),
judged AS (
    SELECT u.variant, u.user_id, k, count(r) / k AS precision, count(r) / t AS recall,
           coalesce(sum(nth / r), 0) / k AS ap,
           coalesce(sum(1 / log2(r + 1)) / sum(1 / log2(nth + 1)), 0) AS ndcg
    FROM (SELECT *, unnest([1, 5, 10, 20]) AS k FROM (SELECT DISTINCT variant, user_id FROM lists)
          JOIN (SELECT user_id, count(*) AS t FROM truth GROUP BY ALL) USING (user_id)) u
    LEFT JOIN found f ON f.variant = u.variant AND f.user_id = u.user_id AND r <= k
    GROUP BY u.variant, u.user_id, k, t
)"""

_MEAN_METRICS = """count(user_id) AS users, avg(precision) AS precision_at_k, avg(recall) AS recall_at_k,
       avg(ap) AS map_at_k, avg(ndcg) AS ndcg_at_k"""

HISTORY_LENGTH_DISTRIBUTION = f"""
WITH {_LENGTHS}
SELECT *, count(*) OVER (PARTITION BY history_length) AS users_with_length FROM lengths
"""

COLD_START_EXPORT = f"""
WITH {_LENGTHS}
SELECT position, user_id, item_id, frequency, history_length
FROM (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS position
      FROM visits WHERE split = 'test')
JOIN cold USING (user_id)
"""

USER_SEQUENCES = """
SELECT user_id, split, coalesce(item_codes, []) AS item_codes,
       coalesce(count_codes, []) AS count_codes
FROM (SELECT DISTINCT user_id, unnest(['train', 'validation', 'test']) AS split FROM visits)
LEFT JOIN (
    SELECT user_id, split, list(item_id + 1 ORDER BY line_no) AS item_codes,
           list(frequency + 1 ORDER BY line_no) AS count_codes
    FROM visits GROUP BY ALL
) USING (user_id, split)
"""

USER_SEQUENCE_PAGES = """
SELECT user_id, split, page, list(item_id + 1 ORDER BY line_no) AS item_codes,
       list(frequency + 1 ORDER BY line_no) AS count_codes
FROM (
    SELECT *, (row_number() OVER (PARTITION BY user_id, split ORDER BY line_no) - 1) // 700 AS page
    FROM visits
)
GROUP BY ALL
"""

PADDED_SEQUENCE_EXAMPLES = f"""
WITH sequences AS ({USER_SEQUENCES}),
examples AS (
    SELECT user_id, unnest(['training', 'evaluation']) AS phase,
           unnest([a.item_codes, a.item_codes || b.item_codes]) AS items,
           unnest([b.count_codes, a.count_codes || b.count_codes]) AS amounts,
           unnest([b.item_codes, c.item_codes]) AS targets
    FROM sequences a JOIN sequences b USING (user_id) JOIN sequences c USING (user_id)
    WHERE a.split = 'train' AND b.split = 'validation' AND c.split = 'test'
)
SELECT user_id, phase, list_resize(items, 700, 0) AS inputs, list_resize(amounts, 700, 0) AS counts,
       list_resize(targets, 700, 0) AS labels, least(len(items), 700)::INT AS input_length,
       [q < len(items) FOR q IN range(700)] AS non_pad,
       list_sum([if(q < len(items), q, 700) FOR q IN range(700)])::BIGINT AS masked_pairs
FROM examples
"""

SOFT_TARGETS = f"""
WITH {LABELS}
SELECT *, y * 0.97 + (1 - y) * 0.03 / (SELECT count(DISTINCT item_id) FROM visits) AS target
FROM labels
"""

HISTORY_SUBGRAPH = f"""
WITH {COVISITATION_LINKS},
history AS (
    SELECT user_id, degree,
           (row_number() OVER (PARTITION BY user_id ORDER BY split <> 'train', line_no) - 1)::INT
               AS p
    FROM visits JOIN degrees USING (item_id) WHERE split IN ('train', 'validation') QUALIFY p < 700
)
SELECT user_id, a.p, b.p AS q, 1 / sqrt(a.degree * b.degree) + 1 / b.degree AS weight
FROM history a JOIN history b USING (user_id)
"""

HISTORY_MEAN_VECTORS = f"""
WITH {_HISTORY} SELECT user_id, dim, avg(value) AS value FROM cells GROUP BY ALL
"""

HISTORY_GRAPH_VECTORS = (
    f"WITH {_HISTORY}, {_graph_encoder_ctes('graph')} SELECT * FROM graph"
)

HISTORY_ATTENTION_VECTORS = f"WITH {_HISTORY}, {_ATTENTION} SELECT * FROM attention"

HISTORY_CONVOLUTION_VECTORS = (
    f"WITH {_HISTORY}, {_CONVOLUTION} SELECT * FROM convolution"
)

HISTORY_RECOMMEND = (
    f"WITH {_BRANCHES} SELECT * EXCLUDE (variant) FROM ({_FULL_MODEL_RECOMMENDATIONS})"
)

HISTORY_EVALUATION = f"""
WITH {_BRANCHES}, {_LENGTHS}, lists AS ({_FULL_MODEL_RECOMMENDATIONS}), {_USER_METRICS}
SELECT cohort, k, {_MEAN_METRICS}
FROM (SELECT unnest(['all', 'cold_start']) AS cohort, k FROM cutoffs)
LEFT JOIN (SELECT 'all' AS cohort, * FROM judged
           UNION ALL SELECT 'cold_start', * FROM judged SEMI JOIN cold USING (user_id))
USING (cohort, k)
GROUP BY ALL
"""

HISTORY_ABLATION_REPORT = f"""
WITH {_BRANCHES},
{_graph_encoder_ctes("untransformed", transform=False)},
{_branch_score_cte("mt", "untransformed", "vec")}, {_branch_score_cte("gt", "untransformed", "graph_vec")},
{_graph_encoder_ctes("unpropagated", propagate=False)},
{_branch_score_cte("mp", "unpropagated", "vec")}, {_branch_score_cte("gp", "unpropagated", "graph_vec")},
lists AS (
    {_FULL_MODEL_RECOMMENDATIONS}
    UNION ALL {_recommendations_sql("no_implicit", m=1)}
    UNION ALL {_recommendations_sql("no_graph", m=1, a=0.5, c=2)}
    UNION ALL {_recommendations_sql("no_attention", m=1, g=1, c=2)}
    UNION ALL {_recommendations_sql("no_convolution", m=1, g=1, a=0.5)}
    UNION ALL {_recommendations_sql("no_transform", mt=1, gt=1, a=0.5, c=2)}
    UNION ALL {_recommendations_sql("no_propagation", mp=1, gp=1, a=0.5, c=2)}
),
{_USER_METRICS}
SELECT variant, k, {_MEAN_METRICS}
FROM (SELECT unnest(['full', 'no_implicit', 'no_graph', 'no_attention', 'no_convolution',
                     'no_transform', 'no_propagation']) AS variant, k FROM cutoffs)
LEFT JOIN judged USING (variant, k)
GROUP BY ALL
"""
