"""SQL for the knowledge-graph queries."""

_EMBEDDING_JOINS = """
LEFT JOIN (SELECT node_id AS head, vec AS h FROM node_vectors WHERE kind = 'entity') USING (head)
LEFT JOIN (SELECT node_id AS rel, vec AS r FROM node_vectors WHERE kind = 'relation') USING (rel)
LEFT JOIN (SELECT node_id AS tail, vec AS t FROM node_vectors WHERE kind = 'entity') USING (tail)"""

LOAD_KG_SPLITS = """
WITH train AS (
    SELECT DISTINCT head, rel, tail, true AS repeated FROM kg_facts WHERE split = 'train'
),
known AS (SELECT unnest([head, tail]) AS entity FROM train)
SELECT split, count(*) AS facts, count(DISTINCT (head, rel, tail)) AS distinct_facts,
       len(list_distinct(list(head) || list(tail))) AS entities, count(DISTINCT rel) AS relations,
       count(repeated) AS facts_in_train,
       count(*) FILTER (head NOT IN (FROM known) OR tail NOT IN (FROM known)) AS unseen_entity_facts
FROM kg_facts LEFT JOIN train USING (head, rel, tail) GROUP BY split
"""

# Scoring expression per model, given head and relation embeddings h and r.
# {t} is a placeholder for the tail embedding column.
_SCORE_EXPRESSIONS = {
    "transe": "-list_sum([abs(h[i] + r[i] - {t}[i]) FOR i IN range(1, 17)])",
    "distmult": "list_sum([h[i] * r[i] * {t}[i] FOR i IN range(1, 17)])",
    "complex": """list_sum([
        h[i] * r[i] * {t}[i] + h[i + 8] * r[i] * {t}[i + 8] + h[i] * r[i + 8] * {t}[i + 8]
        - h[i + 8] * r[i + 8] * {t}[i] FOR i IN range(1, 9)])""",
    "rotate": """9 - sqrt(list_sum([
        pow(h[i] * cos(r[i]) - h[i + 8] * sin(r[i]) - {t}[i], 2)
        + pow(h[i] * sin(r[i]) + h[i + 8] * cos(r[i]) - {t}[i + 8], 2) FOR i IN range(1, 9)]))""",
}

SCORE_FACTS = f"""
SELECT head, rel, tail,
       {", ".join(f"{score_expr.format(t='t')} AS {model}_score" for model, score_expr in _SCORE_EXPRESSIONS.items())}
FROM (SELECT DISTINCT head, rel, tail FROM kg_facts) {_EMBEDDING_JOINS}
"""


def _rank_report_sql(score_expr: str) -> str:
    return f"""
WITH held_out AS (
    SELECT *, row_number() OVER () AS fact FROM kg_facts {_EMBEDDING_JOINS}
    WHERE split IN ('validation', 'test')
),
ranks AS (
    SELECT split, 1 + count(*) FILTER ({score_expr.format(t="vec")} > {score_expr.format(t="t")}) AS rank
    FROM held_out, node_vectors
    WHERE kind = 'entity' AND h IS NOT NULL AND r IS NOT NULL AND t IS NOT NULL
    GROUP BY split, fact
    UNION ALL SELECT split, NULL FROM held_out WHERE h IS NULL OR r IS NULL OR t IS NULL
)
SELECT split, count(rank) AS facts, count(*) - count(rank) AS skipped, avg(rank) AS mean_rank,
       avg(1 / rank) AS mrr, avg((rank <= 10)::INT) AS hits_at_10
FROM ranks GROUP BY split
"""


KG_RANK_REPORT = _rank_report_sql(_SCORE_EXPRESSIONS["transe"])

KG_MODEL_RANK_REPORT = " UNION ALL ".join(
    f"SELECT '{model}' AS model, * FROM ({_rank_report_sql(score_expr)})"
    for model, score_expr in _SCORE_EXPRESSIONS.items()
)

KG_FACT_COMPLETION = f"""
WITH points AS (
    SELECT DISTINCT head, rel, h, r FROM kg_facts {_EMBEDDING_JOINS}
    WHERE h IS NOT NULL AND r IS NOT NULL
),
nearest AS (
    SELECT head, rel,
           (row_number() OVER (PARTITION BY head, rel ORDER BY round(distance, 9), tail))::INT
               AS rank,
           tail, distance
    FROM (SELECT head, rel, node_id AS tail,
                 {" + ".join(f"abs(h[{i}] + r[{i}] - vec[{i}])" for i in range(1, 17))} AS distance
          FROM points, node_vectors WHERE kind = 'entity')
    ANTI JOIN (SELECT * FROM kg_facts WHERE split = 'train') USING (head, rel, tail)
    QUALIFY rank <= 10
)
SELECT nearest.*, coalesce(held_out, false) AS held_out
FROM nearest
LEFT JOIN (SELECT DISTINCT head, rel, tail, true AS held_out FROM kg_facts WHERE split <> 'train')
USING (head, rel, tail)
"""
