"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

URL_VERDICTS = r"""
WITH site_rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), keywords AS (
    SELECT unnest(['adult', 'porn', 'xxx', 'escort', 'casino', 'poker', 'bets', 'betting', 'pills',
                   'viagra', 'spam', 'warez', 'ads', 'adserver']) AS word
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), matched AS (
    SELECT *,
           (SELECT max_by({'name': r.host || r.path, 'verdict': r.verdict},
                          length(r.host || r.path))
            FROM site_rules r
            WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS site,
           (SELECT max_by(word, (length(word), word)) FROM keywords
            WHERE list_contains(regexp_extract_all(p.host, '[a-z0-9]+'), word)) AS word
    FROM parts p
)
SELECT page_id, host, path, site.name AS rule,
       coalesce(site.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, '*^' || word || '^*', NULL) AS keyword_rule
FROM matched
"""

EXACT_DUPLICATES = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM normalized
WINDOW same AS (PARTITION BY text)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size,
               unnest([array_to_string(words[i : i + size - 1], ' ')
                       FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
        FROM pieces, range(1, 6) sizes(size)
    )
    GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, size, f AS a, string_split(phrase, ' ') AS words
    FROM counts WHERE size > 1 AND f >= 100
), cuts AS (
    SELECT c.lang, c.phrase, a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) totals
        ON totals.lang = c.lang
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND longer.size > c.size AND longer.a >= c.a
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts QUALIFY rank <= 2000
"""

CHAT_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars,
       sha256(learned) AS loss_sha256,
       length(said) + n_turns * (length('<|im_start|><|im_sep|><|im_end|>') - 2)
       + len(regexp_extract_all(
           said, '\\\\|<\\|(im_start|im_sep|im_end|endoftext)\\|>|</?s>|\\[/?INST\\]')
       ) AS formatted_chars,
       regexp_full_match(roles, '(system,)?(user,assistant,)*(user,)?') AS valid
FROM joined JOIN (
    SELECT conv_id AS id, string_agg(role || ',', '' ORDER BY turn, role, text) AS roles
    FROM turns GROUP BY conv_id
) ON id IS NOT DISTINCT FROM conv_id
"""
