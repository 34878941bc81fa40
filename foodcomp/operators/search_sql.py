"""DuckDB formulations of alias building and of keyword and alias search over the input tables registered as
views; used to test the n-gram candidate plan against a direct LIKE join."""

from foodcomp.functions.text import WHITESPACE_CHARS, WS
from foodcomp.operators.ingest_sql import CORE_CTES

_WS_LIT = "'" + WHITESPACE_CHARS + "'"

_UP = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LO = "abcdefghijklmnopqrstuvwxyz"

KEYWORD_SEARCH_SQL = CORE_CTES + f""",
q AS (SELECT query_id, '%' || translate(query, '{_UP}', '{_LO}') || '%' AS pat,
             coalesce(limit_param, 20) AS lim FROM search_queries),
hits AS (
  SELECT q.query_id, q.lim, m.food_number, m.food_name
  FROM q JOIN master m
    ON translate(m.food_name, '{_UP}', '{_LO}') LIKE q.pat
    OR coalesce(translate(m.base_name, '{_UP}', '{_LO}') LIKE q.pat, false)
    OR coalesce(translate(m.category, '{_UP}', '{_LO}') LIKE q.pat, false)
),
ranked AS (
  SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY food_number))::INT AS rank,
         food_number, food_name, lim
  FROM hits QUALIFY rank <= lim
)
SELECT query_id, rank, food_number, food_name,
       (count(*) OVER (PARTITION BY query_id))::INT AS total
FROM ranked"""

ALIAS_CTES = CORE_CTES + f""",
fa AS (
  SELECT food_number, food_name, group_name, regexp_extract(food_name, '＜(.+?)＞', 1) AS category,
         CASE WHEN regexp_extract(food_name, '＜.+?＞', 0) <> ''
              THEN replace(food_name, regexp_extract(food_name, '＜.+?＞', 0), '') ELSE food_name END AS n1
  FROM master),
fb AS (SELECT *, CASE WHEN regexp_extract(n1, '（.+?）', 0) <> ''
                      THEN replace(n1, regexp_extract(n1, '（.+?）', 0), '') ELSE n1 END AS n2 FROM fa),
fc AS (SELECT *, CASE WHEN regexp_extract(n2, '［.+?］', 0) <> ''
                      THEN replace(n2, regexp_extract(n2, '［.+?］', 0), '') ELSE n2 END AS n3 FROM fb),
variants AS (
  SELECT DISTINCT food_number, alias, kind FROM (
    SELECT food_number, trim(regexp_replace(regexp_replace(food_name, '[＜＞（）［］]', '', 'g'),
                                            '{WS}+', ' ', 'g'), {_WS_LIT}) AS alias, 'clean' AS kind FROM fc
    UNION ALL SELECT food_number, trim(regexp_replace(n3, '{WS}+', ' ', 'g'), {_WS_LIT}), 'base' FROM fc
    UNION ALL SELECT food_number, regexp_replace(replace(replace(food_name, '　', ''), ' ', ''),
                                                 '[＜＞（）［］]', '', 'g'), 'no_space' FROM fc
    UNION ALL SELECT food_number, group_name, 'group' FROM fc
    UNION ALL SELECT food_number, replace(category, '類', ''), 'category' FROM fc
  ) WHERE alias IS NOT NULL AND alias <> ''
),
terms AS (
  SELECT DISTINCT m.food_number, t.term, contains(lower(m.food_name), t.term) AS in_lower
  FROM master m JOIN (SELECT DISTINCT term FROM synonyms WHERE term <> '') t
    ON contains(m.food_name, t.term) OR contains(lower(m.food_name), t.term)
),
syn_aliases AS (
  SELECT DISTINCT t.food_number, t.term, s.synonym
  FROM terms t JOIN (SELECT DISTINCT * FROM synonyms) s ON t.term = s.term
),
compounds AS (
  SELECT DISTINCT food_number, alias FROM (
    SELECT a.food_number, sa.synonym || sb.synonym AS alias, sb.synonym || sa.synonym AS alias2
    FROM terms a JOIN terms b ON a.food_number = b.food_number AND a.term <> b.term AND b.in_lower
    JOIN (SELECT DISTINCT * FROM synonyms) sa ON sa.term = a.term
    JOIN (SELECT DISTINCT * FROM synonyms) sb ON sb.term = b.term
  ) UNPIVOT (alias FOR which IN (alias, alias2))
),
aliases AS (
  SELECT DISTINCT food_number, alias FROM (
    SELECT food_number, alias FROM variants
    UNION ALL SELECT food_number, synonym FROM syn_aliases
    UNION ALL SELECT food_number, alias FROM compounds
  ) WHERE length(alias) > 1
)
"""

NAME_VARIANTS_SQL = ALIAS_CTES + "SELECT * FROM variants"

SYNONYM_ALIASES_SQL = ALIAS_CTES + "SELECT * FROM syn_aliases"

COMPOUND_ALIASES_SQL = ALIAS_CTES + "SELECT * FROM compounds"

BUILD_ALIASES_SQL = ALIAS_CTES + "SELECT * FROM aliases"

ALIAS_STATS_SQL = ALIAS_CTES + """
SELECT (SELECT count(*) FROM aliases) AS aliases, count(*) AS foods,
       CASE WHEN count(*) > 0 THEN (SELECT count(*) FROM aliases) / count(*) END AS mean_per_food
FROM master"""

ALIAS_SEARCH_SQL = ALIAS_CTES + f""",
hits AS (
  SELECT DISTINCT q.query_id, a.food_number
  FROM search_queries q JOIN aliases a
    ON translate(a.alias, '{_UP}', '{_LO}') LIKE '%' || translate(q.query, '{_UP}', '{_LO}') || '%'
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY food_number))::INT AS rank,
       food_number
FROM hits QUALIFY rank <= 5"""

SEARCH_CTES = ALIAS_CTES + f""",
postings AS (
  SELECT DISTINCT token, food_number FROM (
    SELECT food_number, unnest(regexp_extract_all(lower(food_number), '[\\p{{L}}\\p{{N}}\\p{{Co}}]+')) AS token
    FROM master
    UNION ALL
    SELECT food_number, unnest(regexp_extract_all(lower(food_name), '[\\p{{L}}\\p{{N}}\\p{{Co}}]+')) FROM master
    UNION ALL
    SELECT food_number, unnest(regexp_extract_all(lower(alias), '[\\p{{L}}\\p{{N}}\\p{{Co}}]+')) FROM aliases
  )
),
qtok AS (
  SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(query), '[\\p{{L}}\\p{{N}}\\p{{Co}}]+')) AS token
  FROM search_queries
),
token_hits AS (
  SELECT q.query_id, p.food_number FROM qtok q JOIN postings p ON q.token = p.token
  GROUP BY q.query_id, p.food_number
  HAVING count(*) = (SELECT count(*) FROM qtok q2 WHERE q2.query_id = q.query_id)
),
like_hits AS (
  SELECT q.query_id, m.food_number
  FROM search_queries q JOIN master m
    ON translate(m.food_name, '{_UP}', '{_LO}') LIKE '%' || translate(q.query, '{_UP}', '{_LO}') || '%'
    OR coalesce(translate(m.base_name, '{_UP}', '{_LO}') LIKE '%' || translate(q.query, '{_UP}', '{_LO}') || '%', false)
    OR coalesce(translate(m.category, '{_UP}', '{_LO}') LIKE '%' || translate(q.query, '{_UP}', '{_LO}') || '%', false)
),
alias_hits AS (
  SELECT DISTINCT q.query_id, a.food_number
  FROM search_queries q JOIN aliases a
    ON translate(a.alias, '{_UP}', '{_LO}') LIKE '%' || translate(q.query, '{_UP}', '{_LO}') || '%'
),
qwords AS (
  SELECT DISTINCT query_id, word FROM (
    SELECT query_id, unnest(regexp_split_to_array(query, '{WS}+')) AS word FROM search_queries
  ) WHERE word <> ''
),
docs AS (
  SELECT food_number, food_name AS text FROM master UNION ALL SELECT food_number, alias FROM aliases
),
word_hits AS (
  SELECT w.query_id, d.food_number FROM qwords w JOIN docs d
    ON translate(d.text, '{_UP}', '{_LO}') LIKE '%' || translate(w.word, '{_UP}', '{_LO}') || '%'
  GROUP BY w.query_id, d.food_number
  HAVING count(DISTINCT w.word) = (SELECT count(*) FROM qwords w2 WHERE w2.query_id = w.query_id)
)
"""

SEARCH_TOKENS_SQL = SEARCH_CTES + "SELECT token, food_number FROM postings"

TOKEN_SEARCH_SQL = SEARCH_CTES + """
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY food_number))::INT AS rank,
       food_number
FROM token_hits QUALIFY rank <= 5"""

FALLBACK_SEARCH_SQL = SEARCH_CTES + """,
staged AS (
  SELECT query_id, 1 AS o, 'token' AS stage, food_number FROM token_hits
  UNION ALL SELECT query_id, 2, 'alias', food_number FROM alias_hits
),
first_stage AS (SELECT query_id, min(o) AS o FROM staged GROUP BY query_id)
SELECT s.query_id, s.stage,
       (row_number() OVER (PARTITION BY s.query_id ORDER BY s.food_number))::INT AS rank, s.food_number
FROM staged s JOIN first_stage f ON s.query_id = f.query_id AND s.o = f.o
QUALIFY rank <= 5
UNION ALL
SELECT query_id, 'not_found', 0, NULL FROM search_queries
WHERE query_id NOT IN (SELECT query_id FROM first_stage)"""

HYBRID_CTES = SEARCH_CTES + """,
staged AS (
  SELECT query_id, 1 AS o, 'like' AS stage, food_number FROM like_hits
  UNION ALL SELECT query_id, 2, 'token', food_number FROM token_hits
  UNION ALL SELECT query_id, 3, 'alias', food_number FROM alias_hits
  UNION ALL SELECT query_id, 4, 'words', food_number FROM word_hits
),
first_stage AS (SELECT query_id, min(o) AS o FROM staged GROUP BY query_id),
hybrid AS (
  SELECT s.query_id, s.stage,
         (row_number() OVER (PARTITION BY s.query_id ORDER BY s.food_number))::INT AS rank,
         s.food_number, coalesce(q.limit_param, 20) AS lim
  FROM staged s JOIN first_stage f ON s.query_id = f.query_id AND s.o = f.o
  JOIN search_queries q ON q.query_id = s.query_id
  QUALIFY rank <= lim
)
"""

HYBRID_SEARCH_SQL = HYBRID_CTES + """
SELECT query_id, stage, rank, food_number FROM hybrid
UNION ALL
SELECT query_id, 'not_found', 0, NULL FROM search_queries
WHERE query_id NOT IN (SELECT query_id FROM first_stage)"""

UNANSWERED_QUERIES_SQL = HYBRID_CTES + """
SELECT query, count(*) AS asks, min(query_id) AS first_query_id FROM search_queries
WHERE query IN (SELECT query FROM search_queries
                WHERE query_id NOT IN (SELECT query_id FROM first_stage))
GROUP BY query"""
