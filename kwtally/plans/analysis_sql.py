"""The analysis queries stated in plain SQL, as an independent check.

The statements run on DuckDB over views named after the tables and reuse the
current-line rules of the corpus statements. Approximate reports have no
statement here; their tests compare them with the exact answers below.
"""

from __future__ import annotations

from kwtally.plans.corpus_sql import CURRENT_LINES_CTE

_LINE_STATS = """
line_stats AS (
  SELECT n.entity, n.line_id,
         (SELECT count(*) FROM tokens t WHERE t.line_id = n.line_id) AS n_tokens,
         (SELECT count(*) FROM hits h WHERE h.line_id = n.line_id) AS n_hits
  FROM normalized n
)
"""

ENTITY_TEXT_STATS_SQL = f"""WITH {CURRENT_LINES_CTE}, {_LINE_STATS}
SELECT entity, count(*) AS n_lines, sum(n_tokens)::BIGINT AS n_tokens, sum(n_hits)::BIGINT AS n_hits,
       max(n_tokens)::BIGINT AS max_line_tokens
FROM line_stats GROUP BY entity"""

ENTITIES_WITHOUT_HITS_SQL = f"""WITH {CURRENT_LINES_CTE}, {_LINE_STATS}
SELECT entity, count(*) AS n_lines, sum(n_tokens)::BIGINT AS n_tokens
FROM line_stats GROUP BY entity HAVING sum(n_hits) = 0"""

KEYWORD_TOTALS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT keyword, count(*) AS hits, count(DISTINCT entity) AS n_entities, count(DISTINCT line_id) AS n_lines
FROM hits GROUP BY keyword"""

KEYWORD_COOCCURRENCE_SQL = f"""WITH {CURRENT_LINES_CTE},
line_keywords AS (SELECT DISTINCT entity, line_id, keyword FROM hits)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b,
       count(*) AS n_lines, count(DISTINCT a.entity) AS n_entities
FROM line_keywords a JOIN line_keywords b ON a.line_id = b.line_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword"""

KEYWORD_HITS_BY_MONTH_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT CAST(date_trunc('month', written_at) AS DATE) AS month, keyword,
       count(*) AS hits, count(DISTINCT entity) AS n_entities
FROM hits GROUP BY 1, 2"""

NEAR_MISS_TOKENS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT t.token, k.keyword, count(*) AS n, count(DISTINCT t.entity) AS n_entities
FROM tokens t
JOIN (VALUES ('education'), ('politics'), ('sports'), ('agriculture')) k(keyword)
  ON contains(t.token, k.keyword) AND t.token <> k.keyword
GROUP BY t.token, k.keyword"""

TIED_FIRST_SQL = f"""WITH {CURRENT_LINES_CTE},
tops AS (SELECT entity, max(n) AS top_n FROM counts GROUP BY entity)
SELECT c.entity, t.top_n, list(c.keyword ORDER BY c.keyword) AS tied,
       min(c.keyword) AS winner
FROM counts c JOIN tops t ON c.entity = t.entity AND c.n = t.top_n
GROUP BY c.entity, t.top_n HAVING count(*) >= 2"""

WINNER_MARGIN_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT a.entity, a.keyword AS winner, a.n, b.keyword AS runner_up, a.n - coalesce(b.n, 0) AS margin
FROM ranked a LEFT JOIN ranked b ON a.entity = b.entity AND b.rank = 2
WHERE a.rank = 1"""

SIGNATURE_COUNTS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT signature, count(*) AS n_entities,
       split_part(split_part(signature, ';', 1), '.', 2) AS first_keyword
FROM signatures GROUP BY signature"""

KEYWORD_SHARES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT entity, keyword, n, sum(n) OVER (PARTITION BY entity)::BIGINT AS total,
       n / sum(n) OVER (PARTITION BY entity) AS share
FROM counts"""

WORD_COUNTS_BY_ENTITY_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT entity, token, count(*) AS n FROM tokens GROUP BY entity, token"""

WORD_FREQUENCIES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT token, count(*) AS n, count(DISTINCT entity) AS n_entities FROM tokens GROUP BY token"""

VOCABULARY_SIZE_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT entity, count(DISTINCT token) AS n_distinct, count(*) AS n_tokens FROM tokens GROUP BY entity"""

TOP_WORDS_PER_ENTITY_SQL = f"""WITH {CURRENT_LINES_CTE},
word_counts AS (SELECT entity, token, count(*) AS n FROM tokens GROUP BY entity, token)
SELECT * FROM (
  SELECT entity, token, n, row_number() OVER (PARTITION BY entity ORDER BY n DESC, token) AS rank
  FROM word_counts)
WHERE rank <= 10"""

KEYWORD_REACH_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT keyword, count(DISTINCT entity) AS n_entities FROM hits GROUP BY keyword"""

LINE_TOKEN_COUNTS_SQL = f"""WITH {CURRENT_LINES_CTE}, {_LINE_STATS}
SELECT n_tokens FROM line_stats"""
