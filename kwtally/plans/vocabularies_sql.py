"""The vocabulary queries stated in plain SQL, as an independent check."""

from __future__ import annotations

from kwtally.plans.corpus_sql import CURRENT_LINES_CTE

# Every submitted entry with its cleaned form and status.
CHECKED_ENTRIES_CTE = """
cleaned_entries AS (
  SELECT list_id, position, keyword,
         lower(replace(regexp_replace(keyword, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g'),
                       'İ', 'i' || chr(775))) AS c
  FROM keyword_lists
),
based AS (
  SELECT *,
    CASE
      WHEN keyword IS NULL OR c = '' THEN 'empty'
      WHEN regexp_matches(c, '[ \\t\\n\\r\\f!"#$''()*,\\-./:;<=>?\\[\\\\\\]^_|]') THEN 'splits'
      ELSE 'ok'
    END AS base
  FROM cleaned_entries
),
checked AS (
  SELECT list_id, position, keyword,
         CASE WHEN base = 'ok' THEN c END AS cleaned,
         CASE WHEN base = 'ok' AND EXISTS (
                SELECT 1 FROM based e
                WHERE e.list_id = b.list_id AND e.c = b.c AND e.base = 'ok' AND e.position < b.position)
              THEN 'duplicate' ELSE base END AS status
  FROM based b
),
vocab AS (SELECT list_id, cleaned AS keyword FROM checked WHERE status = 'ok')
"""

CHECKED_ENTRIES_SQL = f"WITH {CHECKED_ENTRIES_CTE} SELECT list_id, position, keyword, cleaned, status FROM checked"

_LIST_RANKED = """
list_counts AS (
  SELECT v.list_id, t.entity, t.token AS keyword, count(*) AS n
  FROM tokens t JOIN vocab v ON t.token = v.keyword
  GROUP BY v.list_id, t.entity, t.token
),
list_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY list_id, entity ORDER BY n DESC, keyword) AS rank
  FROM list_counts
)
"""

DOMINANCE_PER_LIST_SQL = f"""WITH {CURRENT_LINES_CTE}, {CHECKED_ENTRIES_CTE}, {_LIST_RANKED}
SELECT list_id, keyword, count(*) AS n_entities FROM list_ranked WHERE rank = 1 GROUP BY list_id, keyword"""

RANKING_PER_LIST_SQL = f"""WITH {CURRENT_LINES_CTE}, {CHECKED_ENTRIES_CTE}, {_LIST_RANKED},
list_signatures AS (
  SELECT list_id, entity, string_agg(rank || '.' || keyword || ';', '' ORDER BY rank) AS signature
  FROM list_ranked GROUP BY list_id, entity)
SELECT list_id, signature, list(entity ORDER BY entity) AS entities
FROM list_signatures GROUP BY list_id, signature"""

# BM25 of every entity for every list, without the ranks that follow from it.
ENTITY_SCORES_PER_LIST_SQL = f"""WITH {CURRENT_LINES_CTE}, {CHECKED_ENTRIES_CTE}, {_LIST_RANKED},
sizes AS (SELECT entity, count(*) AS n_tokens FROM tokens GROUP BY entity),
reach AS (SELECT token AS keyword, count(DISTINCT entity) AS d FROM tokens GROUP BY token)
SELECT list_id, entity, sum(n)::BIGINT AS hits,
       sum(ln(1 + ((SELECT count(*) FROM sizes) - d + 0.5) / (d + 0.5)) * n * 2.2
           / (n + 1.2 * (0.25 + 0.75 * n_tokens / (SELECT avg(n_tokens) FROM sizes)))) AS score
FROM list_counts JOIN reach USING (keyword) JOIN sizes USING (entity)
GROUP BY list_id, entity"""
