"""The corpus queries stated in plain SQL, as an independent check of the plans.

The statements run on DuckDB over views named after the tables. They spell
out the same rules the Spark plans implement, in the most direct relational
form, without any of the plans' shuffle-saving structure. DuckDB lower-cases
'İ' to a plain 'i', while the rules keep Unicode's 'i' plus a combining dot,
so the statements map it first.
"""

from __future__ import annotations

# Current lines: top-level, non-hidden paths, latest batch, repeats once.
CURRENT_LINES_CTE = """
current_lines AS (
  SELECT DISTINCT l.*
  FROM corpus_lines l
  JOIN (SELECT file_path, max(batch_id) AS batch_id FROM corpus_lines GROUP BY file_path) v
    ON l.file_path = v.file_path AND l.batch_id = v.batch_id
  WHERE position('/' IN l.file_path) = 0
    AND NOT starts_with(l.file_path, '_') AND NOT starts_with(l.file_path, '.')
),
scanned AS (
  SELECT file_path, line_no, file_path AS entity, written_at,
         row_number() OVER () AS line_id,
         regexp_replace(regexp_replace(text, '^' || chr(65279), ''), chr(13) || '$', '') AS value
  FROM current_lines
),
normalized AS (
  SELECT entity, line_no, file_path, line_id, written_at,
         translate(lower(replace(value, 'İ', 'i' || chr(775))),
                   '!"#$''()*,-./:;<=>?[\\]^_|', '                        ') AS text
  FROM scanned
),
tokens AS (
  SELECT * FROM (
    SELECT entity, file_path, line_no, line_id, written_at,
           unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS token
    FROM normalized)
  WHERE token <> ''
),
hits AS (
  SELECT entity, file_path, line_no, line_id, written_at, token AS keyword FROM tokens
  WHERE token IN ('education', 'politics', 'sports', 'agriculture')
),
counts AS (SELECT entity, keyword, count(*) AS n FROM hits GROUP BY entity, keyword),
ranked AS (
  SELECT entity, keyword, n,
         row_number() OVER (PARTITION BY entity ORDER BY n DESC, keyword) AS rank
  FROM counts
),
signatures AS (
  SELECT entity, string_agg(rank || '.' || keyword || ';', '' ORDER BY rank) AS signature
  FROM ranked GROUP BY entity
)
"""

SCANNED_LINES_SQL = f"WITH {CURRENT_LINES_CTE} SELECT file_path, line_no, value FROM scanned"

ENTITY_LINES_SQL = f"WITH {CURRENT_LINES_CTE} SELECT entity, value AS text FROM scanned"

NORMALIZED_LINES_SQL = f"WITH {CURRENT_LINES_CTE} SELECT entity, text FROM normalized"

TOKENS_SQL = f"WITH {CURRENT_LINES_CTE} SELECT entity, token FROM tokens"

KEYWORD_HITS_SQL = f"WITH {CURRENT_LINES_CTE} SELECT entity, keyword FROM hits"

KEYWORD_COUNTS_SQL = f"WITH {CURRENT_LINES_CTE} SELECT entity, keyword, n FROM counts"

KEYWORD_PROFILES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT entity, map_from_entries(list(struct_pack(k := keyword, v := n) ORDER BY keyword)) AS counts
FROM counts GROUP BY entity"""

DOMINANT_KEYWORD_SQL = f"WITH {CURRENT_LINES_CTE} SELECT entity, keyword, n FROM ranked WHERE rank = 1"

DOMINANCE_REPORT_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT keyword, count(*) AS n_entities FROM ranked WHERE rank = 1 GROUP BY keyword"""

RANKED_KEYWORDS_SQL = f"WITH {CURRENT_LINES_CTE} SELECT entity, keyword, n, rank FROM ranked"

SIGNATURES_SQL = f"WITH {CURRENT_LINES_CTE} SELECT entity, signature FROM signatures"

RANKING_REPORT_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT signature, list(entity ORDER BY entity) AS entities FROM signatures GROUP BY signature"""

SORTED_RANKING_REPORT_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT signature, list(entity ORDER BY entity) AS entities,
       row_number() OVER (ORDER BY signature) AS position
FROM signatures GROUP BY signature"""

# Report B as written: groups whose names hold a delimiter are left out.
WRITTEN_RANKING_REPORT_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT signature || chr(9) || string_agg(entity || ';', '' ORDER BY entity) AS value
FROM signatures GROUP BY signature
HAVING NOT bool_or(regexp_matches(entity, '[\\t\\r\\n;]'))"""

# Saved profile lines of entities whose names can be saved.
WRITTEN_PROFILES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT entity || chr(9) || string_agg(keyword || 'repeated' || n || '#', '' ORDER BY keyword) AS value
FROM counts WHERE NOT regexp_matches(entity, '[\\t\\r\\n]') GROUP BY entity"""

BUILT_PROFILES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT entity,
       map_from_entries(list(struct_pack(k := keyword, v := n) ORDER BY keyword)) AS counts,
       entity || chr(9) || string_agg(keyword || 'repeated' || n || '#', '' ORDER BY keyword) AS profile
FROM counts GROUP BY entity"""

BOTH_REPORTS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT 'A' AS report, keyword AS key, CAST(count(*) AS VARCHAR) AS value
FROM ranked WHERE rank = 1 GROUP BY keyword
UNION ALL
SELECT 'B' AS report, signature AS key, string_agg(entity || ';', '' ORDER BY entity) AS value
FROM signatures GROUP BY signature"""

# The saved count table after every batch: current counts with their version.
UPSERTED_COUNTS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT c.entity, c.keyword, c.n, v.batch_id
FROM counts c JOIN (SELECT file_path, max(batch_id) AS batch_id FROM corpus_lines GROUP BY file_path) v
  ON c.entity = v.file_path"""

# Each distinct landed row once.
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM corpus_lines"

# On-time keyword hits per hour of writing, over every version of top-level files.
WINDOWED_HITS_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM corpus_lines
  WHERE position('/' IN file_path) = 0 AND NOT starts_with(file_path, '_') AND NOT starts_with(file_path, '.')
),
on_time AS (
  SELECT date_trunc('hour', written_at) AS window_start,
         date_trunc('hour', written_at) + INTERVAL 1 HOUR AS window_end,
         translate(lower(replace(regexp_replace(text, '^' || chr(65279), ''), 'İ', 'i' || chr(775))),
                   '!"#$''()*,-./:;<=>?[\\]^_|', '                        ') AS text
  FROM rows
  WHERE ingested_at <= date_trunc('hour', written_at) + INTERVAL 3 HOUR
),
tokens AS (
  SELECT * FROM (
    SELECT window_start, window_end, unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS token
    FROM on_time)
  WHERE token IN ('education', 'politics', 'sports', 'agriculture')
)
SELECT window_start, window_end, token AS keyword, count(*) AS hits FROM tokens GROUP BY 1, 2, 3"""
