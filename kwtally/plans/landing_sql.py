"""The landing audits stated in plain SQL, as an independent check."""

from __future__ import annotations

from kwtally.plans.corpus_sql import CURRENT_LINES_CTE

_VERSION_ROWS = """
version_rows AS (
  SELECT file_path, batch_id, sum(copies) AS rows, count(*) AS distinct_rows
  FROM (SELECT file_path, line_no, text, batch_id, written_at, ingested_at, count(*) AS copies
        FROM corpus_lines GROUP BY ALL)
  GROUP BY file_path, batch_id
)
"""

FILE_AUDIT_SQL = f"""WITH {_VERSION_ROWS},
newest AS (
  SELECT file_path, max(batch_id) AS newest_batch FROM (
    SELECT file_path, batch_id FROM corpus_files UNION ALL SELECT file_path, batch_id FROM corpus_lines)
  GROUP BY file_path)
SELECT f.file_id, f.file_path, f.batch_id, coalesce(v.distinct_rows, 0) AS lines_landed,
  CASE
    WHEN position('/' IN f.file_path) > 0 THEN 'nested'
    WHEN starts_with(f.file_path, '_') OR starts_with(f.file_path, '.') THEN 'hidden'
    WHEN n.newest_batch > f.batch_id THEN 'replaced'
    WHEN coalesce(v.distinct_rows, 0) = 0 THEN 'empty'
    ELSE 'read'
  END AS status,
  CASE WHEN f.n_lines IS NOT NULL THEN f.n_lines <> coalesce(v.distinct_rows, 0) END AS listed_mismatch
FROM corpus_files f
LEFT JOIN version_rows v ON f.file_path = v.file_path AND f.batch_id = v.batch_id
LEFT JOIN newest n ON f.file_path = n.file_path"""

REDELIVERED_FILES_SQL = f"""WITH {_VERSION_ROWS}
SELECT file_path, count(*) AS n_versions, min(batch_id) AS first_batch_id, max(batch_id) AS current_batch_id,
       arg_max(distinct_rows, batch_id) AS current_lines
FROM version_rows GROUP BY file_path HAVING count(*) >= 2"""

REPEATED_ROWS_SQL = f"""WITH {_VERSION_ROWS}
SELECT file_path, batch_id, rows::BIGINT AS rows, distinct_rows, (rows - distinct_rows)::BIGINT AS extra_copies
FROM version_rows WHERE rows > distinct_rows"""

LATE_ROWS_SQL = """
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE ingested_at > written_at + INTERVAL 1 DAY) AS late_rows,
       CAST(floor(max(date_diff('microsecond', written_at, ingested_at)) / 1000000.0) AS BIGINT)
         AS max_delay_seconds
FROM (SELECT DISTINCT * FROM corpus_lines) GROUP BY batch_id"""

UNSAFE_NAMES_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT s.entity, bool_or(h.entity IS NOT NULL) AS has_hits,
       CASE WHEN regexp_matches(s.entity, '[\\t\\r\\n]') THEN 'line_break_or_tab' ELSE 'semicolon' END
         AS problem
FROM (SELECT DISTINCT entity FROM scanned) s
LEFT JOIN (SELECT DISTINCT entity FROM hits) h ON s.entity = h.entity
WHERE regexp_matches(s.entity, '[\\t\\r\\n;]')
GROUP BY s.entity"""

# Each top-level file version with its winning keyword (null without hits).
VERSION_WINNERS_CTE = """
WITH rows AS (
  SELECT DISTINCT * FROM corpus_lines
  WHERE position('/' IN file_path) = 0 AND NOT starts_with(file_path, '_') AND NOT starts_with(file_path, '.')
),
tokens AS (
  SELECT * FROM (
    SELECT file_path, batch_id,
           unnest(regexp_split_to_array(
             translate(lower(replace(regexp_replace(text, '^' || chr(65279), ''), 'İ', 'i' || chr(775))),
                       '!"#$''()*,-./:;<=>?[\\]^_|', '                        '),
             '[ \\t\\n\\r\\f]+')) AS token
    FROM rows)
  WHERE token IN ('education', 'politics', 'sports', 'agriculture')
),
counts AS (SELECT file_path, batch_id, token AS keyword, count(*) AS n FROM tokens GROUP BY ALL),
winners AS (
  SELECT file_path, batch_id, keyword AS winner FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, batch_id ORDER BY n DESC, keyword) AS rank FROM counts)
  WHERE rank = 1
),
versions AS (
  SELECT v.file_path, v.batch_id, w.winner
  FROM (SELECT DISTINCT file_path, batch_id FROM rows) v
  LEFT JOIN winners w ON v.file_path = w.file_path AND v.batch_id = w.batch_id
)
"""

# Versions of top-level files whose winning keyword differs from the previous version's.
WINNER_CHANGES_SQL = f"""{VERSION_WINNERS_CTE}
SELECT entity, batch_id, previous_batch_id, winner, previous_winner FROM (
  SELECT file_path AS entity, batch_id, winner,
         lag(batch_id) OVER (PARTITION BY file_path ORDER BY batch_id) AS previous_batch_id,
         lag(winner) OVER (PARTITION BY file_path ORDER BY batch_id) AS previous_winner
  FROM versions)
WHERE previous_batch_id IS NOT NULL AND winner IS DISTINCT FROM previous_winner"""

# Report A per upload batch, as changes: entities won per keyword after each batch landed.
DOMINANCE_CHANGES_SQL = f"""{VERSION_WINNERS_CTE},
as_of AS (
  SELECT b.batch_id, v.winner
  FROM (SELECT DISTINCT batch_id FROM rows) b
  JOIN versions v ON v.batch_id <= b.batch_id
  QUALIFY v.batch_id = max(v.batch_id) OVER (PARTITION BY b.batch_id, v.file_path)
),
won AS (
  SELECT batch_id, winner AS keyword, count(*) AS n FROM as_of WHERE winner IS NOT NULL GROUP BY ALL
),
keywords AS (SELECT DISTINCT keyword FROM won),
grid AS (
  SELECT b.batch_id, k.keyword, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT batch_id FROM rows) b CROSS JOIN keywords k
  LEFT JOIN won c ON c.batch_id = b.batch_id AND c.keyword = k.keyword
)
SELECT batch_id, keyword, change, n_entities FROM (
  SELECT batch_id, keyword, n AS n_entities,
         n - coalesce(lag(n) OVER (PARTITION BY keyword ORDER BY batch_id), 0) AS change
  FROM grid)
WHERE change <> 0"""
