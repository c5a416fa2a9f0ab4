"""The saved-profile queries stated in plain SQL, as an independent check.

The statements run on DuckDB over a view named saved_profiles and spell out
the line format's rules directly with list functions.
"""

from __future__ import annotations

from kwtally.plans.corpus_sql import CURRENT_LINES_CTE

# Every saved line with its entries and its first fault (null when readable).
PARSED_LINES_CTE = """
split_lines AS (
  SELECT line_id, run_id, value,
         strpos(value, chr(9)) AS tab,
         split_part(value, chr(9), 1) AS entity,
         substr(value, strpos(value, chr(9)) + 1) AS body
  FROM saved_profiles
),
pieces AS (
  SELECT *, string_split(left(body, length(body) - 1), '#') AS entries FROM split_lines
),
checked AS (
  SELECT *,
    CASE
      WHEN tab = 0 THEN 'no_tab'
      WHEN entity = '' THEN 'empty_entity'
      WHEN body = '' THEN 'empty_body'
      WHEN NOT ends_with(body, '#')
        OR list_bool_or(list_transform(entries,
             lambda e: strpos(e, 'repeated') = 0 OR split_part(e, 'repeated', 1) = '')) THEN 'bad_entry'
      WHEN list_bool_or(list_transform(entries,
             lambda e: NOT regexp_full_match(substr(e, strpos(e, 'repeated') + 8), '[0-9]+')
                  OR coalesce(TRY_CAST(substr(e, strpos(e, 'repeated') + 8) AS BIGINT), 0) < 1))
        THEN 'bad_count'
      WHEN len(list_distinct(list_transform(entries, lambda e: split_part(e, 'repeated', 1)))) < len(entries)
        THEN 'duplicate_keyword'
    END AS reason
  FROM pieces
),
entries AS (
  SELECT line_id, run_id, entity,
         split_part(e, 'repeated', 1) AS keyword,
         CAST(substr(e, strpos(e, 'repeated') + 8) AS BIGINT) AS n
  FROM (SELECT line_id, run_id, entity, unnest(entries) AS e FROM checked WHERE reason IS NULL)
),
counts AS (
  SELECT run_id, entity, keyword, sum(n) AS n FROM entries GROUP BY run_id, entity, keyword
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, entity ORDER BY n DESC, keyword) AS rank FROM counts
),
signatures AS (
  SELECT run_id, entity, string_agg(rank || '.' || keyword || ';', '' ORDER BY rank) AS signature
  FROM ranked GROUP BY run_id, entity
)
"""

PROFILE_ENTRIES_SQL = f"WITH {PARSED_LINES_CTE} SELECT line_id, run_id, entity, keyword, n FROM entries"

BAD_PROFILE_LINES_SQL = (
    f"WITH {PARSED_LINES_CTE} SELECT line_id, run_id, value, reason FROM checked WHERE reason IS NOT NULL"
)

DOMINANCE_BY_RUN_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT run_id, keyword, count(*) AS n_entities FROM ranked WHERE rank = 1 GROUP BY run_id, keyword"""

RANKING_BY_RUN_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT run_id, signature, list(entity ORDER BY entity) AS entities
FROM signatures GROUP BY run_id, signature"""

SIGNATURE_CHANGES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT entity, run_id, previous_run_id, signature, previous_signature FROM (
  SELECT entity, run_id, signature,
         lag(run_id) OVER (PARTITION BY entity ORDER BY run_id) AS previous_run_id,
         lag(signature) OVER (PARTITION BY entity ORDER BY run_id) AS previous_signature
  FROM signatures)
WHERE previous_run_id IS NOT NULL AND signature <> previous_signature"""

# Both reports of the entities whose names a profile line can hold.
TWO_STAGE_REPORTS_SQL = f"""WITH {CURRENT_LINES_CTE},
saved AS (SELECT * FROM ranked WHERE NOT regexp_matches(entity, '[\\t\\r\\n]'))
SELECT 'A' AS report, keyword AS key, CAST(count(*) AS VARCHAR) AS value FROM saved WHERE rank = 1 GROUP BY keyword
UNION ALL
SELECT 'B' AS report, signature AS key, string_agg(entity || ';', '' ORDER BY entity) AS value
FROM (SELECT entity, string_agg(rank || '.' || keyword || ';', '' ORDER BY rank) AS signature FROM saved GROUP BY entity)
GROUP BY signature"""

# The newest run of each entity, its counts summed; sums beyond 64 bits cannot be read back.
COMBINED_RUNS_SQL = f"""WITH {PARSED_LINES_CTE},
sums AS (
  SELECT entity, run_id, keyword, sum(n::HUGEINT) AS n FROM entries
  WHERE (entity, run_id) IN (SELECT (entity, max(run_id)) FROM entries GROUP BY entity)
  GROUP BY ALL
)
SELECT entity, run_id, entity || chr(9) || string_agg(keyword || 'repeated' || n || '#', '' ORDER BY keyword) AS profile
FROM sums GROUP BY entity, run_id HAVING max(n) <= 9223372036854775807"""
