"""The documents-table reports stated in plain SQL, as an independent check."""

from __future__ import annotations

# Hits of the words as, be, by, this in every documents row, with three entities.
DOCUMENT_HITS_CTE = """
normalized AS (
  SELECT source, doc_id,
         translate(lower(replace(regexp_replace(text, '^' || chr(65279), ''), 'İ', 'i' || chr(775))),
                   '!"#$''()*,-./:;<=>?[\\]^_|', '                        ') AS text
  FROM documents
),
tokens AS (
  SELECT * FROM (
    SELECT source, doc_id, unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS token FROM normalized)
  WHERE token <> ''
),
hits AS (SELECT source, doc_id, token AS keyword FROM tokens WHERE token IN ('as', 'be', 'by', 'this'))
"""

DOCUMENT_DOMINANCE_SQL = f"""WITH {DOCUMENT_HITS_CTE},
counts AS (SELECT source AS entity, keyword, count(*) AS n FROM hits WHERE source IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY n DESC, keyword) AS rank FROM counts)
SELECT keyword, count(*) AS n_entities FROM ranked WHERE rank = 1 GROUP BY keyword"""

DOCUMENT_RANKING_SQL = f"""WITH {DOCUMENT_HITS_CTE},
counts AS (SELECT CAST(doc_id AS VARCHAR) AS entity, keyword, count(*) AS n FROM hits GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY n DESC, keyword) AS rank FROM counts),
signatures AS (
  SELECT entity, string_agg(rank || '.' || keyword || ';', '' ORDER BY rank) AS signature
  FROM ranked GROUP BY entity)
SELECT signature, list(entity ORDER BY entity) AS entities FROM signatures GROUP BY signature"""

DOCUMENT_COUNTS_SQL = f"""WITH {DOCUMENT_HITS_CTE}
SELECT doc_id, keyword, count(*) AS n FROM hits GROUP BY doc_id, keyword"""
