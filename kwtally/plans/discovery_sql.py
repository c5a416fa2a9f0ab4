"""The discovery queries stated in plain SQL, as an independent check.

The statements run on DuckDB over views named after the tables and reuse the
current-line rules of the corpus statements.
"""

from __future__ import annotations

from kwtally.plans.corpus_sql import CURRENT_LINES_CTE

_PLACED_CTE = f"""WITH {CURRENT_LINES_CTE},
token_lists AS (
  SELECT entity, line_no, line_id,
         list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'), lambda t: t <> '') AS words
  FROM normalized WHERE text IS NOT NULL
),
placed AS (
  SELECT entity, line_no, line_id, words, unnest(range(1, len(words) + 1)) AS position FROM token_lists
)"""

CONCORDANCE_SQL = f"""{_PLACED_CTE}
SELECT entity, line_no, position, words[position] AS keyword,
       array_to_string(words[greatest(position - 5, 1):position - 1], ' ') AS before,
       array_to_string(words[position + 1:position + 5], ' ') AS after
FROM placed WHERE words[position] IN ('education', 'politics', 'sports', 'agriculture')"""

DISTINCTIVE_WORDS_SQL = f"""WITH {CURRENT_LINES_CTE},
words AS (SELECT entity, token, count(*) AS n FROM tokens GROUP BY entity, token)
SELECT entity, token, n, count(*) OVER (PARTITION BY token) AS n_entities,
       n / sum(n) OVER (PARTITION BY entity)
         * ln((SELECT count(DISTINCT entity) FROM words) / count(*) OVER (PARTITION BY token)) AS score
FROM words"""

NEIGHBOURING_WORDS_SQL = f"""{_PLACED_CTE},
pairs AS (
  SELECT words[position] AS word_a, words[position + 1] AS word_b, count(*) AS n, count(DISTINCT entity) AS n_entities
  FROM placed WHERE position < len(words) GROUP BY ALL
)
SELECT word_a, word_b, n, n_entities,
       n::DOUBLE * sum(n) OVER () / (sum(n) OVER (PARTITION BY word_a) * (sum(n) OVER (PARTITION BY word_b))::DOUBLE) AS lift
FROM pairs"""

PHRASE_COUNTS_SQL = f"""{_PLACED_CTE},
phrases(phrase) AS (VALUES ('well being'), ('e sports'), ('index html'), ('of the'), ('the the'), ('the and the'))
SELECT phrase, entity, count(*) AS n
FROM placed JOIN phrases
  ON array_to_string(words[position:position + len(string_split(phrase, ' ')) - 1], ' ') = phrase
GROUP BY phrase, entity"""
