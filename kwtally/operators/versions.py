"""Keyword counts of file versions, from one pass over landed lines.

A file can be delivered several times, and only its newest version counts. The
functions here first reduce each line to its keyword hits, so that neither text
nor lines without hits are ever shuffled, and choose versions afterwards, among
counts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwtally.functions.keywords import checked_keywords
from kwtally.functions.text import normalize, token_pieces

#: What tells two lines with hits apart: rows that agree in all of it are one landed line.
LINE_KEY = ["entity", "batch_id", "line_no", "written_at", "ingested_at", "text_digest"]


def hit_lines(lines: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Each landed line reduced to LINE_KEY and ``hits``, its keyword hits in order.

    lines has the columns of the landing table. A line without hits only shows
    that its file version exists: what tells it from others is null, so that
    all such lines of a version become one row once repeats are dropped.
    """
    words = checked_keywords(keywords)
    # A plain search leaves out most lines before any is cut into tokens.
    lowered = F.lower("text")
    possible = reduce(or_, [F.contains(lowered, F.lit(word)) for word in words])
    found = F.when(possible, F.filter(token_pieces(normalize(F.col("text"))), lambda t: t.isin(words)))
    hits = F.coalesce(found, F.array().cast("array<string>"))
    reduced = lines.select(F.col("file_path").alias("entity"), "batch_id", "line_no", "written_at", "ingested_at", "text", hits.alias("hits"))
    held = F.size("hits") > 0
    return reduced.select(
        "entity",
        "batch_id",
        *[F.when(held, F.col(c)).alias(c) for c in LINE_KEY[2:5]],
        F.when(held, F.sha2("text", 256)).alias("text_digest"),
        "hits",
    )


def count_versions(distinct_lines: DataFrame) -> DataFrame:
    """Hits per file version and keyword: entity, batch_id, keyword, n.

    A version's lines without hits give it one row with a null keyword, so that
    a newest version without any hits is known as well.
    """
    hits = distinct_lines.select("entity", "batch_id", F.explode_outer("hits").alias("keyword"))
    return hits.groupBy("entity", "batch_id", "keyword").agg(F.count(F.lit(1)).alias("n"))


def newest_version_counts(counts: DataFrame) -> DataFrame:
    """The rows of each entity's highest batch_id that have a keyword: entity, keyword, n, batch_id.

    A window holds one entity's versions and keywords, whatever the size of its
    files.
    """
    newest = F.max("batch_id").over(Window.partitionBy("entity"))
    current = counts.withColumn("newest", newest).where((F.col("batch_id") == F.col("newest")) & F.col("keyword").isNotNull())
    return current.select("entity", "keyword", "n", "batch_id")
