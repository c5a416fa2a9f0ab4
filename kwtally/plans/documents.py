"""Both reports over any table with an entity column and a text column.

Here every row counts, repeated rows included, and the entity is whatever
column the caller names (cast to a string). The text rules are the same as
for a landed corpus. Shown on the ``documents`` table, whose prose never uses
the default keywords, with the vocabulary ``as, be, by, this``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.functions.keywords import checked_keywords
from kwtally.operators.counts import keyword_counts
from kwtally.operators.sizing import spread_input
from kwtally.operators.tokens import keyword_hits
from kwtally.plans.corpus import dominance_report, ranking_report
from kwtally.sources.tables import read_table

# The vocabulary used on the documents table: four common English words.
DOCUMENT_KEYWORDS = ("as", "be", "by", "this")


def table_keyword_counts(
    table: DataFrame,
    entity: Column | str,
    text: str = "text",
    keywords: Iterable[str] = DOCUMENT_KEYWORDS,
) -> DataFrame:
    """Keyword hits per entity of any text table: entity, keyword, n.

    Rows with a null entity are dropped; null text has no tokens.
    """
    words = checked_keywords(keywords)
    entity_col = F.col(entity) if isinstance(entity, str) else entity
    lines = table.select(entity_col.alias("entity"), F.col(text).alias("text")).where(F.col("entity").isNotNull())
    return keyword_counts(keyword_hits(spread_input(lines), words))


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def dominance_report_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report A over documents grouped by source: keyword, n_entities."""
    return dominance_report(table_keyword_counts(_documents(spark, tables_dir), "source"))


def ranking_report_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report B over documents, each document its own entity: signature, entities."""
    entity = F.col("doc_id").cast("string")
    return ranking_report(table_keyword_counts(_documents(spark, tables_dir), entity))


def keyword_counts_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword hits per document: doc_id, keyword, n."""
    counts = table_keyword_counts(_documents(spark, tables_dir), "doc_id")
    return counts.select(F.col("entity").alias("doc_id"), "keyword", "n")
