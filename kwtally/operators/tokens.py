"""Normalizing, tokenizing and keyword filtering as DataFrame transformations.

Each function takes and returns a DataFrame and keeps the caller's other
columns, so they chain with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.functions.keywords import checked_keywords
from kwtally.functions.text import DEFAULT_KEYWORDS, normalize, token_pieces


def normalize_text(lines: DataFrame, text: str = "text") -> DataFrame:
    """Lower-cases each line and turns the 24 separator marks into spaces."""
    return lines.withColumn(text, normalize(F.col(text)))


def tokenize(normalized: DataFrame, text: str = "text", token: str = "token") -> DataFrame:
    """One row per token occurrence, keeping every column but the text.

    Lines are split on runs of space, tab, LF, CR and form feed; null text
    gives no rows. Repeats are kept.
    """
    keep = [c for c in normalized.columns if c != text]
    exploded = normalized.select(*keep, F.explode(token_pieces(F.col(text))).alias(token))
    return exploded.where(F.col(token) != "")


def filter_keywords(
    tokens: DataFrame,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
    token: str = "token",
) -> DataFrame:
    """Keeps tokens equal to a keyword; the token column becomes ``keyword``.

    Matching is on whole tokens, so ``educational`` is not a hit. The
    vocabulary is checked and cleaned first.
    """
    words = checked_keywords(keywords)
    return tokens.where(F.col(token).isin(words)).withColumnRenamed(token, "keyword")


def keyword_hits(lines: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS, text: str = "text") -> DataFrame:
    """Normalize, tokenize and filter in one step: one row per keyword hit.

    Each line's pieces are filtered to keywords before they are exploded, so
    only hits become rows; the other tokens never leave the line's array.
    Keeps every column but the text.
    """
    words = checked_keywords(keywords)
    keep = [c for c in lines.columns if c != text]
    hits = F.filter(token_pieces(normalize(F.col(text))), lambda t: t.isin(words))
    return lines.select(*keep, F.explode(hits).alias("keyword"))
