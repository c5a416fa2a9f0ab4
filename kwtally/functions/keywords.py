"""Checking and cleaning a vocabulary before any count runs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kwtally.functions.text import SEPARATOR_MARKS, TOKEN_SPLITTERS

# Status of one vocabulary entry, in the order the checks apply.
STATUS_EMPTY = "empty"
STATUS_SPLITS = "splits"
STATUS_DUPLICATE = "duplicate"
STATUS_OK = "ok"


class KeywordListError(ValueError):
    """A vocabulary has no usable entry, so no count may run on it."""


def clean_keyword(keyword: Column) -> Column:
    """Trims surrounding space, tab, LF, CR and form feed, then lower-cases."""
    trimmed = F.regexp_replace(keyword, "\\A[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+\\z", "")
    return F.lower(trimmed)


def _word_splits(word: str) -> bool:
    return any(c in SEPARATOR_MARKS or c in TOKEN_SPLITTERS for c in word)


def clean_keyword_value(keyword: str | None) -> tuple[str | None, str]:
    """Python twin of the column rules, for vocabularies passed as parameters.

    Returns the cleaned word and its status, ignoring duplicates. Python's
    lower() and Spark's agree on per-character default case mapping.
    """
    if keyword is None:
        return None, STATUS_EMPTY
    cleaned = keyword.strip(" \t\n\r\f").lower()
    if cleaned == "":
        return None, STATUS_EMPTY
    if _word_splits(cleaned):
        return None, STATUS_SPLITS
    return cleaned, STATUS_OK


def checked_keywords(keywords: Iterable[str | None]) -> list[str]:
    """Cleans a vocabulary given as a parameter and drops duplicates.

    Empty entries are dropped. Raises KeywordListError when the tokenizer would
    split an entry, which could then never be counted, and when nothing usable
    remains.
    """
    if isinstance(keywords, str):
        keywords = [keywords]
    kept: list[str] = []
    split: list[str] = []
    for word in keywords:
        cleaned, status = clean_keyword_value(word)
        if status == STATUS_SPLITS:
            split.append(word)
        if status == STATUS_OK and cleaned not in kept:
            kept.append(cleaned)
    if split:
        raise KeywordListError(f"keywords that would be split into several words: {', '.join(map(repr, split))}")
    if not kept:
        raise KeywordListError("the keyword list has no usable entry")
    return kept
