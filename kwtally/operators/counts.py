"""Counting keyword hits and collecting them per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyword_counts(hits: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """One row per group and keyword with at least one hit; n is a 64-bit count.

    The count is combined map-side before the shuffle, so a hot entity sends
    one partial row per task and keyword, not one row per hit.
    """
    return hits.groupBy(*by, "keyword").agg(F.count(F.lit(1)).alias("n"))


def keyword_profiles(counts: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """One row per entity: a map from each of its keywords to its count.

    The map is built from (keyword, n) pairs sorted by keyword, so it is the
    same whatever the input order. Its size is bounded by the vocabulary.
    """
    pairs = F.array_sort(F.collect_list(F.struct("keyword", "n")))
    return counts.groupBy(*by).agg(F.map_from_entries(pairs).alias("counts"))


def explode_profiles(profiles: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Turns per-entity count maps back into (entity, keyword, n) rows."""
    return profiles.select(*by, F.explode("counts").alias("keyword", "n"))
