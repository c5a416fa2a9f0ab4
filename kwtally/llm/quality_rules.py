"""Rule-based quality filtering whose thresholds follow the collection.

A few measures are taken of every text. Fixed rules remove texts that are too
short or mostly repetition. For the rest, each language and source has its own
bounds: a mergeable quantile sketch of every measure gives the quartiles of
the group, and a text is refused when it lies far outside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.word_arrays import SPACE, Texts, shingle_hashes, text_chunks
from kwtally.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

#: Measure -> how far beyond the quartiles' own fence a text may lie, in the measure's unit.
SLACK = {"symbols_per_word": 0.1, "dup_line_share": 0.5, "repeat_share": 0.25, "mean_word_chars": 2.0}
#: Fences lie this many interquartile ranges outside the quartiles.
FENCE = 3.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _first_seen(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value within its owner: whether an earlier one equals it, and how many do in all."""
    order = np.lexsort((values, owners))
    new = np.ones(len(values), bool)
    new[1:] = (owners[order][1:] != owners[order][:-1]) | (values[order][1:] != values[order][:-1])
    group = np.cumsum(new) - 1
    again, times = np.empty(len(values), bool), np.empty(len(values), np.int64)
    again[order], times[order] = ~new, np.bincount(group, minlength=1)[group] if len(group) else 0
    return again, times


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of COUNTS for each text."""
    data, n = texts.data, len(texts)
    words = texts.words()
    owners = words.owners()

    characters = ~SPACE[data] & ((data & 0xC0) != 0x80)

    # Lines end at a line feed or with their text; stable order makes the first of equal lines the original.
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.bounds[1:]]))
    line_owner = np.sort(np.concatenate([np.arange(n), np.searchsorted(texts.bounds, breaks, "right") - 1]))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    again, _ = _first_seen(line_owner[has_word], texts.span_hashes(starts[has_word], ends[has_word]))

    windows, bounds = shingle_hashes(texts.span_hashes(words.starts, words.ends), words.bounds, WINDOW_WORDS)
    window_owner = np.repeat(np.arange(n), np.diff(bounds))
    _, times = _first_seen(window_owner, windows)
    first_word = words.bounds[window_owner] + np.arange(len(windows)) - bounds[window_owner]
    repeated = first_word[times > 1]
    cover = np.bincount(repeated, minlength=len(owners) + 1)[: len(owners) + 1].astype(np.int64)
    cover -= np.bincount(repeated + WINDOW_WORDS, minlength=len(owners) + 1)[: len(owners) + 1]
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": texts.count(characters),
        "n_symbols": texts.count(np.isin(data, list(SYMBOLS.encode()))),
        "n_dup_lines": np.bincount(line_owner[has_word][again], minlength=n),
        "n_repeat_words": np.bincount(owners[np.cumsum(cover)[: len(owners)] > 0], minlength=n),
    }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_chunks(batch.column("text")):
            columns = {c: batch.column(c)[rows.start : rows.stop] for c in ("doc_id", "lang", "source")}
            yield pa.record_batch(columns | {k: pa.array(v, pa.int64()) for k, v in text_counts(texts).items()})


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") * MIN_WORDS / F.greatest(words, F.lit(MIN_WORDS)),
        "repeat_share": F.col("n_repeat_words") / words,
        "mean_word_chars": F.col("word_chars") / words,
    }


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) per document.

    docs needs doc_id, text, lang and source. Null texts count as empty and
    fail for want of words. Null languages and sources form groups of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(F.col(c).cast("string").alias(c) for c in ("lang", "source")))
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    counts = docs.mapInArrow(_count_batches, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = materialize(counts.withColumn("base_failed", failed))

    measures = _measures()
    sketches = (
        counts.filter("not base_failed")
        .groupBy("lang", "source")
        .agg(*(F.kll_sketch_agg_double(m.cast("double")).alias(k) for k, m in measures.items()))
    )
    bounds = sketches.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *_fences(measures))
    inside = F.lit(True)
    for k, m in measures.items():
        inside &= m.between(F.col(f"{k}_bounds.low"), F.col(f"{k}_bounds.high"))
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return counts.join(bounds, same_group, "left_outer").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept")
    )


def _fences(measures: dict[str, Column]) -> list[Column]:
    fences = []
    for k in measures:
        low, high = (F.kll_sketch_get_quantile_double(k, F.lit(q)) for q in (0.25, 0.75))
        reach = FENCE * (high - low) + SLACK[k]
        fences.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(f"{k}_bounds"))
    return fences


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_quality_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))
