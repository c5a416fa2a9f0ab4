"""A quality classifier learned from preferences between documents.

Every labelled good document is preferred to labelled bad ones. Under the
Bradley-Terry model the probability of a preference is the logistic function
of the difference of two scores; with scores linear in a document's features,
fitting is logistic regression on the feature differences of all pairs. A
quantile of the scores then separates what is kept from what is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.quality_rules import text_counts
from kwtally.llm.word_arrays import Texts, text_chunks
from kwtally.llm.written import write_through
from kwtally.session import materialize

RIDGE = 1e-3
#: Scores that differ by less count as equal while the ranking is fitted.
SCORE_STEP = 1 / 64

_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_CAPITAL = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_MARK = np.isin(np.arange(256), list(b"!\"#$%&'()*+/:;<=>?@[\\]^_`{|}~"))

FEATURES = ["words", "word_length", "symbols", "marks", "digits", "capitals", "repeated_lines", "repeated_windows", "word_runs", "variety"]


def quality_features(texts: Texts) -> np.ndarray:
    """One row of FEATURES for each text; a text without words has zeros."""
    counts = text_counts(texts)
    words = texts.words()
    hashes, owners = texts.span_hashes(words.starts, words.ends), words.owners()
    same = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    runs = np.bincount(owners[1:][same], minlength=len(texts))
    order = np.lexsort((hashes, owners))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owners[order][1:] != owners[order][:-1])
    distinct = np.bincount(owners[order][new], minlength=len(texts))
    n, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    return np.column_stack(
        [
            np.log1p(counts["n_words"]) / 10,
            np.minimum(counts["word_chars"] / n, 30) / 10,
            np.sqrt(np.minimum(counts["n_symbols"] / n, 1)),
            np.sqrt(np.minimum(texts.count(_MARK[texts.data]) / n, 1)),
            np.sqrt(texts.count(_DIGIT[texts.data]) / chars),
            np.sqrt(texts.count(_CAPITAL[texts.data]) / chars),
            np.minimum(counts["n_dup_lines"] / n * 10, 1),
            counts["n_repeat_words"] / n,
            np.sqrt(runs / n),
            # Long texts repeat words; Herdan's ratio of logarithms hardly depends on length.
            np.log1p(distinct) / np.log1p(n),
        ]
    ) * (counts["n_words"] > 0)[:, None]


@dataclass
class Ranking:
    """score = weights . (features - centre) / scale - threshold; above 0 a document is kept."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        score = ((features - self.centre) / self.scale) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def _all_pairs_step(good: tuple[np.ndarray, ...], bad: tuple[np.ndarray, ...], weights: np.ndarray) -> np.ndarray:
    """One Newton step over every pair of a good and a bad document.

    good and bad hold, for groups of documents with nearly equal scores: their
    number, mean score, sum of features and sum of products of features.
    """
    (n_good, s_good, x_good, xx_good), (n_bad, s_bad, x_bad, xx_bad) = good, bad
    pairs = n_good.sum() * n_bad.sum()
    wrong = 1 / (1 + np.exp(np.clip(s_good[:, None] - s_bad, -30, 30)))
    curved = wrong * (1 - wrong)
    slope = ((wrong @ n_bad) @ x_good - (n_good @ wrong) @ x_bad) / pairs - RIDGE * weights
    cross = x_good.T @ curved @ x_bad
    curve = np.tensordot(curved @ n_bad, xx_good, 1) + np.tensordot(n_good @ curved, xx_bad, 1) - cross - cross.T
    return np.linalg.solve(curve / pairs + RIDGE * np.eye(len(weights)), slope)


def fit_ranking(labelled: DataFrame) -> Ranking:
    """Fits the score on preferences of every good row of (label, features) over every other, then its threshold.

    Documents are grouped by label and score, rounded to SCORE_STEP, and what the
    pairs of two groups add up to follows from sums over each group. The
    threshold is the score that misjudges the fewest rows. Without rows of both
    labels every score is 0.5. labelled is read once for each step, so it should
    be saved.
    """
    width = len(FEATURES)
    columns = [F.element_at("features", k + 1) for k in range(width)]
    facts = labelled.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]
    ).first()
    if not facts[0] or not facts[1]:
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    centre, scale = np.array(facts[2 : 2 + width]), np.array(facts[2 + width :]) + 1e-6
    schema = ", ".join(["label int, step long, score double", *[f"x{k} double" for k in range(width)]])

    def scored(weights: np.ndarray) -> DataFrame:
        # Scores are worked out here, so that the plan of all steps is the same and compiled once.
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = (batch.column("features").flatten().to_numpy().reshape(-1, width) - centre) / scale
                scores = rows @ weights
                steps = np.round(scores / SCORE_STEP).astype(np.int64)
                yield pa.record_batch({"label": batch.column("label"), "step": steps, "score": scores} | {f"x{k}": rows[:, k] for k in range(width)})

        return labelled.mapInArrow(run, schema)

    upper = np.triu_indices(width)
    sums = [F.sum(f"x{k}") for k in range(width)] + [F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in zip(*upper, strict=True)]
    weights = np.zeros(width)
    for _ in range(25):
        found = np.array(scored(weights).groupBy("label", "step").agg(F.count(F.lit(1)), F.avg("score"), *sums).collect(), float)
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        products = np.zeros((len(found), width, width))
        products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = found[:, 4 + width :]
        sides = [(part[:, 2], part[:, 3], part[:, 4 : 4 + width], products[found[:, 0] == label]) for label in (1, 0) for part in [found[found[:, 0] == label]]]
        step = _all_pairs_step(*sides, weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break

    counts = scored(weights).groupBy("step").agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), F.min("score"), F.max("score"))
    counts = np.array(counts.collect(), float)
    _, n_good, n_bad, least, most = counts[np.argsort(counts[:, 0])].T
    misjudged = np.concatenate([[0], np.cumsum(n_good - n_bad)]) + n_bad.sum()
    cut = int(np.argmin(misjudged))
    return Ranking(centre, scale, weights, float((most[max(cut - 1, 0)] + least[min(cut, len(least) - 1)]) / 2))


def document_features(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every document. Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch.column("text")):
                features = pa.array(list(quality_features(texts)), pa.list_(pa.float64()))
                yield pa.record_batch({"doc_id": batch.column("doc_id")[rows.start : rows.stop], "features": features})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, features array<double>")


def _learned(features: DataFrame, labels: DataFrame) -> Ranking:
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).filter("label in (0, 1)")
    return fit_ranking(materialize(features.join(known, "doc_id").select("label", "features")))


def _scored(features: DataFrame, ranking: Ranking) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(ranking.probability(rows), pa.float64())})

    return features.mapInArrow(run, "doc_id long, score double")


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fits the ranking on all documents that labels (doc_id, quality) marks with 0 or 1."""
    return _learned(document_features(docs), labels)


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """(doc_id, score) for every document: near 1 for good texts, near 0 for bad ones. Null texts count as empty."""
    return _scored(document_features(docs), ranking)


def _learned_and_scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every document by the ranking learned from labels; each text is looked at once."""
    features = write_through(document_features(docs), "quality-features")
    return _scored(features, _learned(features, labels))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~_held_out())
    scored = _learned_and_scored(docs, labels)
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality ranking does not reject, with all their columns."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~_held_out())
    rejected = _learned_and_scored(docs, labels).filter("score < 0.5").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")
