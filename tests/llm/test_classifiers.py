"""Quality rules against brute force; classifiers on odd rows and on held-out rows of the sample tables."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kwtally.llm.language_id import identify_languages, language_id_query
from kwtally.llm.quality_ranking import FEATURES, RIDGE, fit_ranking, learn_ranking, quality_features, quality_scores_query, score_quality
from kwtally.llm.quality_rules import apply_quality_rules
from kwtally.llm.toxicity import learn_toxicity, score_toxicity, toxicity_scores_query
from kwtally.llm.word_arrays import text_chunks
from tests.conftest import tables_dir


def counts(text):
    text, seen, repeated_lines = text or "", set(), 0
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def test_quality_rules_count_like_brute_force(odd_docs, odd_texts, no_docs):
    found = {row.doc_id: row for row in apply_quality_rules(odd_docs).collect()}
    assert {i: tuple(row[1:6]) for i, row in found.items()} == {i: counts(t) for i, t in odd_texts.items()}
    for row in found.values():
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.base_failed and row.kept)
    assert found[0].kept and apply_quality_rules(no_docs).count() == 0


def test_languages_of_odd_texts(spark, odd_docs, no_docs):
    samples = [(1, "the cat sat on the mat and the dog ran to the house", "en"), (2, "der hund und die katze sind in dem haus", "de"), (3, None, "fr"), (4, "x", None)]
    labelled = spark.createDataFrame(samples, "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "the dog and the cat"), (2, "die katze und der hund"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert [row.lang_pred for row in identify_languages(docs, labelled).orderBy("doc_id").collect()] == ["en", "de", "und", "und"]
    assert {row.lang_pred for row in identify_languages(odd_docs, no_docs).collect()} == {"und"}


def test_without_labels_scores_are_neutral(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {row.score for row in score_quality(odd_docs, learn_ranking(odd_docs, none)).collect()} == {0.5}
    assert {row.score for row in score_toxicity(odd_docs, learn_toxicity(odd_docs, none)).collect()} == {0.0}


def test_quality_ranking_learns_from_every_pair(spark):
    """Made-up features; the expected weights come from all pairs written out."""
    random_ = np.random.Generator(np.random.PCG64(3))
    good = np.arange(90) % 3 == 0
    features = random_.normal(size=(90, len(FEATURES))) + good[:, None] * 0.3
    found = fit_ranking(spark.createDataFrame([(int(g), x.tolist()) for g, x in zip(good, features, strict=True)], "label int, features array<double>"))
    rows = (features - features.mean(axis=0)) / (features.std(axis=0) + 1e-6)
    pairs = (rows[good][:, None] - rows[~good]).reshape(-1, len(FEATURES))
    weights = np.zeros(len(FEATURES))
    for _ in range(30):
        wrong = 1 / (1 + np.exp(pairs @ weights))
        curve = (pairs * (wrong * (1 - wrong))[:, None]).T @ pairs / len(pairs) + RIDGE * np.eye(len(FEATURES))
        weights += np.linalg.solve(curve, pairs.T @ wrong / len(pairs) - RIDGE * weights)
    assert np.abs(found.weights - weights).max() < 1e-3
    scores = rows @ weights
    fewest = min(((scores > cut) != good).sum() for cut in [*scores, scores.min() - 1])
    assert ((scores > found.threshold) != good).sum() <= fewest + 1


@pytest.mark.parametrize(("query", "label", "least"), [(quality_scores_query, "quality", 0.99), (toxicity_scores_query, "toxic", 0.97)])
def test_held_out_accuracy(spark, query, label, least):
    labels = spark.read.parquet(f"{tables_dir('sf0.1')}/labels.parquet")
    found = query(spark, tables_dir("sf0.1")).filter("held_out").join(labels, "doc_id").filter(f"{label} is not null").collect()
    assert sum(row.predicted == row[label] for row in found) >= least * len(found) > 0


def test_held_out_languages(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.1')}/documents.parquet")
    found = language_id_query(spark, tables_dir("sf0.1")).filter("held_out").join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert sum(row.lang == row.lang_pred for row in found) >= 0.99 * len(found) > 0


def test_batches_of_many_texts_take_little_memory():
    column = pa.array([f"text {i} has a few words that come again, and again " * 20 for i in range(8000)])
    tracemalloc.start()
    for _, texts in text_chunks(column):
        quality_features(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100 << 20
