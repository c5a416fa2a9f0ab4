"""The batch-by-batch count store and the approximate reports."""

from __future__ import annotations

import bisect
import os

import pytest
from pyspark.sql import functions as F

from kwtally.functions.keywords import KeywordListError
from kwtally.plans import analysis, analysis_sql, corpus_sql, vocabularies
from kwtally.plans.upsert import ProfileStore
from kwtally.plans.vocabularies import require_usable, validate_keyword_lists
from kwtally.sources.corpus import read_corpus_lines
from kwtally.sources.tables import read_table

from .builders import corpus_from_texts
from .conftest import as_bag, duckdb_rows, tables_dir


def test_store_is_the_same_in_any_order_and_on_reapply(spark, scratch):
    source = tables_dir("odd")
    corpus = read_corpus_lines(spark, source)
    batches = sorted(r["batch_id"] for r in corpus.select("batch_id").distinct().collect())
    store = ProfileStore(spark, os.path.join(scratch, "store"))
    for batch_id in reversed(batches):
        assert store.refresh(corpus.where(F.col("batch_id") == batch_id))
    assert not any(store.refresh(corpus.where(F.col("batch_id") == b)) for b in batches)
    assert not store.refresh(corpus)
    _, expected = duckdb_rows(source, corpus_sql.UPSERTED_COUNTS_SQL)
    assert as_bag(store.counts().collect()) == as_bag(expected)


def test_rows_that_land_late_in_an_applied_batch_count(spark, scratch):
    first = corpus_from_texts(spark, {"Alpha": ["sports"], "Beta": ["x"]})
    late = corpus_from_texts(spark, {"Alpha": ["sports", "politics sports"], "Beta": ["x"]})
    store = ProfileStore(spark, os.path.join(scratch, "store"))
    assert store.refresh(first) and store.refresh(late) and not store.refresh(late)
    assert sorted(tuple(r) for r in store.counts().collect()) == [("Alpha", "politics", 1, 1), ("Alpha", "sports", 2, 1)]
    # A later version without hits leaves the entity without rows.
    assert store.refresh(late.unionByName(corpus_from_texts(spark, {"Alpha": ["nothing"]}, batch_id=2)))
    assert store.counts().count() == 0


def test_distinct_token_estimates(spark):
    directory = tables_dir("sf0.01")
    estimates = {r["entity"]: r["n_distinct_est"] for r in analysis.approx_distinct_tokens_by_entity_query(spark, directory).collect()}
    _, exact = duckdb_rows(directory, analysis_sql.VOCABULARY_SIZE_SQL)
    exact = {r[0]: r[1] for r in exact}
    assert set(estimates) == set(exact)
    for entity, value in exact.items():
        if value <= 100:
            assert estimates[entity] == value
        assert abs(estimates[entity] - value) <= 0.05 * value


def test_keyword_reach_estimates(spark):
    directory = tables_dir("sf0.01")
    estimates = {r["keyword"]: r["n_entities_est"] for r in analysis.approx_keyword_reach_query(spark, directory).collect()}
    _, exact = duckdb_rows(directory, analysis_sql.KEYWORD_REACH_SQL)
    exact = {r[0]: r[1] for r in exact}
    assert set(estimates) == set(exact)
    for keyword, value in exact.items():
        assert estimates[keyword] == value if value <= 100 else abs(estimates[keyword] - value) <= 0.02 * value


def test_top_words_bounds(spark):
    directory = tables_dir("sf0.01")
    top = analysis.approx_top_words_query(spark, directory).collect()
    _, freq = duckdb_rows(directory, analysis_sql.WORD_FREQUENCIES_SQL)
    counts = {r[0]: r[1] for r in freq}
    total = sum(counts.values())
    hundredth = sorted(counts.values(), reverse=True)[99]
    assert len(top) <= 100
    listed = {r["token"] for r in top}
    assert all(abs(r["n_est"] - counts[r["token"]]) <= 0.001 * total for r in top)
    assert {t for t, c in counts.items() if c > hundredth + 0.002 * total} <= listed
    assert all(counts[t] >= hundredth - 0.002 * total for t in listed)


def test_line_quantiles(spark):
    directory = tables_dir("sf0.01")
    rows = analysis.line_token_quantiles_query(spark, directory).collect()
    _, values = duckdb_rows(directory, analysis_sql.LINE_TOKEN_COUNTS_SQL)
    values = sorted(v[0] for v in values)
    n = len(values)
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99, 0.999, 1.0]
    for row in rows:
        if row["q"] == 1.0:
            assert row["tokens"] == values[-1]
            continue
        low, high = bisect.bisect_left(values, row["tokens"]), bisect.bisect_right(values, row["tokens"])
        assert low <= row["q"] * n + 0.005 * n and high >= row["q"] * n - 0.005 * n



def test_list_without_usable_entry_is_refused(spark):
    lists = read_table(spark, tables_dir("sf0.01"), "keyword_lists")
    with pytest.raises(KeywordListError):
        require_usable(lists, 10)
    assert require_usable(lists, 3) == ["agriculture", "education", "politics", "sports"]
    usable = {r["list_id"] for r in validate_keyword_lists(lists).where("status = 'ok'").collect()}
    reported = {
        r["list_id"] for r in vocabularies.dominance_report_per_list_query(spark, tables_dir("sf0.01")).collect()
    }
    assert 10 not in usable and reported <= usable


def test_large_vocabularies_take_the_join_path(spark):
    directory = tables_dir("odd")
    lists = read_table(spark, directory, "keyword_lists")
    vocab = vocabularies.usable_vocabularies(lists)
    corpus = read_corpus_lines(spark, directory)
    inline = vocabularies.list_keyword_counts(corpus, vocab)
    joined = vocabularies.list_keyword_counts(corpus, vocab, max_inline_words=1)
    assert as_bag(inline.collect()) == as_bag(joined.collect())
    none = vocabularies.list_keyword_counts(corpus, vocab.where("list_id < 0"))
    assert none.count() == 0


def test_approx_distinct_is_exact_for_small_groups(spark):
    from kwtally.operators.sketches import approx_distinct

    rows = [("a", f"t{i % 37}") for i in range(500)] + [("b", "x"), ("b", "x"), ("b", None)]
    df = spark.createDataFrame(rows, "entity string, token string")
    got = {r["entity"]: r["n_distinct_est"] for r in approx_distinct(df, ["entity"], "token").collect()}
    assert got == {"a": 37, "b": 1}
