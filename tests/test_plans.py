"""Shape of the physical plans: what a 1000-executor run depends on.

The tests read Spark's executed plans: no Python in the text path, path
filters in the Parquet scan, no text in the shuffles of keyword counts, the
version filter above the hit aggregate, a partial top-k before the top-k shuffle,
and no cartesian or nested-loop joins anywhere.
"""

from __future__ import annotations

import re

import pytest

from kwtally.plans import analysis, corpus, documents, vocabularies

from .conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate")

BATCH_QUERIES = {
    "keyword_counts": corpus.keyword_counts_query,
    "count_by_dominant": corpus.count_by_dominant_query,
    "group_by_signature": corpus.group_by_signature_query,
    "rank_keywords": corpus.rank_keywords_query,
    "tokenize": corpus.tokenize_query,
    "keyword_totals": analysis.keyword_totals_query,
    "entity_text_stats": analysis.entity_text_stats_query,
    "keyword_cooccurrence_lines": analysis.keyword_cooccurrence_lines_query,
    "near_miss_tokens": analysis.near_miss_tokens_query,
    "keyword_hits_by_month": analysis.keyword_hits_by_month_query,
    "signature_counts": analysis.signature_counts_query,
    "word_frequencies": analysis.word_frequencies_query,
    "top_words_per_entity": analysis.top_words_per_entity_query,
    "vocabulary_size_by_entity": analysis.vocabulary_size_by_entity_query,
    "approx_distinct_tokens_by_entity": analysis.approx_distinct_tokens_by_entity_query,
    "dominance_report_documents": documents.dominance_report_documents_query,
    "ranking_report_documents": documents.ranking_report_documents_query,
    "dominance_report_per_list": vocabularies.dominance_report_per_list_query,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quantiles_join_no_lines(spark):
    plan = _plan(analysis.line_token_quantiles_query(spark, tables_dir("sf0.01")))
    assert plan.count("FileScan") == 1 and "Join" not in plan


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_python_and_no_pairwise_joins(spark, name):
    plan = _plan(BATCH_QUERIES[name](spark, tables_dir("sf0.01")))
    assert not [node for node in PYTHON_NODES + BANNED if node in plan]


def test_count_plan_shape(spark):
    plan = _plan(corpus.keyword_counts_query(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(file_path), Not(StringContains(file_path,/))" in plan
    # The corpus is read once, and what is shuffled holds neither text nor a join.
    assert plan.count("FileScan") == 1 and "Join" not in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not [line for line in exchanges if re.search(r"\btext#", line)]
    # The newest version is chosen among counts: the window stands above them.
    assert plan.index("Window") < plan.index("partial_count")


def test_top_words_limit_runs_before_the_shuffle(spark):
    plan = _plan(analysis.top_words_per_entity_query(spark, tables_dir("sf0.01")))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    # Children print below their parents, so a later line runs earlier.
    lines = plan.splitlines()
    partial_line = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    entity_exchange = next(i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(entity#\d+, \d+\)", line))
    assert partial_line > entity_exchange


def test_frequent_tokens_stay_on_spark(spark):
    plan = _plan(analysis.approx_top_words_query(spark, tables_dir("sf0.01")))
    assert "approx_top_k" in plan and "Pandas" not in plan


def test_current_lines_without_broadcast_match(spark):
    from kwtally.sources.corpus import current_lines, read_corpus_lines

    from .conftest import as_bag

    corpus = read_corpus_lines(spark, tables_dir("odd"))
    broadcast = current_lines(corpus)
    shuffled = current_lines(corpus, max_broadcast_paths=0)
    plan = _plan(shuffled)
    assert "BroadcastHashJoin" not in plan or "LeftSemi" not in plan
    assert as_bag(broadcast.collect()) == as_bag(shuffled.collect())


def test_spread_input_only_when_splits_are_few(spark):
    from kwtally.operators.sizing import fits_broadcast, spread_input

    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    many = spark.range(100).repartition(cores * 2)
    assert spread_input(few).rdd.getNumPartitions() == cores
    assert spread_input(many) is many
    assert fits_broadcast(spark.range(10), 10) and not fits_broadcast(spark.range(11), 10)
