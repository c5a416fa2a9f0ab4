"""Grouping entities by keyword shares, phrases, and words around hits."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kwtally.functions.keywords import KeywordListError
from kwtally.plans import vocabularies, vocabularies_sql
from kwtally.plans.corpus import corpus_keyword_counts
from kwtally.plans.discovery import BLOCK, DEFAULT_PHRASES, current_blocks, group_by_share, keyword_concordance, neighbouring_words, phrase_counts
from kwtally.sources.corpus import read_corpus_lines

from .builders import corpus_from_rows, corpus_from_texts
from .conftest import as_bag, duckdb_rows, tables_dir

WORDS = ("education", "politics", "sports", "agriculture")


def _check_groups(counts: list, groups: dict[str, int], k: int) -> None:
    """The laws of a settled grouping, worked out entity by entity."""
    hits = defaultdict(dict)
    for row in counts:
        hits[row["entity"]][row["keyword"]] = row["n"]
    points = {e: tuple(n.get(w, 0) / sum(n.values()) for w in WORDS) for e, n in hits.items()}
    assert set(groups) == set(points)
    assert len(set(groups.values())) == min(k, len(set(points.values())))
    members = defaultdict(list)
    for entity, group in groups.items():
        members[group].append(points[entity])
    centres = {g: [sum(x) / len(ps) for x in zip(*ps, strict=True)] for g, ps in members.items()}

    def distance(entity: str, group: int) -> float:
        return sum((x - y) ** 2 for x, y in zip(points[entity], centres[group], strict=True))

    nearer = sum(min(distance(e, g) for g in centres) < distance(e, groups[e]) - 1e-12 for e in points)
    assert nearer <= -(-len(points) // 100)
    together = defaultdict(set)
    for entity, point in points.items():
        together[point].add(groups[entity])
    assert all(len(found) == 1 for found in together.values())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_share_groups_of_samples(spark, scale):
    counts = corpus_keyword_counts(read_corpus_lines(spark, tables_dir(scale)))
    _check_groups(counts.collect(), {r["entity"]: r["group_id"] for r in group_by_share(counts).collect()}, 8)


def test_share_groups_of_few_and_many_points(spark):
    schema, random_ = "entity string, keyword string, n bigint", random.Random(4)
    few = [(f"e{i}", WORDS[i % 3], i + 1) for i in range(12)]
    # Shares that differ only in size, crowded ones, and one far from all others.
    many = [(f"m{i}", w, random_.choice([1, 1, 2, 50])) for i in range(400) for w in WORDS[: 1 + i % 4]] + [("far", "agriculture", 9)]
    for rows, k in ((few, 8), (many, 8), (many, 1), (few[:1], 8)):
        counts = spark.createDataFrame(rows, schema)
        groups = {r["entity"]: r["group_id"] for r in group_by_share(counts, k=k).collect()}
        _check_groups(counts.collect(), groups, k)
    assert group_by_share(spark.createDataFrame([], schema)).count() == 0


def test_concordance_counts_are_keyword_counts(spark):
    corpus = read_corpus_lines(spark, tables_dir("sf0.01"))
    rows = keyword_concordance(corpus).groupBy("entity", "keyword").count().collect()
    assert as_bag(rows) == as_bag(corpus_keyword_counts(corpus).collect())


def test_words_around_hits(spark):
    corpus = corpus_from_texts(spark, {"A": ["a b, c-d e f Sports (g) sports", "sports", None, "none"]})
    rows = sorted(tuple(r)[1:] for r in keyword_concordance(corpus, width=3).collect())
    assert rows == [(0, 7, "sports", "d e f", "g sports"), (0, 9, "sports", "f sports g", ""), (1, 1, "sports", "", "")]


def test_phrases_overlap_and_stay_on_their_line(spark):
    files = {"A": ["The THE the", "Well-being... well", "being e_sports"], "B": ["the and the and the", None], "C": ["of", "the"]}
    found = {tuple(r) for r in phrase_counts(corpus_from_texts(spark, files), [*DEFAULT_PHRASES, "THE  and-the", "the"]).collect()}
    assert found == {
        ("the the", "A", 2), ("well being", "A", 1), ("e sports", "A", 1), ("the", "A", 3),
        ("the and the", "B", 2), ("the", "B", 3), ("the", "C", 1),
    }
    with pytest.raises(KeywordListError):
        phrase_counts(corpus_from_texts(spark, files), ["fine words", "-!-"])


def _rewritten_corpus(spark):
    """Files of one to forty lines: some delivered twice, the second time with fewer lines, and all rows of one landed twice."""
    random_, texts = random.Random(8), {}
    for i in range(12):
        for batch_id in range(1, 2 + i % 2):
            texts[f"f{i}", batch_id] = [" ".join(random_.choices("abc", k=random_.randint(0, 5))) for _ in range((1 + i * 4) // batch_id)]
    rows = [(path, no, text, batch_id, None, None) for (path, batch_id), lines in texts.items() for no, text in enumerate(lines)]
    newest = {path: lines for (path, _), lines in texts.items()}
    return corpus_from_rows(spark, rows + [row for row in rows if row[0] == "f11"]), newest


@pytest.mark.parametrize("block_lines", [3, 10_000])
def test_neighbours_are_counted_once_per_entity_however_files_are_cut(spark, block_lines):
    corpus, files = _rewritten_corpus(spark)
    pairs = [(path, *pair) for path, lines in files.items() for line in lines for pair in zip(line.split(), line.split()[1:], strict=False)]
    expected = {}
    for a, b in {pair[1:] for pair in pairs}:
        held = [path for path, *pair in pairs if pair == [a, b]]
        expected[a, b] = len(held), len(set(held)), len(held) * len(pairs) / (sum(p[1] == a for p in pairs) * sum(p[2] == b for p in pairs))
    found = {(r["word_a"], r["word_b"]): (r["n"], r["n_entities"], pytest.approx(r["lift"])) for r in neighbouring_words(corpus, block_lines).collect()}
    assert found == expected


def test_what_is_counted_per_block_stays_where_the_lines_are(spark):
    corpus, _ = _rewritten_corpus(spark)
    words = current_blocks(corpus, 3).select(*BLOCK, F.explode(F.split("text", " ")).alias("word"))
    plan = words.groupBy(*BLOCK, "word").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(file_path" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and ("word" in line or "text" in line)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_entities_ranked_per_list(spark, scale):
    directory = tables_dir(scale)
    rows = vocabularies.rank_entities_per_list_query(spark, directory).collect()
    _, expected = duckdb_rows(directory, vocabularies_sql.ENTITY_SCORES_PER_LIST_SQL)
    assert as_bag(tuple(r)[:4] for r in rows) == as_bag(expected)
    lists = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["rank"]):
        lists[row["list_id"]].append(row)
    for ranked in lists.values():
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert all(a["score"] >= b["score"] > 0 for a, b in zip(ranked, ranked[1:], strict=False))
