"""The Spark plans against a plain Python restatement, on random odd corpora.

Each case is generated row by row: repeated rows, several versions of a
path, hidden and nested paths, null and blank lines, byte-order marks,
carriage returns, marks that split and marks that do not. The corpora are
made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from kwtally.plans.analysis import entity_text_stats, keyword_totals, word_counts_by_entity
from kwtally.plans.corpus import corpus_keyword_counts, dominance_report, ranking_report

from .builders import corpus_from_rows

KEYWORDS = ["education", "politics", "sports", "agriculture"]
PIECES = KEYWORDS + ["Sports", "EDUCATION", "educational", "esports", "sports&x", "x", "y"]
GLUE = [" ", "  ", "\t", ",", "-", "_", ".", "'", " ", "\x0b", "&", "+", "\r", "\f", "’"]
PATHS = ["Alpha", "Beta", "Gamma", "Delta Two", "a+b", "_hidden", ".dot", "old/Alpha", "Alpha.gz"]
MARKS = "!\"#$'()*,-./:;<=>?[\\]^_|"


def _line(rng: random.Random) -> str | None:
    roll = rng.random()
    if roll < 0.05:
        return None
    if roll < 0.1:
        return rng.choice(["", "   ", "\t"])
    parts = []
    for _ in range(rng.randint(1, 8)):
        parts.append(rng.choice(PIECES))
        parts.append(rng.choice(GLUE))
    text = "".join(parts)
    if rng.random() < 0.1:
        text = "﻿" + text
    return text


def _corpus_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    base = dt.datetime(2026, 2, 1)
    rows = []
    for path in PATHS:
        for batch in rng.sample([1, 2, 3], rng.randint(1, 2)):
            for line_no in range(rng.randint(0, 6)):
                written = base + dt.timedelta(hours=batch)
                row = (path, line_no, _line(rng), batch, written, written + dt.timedelta(minutes=1))
                rows.append(row)
                if rng.random() < 0.2:
                    rows.append(row)
    return rows


def _tokens(text: str | None) -> list[str]:
    if text is None:
        return []
    if text.startswith("﻿"):
        text = text[1:]
    lowered = text.lower()
    for mark in MARKS:
        lowered = lowered.replace(mark, " ")
    for splitter in "\t\n\r\f":
        lowered = lowered.replace(splitter, " ")
    return [t for t in lowered.split(" ") if t]


def _current(rows: list[tuple]) -> list[tuple]:
    top = [r for r in set(rows) if "/" not in r[0] and not r[0].startswith(("_", "."))]
    latest: dict[str, int] = {}
    for r in top:
        latest[r[0]] = max(latest.get(r[0], r[3]), r[3])
    return [r for r in top if r[3] == latest[r[0]]]


def _expected(rows: list[tuple]):
    counts: Counter = Counter()
    for r in _current(rows):
        for t in _tokens(r[2]):
            if t in KEYWORDS:
                counts[(r[0], t)] += 1
    ranked: dict[str, list] = {}
    for (entity, keyword), n in counts.items():
        ranked.setdefault(entity, []).append((-n, keyword))
    report_a: Counter = Counter()
    groups: dict[str, list] = {}
    for entity, pairs in ranked.items():
        pairs.sort()
        report_a[pairs[0][1]] += 1
        signature = "".join(f"{i + 1}.{k};" for i, (_, k) in enumerate(pairs))
        groups.setdefault(signature, []).append(entity)
    return dict(counts), dict(report_a), {s: sorted(e) for s, e in groups.items()}


@pytest.mark.parametrize("seed", range(6))
def test_reports_match_plain_python(spark, seed):
    rows = _corpus_rows(seed)
    counts = corpus_keyword_counts(corpus_from_rows(spark, rows))
    exp_counts, exp_a, exp_b = _expected(rows)
    assert {(r["entity"], r["keyword"]): r["n"] for r in counts.collect()} == exp_counts
    assert {r["keyword"]: r["n_entities"] for r in dominance_report(counts).collect()} == exp_a
    assert {r["signature"]: r["entities"] for r in ranking_report(counts).collect()} == exp_b


@pytest.mark.parametrize("seed", range(3))
def test_text_stats_and_word_counts_match_plain_python(spark, seed):
    rows = _corpus_rows(100 + seed)
    corpus = corpus_from_rows(spark, rows)
    current = _current(rows)
    stats: dict[str, list] = {}
    words: Counter = Counter()
    for r in current:
        toks = _tokens(r[2])
        s = stats.setdefault(r[0], [0, 0, 0, 0])
        s[0] += 1
        s[1] += len(toks)
        s[2] += sum(t in KEYWORDS for t in toks)
        s[3] = max(s[3], len(toks))
        for t in toks:
            words[(r[0], t)] += 1
    got = {r["entity"]: [r["n_lines"], r["n_tokens"], r["n_hits"], r["max_line_tokens"]] for r in entity_text_stats(corpus).collect()}
    assert got == stats
    assert {(r["entity"], r["token"]): r["n"] for r in word_counts_by_entity(corpus).collect()} == dict(words)
    totals = {r["keyword"]: (r["hits"], r["n_entities"], r["n_lines"]) for r in keyword_totals(corpus).collect()}
    for keyword, (hits, n_entities, n_lines) in totals.items():
        assert hits == sum(t == keyword for r in current for t in _tokens(r[2]))
        assert n_entities == len({r[0] for r in current if keyword in _tokens(r[2])})
        assert n_lines == sum(keyword in _tokens(r[2]) for r in current)


def test_results_do_not_depend_on_partitioning(spark):
    rows = _corpus_rows(7)
    corpus = corpus_from_rows(spark, rows)
    one = sorted(tuple(r) for r in corpus_keyword_counts(corpus.coalesce(1)).collect())
    many = sorted(tuple(r) for r in corpus_keyword_counts(corpus.repartition(13)).collect())
    shuffled = sorted(tuple(r) for r in corpus_keyword_counts(corpus_from_rows(spark, list(reversed(rows)))).collect())
    assert one == many == shuffled


@pytest.mark.parametrize("seed", range(3))
def test_report_laws(spark, seed):
    counts = corpus_keyword_counts(corpus_from_rows(spark, _corpus_rows(200 + seed)))
    entities = {r["entity"] for r in counts.select("entity").distinct().collect()}
    report_a = {r["keyword"]: r["n_entities"] for r in dominance_report(counts).collect()}
    report_b = [(r["signature"], r["entities"]) for r in ranking_report(counts).collect()]
    assert sum(report_a.values()) == len(entities)
    members = [e for _, group in report_b for e in group]
    assert sorted(members) == sorted(entities)
    by_first: Counter = Counter()
    for signature, group in report_b:
        by_first[signature.split(";")[0].split(".", 1)[1]] += len(group)
    assert dict(by_first) == report_a
