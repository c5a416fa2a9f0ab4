"""Ranked search against a plain version that scores every document for every item."""

import math
import random
import re
from collections import Counter

from kwtally.llm import lexical_search
from kwtally.llm.lexical_search import index_documents, search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(TERM, lowered)


def plainly_ranked(texts, items, k=10):
    """The rows of search, from scores of all pairs; texts and items are lists of (id, text)."""
    docs = [(i, Counter(words)) for i, text in texts if (words := terms_of(text))]
    n_docs, length = len(docs), sum(sum(words.values()) for _, words in docs)
    holders = Counter(term for _, words in docs for term in words)
    wanted = {}
    for item_id, text in items:
        if item_id is not None:
            wanted.setdefault(item_id, set()).update(terms_of(text))
    rows = set()
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, words in docs:
            m = 100 - 90 + (90 * sum(words.values()) * n_docs) // length
            weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in terms & words.keys()}
            scored.append((-sum(w * ((1_000_000_000 * words[t]) // (1000 * words[t] + 8 * m)) for t, w in weights.items()), doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scored if s[0] < 0)[:k], 1)}
    return rows


def test_equals_scores_of_all_pairs(spark, monkeypatch):
    random_ = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Über", "naïve", "x-y", "1,2", "東京", "’", "_"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [(i, " ".join(random_.choices(words, weights, k=random_.choice([1, 5, 20, 20, 300])))) for i in range(400)]
    texts += [(i + 1000, "w1 w2 w3") for i in range(300)] + [(2000, None), (2001, ""), (2002, "-- !"), (2003, "W7 " * 5000)]
    items = [(i, " ".join(random_.choices(words, k=12))) for i in range(30)] + [(50, "W1 w1 w2"), (51, None), (52, "..."), (None, "w3"), (53, "absent")]
    items += [(54, "w5"), (54, "w6"), (54, "w6")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = plainly_ranked(texts, items)
    index = index_documents(docs)
    assert {tuple(row) for row in search(index, asked).collect()} == expected
    # More blocks, and index rows that cut through the strata, change nothing.
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(lexical_search, "ROW_DOCS", 16)
    assert {tuple(row) for row in search(index_documents(docs), asked).collect()} == expected


def test_odd_and_empty_tables(spark, odd_docs, odd_texts, no_docs):
    items = [(1, "one two three"), (2, "loop word")]
    asked = spark.createDataFrame([(*item, "x") for item in items], "item_id long, text string, normaliser string")
    found = {tuple(row) for row in search(index_documents(odd_docs), asked).collect()}
    assert found == plainly_ranked(list(odd_texts.items()), items)
    assert search(index_documents(no_docs), asked).count() == 0
    assert search(index_documents(odd_docs), asked.limit(0)).count() == 0
