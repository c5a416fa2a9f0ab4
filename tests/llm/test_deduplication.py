"""Near-duplicate groups, repeated lines and components against brute force."""

import random
import re
import time
from itertools import combinations
from pathlib import Path

import pytest

from kwtally.llm.components import connected_components
from kwtally.llm.near_dedup import near_duplicate_groups
from tests.llm.conftest import prose


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def smallest_reachable(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def expected_groups(texts, size):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    links = [
        (a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    return {(i, len(sets[i]), c, i == c) for i, c in smallest_reachable(texts, links).items()}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_of_odd_texts(odd_docs, odd_texts, size):
    found = near_duplicate_groups(odd_docs, size).collect()
    assert {tuple(row) for row in found} == expected_groups(odd_texts, size)


def test_crowded_group_of_edited_copies(spark):
    """Copies with more and more changes: some are linked only through others, some not at all."""
    words, texts = prose(3, 80).split(), {}
    for i in range(60):
        copy = list(words)
        for k in range(i % 12):
            copy[(7 * i + 5 * k) % 80] = f"new{i}x{k}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in near_duplicate_groups(docs, 2).collect()} == expected_groups(texts, 2)


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (30, 30), (None, 5)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]
