"""N-gram join groups against all pairs of sets."""

import random
from itertools import combinations

import pytest

from kwtally.llm.ngram_join import ngram_join_groups
from tests.llm.conftest import prose
from tests.llm.test_deduplication import shingles, smallest_reachable


def all_pairs_groups(texts, n, percent):
    sets = {i: shingles(t, n) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {(i, len(sets[i]), c) for i, c in smallest_reachable(texts, links).items()}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (1, 50), (5, 80)])
def test_groups_of_odd_texts(odd_docs, odd_texts, no_docs, n, percent):
    found = [tuple(row) for row in ngram_join_groups(odd_docs, n, percent).collect()]
    assert set(found) == all_pairs_groups(odd_texts, n, percent) and len(found) == len(odd_texts)
    assert ngram_join_groups(no_docs, n, percent).count() == 0


def test_crowded_groups_with_changes_and_copies(spark):
    """Texts at every distance from a few originals, in copies, and texts that share only a long passage."""
    random_, texts, passage = random.Random(9), {}, prose(8, 40)
    for i in range(240):
        words = prose(i % 3, 90).split()
        for _ in range(random_.choice([0, 0, 1, 1, 2, 3, 5])):
            words[random_.randrange(90)] = random_.choice(["new", f"new{i}"])
        texts[i] = " ".join(words)
    for i in range(240, 300):
        texts[i] = f"{prose(i, 60)} {passage} {prose(i + 1000, 60)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {tuple(row) for row in ngram_join_groups(docs, 4, 85).collect()} == all_pairs_groups(texts, 4, 85)
