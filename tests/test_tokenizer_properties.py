"""Generated lines: Spark's keyword counts against a plain Python restatement."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kwtally.plans.corpus import corpus_keyword_counts

from .builders import corpus_from_texts

KEYWORDS = ["education", "politics", "sports", "agriculture"]
MARKS = "!\"#$'()*,-./:;<=>?[\\]^_|"
PIECES = KEYWORDS + ["SPORTS", "Politics", "sport", "educational", "x", "İ", "ö", "’", "—"]
GLUE = list(MARKS) + [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "%", "&", "+", "@", "`", "{", "}", "~", "1"]

line = st.lists(st.one_of(st.sampled_from(PIECES), st.sampled_from(GLUE)), max_size=20).map("".join)


def _python_counts(lines: list[str]) -> Counter:
    counts: Counter = Counter()
    for text in lines:
        if text.startswith("﻿"):
            text = text[1:]
        lowered = text.lower()
        for mark in MARKS + "\t\n\r\f":
            lowered = lowered.replace(mark, " ")
        counts.update(t for t in lowered.split(" ") if t in KEYWORDS)
    return counts


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=40))
def test_keyword_counts_match_python(spark, lines):
    corpus = corpus_from_texts(spark, {"Alpha": lines})
    got = {r["keyword"]: r["n"] for r in corpus_keyword_counts(corpus).collect()}
    assert got == dict(_python_counts(lines))


# Entity names may hold spaces, ';', '#' and other marks; only a tab, CR or LF cannot be saved.
names = st.text(alphabet=st.sampled_from(list("AbZ _-;#.é+%0")), min_size=1, max_size=12)
profiles = st.dictionaries(
    names,
    st.dictionaries(st.sampled_from(KEYWORDS), st.integers(min_value=1, max_value=2**63 - 1), min_size=1),
    min_size=1,
    max_size=8,
)
