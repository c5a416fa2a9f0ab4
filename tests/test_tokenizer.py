"""The tokenizer's rules on lines built for each case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kwtally.functions.keywords import KeywordListError, checked_keywords, clean_keyword_value
from kwtally.functions.text import SEPARATOR_MARKS, normalize
from kwtally.plans.corpus import corpus_keyword_counts

from .builders import corpus_from_texts

CASES = [
    ("Sports, SPORTS; sports.", {"sports": 3}),
    ("politics-education_agriculture", {"agriculture": 1, "education": 1, "politics": 1}),
    ("education's", {"education": 1}),
    ("sports[1]", {"sports": 1}),
    ('<a href="/wiki/Sports">sports</a>', {"sports": 2}),
    ("sports\tpolitics\feducation", {"education": 1, "politics": 1, "sports": 1}),
    ("sports\r\npolitics\reducation", {"education": 1, "politics": 1, "sports": 1}),
    ("educational esports sport", {}),
    ("sports&politics sports+ {sports} sports1 politics@home ~sports", {}),
    ("sports\x0bpolitics", {}),
    ("sports\xa0politics", {}),
    ("education\u2019s sports\u2014politics", {}),
    ("sp\u00f6rts POL\u0130TICS", {}),
    ("\ufeffsports politics", {"politics": 1, "sports": 1}),
    ("", {}),
    ("   \t  ", {}),
    (None, {}),
]


@pytest.mark.parametrize("text, expected", CASES)
def test_keyword_counts_of_one_line(spark, text, expected):
    corpus = corpus_from_texts(spark, {"Alpha": [text]})
    got = {r["keyword"]: r["n"] for r in corpus_keyword_counts(corpus).collect()}
    assert got == expected


def test_normalize_keeps_length_and_drops_marks(spark):
    lines = ["A-B_C.D", "İstanbul ΟΔΟΣ", "x|y^z[w]", "%&+@`{}~", "\ufeffHello"]
    df = spark.createDataFrame([(t,) for t in lines], "text string")
    rows = df.select(F.lower(F.regexp_replace("text", "\\A\ufeff", "")).alias("low"), normalize(F.col("text")).alias("n"))
    for row in rows.collect():
        assert len(row["n"]) == len(row["low"])
        assert not any(c in SEPARATOR_MARKS for c in row["n"])
        assert not any("A" <= c <= "Z" for c in row["n"])
    kept = df.where(F.col("text") == "%&+@`{}~").select(normalize(F.col("text"))).first()[0]
    assert kept == "%&+@`{}~"


def test_keyword_parameter_is_cleaned():
    assert checked_keywords([" Sports ", "SPORTS", "politics", "", None]) == ["sports", "politics"]
    assert clean_keyword_value("e-sports")[1] == "splits"
    assert clean_keyword_value("well being")[1] == "splits"
    assert clean_keyword_value("sports&politics") == ("sports&politics", "ok")
    with pytest.raises(KeywordListError):
        checked_keywords([None, "", "  "])
    with pytest.raises(KeywordListError, match="e-sports"):
        checked_keywords(["e-sports", "politics"])


def test_custom_vocabulary(spark):
    corpus = corpus_from_texts(spark, {"Alpha": ["As it may be, this is by far as good as it gets"]})
    got = {r["keyword"]: r["n"] for r in corpus_keyword_counts(corpus, ["as", "be", "by", "this"]).collect()}
    assert got == {"as": 3, "be": 1, "by": 1, "this": 1}
