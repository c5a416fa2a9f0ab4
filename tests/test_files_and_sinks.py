"""Reading text files, saving and reading profiles, and writing reports."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from kwtally.functions.profiles import ProfileFormatError, parse_profile
from kwtally.operators.counts import explode_profiles, keyword_profiles
from kwtally.operators.tokens import keyword_hits
from kwtally.operators.counts import keyword_counts
from kwtally.plans.corpus import (
    both_reports_job,
    build_profiles_job,
    corpus_keyword_counts,
    dominance_report_job,
    ranking_report_job,
)
from kwtally.sources.corpus import read_text_files

from .builders import corpus_from_texts


def _write(path: str, data: bytes) -> None:
    with open(path, "wb") as f:
        f.write(data)


def test_text_directory(spark, scratch):
    root = os.path.join(scratch, "corpus")
    os.makedirs(os.path.join(root, "sub"))
    _write(os.path.join(root, "sub", "n"), b"sports\n")
    os.makedirs(os.path.join(root, "part=1"))
    _write(os.path.join(root, "part=1", "m"), b"sports\n")
    _write(os.path.join(root, "New York"), b"sports politics\n")
    _write(os.path.join(root, "a+b"), b"sports\n")
    _write(os.path.join(root, "p%20q"), b"sports\n")
    _write(os.path.join(root, "é.txt"), "sports\n".encode())
    _write(os.path.join(root, "_h"), b"sports\n")
    _write(os.path.join(root, ".h"), b"sports\n")
    _write(os.path.join(root, "empty"), b"")
    _write(os.path.join(root, "bom"), b"\xef\xbb\xbfsports education\n")
    _write(os.path.join(root, "crlf"), b"sports\r\npolitics\reducation\r\n")
    _write(os.path.join(root, "bad_utf8"), b"sports \xff politics\n")
    with gzip.open(os.path.join(root, "z.gz"), "wb") as f:
        f.write(b"agriculture agriculture\n")
    lines = read_text_files(spark, root)
    entities = {r["entity"] for r in lines.collect()}
    assert entities == {"New York", "a+b", "p%20q", "é.txt", "bom", "crlf", "bad_utf8", "z.gz"}
    counts = keyword_counts(keyword_hits(lines))
    got = {(r["entity"], r["keyword"]): r["n"] for r in counts.collect()}
    assert got[("bom", "sports")] == 1
    assert got[("crlf", "education")] == 1 and got[("crlf", "politics")] == 1
    assert got[("bad_utf8", "sports")] == 1 and got[("bad_utf8", "politics")] == 1
    assert got[("z.gz", "agriculture")] == 2


# Rankings of a made-up corpus of fifty files: each initial stands for a keyword, the most frequent one first.
STATES = {
    "EAPS": "Iowa Mississippi",
    "EASP": "Pennsylvania",
    "EPAS": "Tennessee",
    "EPSA": "Alabama Arkansas California Delaware Hawaii Kentucky Michigan New_York North_Carolina Ohio Oregon "
    "South_Carolina Texas Vermont Virginia West_Virginia Wyoming",
    "ESAP": "Oklahoma",
    "ESPA": "Arizona Florida Kansas Louisiana Maryland Missouri New_Mexico Washington",
    "PAES": "North_Dakota",
    "PEAS": "Alaska",
    "PESA": "Idaho Maine Massachusetts Nevada New_Hampshire",
    "PSAE": "Wisconsin",
    "PSE": "Rhode_Island",
    "PSEA": "Georgia Utah",
    "SEPA": "Connecticut Illinois Indiana Montana New_Jersey South_Dakota",
    "SPEA": "Colorado Minnesota Nebraska",
}


def test_directory_command_on_fifty_states(spark, scratch):
    from kwtally.__main__ import main

    words = {w[0].upper(): w for w in ("education", "politics", "sports", "agriculture")}
    directory = os.path.join(scratch, "states")
    os.makedirs(os.path.join(directory, "archive"))
    os.makedirs(os.path.join(directory, "year=2025"))
    for ranking, states in STATES.items():
        text = "\n".join(f"About {words[c].title()}, " * (len(ranking) - i) for i, c in enumerate(ranking))
        for state in states.split():
            with open(os.path.join(directory, state), "w", encoding="utf-8") as file:
                file.write(text)
    for name in ("_SUCCESS", ".Ohio.swp", "archive/Ohio", "year=2025/Ohio"):
        with open(os.path.join(directory, name), "w", encoding="utf-8") as file:
            file.write("agriculture " * 100)
    paths = [os.path.join(scratch, name) for name in ("report_a", "report_b")]
    main(["directory", directory, *paths])
    assert [r["value"] for r in spark.read.text(paths[0]).collect()] == ["education\t30", "politics\t11", "sports\t9"]
    lines = [r["value"] for r in spark.read.text(paths[1]).collect()]
    signature = {r: "".join(f"{i}.{words[c]};" for i, c in enumerate(r, 1)) for r in STATES}
    assert lines == sorted(f"{signature[r]}\t{''.join(s + ';' for s in sorted(states.split()))}" for r, states in STATES.items())


FAULTS = [
    ("Alpha educationrepeated1#", "no_tab"),
    ("\teducationrepeated1#", "empty_entity"),
    ("Alpha\t", "empty_body"),
    ("Alpha\teducationrepeated1", "bad_entry"),
    ("Alpha\teducationRepeated1#", "bad_entry"),
    ("Alpha\trepeated1#", "bad_entry"),
    ("Alpha\teducationrepeated1##", "bad_entry"),
    ("Alpha\teducationrepeatedx12#", "bad_count"),
    ("Alpha\teducationrepeated3sportsrepeated2#", "bad_count"),
    ("Alpha\teducationrepeated0#", "bad_count"),
    ("Alpha\teducationrepeated9223372036854775808#", "bad_count"),
    ("Alpha\teducationrepeated1#educationrepeated2#", "duplicate_keyword"),
    ("Alpha\tsportsrepeated2#educationrepeated1#", None),
    ("Two Words\teducationrepeated9223372036854775807#", None),
    ("Alpha\teducationrepeated5000000000#", None),
]


@pytest.mark.parametrize("value, fault", FAULTS)
def test_profile_line_faults(spark, value, fault):
    df = spark.createDataFrame([(value,)], "value string")
    assert df.select(parse_profile(F.col("value")).fault.alias("f")).first()["f"] == fault


def test_profiles_keep_counts_law(spark):
    counts = corpus_keyword_counts(corpus_from_texts(spark, {"A": ["sports politics sports"], "B": ["education"]}))
    back = sorted(tuple(r) for r in explode_profiles(keyword_profiles(counts)).collect())
    assert back == sorted(tuple(r) for r in counts.collect())


def test_profile_jobs_refuse_unsavable_keywords(spark, scratch):
    corpus_path = os.path.join(scratch, "corpus")
    corpus_from_texts(spark, {"Alpha": ["repeatedly said"]}).write.parquet(corpus_path)
    with pytest.raises(ProfileFormatError):
        build_profiles_job(spark, corpus_path, os.path.join(scratch, "p"), ["repeatedly", "said"])
    assert not os.path.exists(os.path.join(scratch, "p"))
