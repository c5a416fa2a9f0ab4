"""Ties, missing keywords and the two reports on corpora built in the tests."""

from __future__ import annotations

from kwtally.operators.ranking import (
    count_by_dominant,
    dominant_keyword,
    rank_keywords,
    ranking_signature,
    signatures,
    tied_first,
    winner_margin,
)
from kwtally.plans.corpus import corpus_keyword_counts, dominance_report, ranking_report

from .conftest import tables_dir
from .builders import corpus_from_rows, corpus_from_texts, WRITTEN

TIES = {
    "Alpha": ["Sports, sports; EDUCATION."],
    "Beta": ["sports politics education agriculture"],
    "Gamma": ["sports sports sports education"],
    "New_Delta": ["politics politics sports agriculture"],
    "Nohit": ["educational esports"],
}


def test_ties_go_to_the_smallest_keyword(spark):
    counts = corpus_keyword_counts(corpus_from_texts(spark, TIES))
    winners = {r["entity"]: r["keyword"] for r in dominant_keyword(counts).collect()}
    assert winners == {"Alpha": "sports", "Beta": "agriculture", "Gamma": "sports", "New_Delta": "politics"}
    signed = {r["entity"]: r["signature"] for r in signatures(counts).collect()}
    assert signed == {
        "Alpha": "1.sports;2.education;",
        "Beta": "1.agriculture;2.education;3.politics;4.sports;",
        "Gamma": "1.sports;2.education;",
        "New_Delta": "1.politics;2.agriculture;3.sports;",
    }
    assert {r["keyword"]: r["n_entities"] for r in dominance_report(counts).collect()} == {
        "agriculture": 1,
        "politics": 1,
        "sports": 2,
    }
    groups = sorted((r["signature"], r["entities"]) for r in ranking_report(counts).collect())
    assert groups == [
        ("1.agriculture;2.education;3.politics;4.sports;", ["Beta"]),
        ("1.politics;2.agriculture;3.sports;", ["New_Delta"]),
        ("1.sports;2.education;", ["Alpha", "Gamma"]),
    ]


def test_rank_one_is_the_winner_and_ranks_are_dense(spark):
    counts = corpus_keyword_counts(corpus_from_texts(spark, TIES))
    ranked = rank_keywords(counts).collect()
    by_entity: dict[str, list] = {}
    for r in ranked:
        by_entity.setdefault(r["entity"], []).append((r["rank"], r["n"], r["keyword"]))
    winners = {r["entity"]: r["keyword"] for r in dominant_keyword(counts).collect()}
    for entity, rows in by_entity.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert all(rows[i][1] >= rows[i + 1][1] for i in range(len(rows) - 1))
        assert rows[0][2] == winners[entity]
    from_ranks = {r["entity"]: r["signature"] for r in ranking_signature(rank_keywords(counts)).collect()}
    assert from_ranks == {r["entity"]: r["signature"] for r in signatures(counts).collect()}


def test_tied_first_and_margin(spark):
    counts = corpus_keyword_counts(corpus_from_texts(spark, TIES))
    tied = {r["entity"]: (r["top_n"], r["tied"], r["winner"]) for r in tied_first(counts).collect()}
    assert tied == {"Beta": (1, ["agriculture", "education", "politics", "sports"], "agriculture")}
    margins = {r["entity"]: (r["winner"], r["runner_up"], r["margin"]) for r in winner_margin(counts).collect()}
    assert margins["Beta"] == ("agriculture", "education", 0)
    assert margins["Gamma"] == ("sports", "education", 2)


def test_rank_ten_follows_rank_nine(spark):
    words = [f"w{i:02d}" for i in range(12)]
    text = " ".join(w for i, w in enumerate(words) for _ in range(20 - i))
    counts = corpus_keyword_counts(corpus_from_texts(spark, {"Alpha": [text]}), words)
    signature = signatures(counts).first()["signature"]
    assert signature == "".join(f"{i + 1}.{w};" for i, w in enumerate(words))


# A 50-state corpus with known reports: the keyword order of each state's text.
GOLDEN = {
    "E A P S": ["Iowa", "Mississippi"],
    "E A S P": ["Pennsylvania"],
    "E P A S": ["Tennessee"],
    "E P S A": [
        "Alabama", "Arkansas", "California", "Delaware", "Hawaii", "Kentucky", "Michigan", "New_York",
        "North_Carolina", "Ohio", "Oregon", "South_Carolina", "Texas", "Vermont", "Virginia", "West_Virginia",
        "Wyoming",
    ],
    "E S A P": ["Oklahoma"],
    "E S P A": ["Arizona", "Florida", "Kansas", "Louisiana", "Maryland", "Missouri", "New_Mexico", "Washington"],
    "P A E S": ["North_Dakota"],
    "P E A S": ["Alaska"],
    "P E S A": ["Idaho", "Maine", "Massachusetts", "Nevada", "New_Hampshire"],
    "P S A E": ["Wisconsin"],
    "P S E": ["Rhode_Island"],
    "P S E A": ["Georgia", "Utah"],
    "S E P A": ["Connecticut", "Illinois", "Indiana", "Montana", "New_Jersey", "South_Dakota"],
    "S P E A": ["Colorado", "Minnesota", "Nebraska"],
}
INITIALS = {"E": "education", "P": "politics", "S": "sports", "A": "agriculture"}


def test_fifty_state_corpus(spark):
    files = {}
    for order, states in GOLDEN.items():
        words = [INITIALS[c] for c in order.split()]
        text = " ".join(w for r, w in enumerate(words) for _ in range(len(words) - r))
        for state in states:
            files[state] = [text]
    counts = corpus_keyword_counts(corpus_from_texts(spark, files))
    report_a = {r["keyword"]: r["n_entities"] for r in dominance_report(counts).collect()}
    assert report_a == {"education": 30, "politics": 11, "sports": 9}
    report_b = {r["signature"]: r["entities"] for r in ranking_report(counts).collect()}
    expected = {
        "".join(f"{i + 1}.{INITIALS[c]};" for i, c in enumerate(order.split())): sorted(states)
        for order, states in GOLDEN.items()
    }
    assert report_b == expected


def test_current_version_and_repeats(spark):
    later = WRITTEN.replace(day=2)
    rows = [
        ("Alpha", 0, "sports sports", 1, WRITTEN, WRITTEN),
        ("Alpha", 0, "politics", 2, later, later),
        ("Alpha", 1, "politics", 2, later, later),
        ("Alpha", 1, "politics", 2, later, later),
        ("Beta", 0, "education", 1, WRITTEN, WRITTEN),
        ("Beta", 0, "education", 1, WRITTEN, later),
        ("archive/Beta", 0, "sports", 3, later, later),
        ("_hidden", 0, "sports", 1, WRITTEN, WRITTEN),
        (".Gamma.crc", 0, "sports", 1, WRITTEN, WRITTEN),
        ("Delta", 0, "agriculture", 1, WRITTEN, WRITTEN),
        ("Delta", 0, "nothing here", 4, later, later),
    ]
    counts = corpus_keyword_counts(corpus_from_rows(spark, rows))
    got = sorted((r["entity"], r["keyword"], r["n"]) for r in counts.collect())
    assert got == [("Alpha", "politics", 2), ("Beta", "education", 2)]
    assert sorted((r["keyword"], r["n_entities"]) for r in count_by_dominant(dominant_keyword(counts)).collect()) == [
        ("education", 1),
        ("politics", 1),
    ]


def test_fifty_state_corpus_from_text_files(spark, scratch):
    import os

    from kwtally.operators.counts import keyword_counts
    from kwtally.operators.tokens import keyword_hits
    from kwtally.sources.corpus import read_text_files

    root = os.path.join(scratch, "states")
    os.makedirs(root)
    for order, states in GOLDEN.items():
        words = [INITIALS[c] for c in order.split()]
        text = "\n".join(w.capitalize() + "." for r, w in enumerate(words) for _ in range(len(words) - r))
        for state in states:
            with open(os.path.join(root, state), "w") as f:
                f.write(text + "\n")
    with open(os.path.join(root, "_SUCCESS"), "w") as f:
        f.write("sports sports sports\n")
    counts = keyword_counts(keyword_hits(read_text_files(spark, root)))
    assert {r["keyword"]: r["n_entities"] for r in dominance_report(counts).collect()} == {
        "education": 30,
        "politics": 11,
        "sports": 9,
    }
    assert len(ranking_report(counts).collect()) == 14


def test_members_are_the_ranking_report_exploded(spark):
    from kwtally.plans import corpus

    members = {(r.signature, r.entity) for r in corpus.report_b_members_query(spark, tables_dir("odd")).collect()}
    groups = corpus.group_by_signature_query(spark, tables_dir("odd")).collect()
    assert members == {(r.signature, entity) for r in groups for entity in r.entities}
