"""Finds license notices in documents.

The word pairs of each template are winnowed to fingerprints, and an inverted
index tells which templates hold a fingerprint, and where. Fingerprints that a
document shares with a template on about the same diagonal mark a candidate
place, where the two are aligned word by word within a band around it. What is
reported is the share of the template that matched, and the span of the match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.word_arrays import Texts, mix, text_chunks

#: Of this many word pairs in a row the one with the smallest hash is a fingerprint,
#: so that any three words in a row that two texts share give them one in common.
WINDOW_PAIRS = 2
#: Words that may be added or left out between the two ends of a match.
BAND = 6
MIN_COVERAGE = 0.8


#: What the letters of a Creative Commons license stand for.
CREATIVE_COMMONS = {"by": "Attribution", "nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}


def _creative_commons() -> Iterator[tuple[str, str]]:
    """The long and the short notice of every Creative Commons license with attribution."""
    for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
        terms = "-".join(CREATIVE_COMMONS[part] for part in kind.split("-"))
        for version, reach in (("3.0", "Unported"), ("4.0", "International")):
            yield f"cc-{kind}-{version}", f"This work is licensed under a Creative Commons [{terms} {version}] {reach} License."
            yield f"cc-{kind}-{version}", f"Creative Commons [{terms} {version}]"
            yield f"cc-{kind}-{version}", f"Licensed under [CC {kind} {version}]."


def default_templates() -> list[tuple[str, str]]:
    """(license, text) of the notices that come with the library.

    Words in square brackets tell a license from its relatives: its family,
    version or variant.
    """
    blocks = files(__package__).joinpath("license_templates.txt").read_text("utf-8").strip().split("\n\n")
    return [*(tuple(block.split("\n", 1)) for block in blocks), *_creative_commons()]


def winnowed(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of texts given as word hashes, and the word each one begins at."""
    if len(hashes) < 2:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    pairs = mix(mix(hashes[:-1]) + hashes[1:])
    inside = np.ones(len(pairs), bool)
    inside[bounds[(bounds > 0) & (bounds < len(hashes))] - 1] = False
    pairs = np.where(inside, pairs, np.uint64(2**64 - 1))
    chosen = np.zeros(len(pairs), bool)
    # A pair is chosen when it is the smallest of any window of WINDOW_PAIRS that it stands in.
    before = np.concatenate([[False], pairs[1:] <= pairs[:-1]])
    after = np.concatenate([pairs[:-1] < pairs[1:], [False]])
    chosen = inside & (before | after)
    # A text of two words is one pair, in no whole window.
    alone = bounds[:-1][np.diff(bounds) == 2]
    chosen[alone] = True
    places = np.flatnonzero(chosen)
    return pairs[places], places


def aligned(template: list[int], words: list[int], start: int) -> tuple[int, int, int]:
    """(template words matched in order, first and last matching position in words).

    Only positions within BAND words of the diagonal that begins at start are tried.
    """
    best: dict[int, tuple[int, int, int]] = {}  # by last position: most matches, minus first position, last position
    for k, word in enumerate(template):
        low, high = max(start + k - BAND, 0), min(start + k + BAND + 1, len(words))
        places = [at for at in range(low, high) if words[at] == word]
        for at in reversed(places):
            before = max((v for end, v in best.items() if end < at), default=(0, -at, at))
            best[at] = max(best.get(at, (0, 0, 0)), (before[0] + 1, before[1], at))
    matches, first, last = max(best.values(), default=(0, 0, 0))
    return matches, -first, last


class TemplateIndex:
    """Inverted index from fingerprints to the templates that hold them."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in templates]
        self.words: list[list[int]] = []
        self.needed: list[set[int]] = []
        self.holders: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, text) in enumerate(templates):
            (_, texts), *_ = text_chunks(pa.array([text], pa.string()))
            hashes, _, bounds = word_hashes(texts.folded())
            self.words.append(hashes.tolist())
            (_, marked), *_ = text_chunks(pa.array([" ".join(re.findall(r"\[(.*?)\]", text)) or "-"], pa.string()))
            self.needed.append(set(word_hashes(marked.folded())[0].tolist()))
            for value, at in zip(*winnowed(hashes, bounds), strict=True):
                self.holders[int(value)].append((k, int(at)))
        self.known = np.sort(np.array(list(self.holders), np.uint64))

    def places(self, values: list[int], at: list[int]) -> Iterator[tuple[int, int]]:
        """(template, start) of the candidate places for the fingerprints of one text."""
        diagonals: dict[int, set[int]] = defaultdict(set)
        for value, place in zip(values, at, strict=True):
            for template, offset in self.holders[value]:
                diagonals[template].add(place - offset)
        for template, starts in sorted(diagonals.items()):
            last = None
            for start in sorted(starts):
                if last is None or start - last > BAND // 2:
                    last = start
                    yield template, start


def word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the (start, end) bytes of each, and the texts' bounds among them."""
    words = texts.plain_words()
    return texts.span_hashes(words.starts, words.ends), np.column_stack([words.starts, words.ends]), words.bounds


_SCHEMA = "doc_id long, license string, coverage double, start long, length long"


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, coverage, start, length) of every license notice in docs (doc_id, text).

    coverage is the share of the template's words found in order, at least
    MIN_COVERAGE; words that the template has in square brackets must all be
    there. start and length give the matched span in characters. Case,
    punctuation and white space do not matter. Of overlapping matches the one with
    the most matching words is reported, then the best coverage. templates are
    (license, text) pairs, a list that every task gets. Null and empty texts hold
    no notice.
    """
    templates = default_templates() if templates is None else templates

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, names = TemplateIndex(templates), [part.split()[0] for part in _SCHEMA.split(", ")]
        for batch in batches:
            found = []
            for rows, texts in text_chunks(batch.column("text")):
                doc_ids = batch.column("doc_id")[rows.start : rows.stop]
                texts = texts.folded()
                hashes, spans, bounds = word_hashes(texts)
                values, at = winnowed(hashes, bounds)
                known = np.isin(values, index.known)
                values, at = values[known], at[known]
                owner = np.searchsorted(bounds, at, "right") - 1
                for k in np.unique(owner):
                    own, first = owner == k, int(bounds[k])
                    text = texts.data[texts.bounds[k] : texts.bounds[k + 1]]
                    for match in _notices(index, hashes[first : bounds[k + 1]], values[own], at[own] - first):
                        name, coverage, start, end = match
                        a, b = spans[first + start, 0] - texts.bounds[k], spans[first + end, 1] - texts.bounds[k]
                        lead, body = (int(np.count_nonzero((part & 0xC0) != 0x80)) for part in (text[:a], text[a:b]))
                        found.append((doc_ids[int(k)].as_py(), name, coverage, lead, body))
            if found:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in found])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _SCHEMA)


def _notices(index: TemplateIndex, hashes: np.ndarray, values: np.ndarray, at: np.ndarray) -> Iterator[tuple[str, float, int, int]]:
    """(license, coverage, first word, last word) of the notices in one text."""
    found = []
    margin = 2 * BAND
    for template, start in index.places(values.tolist(), at.tolist()):
        words = index.words[template]
        low = max(start - margin, 0)
        region = hashes[low : start + len(words) + margin].tolist()
        matches, first, last = aligned(words, region, start - low)
        if matches >= MIN_COVERAGE * len(words) and index.needed[template] <= set(region[first : last + 1]):
            found.append((-matches, -matches / len(words), low + first, low + last, index.names[template]))
    taken: list[tuple[int, int]] = []
    for _, missed, first, last, name in sorted(found):
        if all(last < a or first > b for a, b in taken):
            taken.append((first, last))
            yield name, -missed, first, last


def license_notices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
