"""Language identification by cross-parsing entropy.

A text is cut greedily into the longest phrases that occur in a language's
sample text. A text of the same language falls into few long phrases, others
into many short ones. The number of phrases, times the bits it takes to point
into the sample, estimates how badly the sample describes the text; the
language with the fewest bits wins.

The phrases are found with the sample's suffix automaton, which recognizes
exactly the strings that occur in it. Its transitions are laid out as a table,
so that many stretches of text advance together, one character per step.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwtally.llm.word_arrays import text_chunks

#: Characters of sample text for each language, and the documents they are taken from.
SAMPLE_CHARS = 30_000
SAMPLE_DOCS = 60
#: Sample documents longer than this are used only where a language has too few others.
USUAL_CHARS = 3_000
#: Long texts are parsed in stretches of this many characters.
STRETCH = 256

UNKNOWN_LANGUAGE = "und"
_GAP, _FOREIGN, _END = 0, 1, 2  # classes: anything but letters, letters of no sample, past the end of a stretch


@dataclass
class Automaton:
    """Transitions as (next row * 2 + phrase ended), one row of n_classes entries for each state."""

    table: np.ndarray
    bits_per_phrase: float


def suffix_automaton(codes: list[int]) -> tuple[list[dict[int, int]], int]:
    """Transitions of the automaton that accepts every substring of codes; state 0 is its start."""
    following, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new, p = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and code not in following[p]:
            following[p][code] = new
            p = link[p]
        if p >= 0:
            q = following[p][code]
            if length[q] > length[p] + 1:
                clone = len(following)
                following.append(dict(following[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and following[p].get(code) == q:
                    following[p][code] = clone
                    p = link[p]
                link[q] = clone
                q = clone
            link[new] = q
        last = new
    return following, len(codes)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


@lru_cache(maxsize=4)
def language_models(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[Automaton]]:
    """The class of every code point, and one automaton for each (language, sample text)."""
    alphabet = sorted({c for _, sample in samples for c in sample.lower() if c.isalpha()})
    classes = np.where(_letters(), _FOREIGN, _GAP).astype(np.int32)
    for k, letter in enumerate(alphabet):
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                classes[ord(form)] = _END + 1 + k
    width = _END + 1 + len(alphabet)
    automata = []
    for _, sample in samples:
        codes = _gaps_joined(classes[_code_points(sample)])
        following, n = suffix_automaton(codes.tolist())
        # Where a phrase cannot go on it ends, and the next one starts with this character.
        start = np.full(width, 1, np.int64)
        for code, state in following[0].items():
            start[code] = state * width * 2 + 1
        table = np.tile(start, (len(following), 1))
        rows = np.repeat(np.arange(len(following)), [len(f) for f in following])
        table[rows, [c for f in following for c in f]] = np.array([s for f in following for s in f.values()], np.int64) * width * 2
        table[:, _END] = np.arange(len(following)) * width * 2
        automata.append(Automaton(table.astype(np.int32).ravel(), float(np.log2(n + 2))))
    return classes, automata


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _gaps_joined(codes: np.ndarray) -> np.ndarray:
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _GAP) | (codes[:-1] != _GAP)
    return codes[keep]


def phrase_bits(codes: list[np.ndarray], automata: list[Automaton]) -> np.ndarray:
    """Bits to describe each text, given as character classes, with each automaton."""
    lengths = np.array([len(c) for c in codes], np.int64)
    joined = np.concatenate([*codes, np.zeros(0, np.int32)])
    pieces = -(-lengths // STRETCH)
    owners = np.repeat(np.arange(len(codes)), pieces)
    nth = np.arange(len(owners)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(np.cumsum(lengths) - lengths, pieces) + nth * STRETCH
    left = np.minimum(np.repeat(lengths, pieces) - nth * STRETCH, STRETCH)
    steps = np.full((int(left.max(initial=0)), len(owners)), _END, np.int32)
    for t in range(len(steps)):
        there = left > t
        steps[t, there] = joined[starts[there] + t]
    bits = np.zeros((len(codes), len(automata)))
    for k, automaton in enumerate(automata):
        row, phrases = np.zeros(len(owners), np.int32), np.ones(len(owners), np.int32)
        for step in steps:
            row = automaton.table[row + step]
            phrases += row & 1
            row >>= 1
        bits[:, k] = np.bincount(owners, phrases, minlength=len(codes)) * automaton.bits_per_phrase
    return bits


def _predict_batches(samples: tuple[tuple[str, str], ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, automata = language_models(samples)
        languages = [language for language, _ in samples]
        for batch in batches:
            for rows, texts in text_chunks(batch.column("text")):
                points = [_code_points(bytes(texts.data[a:b]).decode("utf-8", "replace")) for a, b in zip(texts.bounds[:-1], texts.bounds[1:], strict=True)]
                known = np.array([bool(_letters()[p].any()) for p in points], bool) & bool(languages)
                names, scores = [UNKNOWN_LANGUAGE] * len(points), np.zeros(len(points))
                if known.any():
                    bits = phrase_bits([_gaps_joined(classes[p]) for p in points], automata)
                    best = bits.argmin(axis=1)
                    shares = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
                    names = [languages[b] if k else UNKNOWN_LANGUAGE for b, k in zip(best, known, strict=True)]
                    scores = np.where(known, 1 / shares.sum(axis=1), 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id")[rows.start : rows.stop],
                        "lang_pred": pa.array(names, pa.string()),
                        "score": pa.array(scores, pa.float64()),
                    }
                )

    return run


def language_samples(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """(language, sample text) of each language in labelled (doc_id, text, lang).

    The sample is bounded: at most SAMPLE_CHARS characters from SAMPLE_DOCS
    documents of each language, picked by a hash of doc_id.
    """
    order = [F.char_length("text") > USUAL_CHARS, F.xxhash64("doc_id"), "doc_id"]
    picked = (
        labelled.filter("lang is not null and text is not null")
        .select("lang", "doc_id", *(o.alias(f"order_{k}") for k, o in enumerate(order[:2])))
        .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("order_0", "order_1", "doc_id")))
        .filter(F.col("nth") <= SAMPLE_DOCS)
        .select("lang", "doc_id", "nth")
    )
    # At most SAMPLE_DOCS ids of each language: small enough to send to every scan of the texts.
    texts_of = labelled.select("doc_id", F.left("text", F.lit(SAMPLE_CHARS)).alias("text"))
    rows = texts_of.join(F.broadcast(picked), "doc_id").collect()
    texts: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.nth)):
        texts[row.lang] = (texts.get(row.lang, "") + "\n" + row.text)[:SAMPLE_CHARS]
    return tuple(sorted((language, text) for language, text in texts.items() if any(c.isalpha() for c in text)))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for every document of docs (doc_id, text).

    labelled (doc_id, text, lang) gives the languages to tell apart. A text
    that is null or has no letter is "und" with score 0, and so is every text
    when there is no labelled one. The score is the winner's share of the
    likelihood; ties go to the alphabetically first language.
    """
    samples = language_samples(labelled)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_predict_batches(samples), "doc_id long, lang_pred string, score double")


def language_id_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
