"""Ranked word search over a document collection, with whole-number scores that are the same on any machine.

A term is a run of ASCII letters and digits and of characters beyond ASCII,
with A-Z in lower case. A document's score for an item is the sum, over the
item's terms, of the term's weight (larger for terms in fewer documents) times
its impact, which grows with the number of occurrences and is damped by the
document's length.

Length enters only through a whole number, the normaliser. The index groups
documents with an equal normaliser into strata and lists a stratum's postings
by number of occurrences, so that an impact is worked out once for all
documents that share it. The first postings of each term bound what any
document of a stratum can score: the strata with the highest bounds are visited
first, and those that cannot reach an item's best documents are not visited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwtally.llm.word_arrays import SUMMED_CHUNK_BYTES, Texts, mix, text_chunks
from kwtally.llm.written import write_through
from kwtally.session import scratch_path

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Percent of the normaliser that follows a document's length.
LENGTH_PERCENT = 90
#: Documents of one stratum that share an index row, about; bounds the memory that a row takes.
ROW_DOCS = 2_048
#: Lengths that differ by less than a fiftieth are counted together when strata are sized.
CLASSES_PER_DOUBLING = 32
#: Items searched for at once; more are searched block after block.
BLOCK_ITEMS = 5_000

#: Postings lie term by term and by falling number of occurrences. A run is what a
#: term and such a number have in common; its documents are places in doc_ids.
_INDEX_SCHEMA = "normaliser long, doc_ids array<long>, terms binary, occurrences binary, sizes binary, places binary"


@dataclass
class LexicalIndex:
    """The index rows, and the number of documents that have a term."""

    rows: DataFrame
    n_docs: int


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms of the texts in order, and each text's bounds among them."""
    lowered = texts.lowered()
    words = lowered.words(_BETWEEN)
    return lowered.span_hashes(words.starts, words.ends), words.bounds


def _length_classes(n_terms: np.ndarray) -> np.ndarray:
    return (CLASSES_PER_DOUBLING * np.log2(np.maximum(n_terms, 1))).astype(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and terms of each length class."""
    found = np.zeros((2, 64 * CLASSES_PER_DOUBLING), np.int64)
    for batch in batches:
        for _, texts in text_chunks(batch.column("text")):
            n_terms = np.diff(texts.words(_BETWEEN).bounds)
            np.add.at(found, (slice(None), _length_classes(n_terms)), np.stack([n_terms > 0, n_terms]))
    used = np.flatnonzero(found[0])
    yield pa.record_batch({"class": pa.array(used), "n_docs": pa.array(found[0][used]), "n_terms": pa.array(found[1][used])})


def _deal(n_docs: int, n_terms: int, class_parts: np.ndarray):
    """Adds to each document its normaliser and the part of the stratum that it goes to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = np.concatenate([np.zeros(0, np.int64), *(np.diff(t.words(_BETWEEN).bounds) for _, t in text_chunks(batch.column("text")))])
            doc_ids = batch.column("doc_id").to_numpy()
            normaliser = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * length * n_docs) // n_terms
            # A common length fills many parts, so that it is no single group.
            part = mix(doc_ids.astype(np.uint64)) % class_parts[_length_classes(length)]
            dealt = {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "normaliser": normaliser, "part": part.astype(np.int64)}
            yield pa.record_batch({k: pa.array(v) if isinstance(v, np.ndarray) else v for k, v in dealt.items()}).filter(pa.array(length > 0))

    return run


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_chunks(batch.column("text"), SUMMED_CHUNK_BYTES):
            doc_ids, normalisers, parts = (batch.column(c)[rows.start : rows.stop].to_numpy() for c in ("doc_id", "normaliser", "part"))
            hashes, bounds = term_hashes(texts)
            terms, term = np.unique(hashes, return_inverse=True)
            owners = np.repeat(np.arange(len(doc_ids)), np.diff(bounds))
            held, occurrences = np.unique(term * len(doc_ids) + owners, return_counts=True)
            term, owner = np.divmod(held, len(doc_ids))
            starts = [0, *(np.flatnonzero(np.diff(normalisers) | np.diff(parts)) + 1)]
            part = np.searchsorted(starts, owner, "right") - 1
            order = np.lexsort((owner, -occurrences, term, part))
            part, term, owner, occurrences = part[order], term[order], owner[order], occurrences[order]
            ends = np.searchsorted(part, np.arange(len(starts)), "right")
            found = []
            for first, last, a, b in zip(starts, [*starts[1:], len(doc_ids)], [0, *ends[:-1]], ends, strict=True):
                t, n = term[a:b], occurrences[a:b]
                runs = np.flatnonzero(np.concatenate([[True], (t[1:] != t[:-1]) | (n[1:] != n[:-1])])[: len(t)])
                sizes = np.diff([*runs, len(t)])
                arrays = (terms[t[runs]], n[runs].astype("<u4"), sizes.astype("<u4"), (owner[a:b] - first).astype("<u4"))
                found.append((int(normalisers[first]), doc_ids[first:last], *(x.tobytes() for x in arrays)))
            names = [column.split()[0] for column in _INDEX_SCHEMA.split(", ")]
            yield pa.record_batch({name: pa.array(list(values)) for name, values in zip(names, zip(*found, strict=True), strict=True)})


def index_documents(docs: DataFrame) -> LexicalIndex:
    """Indexes every document (doc_id, text) that has a term, whatever its length.

    doc_id must not be null; rows that repeat one are documents of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = docs.select("text").mapInArrow(_count_terms, "class long, n_docs long, n_terms long")
    counted = counted.groupBy("class").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_terms").alias("n_terms")).toPandas()
    n_docs, n_terms = int(counted["n_docs"].sum()), int(counted["n_terms"].sum())
    class_parts = np.ones(64 * CLASSES_PER_DOUBLING, np.uint64)
    class_parts[counted["class"].to_numpy(np.int64)] += counted["n_docs"].to_numpy(np.uint64) // np.uint64(ROW_DOCS)
    dealt = docs.mapInArrow(_deal(n_docs, max(n_terms, 1), class_parts), "doc_id long, text string, normaliser long, part long")
    placed = dealt.repartition("normaliser", "part").sortWithinPartitions("normaliser", "part")
    return LexicalIndex(write_through(placed.mapInArrow(_index_rows, _INDEX_SCHEMA), "lexical-index"), n_docs)


class _Stratum:
    """One index row, cut down to the terms that are searched for."""

    def __init__(self, row: dict, terms: np.ndarray) -> None:
        self.doc_ids = np.asarray(row["doc_ids"], np.int64)
        held = np.frombuffer(row["terms"], np.uint64)
        at = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
        runs = np.flatnonzero(terms[at] == held)
        self.term, self.sizes = at[runs], np.frombuffer(row["sizes"], "<u4").astype(np.int64)
        self.ends = np.cumsum(self.sizes)[runs]
        self.sizes = self.sizes[runs]
        self._places = np.frombuffer(row["places"], "<u4")
        n = np.frombuffer(row["occurrences"], "<u4")[runs].astype(np.int64)
        self.impacts = (1_000_000_000 * n) // (1_000 * n + 8 * row["normaliser"])

    def bounds(self, items: _Items, weights: np.ndarray) -> np.ndarray:
        """What no document of the stratum can exceed, for each item: the first run of a term has its highest impact."""
        highest = np.zeros(len(items.terms), np.int64)
        highest[self.term[::-1]] = self.impacts[::-1]
        return np.diff(np.concatenate([[0], np.cumsum((highest * weights)[items.of])])[items.bounds])

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of every document of the stratum for one item."""
        first, last = np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, "right")
        runs = _ranges(first, last - first)
        gains = np.repeat(weights, last - first) * self.impacts[runs]
        sizes = self.sizes[runs]
        places = self._places[_ranges(self.ends[runs] - sizes, sizes)]
        scores = np.zeros(len(self.doc_ids), np.int64)
        np.add.at(scores, places, np.repeat(gains, sizes))
        return scores


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


@dataclass
class _Items:
    """A block of items: item k has the terms of[bounds[k]:bounds[k + 1]], which are places in terms."""

    ids: list[int]
    terms: np.ndarray
    of: np.ndarray
    bounds: np.ndarray


def _items(rows: list[tuple[int, str]]) -> _Items:
    found: dict[int, list[np.ndarray]] = {}
    for item_id, text in rows:
        _, texts = next(text_chunks(pa.array([text], pa.string())))
        found.setdefault(item_id, []).append(term_hashes(texts)[0])
    sets = {item_id: s for item_id, parts in sorted(found.items()) if len(s := np.unique(np.concatenate(parts)))}
    terms, of = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]), return_inverse=True)
    return _Items(list(sets), terms, of, np.concatenate([[0], np.cumsum([len(s) for s in sets.values()])]).astype(np.int64))


def _holders(terms: np.ndarray):
    """How many documents of each index row hold each of the terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for held, sizes in zip(batch.column("terms").to_pylist(), batch.column("sizes").to_pylist(), strict=True):
                held = np.frombuffer(held, np.uint64)
                at = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
                hit = terms[at] == held
                total += np.bincount(at[hit], np.frombuffer(sizes, "<u4")[hit], minlength=len(terms)).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    return run


def _best(items: _Items, weights: np.ndarray, k: int):
    """The k best documents of each item among those of a task's index rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.ids]
        for batch in batches:
            strata = [_Stratum(row, items.terms) for row in batch.to_pylist()]
            if not strata:
                continue
            highest = np.array([s.bounds(items, weights) for s in strata])
            for i, (a, b) in enumerate(zip(items.bounds[:-1], items.bounds[1:], strict=True)):
                terms, weight = items.of[a:b], weights[items.of[a:b]]
                bounds = highest[:, i]
                scores, doc_ids = best[i]
                for s in np.argsort(-bounds, kind="stable").tolist():
                    # A document with the score of the last of the best may still go before it.
                    least = max(int(scores[-1]), 1) if len(scores) == k else 1
                    if bounds[s] < least:
                        break
                    more = strata[s].scores(terms, weight)
                    good = np.flatnonzero(more >= least)
                    scores, doc_ids = np.concatenate([scores, more[good]]), np.concatenate([doc_ids, strata[s].doc_ids[good]])
                    order = np.lexsort((doc_ids, -scores))[:k]
                    scores, doc_ids = scores[order], doc_ids[order]
                best[i] = scores, doc_ids
        item_ids = np.repeat(np.array(items.ids, np.int64), [len(scores) for scores, _ in best])
        columns = {"item_id": item_ids, "doc_id": [d for _, d in best], "score": [s for s, _ in best]}
        yield pa.record_batch({n: pa.array(c if n == "item_id" else np.concatenate([*c, np.zeros(0, np.int64)])) for n, c in columns.items()})

    return run


def search(index: LexicalIndex, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the k documents that score highest for each item (item_id, text).

    Only scores above 0 count; equal ones go by doc_id. Rows with the same
    item_id are one item with the terms of all. Null ids, and items without a
    term or a match, return nothing.
    """
    spark = items.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    n_blocks = max(1, math.ceil(items.count() / BLOCK_ITEMS))
    path, schema = scratch_path(spark, "lexical-search"), "item_id long, doc_id long, score long"
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect()
        wanted = _items([tuple(row) for row in rows])
        holders = np.zeros(len(wanted.terms), np.int64)
        if len(holders):
            counted = index.rows.select("terms", "sizes").mapInArrow(_holders(wanted.terms), "term long, n long")
            for term, n in counted.groupBy("term").agg(F.sum("n")).collect():
                holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * index.n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        found = index.rows.mapInArrow(_best(wanted, weights, k), schema) if wanted.ids else spark.createDataFrame([], schema)
        found.write.mode("append").parquet(path)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    index = index_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
