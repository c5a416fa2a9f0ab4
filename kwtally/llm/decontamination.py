"""Finds passages of benchmark items in documents.

Each item gets a SimHash fingerprint of its word shingles. Documents are read
through windows as long as an item; a window whose fingerprint lies within a
Hamming radius of the item's is a candidate. Fingerprints are cut into one more
block than the radius has bits, so two of them within the radius agree in a
block, and looking up blocks finds all. Candidates are confirmed by the
weighted Jaccard similarity of their shingles, where a shingle that many items
share counts less.

Windows that hold too few item shingles to reach the similarity are never
fingerprinted, which leaves out nearly all text and no match.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.word_arrays import Texts, mix, shingle_hashes, text_chunks

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Shingle vectors of 0.8 similar windows differ in 10 of 64 bits on average, with a deviation of 3.
RADIUS = 19
#: Items sent to a task at once; larger benchmarks are searched block after block.
BLOCK_ITEMS = 20_000

_BITS = np.arange(64, dtype=np.uint64)
#: Sizes of the RADIUS + 1 blocks of a fingerprint, which cover its 64 bits.
_BLOCKS = [len(part) for part in np.array_split(_BITS, RADIUS + 1)]


def word_shingles(texts: Texts, n_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of the texts' letters and digits in lower case, their bounds, and the words of each text."""
    folded = texts.folded()
    words = folded.plain_words()
    shingles, bounds = shingle_hashes(folded.span_hashes(words.starts, words.ends), words.bounds, n_words)
    return shingles, bounds, np.diff(words.bounds)


def fingerprints(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each run of size shingles that begins at starts."""
    signs = ((mix(shingles)[:, None] >> _BITS) & np.uint64(1)).astype(np.float64) * 2 - 1
    sums = np.concatenate([np.zeros((1, 64)), np.cumsum(signs * weights[:, None], axis=0)])
    ones = np.round(sums[starts + size] - sums[starts], 6) > 0
    return np.packbits(ones, axis=1, bitorder="little").view("<u8").ravel()


class HammingIndex:
    """Finds all fingerprints within RADIUS bits of a given one."""

    def __init__(self, prints: np.ndarray) -> None:
        self._prints = prints
        self._blocks: list[dict[int, list[int]]] = [defaultdict(list) for _ in _BLOCKS]
        for k, value in enumerate(prints.tolist()):
            for block, key in zip(self._blocks, self._keys(value), strict=True):
                block[key].append(k)

    @staticmethod
    def _keys(value: int) -> Iterator[int]:
        for size in _BLOCKS:
            yield value & ((1 << size) - 1)
            value >>= size

    def near(self, value: int) -> list[int]:
        found = {k for block, key in zip(self._blocks, self._keys(value), strict=True) for k in block.get(key, ())}
        return [k for k in sorted(found) if (int(self._prints[k]) ^ value).bit_count() <= RADIUS]


class BenchmarkIndex:
    """The shingles, weights and fingerprints of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        items = sorted((i, t) for i, t in items if i is not None and t)
        shingles, bounds, sizes = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64)
        for _, texts in text_chunks(pa.array([t for _, t in items], pa.string())):
            more, ends, words = word_shingles(texts)
            shingles, bounds = np.concatenate([shingles, more]), np.concatenate([bounds, ends[1:] + bounds[-1]])
            sizes = np.concatenate([sizes, words])
        #: Items of fewer words than a shingle, by their number of words: hash of the words -> ids.
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for (item_id, text), n_words in zip(items, sizes.tolist(), strict=True):
            if 0 < n_words < SHINGLE_WORDS:
                (_, texts), *_ = text_chunks(pa.array([text], pa.string()))
                self.short[n_words][int(word_shingles(texts, n_words)[0][0])].append(item_id)
        sizes = np.concatenate([np.zeros(0, np.int64), sizes])
        items, bounds_of = [items[k] for k in np.flatnonzero(sizes >= SHINGLE_WORDS)], np.flatnonzero(sizes >= SHINGLE_WORDS)
        shingles = np.concatenate([np.zeros(0, np.uint64), *(shingles[bounds[k] : bounds[k + 1]] for k in bounds_of)])
        bounds = np.concatenate([[0], np.cumsum(np.diff(bounds)[bounds_of])]).astype(np.int64)
        sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.known, shared = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        self.usual_weight = math.log(1 + len(items))
        self.weights = np.log(1 + len(items) / shared) if len(shared) else np.zeros(0)
        self._seen = np.zeros(1 << 20, bool)
        self._seen[self.known >> np.uint64(44)] = True
        # Items of one length share their windows: length in shingles -> ids, shingle sets, total weights, index.
        by_size: dict[int, list[int]] = defaultdict(list)
        for k, s in enumerate(sets):
            if len(s):
                by_size[int(bounds[k + 1] - bounds[k])].append(k)
        self.lengths = {}
        for size, members in by_size.items():
            prints = np.concatenate([fingerprints(shingles[bounds[k] :][:size], self.weigh(shingles[bounds[k] :][:size]), np.zeros(1, int), size) for k in members])
            totals = [float(self.weigh(sets[k]).sum()) for k in members]
            self.lengths[size] = ([items[k][0] for k in members], [sets[k] for k in members], totals, HammingIndex(prints))

    def weigh(self, shingles: np.ndarray, unknown: float | None = None) -> np.ndarray:
        """The weight of each shingle; those of no item weigh as much as those of one, or unknown."""
        found = np.full(len(shingles), self.usual_weight if unknown is None else unknown)
        maybe = np.flatnonzero(self._seen[shingles >> np.uint64(44)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
            hit = self.known[at] == shingles[maybe]
            found[maybe[hit]] = self.weights[at[hit]]
        return found

    def short_matches(self, texts: Texts) -> Iterator[tuple[int, tuple[int, float, int, int]]]:
        """(text, match) for the first place of each short item, all of whose words must follow each other there."""
        for n_words, items in self.short.items():
            runs, bounds, sizes = word_shingles(texts, n_words)
            hits = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            seen = set()
            for at, k in zip(hits.tolist(), (np.searchsorted(bounds, hits, "right") - 1).tolist(), strict=True):
                if sizes[k] >= n_words and (k, int(runs[at])) not in seen:
                    seen.add((k, int(runs[at])))
                    for item_id in items[int(runs[at])]:
                        yield k, (item_id, 1.0, at - int(bounds[k]), n_words)

    def matches(self, shingles: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """(item, similarity, first word, words) of the best window of each item found in one text.

        known holds the weight of each shingle that occurs in an item, else 0.
        """
        weights = np.where(known > 0, known, self.usual_weight)
        sums = np.concatenate([[0], np.cumsum(known)])
        for size, (ids, sets, totals, index) in self.lengths.items():
            # A text shorter than the item is its own only window.
            size = min(size, len(shingles))
            held = sums[size:] - sums[:-size]
            starts = np.flatnonzero(held >= MIN_SIMILARITY * min(totals) - 1e-9)
            if not len(starts):
                continue
            best: dict[int, tuple[float, int]] = {}
            first, last = starts[0], starts[-1] + size
            prints = fingerprints(shingles[first:last], weights[first:last], starts - first, size)
            for start, value in zip(starts.tolist(), prints.tolist(), strict=True):
                for k in index.near(value):
                    window = np.unique(shingles[start : start + size])
                    both = float(self.weigh(np.intersect1d(window, sets[k], assume_unique=True)).sum())
                    similarity = both / (totals[k] + float(self.weigh(window).sum()) - both)
                    if similarity >= MIN_SIMILARITY - 1e-9 and similarity > best.get(k, (0, 0))[0]:
                        best[k] = (similarity, start)
            for k, (similarity, start) in best.items():
                yield ids[k], min(similarity, 1.0), start, size + SHINGLE_WORDS - 1


_MATCH_SCHEMA = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def _match_batches(items: list[tuple[int, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, names = BenchmarkIndex(items), [part.split()[0] for part in _MATCH_SCHEMA.split(", ")]
        for batch in batches:
            found = []
            for rows, texts in text_chunks(batch.column("text")):
                doc_ids = batch.column("doc_id")[rows.start : rows.stop]
                shingles, bounds, _ = word_shingles(texts)
                known = index.weigh(shingles, unknown=0.0)
                hits = np.searchsorted(bounds, np.flatnonzero(known), "right") - 1
                for k in np.unique(hits):
                    span = slice(bounds[k], bounds[k + 1])
                    found += [(doc_ids[int(k)].as_py(), *match) for match in index.matches(shingles[span], known[span])]
                found += [(doc_ids[k].as_py(), *match) for k, match in index.short_matches(texts)]
            if found:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in found])

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words) for each item found in each document.

    docs has doc_id and text, benchmark item_id and text. Case and punctuation
    do not matter; a word is a run of letters and digits. The best window of an
    item is reported. Items of fewer than five words match where all their words
    follow each other, and a document shorter than an item is compared as a whole.
    Null or empty texts match nothing; repeated items are reported once for each
    row with its own item_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    n_blocks = max(1, math.ceil(benchmark.count() / BLOCK_ITEMS))
    found = None
    for block in range(n_blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        part = docs.mapInArrow(_match_batches([tuple(row) for row in rows]), _MATCH_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the benchmark in the documents."""
    return benchmark_passages(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    found = benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")
