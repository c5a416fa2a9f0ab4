"""Which tokens of one tokenizer cover which tokens of another, in every text of a collection.

A byte-level tokenizer A and a sentence-piece tokenizer B cut the same bytes in
different places. Where a token of both ends, their tokens so far form a group;
within a group, tokens whose bytes overlap are linked. Groups tell how to carry
labels or scores over from one tokenizer to the other, and how often two tokens
are linked across the collection tells which translation of a token is usual.

Groups are found by interval coalescing: all tokens are sorted by their start,
and a group ends where the next start reaches the largest end so far.

Both tokenizers always cut a text before a single space between two visible
characters. The parts between such spaces, mostly words, are encoded and
aligned once and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.word_arrays import Texts, text_chunks
from kwtally.llm.written import write_through

#: Parts that a task remembers, and their bytes at most, before it starts afresh.
REMEMBERED_PARTS, REMEMBERED_BYTES = 100_000, 16 << 20
#: Bytes of text aligned at once, whose documents then form a block, and of blocks that are written and read at once.
BLOCK_BYTES, GROUP_BYTES = 1 << 20, 8 << 20
#: Parts encoded in one call.
CALL_PARTS = 2_000
#: A pair of ids is one number: the id of A, then this many bits for the id of B.
ID_BITS = 20

_CUT = 0xFF  # never occurs in UTF-8


def _byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: First bytes of characters of one to four bytes that are never white space.
_VISIBLE = [_byte_table((0x21, 0x7E)), _byte_table((0xC3, 0xDF)), _byte_table((0xE0, 0xE0), (0xE4, 0xEF)), _byte_table((0xF0, 0xF4))]
_VISIBLE_FIRST = np.any(_VISIBLE, axis=0)
_INNER = _byte_table((0x80, 0xBF))


def cut_parts(texts: Texts) -> tuple[bytes, np.ndarray]:
    """The texts with a space before each, where _CUT stands for every space that both tokenizers cut before."""
    data = np.insert(texts.data, texts.bounds[:-1], 0x20)
    bounds = texts.bounds + np.arange(len(texts.bounds))
    ends = _VISIBLE[0][data]
    inner = _INNER[data]
    for k in range(1, 4):
        # A character of k + 1 bytes ends where k inner bytes follow its first one.
        ends[k:] |= inner[k:] & _VISIBLE[k][data[:-k]]
        inner[k:] &= _INNER[data[:-k]]
    cuts = data == 0x20
    cuts[1:] &= ends[:-1]
    cuts[:-1] &= _VISIBLE_FIRST[data[1:]]
    cuts[-1:] = False
    cuts[bounds[:-1]] = True
    data[cuts] = _CUT
    return data.tobytes(), bounds


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval: groups break where a start reaches the largest end before it."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks) - 1
    return groups


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for counts[0] numbers, then the same from starts[1] on, and so on."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


class AlignedParts(dict):
    """Numbers of text parts, each with its groups and links, worked out when first met."""

    def __init__(self, vocabulary_a: str, model_b: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        self._a = Tokenizer.from_str(vocabulary_a)
        # A special token's name within a text is ordinary text.
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model_b)
        tokens = self._a.get_vocab()
        self._sizes_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self._sizes_a[list(tokens.values())] = [len(token) for token in tokens]  # one character for each byte
        pieces = [(self._b.id_to_piece(k), self._b.is_byte(k)) for k in range(self._b.vocab_size())]
        self._bytes_b = [bytes([int(p[3:5], 16)]) if single else p.replace("▁", " ").encode() for p, single in pieces]
        self._sizes_b = np.array([len(b) for b in self._bytes_b], np.int64)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self._new: list[bytes] = []
        self._held_bytes = 0
        self.groups: list[str] = []
        #: For each part: tokens of A, tokens of B, groups, links, and whether its bytes were lost.
        self.counts = np.zeros((0, 5), np.int64)
        self.links = np.zeros(0, np.int64)

    def __missing__(self, part: bytes) -> int:
        self[part] = number = len(self)
        self._new.append(part)
        self._held_bytes += len(part)
        return number

    def _encoded(self, parts: list[str]) -> Iterator[tuple[int, list[int], list[int]]]:
        """(number of bytes, ids of A, ids of B) of runs of parts, each part after a space; without ids where bytes are lost."""
        text = " ".join(parts)
        data = f" {text}".encode()
        a, b = self._a.encode(f" {text}", add_special_tokens=False).ids, self._b.encode(text)
        if int(self._sizes_a[a].sum()) == len(data) and b"".join([self._bytes_b[k] for k in b]) == data:
            yield len(data), a, b
        elif len(parts) == 1:
            yield len(data), [], []
        else:
            yield from self._encoded(parts[: len(parts) // 2])
            yield from self._encoded(parts[len(parts) // 2 :])

    def align_new(self) -> None:
        """Encodes and aligns the parts met since the last call."""
        if not self._new:
            return
        calls: list[list[str]] = [[]]
        for part in self._new:
            text = part.decode("utf-8", "replace")
            # A part with white space at an end might be cut otherwise within a longer text.
            if not text or text[0].isspace() or text[-1].isspace():
                calls += [[text], []]
            elif len(calls[-1]) >= CALL_PARTS:
                calls.append([text])
            else:
                calls[-1].append(text)
        runs = [run for call in calls if call for run in self._encoded(call)]
        base = np.cumsum([0, *(size for size, _, _ in runs)])[:-1]
        sides = []
        for k, sizes in ((1, self._sizes_a), (2, self._sizes_b)):
            ids = np.array([i for run in runs for i in run[k]], np.int64)
            n_ids = np.array([len(run[k]) for run in runs])
            ends = np.cumsum(sizes[ids])
            # Runs without ids take up room as well.
            first = np.cumsum(n_ids) - n_ids
            shift = base - np.concatenate([[0], ends])[first]
            ends = ends + np.repeat(shift, n_ids)
            sides.append((ids, ends - sizes[ids], ends))
        self._add(np.cumsum([len(part) + 1 for part in self._new]), *sides)
        self._new = []

    def _add(self, part_ends: np.ndarray, a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> None:
        """Keeps groups and links of parts that end at part_ends; a and b hold ids, starts and ends of tokens."""
        n = len(part_ends)
        ids, starts, ends = (np.concatenate(both) for both in zip(a, b, strict=True))
        is_b = np.arange(len(ids)) >= len(a[0])
        groups = coalesce(starts, ends)
        part = np.searchsorted(part_ends, starts, "right")

        # Tokens of B that overlap a token of A end after its start and start before its end.
        first = np.searchsorted(b[2], a[1], "right")
        n_links = np.searchsorted(b[1], a[2], "left") - first
        links = np.repeat(a[0] << ID_BITS, n_links) | b[0][_spread(first, n_links)]

        order = np.lexsort((starts, is_b, groups))
        g, side, of = groups[order], is_b[order], part[order]
        marks = np.full(len(order), 3)  # , within a side; | between sides; ; between groups; nothing at the start of a part
        marks[1:][side[1:] != side[:-1]] = 2
        marks[1:][g[1:] != g[:-1]] = 1
        marks[1:][of[1:] != of[:-1]] = 0
        marks[:1] = 0
        written = [sign + str(i) for sign, i in zip(np.array(["", ";", "|", ","])[marks].tolist(), ids[order].tolist(), strict=True)]
        bounds = np.searchsorted(of, np.arange(n + 1)).tolist()
        self.groups += ["".join(written[x:y]) for x, y in zip(bounds[:-1], bounds[1:], strict=True)]

        in_a, in_b = (np.bincount(part[is_b == side], minlength=n) for side in (False, True))
        n_groups = np.bincount(of[marks <= 1], minlength=n)
        linked = np.bincount(part[: len(a[0])], n_links, minlength=n).astype(np.int64)
        self.counts = np.concatenate([self.counts, np.stack([in_a, in_b, n_groups, linked, in_a == 0], axis=1)])
        self.links = np.concatenate([self.links, links])

    def texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Of each text: its counts (without the last column), its links as (bounds, pairs), and its groups in writing."""
        if len(self) > REMEMBERED_PARTS or self._held_bytes > REMEMBERED_BYTES:
            self.forget()
        data, bounds = cut_parts(texts)
        numbers, sizes = [], []
        for x, y in zip((bounds[:-1] + 1).tolist(), bounds[1:].tolist(), strict=True):
            found = [self[part] for part in data[x:y].split(b"\xff")] if y > x else []
            numbers.append(found)
            sizes.append(len(found))
        self.align_new()
        parts = np.array([k for found in numbers for k in found], np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        counts = self.counts[parts]
        lost = _sums(counts[:, 4], bounds) > 0
        if lost.any():
            counts[np.repeat(lost, sizes)] = 0
        totals = np.stack([_sums(counts[:, k], bounds) for k in range(4)], axis=1)
        first = (np.cumsum(self.counts[:, 3]) - self.counts[:, 3])[parts]
        pairs = self.links[_spread(first, counts[:, 3])]
        groups = ["" if gone else ";".join([self.groups[k] for k in found]) for found, gone in zip(numbers, lost.tolist(), strict=True)]
        return totals, np.concatenate([[0], np.cumsum(totals[:, 3])]), pairs, groups


@lru_cache(maxsize=1)
def _aligned_parts(vocabulary_a: str, model_b: bytes) -> AlignedParts:
    return AlignedParts(vocabulary_a, model_b)


def _read(path_a: str, path_b: str) -> tuple[str, bytes]:
    with open(path_a, encoding="utf-8") as a, open(path_b, "rb") as b:
        return a.read(), b.read()


def token_groups(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """(doc_id, groups) of every document: its groups of tokens as ``a1,a2|b1;a3|b2,b3`` with the ids of A and B.

    path_a names a byte-level vocabulary of the tokenizers library, path_b a
    sentence-piece model without normalization. Both encode the text after one
    space. Null and empty texts, and those whose bytes a tokenizer doesn't keep,
    have no groups.
    """
    models = _read(path_a, path_b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = _aligned_parts(*models)
        for batch in batches:
            for rows, texts in text_chunks(batch.column("text"), BLOCK_BYTES):
                doc_ids = batch.column("doc_id")[rows.start : rows.stop]
                yield pa.record_batch({"doc_id": doc_ids, "groups": pa.array(aligned.texts(texts)[3], pa.string())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, groups string")


_PER_DOCUMENT = ("n_a", "n_b", "n_groups", "n_links")
#: One row for about a megabyte of text: documents, their links as places in pairs, and how many of them hold each pair.
_BLOCK_SCHEMA = (
    "doc_ids array<long>, " + ", ".join(f"{name} array<long>" for name in _PER_DOCUMENT) + ", digests array<string>, "
    "n_pairs array<int>, places array<int>, times array<int>, pairs array<long>, n_docs array<int>"
)
_COUNT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _blocks(models: tuple[str, bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = _aligned_parts(*models)
        for batch in batches:
            for rows, texts in text_chunks(batch.column("text"), BLOCK_BYTES):
                totals, bounds, links, groups = aligned.texts(texts)
                pairs, places = np.unique(links, return_inverse=True)
                owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
                held, times = np.unique(owners * max(len(pairs), 1) + places, return_counts=True)
                owners, places = np.divmod(held, max(len(pairs), 1))
                columns = {
                    "doc_ids": batch.column("doc_id")[rows.start : rows.stop],
                    **{name: totals[:, k] for k, name in enumerate(_PER_DOCUMENT)},
                    "digests": pa.array([sha256(g.encode()).hexdigest() if g else "" for g in groups], pa.string()),
                    "n_pairs": np.bincount(owners, minlength=len(texts)).astype(np.int32),
                    "places": places.astype(np.int32),
                    "times": times.astype(np.int32),
                    "pairs": pairs,
                    "n_docs": np.bincount(places, minlength=len(pairs)).astype(np.int32),
                }
                lists = {name: pa.array(v) if isinstance(v, np.ndarray) else v for name, v in columns.items()}
                yield pa.record_batch({name: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for name, v in lists.items()})

    return run


def _count_block(block: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with what the counts of its pairs add up to."""
    (row,) = [{name: column.chunk(0).flatten() for name, column in zip(block.column_names, block.columns, strict=True) if name != "block"}]
    number, best = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, np.int64)
    places = counts.column("place").to_numpy()
    number[places], best[places] = counts.column("n").to_numpy(), counts.column("best").to_numpy()
    held, times = row["places"].to_numpy(), row["times"].to_numpy().astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(row["n_pairs"].to_numpy(), dtype=np.int64)])
    return pa.table(
        {
            "doc_id": row["doc_ids"],
            **{name: row[name] for name in _PER_DOCUMENT},
            "n_best": _sums(times * best[held], bounds),
            "count_sum": _sums(times * number[held], bounds),
            "groups_sha256": row["digests"],
        }
    )


def alignment_counts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document (doc_id, text), and how usual that is.

    Columns: doc_id; n_a and n_b tokens; n_groups; n_links between tokens that
    overlap; n_best, the links whose pair of ids occurs in no fewer documents
    than any other pair with the same id of A; count_sum, the number of
    documents that hold a link's pair, summed over links; groups_sha256 of the
    groups as token_groups writes them. Documents without tokens (see there)
    have zeros and an empty digest. A repeated doc_id counts as another document.

    Documents stay in blocks of about a megabyte. A block asks once for the
    counts of its pairs, so that far fewer rows move than there are links.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = docs.mapInArrow(_blocks(_read(path_a, path_b)), _BLOCK_SCHEMA).withColumn("block", F.monotonically_increasing_id())
    blocks = write_through(blocks, "token-alignment", GROUP_BYTES)

    held = blocks.select(F.explode(F.arrays_zip("pairs", "n_docs")).alias("held")).groupBy("held.pairs").agg(F.sum("held.n_docs").alias("n"))
    held = held.select(F.col("pairs").alias("pair"), "n", F.shiftright("pairs", ID_BITS).alias("a"))
    most = held.groupBy("a").agg(F.max("n").alias("most"))
    counts = held.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
    asked = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair").select(F.col("block").alias("asked_by"), "place", "n", "best")
    whole = blocks.drop("pairs", "n_docs").groupBy("block")
    return whole.cogroup(asked.groupBy("asked_by")).applyInArrow(_count_block, _COUNT_SCHEMA)


def token_alignment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer meet in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return alignment_counts(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
