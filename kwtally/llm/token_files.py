"""Token ids of a document collection as Arrow files of equal-length sequences.

A file is in Arrow's random access format. Its record batches hold two
fixed-size lists per row: the ids of one sequence, and a mask that is false
where the last sequence of the file is padded. Any sequence can be read, or
memory-mapped, without touching the others. A second Arrow file beside it
tells where each document starts.

Files follow each other in the order of doc_id, and so do documents in a file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwtally.llm.token_ids import END_OF_TEXT, default_vocabulary, encoded_texts
from kwtally.session import materialize, scratch_path

SEQUENCE_TOKENS = 1024
SEQUENCES_PER_BATCH = 256

_FILE_SCHEMA = "path string, first_doc_id long, n_tokens long, n_docs long"


class SequenceWriter:
    """Writes token ids as sequences of equal length, one record batch at a time."""

    def __init__(self, sink: pa.NativeFile, n_ids: int) -> None:
        self.kind = np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")
        ids = pa.list_(pa.from_numpy_dtype(self.kind), SEQUENCE_TOKENS)
        self._schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), SEQUENCE_TOKENS))])
        self._writer = ipc.new_file(sink, self._schema)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self.kind))
        self._n_waiting += len(ids)
        if self._n_waiting >= SEQUENCES_PER_BATCH * SEQUENCE_TOKENS:
            self._write(whole=False)

    def _write(self, whole: bool) -> None:
        ids, size = np.concatenate([*self._waiting, np.zeros(0, self.kind)]), SEQUENCES_PER_BATCH * SEQUENCE_TOKENS
        while len(ids) >= size or (whole and len(ids)):
            now, ids = ids[:size], ids[size:]
            mask = np.ones(-(-len(now) // SEQUENCE_TOKENS) * SEQUENCE_TOKENS, bool)
            mask[len(now) :] = False
            values = [pa.array(np.pad(now, (0, len(mask) - len(now)))), pa.array(mask)]
            lists = [pa.FixedSizeListArray.from_arrays(v, SEQUENCE_TOKENS) for v in values]
            self._writer.write_batch(pa.record_batch(lists, schema=self._schema))
        self._waiting, self._n_waiting = [ids], len(ids)

    def close(self) -> None:
        self._write(whole=True)
        self._writer.close()


class SequenceReader:
    """Random access to the tokens of one file."""

    def __init__(self, path: str) -> None:
        store, place = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self._file = ipc.open_file(pa.memory_map(place) if local else store.open_input_file(place))
        self._batch = lru_cache(maxsize=2)(self._file.get_batch)

    def tokens(self, start: int, length: int) -> np.ndarray:
        """The ids from start on, counted from the beginning of the file."""
        size, parts = SEQUENCES_PER_BATCH * SEQUENCE_TOKENS, []
        for k in range(start // size, -(-(start + length) // size)):
            ids = self._batch(k).column("ids").flatten().to_numpy()
            parts.append(ids[max(start - k * size, 0) : start + length - k * size])
        return np.concatenate(parts)


def _index_path(path: str) -> str:
    return path.removesuffix(".arrow") + ".documents.arrow"


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str, end_id: int = END_OF_TEXT) -> DataFrame:
    """Writes the ids of all documents (doc_id, text) below folder; returns one row per file.

    folder is a URI that every executor can write to. The rows (path,
    first_doc_id, n_tokens, n_docs) name the files that count: a task that ran
    twice leaves files that no row names. Null texts count as empty; every
    document ends with end_id. An empty table gives no file.
    """
    from tokenizers import Tokenizer

    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    n_ids = max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, doc_ids, lengths = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                store, place = fs.FileSystem.from_uri(folder)
                store.create_dir(place, recursive=True)
                name = f"tokens-{uuid.uuid4().hex}.arrow"
                sink = store.open_output_stream(f"{place}/{name}")
                writer = SequenceWriter(sink, n_ids)
            doc_ids += batch.column("doc_id").to_pylist()
            for ids in encoded_texts(batch.column("text"), vocabulary, end_id):
                writer.add(np.frombuffer(ids, "<u4"))
                lengths.append(len(ids) // 4)
        if writer is None:
            return
        writer.close()
        sink.close()
        starts = np.cumsum(lengths) - lengths
        index = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "start": starts, "n_tokens": pa.array(lengths, pa.int64())})
        with store.open_output_stream(_index_path(f"{place}/{name}")) as out, ipc.new_file(out, index.schema) as table:
            table.write_table(index)
        row = {"path": f"{folder}/{name}", "first_doc_id": doc_ids[0], "n_tokens": int(sum(lengths)), "n_docs": len(lengths)}
        yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(run, _FILE_SCHEMA))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files that write_token_files returned.

    start counts the ids of all documents before it, over all files; ids holds
    little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                reader = SequenceReader(row["path"])
                store, place = fs.FileSystem.from_uri(_index_path(row["path"]))
                with store.open_input_file(place) as source:
                    index = ipc.open_file(source).read_all()
                for part in index.to_batches(max_chunksize=1_000):
                    spans = zip(part.column("start").to_pylist(), part.column("n_tokens").to_pylist(), strict=True)
                    ids = [reader.tokens(start, n).astype("<u4").tobytes() for start, n in spans]
                    starts = pa.array(part.column("start").to_numpy() + row["before"], pa.int64())
                    yield pa.record_batch(
                        {"doc_id": part.column("doc_id"), "start": starts, "n_tokens": part.column("n_tokens"), "ids": pa.array(ids, pa.binary())}
                    )

    # One small row per file; the documents themselves are not moved.
    earlier = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    # A number keeps adaptive execution from putting the small rows, and with them all files, into one task.
    placed = placed.select("path", "before").repartition(max(1, files.count()))
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum, read back from the token files of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    files = write_token_files(docs, scratch_path(spark, "token-files"), default_vocabulary())
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
