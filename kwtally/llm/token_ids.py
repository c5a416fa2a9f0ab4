"""Token ids of texts, from any vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.llm.word_arrays import text_chunks

#: Vocabulary used by default, in the folder that TOKENIZER_DIR names.
DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 1

#: Words whose ids a task remembers; twice as many can be held for a moment.
REMEMBERED_WORDS = 500_000


def default_vocabulary() -> str:
    """Path of the default vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, encoded when first met.

    Words met lately stay; the others are forgotten once there are too many.
    """

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._older: dict[bytes, bytes] = {}
        # Whether letters and marks never share a token, which lets most words skip the normalizer.
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str("ab,")
        self._letters_alone = [part for part, _ in split] == ["ab", ","]

    def _encode(self, word: bytes) -> bytes:
        if self._letters_alone and word.isalpha():  # for bytes: only A-Z and a-z
            ids = [token.id for token in self._tokenizer.model.tokenize(word.decode())]
        elif self._letters_alone and word[-1:] in (b".", b",") and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        else:
            ids = self._tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def whole_text(self, text: bytes) -> bytes:
        """The ids of a text that may hold names of special tokens, which are matched before anything else."""
        return np.array(self._tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= REMEMBERED_WORDS:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """The words remembered by this process for a vocabulary, given as the text of its file."""
    return WordIds(vocabulary)


def encoded_texts(column: pa.Array, vocabulary: str, end_id: int) -> Iterator[bytes]:
    """Each text's ids, with end_id after them, as little-endian 32-bit integers."""
    ids_of, end, special = word_ids(vocabulary), np.array([end_id], "<u4").tobytes(), re.compile(rb"<\|")
    for _, texts in text_chunks(column):
        # The vocabulary folds case and drops white space, so a text is its words' ids in a row.
        data = texts.lowered().data.tobytes()
        for a, b in zip(texts.bounds[:-1], texts.bounds[1:], strict=True):
            if special.search(data, a, b):
                yield ids_of.whole_text(texts.data[a:b].tobytes()) + end
            else:
                yield b"".join(map(ids_of.__getitem__, data[a:b].split())) + end


def token_pieces(docs: DataFrame, vocabulary_path: str, max_tokens: int, end_id: int = END_OF_TEXT) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document (doc_id, text), cut after every max_tokens tokens.

    ids holds little-endian 32-bit integers. Every document ends with end_id,
    so that an empty or null text is one piece of one token. The vocabulary
    must be one that ignores case and white space.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, held = [], 0
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded_texts(batch.column("text"), vocabulary, end_id), strict=True):
                for k, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    pieces.append((doc_id, k, at // 4, len(part) // 4, part))
                    held += len(part)
                if held > 16 << 20:
                    yield _piece_batch(pieces)
                    pieces, held = [], 0
            if pieces:
                yield _piece_batch(pieces)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _piece_batch(pieces: list[tuple]) -> pa.RecordBatch:
    kinds = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    return pa.record_batch({name: pa.array(values, kind) for (name, kind), values in zip(kinds, zip(*pieces, strict=True), strict=True)})
