"""Token alignment against a plain version that encodes every text as a whole."""

import os
import random
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kwtally.llm import tokenizer_alignment
from kwtally.llm.tokenizer_alignment import alignment_counts, token_groups
from kwtally.llm.written import write_through
from tests.llm.conftest import prose

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts with white space, signs and scripts where the two tokenizers could cut differently.
ODD = [
    " leading", "trailing  ", "a  b\n\n c\t d \n", "it's  we'll 'quoted' don't", "x y  z　w  v", "▁ made of ▁",
    "<|endoftext|> and </s> <s>", "naïve “curly” — dash…", "Добрый день, мир", "東京 タワー です", "😀 😀😀 👨‍👩‍👧", "a\x00b \x1f c", "12 345,67 -8",
    "\u0085 next", "é é ﬁ", "0" * 300, "\n", " ", "   ", "x  y", "a \x7f b",
]


def owners(sizes):
    """The token that each byte belongs to."""
    return [k for k, size in enumerate(sizes) for _ in range(size)]


def plainly_aligned(texts):
    """The expected rows of alignment_counts, without digests, and the groups."""
    tokenizer, model = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    links, rows, written = {}, {}, {}
    for doc_id, text in texts.items():
        whole = f" {text}".encode()
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        bytes_b = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
        if not text or b"".join(bytes_b) != whole:
            rows[doc_id], written[doc_id], links[doc_id] = (0, 0, 0, 0), "", []
            continue
        of_a, of_b = owners(len(tokenizer.id_to_token(i)) for i in a), owners(map(len, bytes_b))
        overlaps = sorted(set(zip(of_a, of_b, strict=True)))
        groups = []
        for k, (x, y) in enumerate(zip(of_a, of_b, strict=True)):
            if k == 0 or (x != of_a[k - 1] and y != of_b[k - 1]):
                groups.append(([], []))
            for ids, side, token in ((a, groups[-1][0], x), (b, groups[-1][1], y)):
                if k == 0 or not side or token != (of_a, of_b)[ids is b][k - 1]:
                    side.append(str(ids[token]))
        groups = [f"{','.join(x)}|{','.join(y)}" for x, y in groups]
        links[doc_id] = [(a[i], b[j]) for i, j in overlaps]
        rows[doc_id], written[doc_id] = (len(a), len(b), len(groups), len(links[doc_id])), ";".join(groups)
    n = Counter(pair for pairs in links.values() for pair in set(pairs))
    most = {}
    for (i, _), count in n.items():
        most[i] = max(most.get(i, 0), count)
    return {i: (*rows[i], sum(n[p] == most[p[0]] for p in links[i]), sum(n[p] for p in links[i])) for i in texts}, written


def test_equals_whole_texts(spark, odd_texts, odd_docs, no_docs):
    random_ = random.Random(5)
    signs = ["word", "Word", "’s", "'s", " ", " ", "  ", "\n", "\t", ",", ".", "é", "ж", "中", "1", " ", "<", "|>"]
    texts = dict(enumerate(ODD, start=100)) | {i: "".join(random_.choices(signs, k=40)) for i in range(200, 320)} | odd_texts
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    expected, written = plainly_aligned(texts)
    found = alignment_counts(docs, A, B).collect()
    assert len(found) == len(texts)
    assert {row.doc_id: tuple(row)[1:7] for row in found} == expected
    assert {row.doc_id: row.groups_sha256 for row in found} == {i: sha256(g.encode()).hexdigest() if g else "" for i, g in written.items()}
    assert {row.doc_id: row.groups for row in token_groups(odd_docs, A, B).collect()} == {i: written[i] for i in odd_texts}
    assert alignment_counts(no_docs, A, B).count() == token_groups(no_docs, A, B).count() == 0


def test_repeated_rows_count_as_documents(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (2, None)], "doc_id long, text string")
    found = sorted(tuple(row)[:7] for row in alignment_counts(docs, A, B).collect())
    expected, _ = plainly_aligned({1: "same text", 2: "same text", 3: None})
    assert found == [(1, *expected[1]), (1, *expected[1]), (2, 0, 0, 0, 0, 0, 0)]


def test_blocks_are_written_in_small_groups(spark, monkeypatch):
    """However much text one task has, it holds few blocks at once."""
    monkeypatch.setattr(tokenizer_alignment, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(tokenizer_alignment, "GROUP_BYTES", 50_000)
    written = []
    monkeypatch.setattr(tokenizer_alignment, "write_through", lambda *given: written.append(write_through(*given)) or written[-1])
    docs = spark.createDataFrame([(k, prose(k, 1_500)) for k in range(60)], "doc_id long, text string").coalesce(1)
    assert alignment_counts(docs, A, B).count() == 60
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in written[0].inputFiles()]
    groups = [file.row_group(k) for file in files for k in range(file.num_row_groups)]
    assert sum(group.num_rows for group in groups) >= 50 and max(group.num_rows for group in groups) <= 10
