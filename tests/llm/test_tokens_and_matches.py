"""Exact round trips of token outputs, packing, and passages and notices placed in texts."""

import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kwtally.llm.decontamination import benchmark_passages
from kwtally.llm.license_scan import find_licenses
from kwtally.llm.packing import pack_documents, pack_lengths
from kwtally.llm.token_files import SequenceReader, read_token_files, write_token_files
from kwtally.llm.token_ids import default_vocabulary
from tests.llm.conftest import prose


def encoded(texts):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}


def test_token_files_round_trip(odd_docs, odd_texts, no_docs, scratch):
    files = write_token_files(odd_docs, scratch, default_vocabulary())
    found, start = {row.doc_id: row for row in read_token_files(files).collect()}, 0
    for i, ids in sorted(encoded(odd_texts).items()):
        assert (found[i].start, found[i].n_tokens, bytes(found[i].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    first = files.orderBy("first_doc_id").first()
    batch = pa.ipc.open_file(pa.memory_map(first.path.removeprefix("file://"))).get_batch(0)
    assert pa.types.is_fixed_size_list(batch.schema.field("ids").type)
    assert len(SequenceReader(first.path).tokens(0, 1)) == 1
    assert read_token_files(write_token_files(no_docs, scratch, default_vocabulary())).count() == 0


def test_names_of_special_tokens_are_encoded_as_the_library_does(spark, scratch):
    texts = {1: "a <|endoftext|> b", 2: "A<|STARTOFTEXT|>b <|", 3: "<|startoftext|><|endoftext|>", 4: "Plain | text"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: bytes(row.ids) for row in read_token_files(write_token_files(docs, scratch, default_vocabulary())).collect()}
    assert found == {i: ids.tobytes() for i, ids in encoded(texts).items()}


def test_packed_pieces(odd_docs, odd_texts, no_docs):
    rows = pack_documents(odd_docs, default_vocabulary(), capacity=256).collect()
    ids = encoded(odd_texts)
    expected = {(i, k // 256, k, len(x[k : k + 256]), zlib.crc32(x[k : k + 256].tobytes())) for i, x in ids.items() for k in range(0, len(x), 256)}
    assert {tuple(row[:5]) for row in rows} == expected and len(rows) == len(expected)
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 256
    assert pack_documents(no_docs, default_vocabulary()).count() == 0


def test_exchanges_empty_a_bin():
    # Largest first puts 5 and 4 together and needs three bins of 12; 5 + 4 + 3 fits twice.
    lengths = np.array([5, 5, 4, 4, 3, 3])
    bins = pack_lengths(lengths, 12)
    assert len(set(bins)) == 2 and np.bincount(bins, lengths).max() <= 12


def test_benchmark_passages(spark, odd_docs, no_docs):
    item, other = prose(50, 30), prose(51, 40)
    docs = spark.createDataFrame(
        [(1, f"{prose(60, 50)} {item.upper()}, {prose(61, 50)}"), (2, prose(62, 100)), (3, None), (4, f"{other[:80]} {prose(63, 40)}"), (5, other)],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, ""), (11, item)], "item_id long, text string")
    found = benchmark_passages(docs, benchmark).collect()
    assert {(row.doc_id, row.item_id, row.first_word) for row in found} == {(1, 7, 50), (1, 11, 50), (5, 8, 0)}
    assert benchmark_passages(odd_docs, benchmark).count() == benchmark_passages(no_docs, benchmark).count() == 0


def test_documents_shorter_than_the_item(spark):
    words = prose(52, 59).split()
    texts = {1: words[:57], 2: words[4:], 3: words[:40], 4: [*words[:50], "end"]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {row.doc_id: (round(row.similarity, 6), row.first_word, row.n_words) for row in benchmark_passages(docs, benchmark).collect()}
    assert found.pop(4)[1:] == (0, 51)
    assert found == {1: (round(53 / 55, 6), 0, 57), 2: (round(51 / 55, 6), 0, 55)}


def test_signs_beyond_ascii_separate_words(spark):
    words = prose(53, 40).split()
    item = " ".join([*words[:20], "it's", *words[20:]]) + " naïve - 東京 end"
    text = item.replace("'", "\u2019").replace(" - ", "\u2014").replace(" ", "\u00a0", 9) + "\U0001f600"
    docs = spark.createDataFrame([(1, text), (2, "\u201cReleased\u00a0under the MIT License\u201d")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.similarity) for r in benchmark_passages(docs, benchmark).collect()] == [(1, 1.0)]
    assert [tuple(r) for r in find_licenses(docs).collect()] == [(2, "mit", 1.0, 1, 30)]


def test_short_items_within_longer_texts(spark):
    texts = {1: "What is the capital of France today?", 2: "capital of  FRANCE", 3: "capital of France's", 4: "the capital is of France", 5: "of France", 6: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "capital of France"), (2, "France"), (3, "!"), (4, prose(80, 20))], "item_id long, text string")
    found = {tuple(row) for row in benchmark_passages(docs, benchmark).collect()}
    assert {row for row in found if row[1] == 1} == {(1, 1, 1.0, 3, 3), (2, 1, 1.0, 0, 3), (3, 1, 1.0, 0, 3)}
    assert {row[0] for row in found if row[1] == 2} == {1, 2, 3, 4, 5} and {row[1] for row in found} == {1, 2}


# Notices made up of usual wordings, with the license that each one names.
NOTICES = {
    "This work is licensed under the GNU Lesser General Public License, version 3": "lgpl-3.0",
    "Licensed under the GNU General Public License, version 2": "gpl-2.0",
    "Licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Released under the BSD License": "bsd",
    "Released under the BSD 3-Clause License": "bsd-3-clause",
    "Released under the MIT License": "mit",
    "Licensed under CC BY 4.0": "cc-by-4.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "Licensed under CC BY-NC-SA 3.0": "cc-by-nc-sa-3.0",
    "Creative Commons Attribution 3.0": "cc-by-3.0",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
    "Licensed under the Mozilla Public License, Version 2.0": "mpl-2.0",
    "Released under the ISC License": "isc",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
}


def test_licenses_get_their_own_names(spark):
    docs = spark.createDataFrame([(k, f"{prose(k, 9)}. {text}. {prose(k + 99, 9)}") for k, text in enumerate(NOTICES)], "doc_id long, text string")
    found = {(row.doc_id, row.license) for row in find_licenses(docs).collect()}
    assert found == set(enumerate(NOTICES.values()))


def test_license_notices(spark, odd_docs, no_docs):
    notice = "Licensed under the Apache License, Version 2.0."
    text = f"Ünï {prose(70, 30)}\n{notice}\n{prose(71, 30)} all rights\nRESERVED"
    docs = spark.createDataFrame([(1, text), (2, "licensed guides under the bridge"), (3, None)], "doc_id long, text string")
    found = {row.license: row for row in find_licenses(docs).collect()}
    assert set(found) == {"apache-2.0", "all-rights-reserved"}
    match = found["apache-2.0"]
    assert text[match.start : match.start + match.length] == notice[:-1] and match.coverage == 1
    assert find_licenses(odd_docs).count() == find_licenses(no_docs).count() == 0
