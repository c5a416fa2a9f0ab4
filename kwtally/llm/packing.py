"""Packing documents into as few token sequences of a fixed length as possible.

Pieces are first placed best fit, largest first. A local search then works on
the emptiest sequences: it moves a piece out of one, or exchanges one or two of
its pieces for a smaller one of another sequence, always so that the sum of
squared fills grows. Fuller sequences get fuller that way until the emptiest
one is empty and goes.

Groups of documents are packed side by side, each in one task of bounded size.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.token_ids import default_vocabulary, token_pieces

MAX_TOKENS = 4096
#: Documents packed together on average. A group wastes less than one sequence in some thousands.
GROUP_DOCS = 16_000
#: The search gives up when none of this many emptiest sequences has an exchange left.
SOURCES = 64


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length: the fullest one with room when taken largest first."""
    bins = np.empty(len(lengths), np.int64)
    with_room: dict[int, list[int]] = {}
    rooms, n_bins = 0, 0  # bit r of rooms: some bin has r left
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, place, n_bins = capacity, n_bins, n_bins + 1
        bins[i] = place
        if room > size:
            with_room.setdefault(room - size, []).append(place)
            rooms |= 1 << (room - size)
    return bins


def _best_exchange(lengths: np.ndarray, bins: np.ndarray, room: np.ndarray, source: int) -> tuple[list[int], int | None, int] | None:
    """(pieces to take from source, piece to get back or None, bin to put them in) that moves the most tokens.

    Only exchanges that raise the sum of squared fills count: those that move
    more than the target bin's room exceeds the source's.
    """
    own = np.flatnonzero(bins == source)
    others = np.flatnonzero((bins != source) & (room[bins] > 0))
    if not len(others):
        return None
    other_room, other_length = room[bins[others]], lengths[others]
    behind = other_room - room[source]
    best_gain, best = 0, None
    offers = [[i] for i in own] + [list(pair) for pair in combinations(own[np.argsort(lengths[own])][:24], 2)]
    for offer in offers:
        size = int(lengths[offer].sum())
        if size <= best_gain:
            continue
        fits = (other_room >= size) & (size > behind)
        if len(offer) == 1 and fits.any():
            tightest = np.where(fits, other_room, np.iinfo(np.int64).max).argmin()
            best_gain, best = size, (offer, None, int(bins[others[tightest]]))
            continue
        gains = size - other_length
        gains = np.where((gains > behind) & (gains <= other_room), gains, 0)
        k = int(gains.argmax())
        if gains[k] > best_gain:
            best_gain, best = int(gains[k]), (offer, int(others[k]), int(bins[others[k]]))
    return best


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each length, none holding more than capacity, with as few bins as the search finds."""
    bins = best_fit(lengths, capacity)
    fewest = -(-int(lengths.sum()) // capacity)
    fill = np.bincount(bins, lengths).astype(np.int64) if len(bins) else np.zeros(0, np.int64)
    while np.count_nonzero(fill) > fewest:
        room = np.where(fill > 0, capacity - fill, 0)
        emptiest = [k for k in np.argsort(-room, kind="stable")[:SOURCES].tolist() if room[k]]
        found = next(((k, e) for k in emptiest if (e := _best_exchange(lengths, bins, room, k))), None)
        if found is None:
            break
        source, (taken, returned, target) = found
        bins[taken] = target
        if returned is not None:
            bins[returned] = source
        fill = np.bincount(bins, lengths, minlength=len(fill)).astype(np.int64)
    return bins


def pack_pieces(pieces: DataFrame, n_docs: int, capacity: int = MAX_TOKENS) -> DataFrame:
    """pieces (doc_id, piece, length, ...) with sequence_id and offset, its place in a sequence.

    length must be from 1 to capacity. n_docs, the number of documents, sets
    the number of groups. Other columns are carried along. The places within a
    sequence follow each other without a gap, from 0.
    """
    n_groups = max(1, math.ceil(n_docs / GROUP_DOCS))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        # A fixed order makes a repeated task pack its group the same way again.
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        group["sequence_id"] = pack_lengths(group["length"].to_numpy(), capacity)
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        group["sequence_id"] += group["packing_group"] * 2**32
        return group.drop(columns="packing_group")

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    grouped = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id"), F.lit(n_groups)))
    return grouped.groupBy("packing_group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = MAX_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of every document.

    A document longer than capacity is cut into full pieces and a rest. Null
    texts count as empty: one end token. token_pieces gives the ids themselves.
    """
    pieces = token_pieces(docs, vocabulary_path, capacity)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces, docs.count(), capacity)


def packed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_vocabulary())


def pack_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The packed pieces of docs; the same columns as pack_documents."""
    return pack_documents(docs, default_vocabulary())
