"""Groups of near-duplicate documents, found with similarity sketches and confirmed on full texts.

Each document's set of word shingles is sketched by fast similarity sketching:
in round after round every shingle is hashed to one place of the sketch, and a
place keeps the smallest value of the first round that reached it. Once the
random rounds are over, one round per place fills whatever is still open, so
every place is filled however small the set is. Two sketches agree in a place
with a probability equal to the Jaccard similarity of their sets.

Documents that agree in a whole band of places become candidates; a link needs
the exact similarity of the full sets. Nothing is dropped or capped: crowded
bands are first tied together through one well-connected member, and whatever
that leaves apart is compared with those of its band that share a rare shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.components import connected_components
from kwtally.llm.word_arrays import mix, shingle_sets, text_chunks
from kwtally.llm.written import write_through
from kwtally.session import materialize

BANDS, BAND_ROWS = 32, 5
PLACES = BANDS * BAND_ROWS
#: Sketches of sets as similar as 0.8 differ in 16 of 160 parity bits on average, with a deviation of 3.8.
MAX_DIFFERING_BITS = 38

#: Counters that estimate how common a shingle is.
COUNTERS = 1 << 18

_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_hash binary, bands array<long>, parity array<long>"


def similarity_sketches(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """One row of places values for each set of hashes; rows of empty sets stay at the maximum."""
    empty = np.uint64(2**64 - 1)
    sketch = np.full(len(sets) * places, empty)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * places):
        if not len(values):
            break
        drawn = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if turn < places:
            place = ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        else:
            place = np.int64(turn - places)
        # The round stands in the top bits, so values of earlier rounds are always smaller.
        np.minimum.at(sketch, owners * places + place, np.uint64(turn << 54) | (drawn >> np.uint64(10)))
        unfilled = (sketch.reshape(-1, places) == empty).any(axis=1)[owners]
        if not unfilled.all():
            values, owners = values[unfilled], owners[unfilled]
    return sketch.reshape(-1, places)


def _sketch_batches(shingle_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
        for batch in batches:
            for rows, texts in text_chunks(batch.column("text")):
                sets = shingle_sets(texts.lowered(), shingle_size)
                sketch = similarity_sketches(sets)
                bands = np.broadcast_to(salts, (len(sets), BANDS))
                for k in range(BAND_ROWS):
                    bands = mix(bands + sketch[:, k::BAND_ROWS])
                parity = np.zeros((len(sets), 3 * 64), np.uint8)
                parity[:, :PLACES] = mix(sketch) & np.uint64(1)
                parity = np.packbits(parity, axis=1).view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id")[rows.start : rows.stop].cast(pa.int64()),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_hash": pa.array(
                            [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                            pa.binary(),
                        ),
                        "bands": pa.array([list(b) if len(s) else None for b, s in zip(bands.view(np.int64), sets, strict=True)], pa.list_(pa.int64())),
                        "parity": pa.array(list(parity), pa.list_(pa.int64())),
                    }
                )

    return run


def _confirm_batches(shingle_size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                [s for _, texts in text_chunks(batch.column(name)) for s in shingle_sets(texts.lowered(), shingle_size)]
                for name in ("text_a", "text_b")
            ]
            keep = []
            for x, y in zip(*sides, strict=True):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def confirmed_links(pairs: DataFrame, docs: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose full shingle sets reach the similarity."""
    texts = docs.select("doc_id", "text")
    joined = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(
        _confirm_batches(shingle_size, percent), "a long, b long"
    )


def _counter_batches(shingle_size: int):
    """How often the shingles of each batch fall on each of COUNTERS counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in text_chunks(batch.column("text")):
                for s in shingle_sets(texts.lowered(), shingle_size):
                    total += np.bincount((s % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"counter": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    return run


def _rare_shingle_batches(shingle_size: int, percent: int, counters: np.ndarray):
    """The rarest shingles of each text: so many that two similar texts share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch.column("text")):
                sets = shingle_sets(texts.lowered(), shingle_size)
                sizes = np.array([len(s) for s in sets], np.int64)
                taken = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                rare = [s[np.lexsort((s, counters[(s % np.uint64(COUNTERS)).astype(np.int64)]))[:n]] for s, n in zip(sets, taken, strict=True)]
                owners = np.repeat(np.arange(len(sets)), taken)
                columns = {c: batch.column(c)[rows.start : rows.stop].take(pa.array(owners)) for c in ("doc_id", "component", "apart")}
                columns["size"] = pa.array(sizes[owners], pa.int64())
                columns["place"] = pa.array(np.arange(len(owners)) - np.repeat(np.cumsum(taken) - taken, taken), pa.int64())
                columns["shingle"] = pa.array(np.concatenate([*rare, np.zeros(0, np.uint64)]).view(np.int64), pa.int64())
                yield pa.record_batch(columns)

    return run


def _pairs_by_rare_shingles(texts: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of texts (doc_id, text, component, apart) that can be similar: at least one apart, not in one component.

    With the shingles of all texts in one order, similar texts share one of
    their first few, at places that leave enough others to be shared. Rare
    shingles come first, so a text with many changes of its own meets hardly
    anything. A fixed number of counters tells roughly how rare a shingle is.
    """
    counted = texts.select("text").mapInArrow(_counter_batches(shingle_size), "counter long, n long")
    counted = counted.groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counters = np.zeros(COUNTERS, np.int64)
    counters[counted["counter"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    rare = materialize(
        texts.select("doc_id", "component", "apart", "text").mapInArrow(
            _rare_shingle_batches(shingle_size, percent, counters),
            "doc_id long, component long, apart boolean, size long, place long, shingle long",
        )
    )
    x, y = rare.filter("apart").alias("x"), rare.alias("y")
    possible = F.expr(
        f"""x.component <> y.component and (not y.apart or x.doc_id < y.doc_id)
        and {100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)"""
    )
    both = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & possible)
    return both.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    docs needs doc_id (unique, not null) and text; other columns are ignored.
    Words are lower-cased (A-Z) and cut at ASCII white space. Two documents are
    linked when their sets of shingle_size-word shingles have a Jaccard
    similarity of at least percent / 100; a text with fewer words is one
    shingle. component_id is the smallest doc_id reachable over links, and kept
    marks that document. Null or wordless texts have no shingle and no link.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(docs.mapInArrow(_sketch_batches(shingle_size), _SKETCH_SCHEMA))

    # Equal sets are one node of the graph, named after its smallest document.
    firsts = sketches.filter("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    nodes = firsts.join(sketches.drop("set_hash"), firsts.first_id == sketches.doc_id, "left_outer").drop("first_id")

    members = nodes.select(F.explode("bands").alias("band"), "doc_id")
    crowded = members.groupBy("band").agg(F.count("*").alias("n_members")).filter("n_members > 1")
    members = materialize(members.join(crowded, "band"))
    fame = members.groupBy("doc_id").agg(F.sum("n_members").alias("fame"))
    parity = nodes.select("doc_id", "parity")
    members = materialize(members.join(fame, "doc_id").join(parity, "doc_id"))

    # A document that meets many others in many bands is close to most of them: it is compared with its whole band.
    leaders = members.groupBy("band").agg(
        F.max(F.struct("fame", F.negative("doc_id").alias("negative_id"), "parity")).alias("leader")
    )
    leaders = leaders.select("band", F.negative("leader.negative_id").alias("leader"), F.col("leader.parity").alias("leader_parity"))
    similar = "bit_count(parity[0] ^ {0}[0]) + bit_count(parity[1] ^ {0}[1]) + bit_count(parity[2] ^ {0}[2]) <= " + str(
        MAX_DIFFERING_BITS
    )
    pairs = (
        members.join(leaders, "band")
        .filter("doc_id <> leader")
        .filter(similar.format("leader_parity"))
        .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
        .distinct()
    )
    links = materialize(confirmed_links(pairs, docs, shingle_size, percent))
    groups = connected_components(links)

    # What a band still holds apart from its largest group may yet belong to one of the band's groups.
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left_outer")
    grouped = grouped.select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = (
        grouped.groupBy("band", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("band")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("n_groups"), F.sum("n").alias("n_members"))
        .filter("n_groups > 1 and n_members > 2")
        .select("band", F.col("main.component").alias("main"))
    )
    unsettled = grouped.join(mixed, "band").groupBy("doc_id", "component")
    unsettled = unsettled.agg(F.max(F.expr("component <> main")).alias("apart"))
    # The few texts concerned are read several times, so they are set apart once.
    texts = write_through(docs.join(unsettled, "doc_id"), "unsettled-texts")
    rest = _pairs_by_rare_shingles(texts, shingle_size, percent).join(pairs, ["a", "b"], "left_anti")
    more = materialize(confirmed_links(rest, texts, shingle_size, percent))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    found = (
        sketches.select("doc_id", "n_shingles", "set_hash")
        .join(firsts, "set_hash", "left_outer")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left_outer")
        .withColumn("component_id", F.coalesce("component", "first_id", "doc_id"))
    )
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by two-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_size=2)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without near copies of an earlier one; of each group the smallest doc_id stays."""
    kept = near_duplicate_groups(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
