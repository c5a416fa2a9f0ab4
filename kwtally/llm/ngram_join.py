"""Joins documents that share most of their word n-grams, without comparing all pairs.

With the n-grams of all texts in one order, two texts that are similar enough
share one of their first few. The order is rare n-grams first, so that few
texts meet. What meets is left out again

* by length: one text is too short to be similar to the other;
* by position: too few n-grams follow the shared one in either text;
* by suffix: the texts have different numbers of n-grams in too many ranges of
  hash values, each of which is an n-gram that they don't share.

The rest is verified on the full texts, each pair once. Only groups are asked
for, so a text that many others meet is first compared with the most typical of
them, and texts already in one group are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.components import connected_components
from kwtally.llm.near_dedup import confirmed_links
from kwtally.llm.word_arrays import shingle_sets, text_chunks
from kwtally.llm.written import write_through
from kwtally.session import materialize

#: Counters that tell roughly how common an n-gram is; any order gives right results.
COUNTERS = 1 << 18
#: Ranges of hash values in which the n-grams of a text are counted.
RANGES = 256
#: Tasks at least that the copies of one text are spread over.
COPY_PARTS = 64

_PREFIX_SCHEMA = "doc_id long, n_shingles long, set_hash binary, common double, ranges binary, prefix array<long>"


def _count_batches(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, texts in text_chunks(batch.column("text")):
                grams = np.concatenate([*shingle_sets(texts.lowered(), n), np.zeros(0, np.uint64)])
                total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"counter": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    return run


def _prefix_batches(n: int, percent: int, counters: np.ndarray):
    """For each text: size and digest of its n-gram set, its counts by range, and its rarest n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch.column("text")):
                found = []
                for s in shingle_sets(texts.lowered(), n):
                    size = len(s)
                    if not size:
                        found.append((0, None, None, None, None))
                        continue
                    known = counters[(s % np.uint64(COUNTERS)).astype(np.int64)]
                    # A similar text shares percent of them at least, so one of the first few that are left over and one more.
                    first = np.lexsort((s, known))[: size + percent * size // -100 + 1]
                    ranges = np.minimum(np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=RANGES), 255)
                    digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                    found.append((size, digest, float(known[first].mean()), ranges.astype(np.uint8).tobytes(), s[first].view(np.int64)))
                columns = zip(*found, strict=True)
                kinds = (pa.int64(), pa.binary(), pa.float64(), pa.binary(), pa.list_(pa.int64()))
                names = ("n_shingles", "set_hash", "common", "ranges", "prefix")
                doc_ids = batch.column("doc_id")[rows.start : rows.stop].cast(pa.int64())
                yield pa.record_batch({"doc_id": doc_ids} | {name: pa.array(c, k) for name, c, k in zip(names, columns, kinds, strict=True)})

    return run


def _by_suffix(percent: int):
    """Keeps pairs whose counts by range leave room for the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, RANGES).astype(np.int64) for c in ("ranges_a", "ranges_b"))
            both = batch.column("sizes").to_numpy()
            keep = (100 + percent) * np.abs(a - b).sum(axis=1) <= (100 - percent) * both
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _could_match(x: str, y: str, percent: int) -> str:
    """SQL: whether the texts behind two rows of an n-gram pass the filters by length and by position."""
    return f"""100 * least({x}.size, {y}.size) >= {percent} * greatest({x}.size, {y}.size)
        and {100 + percent} * least({x}.size - {x}.place, {y}.size - {y}.place) >= {percent} * ({x}.size + {y}.size)"""


def first_copies(sets: DataFrame) -> DataFrame:
    """(set_hash, part, first_id): the smallest doc_id with each set_hash, once for each part of its documents.

    sets has doc_id, set_hash and part. A set that very many documents have is
    counted and looked up part by part, never in one place.
    """
    parts = materialize(sets.groupBy("set_hash", "part").agg(F.min("doc_id").alias("first_id")))
    return parts.drop("first_id").join(parts.groupBy("set_hash").agg(F.min("first_id").alias("first_id")), "set_hash")


def ngram_join_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    docs needs doc_id (unique, not null) and text; other columns are ignored.
    Words are lower-cased (A-Z) and cut at ASCII white space. Two documents are
    linked when their sets of n-word shingles have a Jaccard similarity of at
    least percent / 100; a text with fewer words is one shingle. component_id is
    the smallest doc_id reachable over links, the document's own included. Null
    and wordless texts have no shingle and no link.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = docs.select("text").mapInArrow(_count_batches(n), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counters = np.zeros(COUNTERS, np.int64)
    counters[counted["counter"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    sketches = write_through(docs.mapInArrow(_prefix_batches(n, percent, counters), _PREFIX_SCHEMA), "ngram-prefixes")

    # Documents with equal sets are compared once, under the smallest doc_id.
    sets = sketches.filter("n_shingles > 0").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)))
    firsts = materialize(first_copies(sets.select("doc_id", "set_hash", "part")))
    nodes = sketches.join(firsts.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    grams = nodes.select("doc_id", F.col("n_shingles").cast("int").alias("size"), "common", F.posexplode("prefix").alias("place", "gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram")
    grams = write_through(grams.join(shared, "gram"), "shared-ngrams")
    ranges = nodes.select("doc_id", "n_shingles", "ranges")

    def verified(pairs: DataFrame) -> DataFrame:
        near = pairs.join(ranges.toDF("a", "size_a", "ranges_a"), "a").join(ranges.toDF("b", "size_b", "ranges_b"), "b")
        near = near.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "ranges_a", "ranges_b")
        return materialize(confirmed_links(near.mapInArrow(_by_suffix(percent), "a long, b long"), docs, n, percent))

    ordered = F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")
    typical = grams.groupBy("gram").agg(F.max(F.struct("common", F.negative("doc_id").alias("id"), "size", "place")).alias("y"))
    typical = typical.select("gram", F.struct(F.negative("y.id").alias("doc_id"), "y.size", "y.place").alias("y"))
    met = grams.select("gram", F.struct("doc_id", "size", "place").alias("x")).join(typical, "gram")
    met = materialize(met.filter("x.doc_id <> y.doc_id").filter(_could_match("x", "y", percent)).select(*ordered).distinct())
    links = verified(met)
    groups = connected_components(links)

    # What shares an n-gram across groups is compared as well, but for the largest group of the n-gram with itself.
    grouped = grams.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left_outer").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = grouped.groupBy("gram", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("gram").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("n_groups")).filter("n_groups > 1")
    open_grams = materialize(grouped.join(mixed.select("gram", F.col("main.component").alias("main")), "gram").drop("common"))
    x, y = open_grams.filter("component <> main").alias("x"), open_grams.alias("y")
    apart = "x.component <> y.component and (y.component = y.main or x.doc_id < y.doc_id)"
    rest = x.join(y, (F.col("x.gram") == F.col("y.gram")) & F.expr(apart) & F.expr(_could_match("x", "y", percent))).select(*ordered).distinct()
    more = verified(rest.join(met, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    named = firsts.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left_outer")
    named = named.select("set_hash", "part", F.coalesce("component", "first_id").alias("component_id"))
    found = sets.join(named, ["set_hash", "part"]).select("doc_id", "n_shingles", "component_id")
    return found.unionByName(sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def four_word_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return ngram_join_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), n=4, percent=85)
