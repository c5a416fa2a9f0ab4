"""Winners, rankings and signatures of each entity's keywords.

An entity has at most one count per keyword, so its ranking is built with one
aggregate: the (-n, keyword) pairs, collected and sorted. Sorting those pairs
orders keywords by count descending, then keyword ascending in binary order,
which gives every keyword a distinct rank and makes rank 1 the winner. The
collected array is bounded by the vocabulary, so no entity, however large,
needs more than a few bytes here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranked(n: str = "n", keyword: str = "keyword") -> Column:
    return F.array_sort(F.collect_list(F.struct((-F.col(n)).alias("neg_n"), F.col(keyword).alias("keyword"))))


def keyword_rankings(counts: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """One row per entity: ``ranked``, its (neg_n, keyword) pairs in rank order."""
    return counts.groupBy(*by).agg(_ranked().alias("ranked"))


def signature_of(ranked: Column) -> Column:
    """'<rank>.<keyword>;' for each ranked keyword, joined in rank order."""
    parts = F.transform(
        ranked, lambda x, i: F.concat((i + 1).cast("string"), F.lit("."), x["keyword"], F.lit(";"))
    )
    return F.array_join(parts, "")


def dominant_keyword(counts: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Each entity's keyword with the most hits; ties go to the smallest keyword."""
    first = F.col("ranked")[0]
    return keyword_rankings(counts, by).select(
        *by, first["keyword"].alias("keyword"), (-first["neg_n"]).alias("n")
    )


def count_by_dominant(winners: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report A rows: for each keyword, the number of entities it wins."""
    return winners.groupBy(*by, "keyword").agg(F.count(F.lit(1)).alias("n_entities"))


def rank_keywords(counts: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Numbers each entity's keywords 1, 2, ... by count descending, then keyword."""
    exploded = keyword_rankings(counts, by).select(*by, F.posexplode("ranked").alias("pos", "pair"))
    return exploded.select(
        *by,
        F.col("pair.keyword").alias("keyword"),
        (-F.col("pair.neg_n")).alias("n"),
        (F.col("pos") + 1).cast("bigint").alias("rank"),
    )


def ranking_signature(ranked: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Joins rank_keywords rows into one signature string per entity.

    The ranks are sorted as numbers, so rank 10 follows rank 9.
    """
    pairs = F.array_sort(F.collect_list(F.struct("rank", "keyword")))
    return ranked.groupBy(*by).agg(signature_of(pairs).alias("signature"))


def signatures(counts: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Signature and winner of each entity straight from its counts, in one aggregate."""
    rankings = keyword_rankings(counts, by)
    return rankings.select(
        *by,
        signature_of(F.col("ranked")).alias("signature"),
        F.col("ranked")[0]["keyword"].alias("winner"),
    )


def group_by_signature(signed: DataFrame, by: Sequence[str] = (), entity: str = "entity") -> DataFrame:
    """Report B rows: the entities of each signature, sorted ascending.

    The list of a signature is held in one row; for corpora where a group
    outgrows a row, signature_counts gives the sizes without the lists.
    """
    return signed.groupBy(*by, "signature").agg(F.array_sort(F.collect_list(entity)).alias("entities"))


def signature_counts(signed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Entities per signature, with the signature's first keyword, without lists.

    The first keyword is read from the signature itself ('1.<keyword>;...'),
    which keeps the aggregate a plain hash count.
    """
    counted = signed.groupBy(*by, "signature").agg(F.count(F.lit(1)).alias("n_entities"))
    first = F.substr(F.substring_index(F.col("signature"), ";", 1), F.lit(3))
    return counted.withColumn("first_keyword", first)


def tied_first(counts: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Entities whose largest count is shared by two or more keywords."""
    top = F.col("ranked")[0]
    tied = F.transform(F.filter("ranked", lambda x: x["neg_n"] == top["neg_n"]), lambda x: x["keyword"])
    rows = keyword_rankings(counts, by).select(*by, (-top["neg_n"]).alias("top_n"), tied.alias("tied"))
    return rows.where(F.size("tied") >= 2).withColumn("winner", F.col("tied")[0])


def winner_margin(counts: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Each entity's winner, its count, the runner-up and the lead over it."""
    first = F.col("ranked")[0]
    second = F.try_element_at(F.col("ranked"), F.lit(2))
    n = -first["neg_n"]
    return keyword_rankings(counts, by).select(
        *by,
        first["keyword"].alias("winner"),
        n.alias("n"),
        second["keyword"].alias("runner_up"),
        F.coalesce(n + second["neg_n"], n).alias("margin"),
    )


def keyword_shares(counts: DataFrame, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Each keyword's share of its entity's hits, with the entity's total."""
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.select(*by, "keyword", "n", total.alias("total")).withColumn(
        "share", F.col("n") / F.col("total")
    )


def sort_report(report: DataFrame, key: str) -> DataFrame:
    """Adds ``position``, the row's place from 1 in ascending key order.

    The sort is distributed: rows are range-partitioned by key and sorted per
    partition, each row is numbered within its partition, and the sizes of
    the partitions before it (one row per partition, broadcast) give its
    offset. The sorted rows are saved to the checkpoint folder first, so both
    uses see the same partitioning.
    """
    ordered = report.orderBy(key).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    )
    ordered = ordered.checkpoint(eager=True)
    # The id holds the partition in its upper bits and the row's index in the lower 33.
    index = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    positioned = ordered.join(F.broadcast(offsets), "_part").withColumn(
        "position", (F.col("_offset") + index + 1).cast("bigint")
    )
    return positioned.drop("_part", "_id", "_offset")
