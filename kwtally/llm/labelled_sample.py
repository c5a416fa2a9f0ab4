"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, text, label, weight) of at most per_class documents for each of the labels 0 and 1.

    Rows are picked by a hash of doc_id, so the same tables give the same
    sample. weight is the number of labelled rows that a sampled row stands for.
    Null labels are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    sizes = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    parts = [
        known.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        .withColumn("weight", F.lit(max(1.0, sizes.get(value, 0) / per_class)))
        for value in (0, 1)
    ]
    # Two limits bound this side, so sending it to every scan of the texts is safe.
    return docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id")
