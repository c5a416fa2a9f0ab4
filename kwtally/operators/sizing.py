"""Sizing decisions: broadcasts, input spreading and repeat removal.

A broadcast copies one side of a join to every executor, so it is only safe
for a side whose size is known to be small; the helpers here measure the side
first, with a bounded job that stops as soon as the limit is passed. The
others shape how whole rows move: dealing out a scan that arrives in too few
splits, and removing exact repeats with one well-spread shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a join side may hold and still be broadcast. A version or vocabulary
# row is well under 200 bytes, so this keeps a broadcast below ~200 MB.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when df has at most max_rows rows; reads no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Returns df marked for broadcast when it fits, and whether it did."""
    if fits_broadcast(df, max_rows):
        return F.broadcast(df), True
    return df, False


def spread_input(df: DataFrame) -> DataFrame:
    """Spreads a scan over the cluster when it arrives in too few splits.

    A table stored as one large row group is read by a single task. When the
    scan has fewer partitions than the cluster has cores, its rows are dealt
    round-robin to that many partitions so the costly text work runs in
    parallel. A large table already has enough splits and passes through
    unchanged, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in all columns once, with one shuffle and no map-side table.

    Repeats are rare, so a map-side pass that hashes whole rows, text
    included, would cost memory and spills in every scan task while removing
    almost nothing. Hash-partitioning on all columns first sends identical
    rows to the same task and spreads even one very large file over every
    task; the repeat removal then runs once, after the shuffle.
    """
    return df.repartition(*df.columns).dropDuplicates()
