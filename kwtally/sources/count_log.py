"""Keyword counts of file versions, saved as plain Parquet files that are only added to.

A writer appends what it has counted for a version so far. Repeated rows are
counted once and rows are never taken back, so a later count of the same
version and keyword is never smaller, and the largest one on record is the
newest. Appending a count again, after a stop or in another order, therefore
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.functions.profiles import format_profile, unsafe_for_profile
from kwtally.operators.counts import keyword_profiles
from kwtally.operators.versions import newest_version_counts
from kwtally.session import path_exists

COUNT_LOG_SCHEMA = "entity string, batch_id bigint, keyword string, n bigint"


class CountLog:
    """The counts under one path, and what follows from the newest of them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, counts: DataFrame) -> None:
        """Adds counts per version and keyword: entity, batch_id, keyword, n."""
        counts.select("entity", "batch_id", "keyword", "n").write.mode("append").parquet(self.path)

    def counts_with_version(self) -> DataFrame:
        """Counts of each entity's newest version: entity, keyword, n, batch_id."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], "entity string, keyword string, n bigint, batch_id bigint")
        log = self.spark.read.schema(COUNT_LOG_SCHEMA).parquet(self.path)
        return newest_version_counts(log.groupBy("entity", "batch_id", "keyword").agg(F.max("n").alias("n")))

    def counts(self) -> DataFrame:
        """Counts of each entity's newest version: entity, keyword, n."""
        return self.counts_with_version().drop("batch_id")

    def profiles(self) -> DataFrame:
        """One row per entity with hits: entity, counts, profile."""
        return keyword_profiles(self.counts()).withColumn("profile", format_profile(F.col("entity"), F.col("counts")))

    def quarantine(self) -> DataFrame:
        """The entities of profiles whose names a profile file cannot hold."""
        return self.profiles().where(unsafe_for_profile(F.col("entity"))).select("entity")
