"""A saved per-entity keyword-count table kept current as upload batches land.

A refresh finds the batches that have rows it has not counted yet, counts all of
them in one job and appends the counts to a CountLog. A file delivered again
replaces all earlier rows of its entity; an entity whose newest version has no
hits has no rows; a batch applied late or out of order never brings back older
counts, because the reader takes each entity's newest version.

A batch is recorded with its number of rows once its counts are saved. Rows that
land in it later change that number, so the next refresh counts it again. A
refresh that stopped before the record is simply repeated, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.functions.text import DEFAULT_KEYWORDS
from kwtally.operators.versions import count_versions, hit_lines
from kwtally.session import materialize, path_exists, scratch_path
from kwtally.sources.corpus import read_corpus_lines, top_level_lines
from kwtally.sources.count_log import CountLog

APPLIED_SCHEMA = "batch_id bigint, n_rows bigint"


class ProfileStore:
    """The saved count table and the record of applied batches, under one folder."""

    def __init__(self, spark: SparkSession, path: str, keywords: Iterable[str] = DEFAULT_KEYWORDS):
        self.spark = spark
        self.log = CountLog(spark, f"{path.rstrip('/')}/counts")
        self.applied_path = f"{path.rstrip('/')}/applied"
        self.keywords = list(keywords)

    def pending_batches(self, corpus: DataFrame) -> DataFrame:
        """Batches with rows that no refresh has counted: batch_id, n_rows."""
        landed = corpus.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
        if not path_exists(self.spark, self.applied_path):
            return landed
        applied = self.spark.read.schema(APPLIED_SCHEMA).parquet(self.applied_path)
        return landed.join(applied.distinct(), ["batch_id", "n_rows"], "left_anti")

    def refresh(self, corpus: DataFrame) -> bool:
        """Counts every pending batch of the corpus; returns False when there is none."""
        pending = materialize(self.pending_batches(corpus))
        if pending.isEmpty():
            return False
        lines = hit_lines(top_level_lines(corpus).join(pending.select("batch_id"), "batch_id", "left_semi"), self.keywords)
        self.log.append(count_versions(lines.dropDuplicates()))
        pending.write.mode("append").parquet(self.applied_path)
        return True

    def counts(self) -> DataFrame:
        """The saved table: entity, keyword, n, batch_id of the version counted."""
        return self.log.counts_with_version()


def refresh_profiles_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch applied to a fresh store: entity, keyword, n, batch_id."""
    store = ProfileStore(spark, scratch_path(spark, "profile_store"))
    store.refresh(read_corpus_lines(spark, tables_dir))
    return store.counts()
