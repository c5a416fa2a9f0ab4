"""Streaming queries over a tables folder, each run until the table is consumed.

Every query streams the folder's corpus_lines with an available-now trigger,
into outputs and a checkpoint under a fresh scratch folder, and returns the
output's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.session import scratch_path
from kwtally.sources.tables import CORPUS_LINES_SCHEMA, table_path
from kwtally.streaming.counts import KeywordCountStream, corpus_stream
from kwtally.streaming.windows import WindowedHitsStream


def deduplicate_stream(lines: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True):
    """Appends each first-seen row of a corpus stream to a Parquet output, once.

    All paths are kept. The stream remembers a digest of each text, not the
    text. Spark's file sink commits each micro-batch through its
    own log, so a resumed stream never writes a batch twice.
    """
    others = [c for c in lines.columns if c != "text"]
    digested = lines.withColumn("text_digest", F.sha2("text", 256))
    writer = (
        digested.dropDuplicates([*others, "text_digest"])
        .drop("text_digest")
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _count_stream(spark: SparkSession, tables_dir: str) -> KeywordCountStream:
    out = scratch_path(spark, "keyword_stream")
    stream = KeywordCountStream(spark, f"{out}/output", f"{out}/checkpoint")
    stream.start(corpus_stream(spark, table_path(tables_dir, "corpus_lines"))).awaitTermination()
    return stream


def streaming_keyword_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts kept current from the stream: entity, keyword, n."""
    return _count_stream(spark, tables_dir).part("counts")


def streaming_dominance_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report A kept current from the stream: keyword, n_entities."""
    return _count_stream(spark, tables_dir).part("dominance")


def streaming_ranking_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report B kept current from the stream: signature, entities."""
    return _count_stream(spark, tables_dir).part("ranking")


def streaming_profile_sink_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines kept current from the stream: entity, counts, profile."""
    return _count_stream(spark, tables_dir).part("profiles")


def windowed_keyword_hits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly on-time keyword hits: window_start, window_end, keyword, hits."""
    out = scratch_path(spark, "windowed_hits")
    stream = WindowedHitsStream(spark, f"{out}/output", f"{out}/checkpoint")
    stream.start(corpus_stream(spark, table_path(tables_dir, "corpus_lines"))).awaitTermination()
    return stream.totals()


def streaming_dedup_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed row once, all six columns."""
    out = scratch_path(spark, "dedup_lines")
    lines = corpus_stream(spark, table_path(tables_dir, "corpus_lines"))
    deduplicate_stream(lines, f"{out}/output", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(CORPUS_LINES_SCHEMA).parquet(f"{out}/output")
