"""Hourly keyword hits by write time, closed after an allowed lateness.

Windows are one hour, tumbling and aligned to the hour, on ``written_at``.
A row is late when it landed (``ingested_at``) more than the allowed lateness
after its window's end; late rows are dropped from the counts and written to
a side output. The rule depends only on the row itself, so the totals after
the whole table has arrived do not depend on arrival order. Every batch
version counts and nothing is replaced; rows identical in all columns count
once.

The stream's clock is the latest ``ingested_at`` seen. A window is closed once
the clock passes its end plus the lateness. Closed windows are worked out from
the newest totals when they are read, so each has one row per keyword, with all
on-time hits that have arrived, in whatever order files landed.

Every micro-batch appends its own hits, late rows and clock to plain Parquet
files under the number of the micro-batch. One that runs again after a stop
appends equal rows, which count once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kwtally.functions.text import DEFAULT_KEYWORDS
from kwtally.operators.tokens import keyword_hits
from kwtally.session import path_exists
from kwtally.sources.corpus import top_level_lines
from kwtally.sources.tables import CORPUS_LINES_SCHEMA

# Allowed lateness after a window's end before its rows are dropped.
ALLOWED_LATENESS = "2 hours"
WINDOW = "1 hour"

WINDOW_KEY = ["window_start", "window_end", "keyword"]
HITS_SCHEMA = "epoch bigint, window_start timestamp_ntz, window_end timestamp_ntz, keyword string, hits bigint"
CLOCK_SCHEMA = "clock timestamp_ntz"


class WindowedHitsStream:
    """A restartable stream of hourly keyword hits with a late-row side output."""

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        checkpoint_path: str,
        keywords: Iterable[str] = DEFAULT_KEYWORDS,
        lateness: str = ALLOWED_LATENESS,
    ):
        self.spark = spark
        self.output_path = output_path.rstrip("/")
        self.checkpoint_path = checkpoint_path
        self.keywords = list(keywords)
        self.lateness = F.expr(f"INTERVAL {lateness}")

    def _append(self, part: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.output_path}/{part}")

    def _read(self, part: str, schema: str | T.StructType) -> DataFrame:
        """Everything appended to a part, each row once."""
        path = f"{self.output_path}/{part}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).distinct()

    def _add(self, batch: DataFrame, epoch_id: int) -> None:
        # The micro-batch is read several times below; keep it rather than rerun it.
        batch = batch.persist()
        try:
            window = F.window("written_at", WINDOW)
            bounds = [window[side].cast("timestamp_ntz").alias(f"window_{side}") for side in ("start", "end")]
            rows = batch.select("*", *bounds)
            on_time = F.col("ingested_at") <= F.col("window_end") + self.lateness
            hits = keyword_hits(rows.where(on_time).select("window_start", "window_end", "text"), self.keywords)
            counted = hits.groupBy(*WINDOW_KEY).agg(F.count(F.lit(1)).alias("hits"))
            self._append("hits", counted.select(F.lit(epoch_id).cast("bigint").alias("epoch"), *WINDOW_KEY, "hits"))
            self._append("late", rows.where(~on_time).select(*CORPUS_LINES_SCHEMA.fieldNames()))
            self._append("clock", batch.agg(F.max("ingested_at").alias("clock")))
        finally:
            batch.unpersist()

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Starts the stream over corpus lines; resumes from the checkpoint if one exists."""
        digested = top_level_lines(lines).withColumn("text_digest", F.sha2("text", 256))
        deduplicated = digested.dropDuplicates([c for c in digested.columns if c != "text"]).drop("text_digest")
        writer = deduplicated.writeStream.foreachBatch(self._add).option("checkpointLocation", self.checkpoint_path)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def totals(self) -> DataFrame:
        """On-time hits per window and keyword so far: window_start, window_end, keyword, hits."""
        return self._read("hits", HITS_SCHEMA).groupBy(*WINDOW_KEY).agg(F.sum("hits").alias("hits"))

    def closed(self) -> DataFrame:
        """The totals of the windows that are closed by now."""
        clock = self._read("clock", CLOCK_SCHEMA).agg(F.max("clock")).first()[0]
        return self.totals().where(F.col("window_end") + self.lateness < F.lit(clock).cast("timestamp_ntz"))

    def late_rows(self) -> DataFrame:
        """Rows dropped as late so far."""
        return self._read("late", CORPUS_LINES_SCHEMA)
