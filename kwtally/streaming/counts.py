"""Keyword counts, both reports and the profile sink, kept current from a stream.

Corpus lines are read as a stream in any order. Each line is reduced to its
keyword hits and a digest of its text, so the stream's state never holds text,
and all lines of a file version without hits share one key. Rows identical in
all columns to an earlier one are dropped, and a streaming aggregation keeps the
running count of every file version and keyword in the state store.

Each micro-batch appends the counts it changed, as absolute values, to a
CountLog. The reader takes the newest count of each entity's newest version, so
a replayed micro-batch changes nothing. From the log follow

* ``counts``: entity, keyword, n; a newer version replaces an entity's counts,
  an older one arriving later changes nothing, and an entity whose newest
  version has no hits has no rows;
* ``profiles``: one current row per entity with hits (entity, counts map,
  profile line); names holding a tab, CR or LF are also listed in
  ``quarantine``, since their lines cannot be exported to a text file;
* Report A and Report B.

After the whole table has arrived, every output equals its batch counterpart,
whatever the arrival order and however often the stream stops and resumes.

The deduplication state holds a key for every distinct line with hits; for a
large landing area run the stream with the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kwtally.functions.keywords import checked_keywords
from kwtally.functions.text import DEFAULT_KEYWORDS
from kwtally.operators.versions import LINE_KEY, count_versions, hit_lines
from kwtally.plans.corpus import dominance_report, ranking_report
from kwtally.sources.corpus import top_level_lines
from kwtally.sources.count_log import CountLog
from kwtally.sources.tables import CORPUS_LINES_SCHEMA


def corpus_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Corpus lines as a stream, read with the declared schema.

    path is a folder of Parquet files that new files land in, or a single
    Parquet file, in which case its folder is watched for files of that name.
    """
    reader = spark.readStream.schema(CORPUS_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(hadoop_path.getParent().toString())
    return reader.parquet(path)


class KeywordCountStream:
    """A restartable stream that keeps keyword counts and the profile sink current."""

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        checkpoint_path: str,
        keywords: Iterable[str] = DEFAULT_KEYWORDS,
    ):
        self.spark = spark
        self.log = CountLog(spark, output_path)
        self.checkpoint_path = checkpoint_path
        self.keywords = checked_keywords(keywords)

    def _append(self, changed: DataFrame, epoch_id: int) -> None:
        self.log.append(changed)

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Starts the stream over corpus lines; resumes from the checkpoint if one exists."""
        running = count_versions(hit_lines(top_level_lines(lines), self.keywords).dropDuplicates(LINE_KEY))
        writer = (
            running.writeStream.outputMode("update")
            .foreachBatch(self._append)
            .option("checkpointLocation", self.checkpoint_path)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def counts(self) -> DataFrame:
        """Current counts: entity, keyword, n."""
        return self.log.counts()

    def profiles(self) -> DataFrame:
        """The profile sink: entity, counts, profile."""
        return self.log.profiles()

    def quarantine(self) -> DataFrame:
        """Entities of the sink whose names cannot be exported to a profile file."""
        return self.log.quarantine()

    def dominance(self) -> DataFrame:
        """Report A of the current counts: keyword, n_entities."""
        return dominance_report(self.counts())

    def ranking(self) -> DataFrame:
        """Report B of the current counts: signature, entities."""
        return ranking_report(self.counts())

    def part(self, name: str) -> DataFrame:
        """One output by name: counts, dominance, ranking, profiles or quarantine."""
        return getattr(self, name)()
