"""Streaming jobs: arrival order, stops and resumes, replayed micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from kwtally.plans import corpus_sql
from kwtally.sources.tables import read_table
from kwtally.sources.corpus import top_level_lines
from kwtally.operators.versions import LINE_KEY, count_versions, hit_lines
from kwtally.streaming.counts import KeywordCountStream, corpus_stream
from kwtally.streaming.jobs import deduplicate_stream
from kwtally.streaming.windows import WindowedHitsStream

from .conftest import as_bag, duckdb_rows, tables_dir

PIECES = 6


def _land_in_pieces(spark, source_dir: str, landing: str, seed: int) -> list[str]:
    """Splits corpus_lines into pieces and writes each as its own folder, in shuffled order."""
    corpus = read_table(spark, source_dir, "corpus_lines").withColumn(
        "piece", F.abs(F.xxhash64("file_path", "line_no", "ingested_at")) % PIECES
    )
    order = list(range(PIECES))
    random.Random(seed).shuffle(order)
    staged = []
    for piece in order:
        path = os.path.join(landing, f"staged-{piece}")
        corpus.where(F.col("piece") == piece).drop("piece").coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def _move_into(staged: list[str], landing: str) -> None:
    # Each staged piece becomes one new file in the watched folder.
    for path in staged:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(landing, "in", f"{os.path.basename(path)}.parquet"))


def test_counts_and_reports_survive_stops_in_any_order(spark, scratch):
    source = tables_dir("odd")
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "in"))
    staged = _land_in_pieces(spark, source, landing, seed=3)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")

    _move_into(staged[:3], landing)
    first = KeywordCountStream(spark, out, checkpoint)
    first.start(corpus_stream(spark, os.path.join(landing, "in"), max_files_per_trigger=1)).awaitTermination()

    _move_into(staged[3:], landing)
    resumed = KeywordCountStream(spark, out, checkpoint)
    resumed.start(corpus_stream(spark, os.path.join(landing, "in"), max_files_per_trigger=2)).awaitTermination()

    for part, sql in [
        ("counts", corpus_sql.KEYWORD_COUNTS_SQL),
        ("dominance", corpus_sql.DOMINANCE_REPORT_SQL),
        ("ranking", corpus_sql.RANKING_REPORT_SQL),
        ("profiles", corpus_sql.BUILT_PROFILES_SQL),
    ]:
        _, expected = duckdb_rows(source, sql)
        assert as_bag(resumed.part(part).collect()) == as_bag(expected), part


def test_replayed_micro_batch_counts_once(spark, scratch):
    source = tables_dir("odd")
    stream = KeywordCountStream(spark, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    lines = hit_lines(top_level_lines(read_table(spark, source, "corpus_lines")), stream.keywords)
    changed = count_versions(lines.dropDuplicates())
    stream._append(changed, 0)
    once = as_bag(stream.counts().collect())
    stream._append(changed, 0)
    assert as_bag(stream.counts().collect()) == once
    _, expected = duckdb_rows(source, corpus_sql.KEYWORD_COUNTS_SQL)
    assert once == as_bag(expected)


def test_repeated_micro_batch_adds_no_hits(spark, scratch):
    stream = WindowedHitsStream(spark, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    batch = top_level_lines(read_table(spark, tables_dir("odd"), "corpus_lines")).dropDuplicates()
    assert stream.totals().count() == stream.closed().count() == stream.late_rows().count() == 0
    stream._add(batch, 0)
    once = as_bag(stream.totals().collect()), as_bag(stream.closed().collect()), stream.late_rows().count()
    stream._add(batch, 0)
    assert (as_bag(stream.totals().collect()), as_bag(stream.closed().collect()), stream.late_rows().count()) == once
    _, expected = duckdb_rows(tables_dir("odd"), corpus_sql.WINDOWED_HITS_SQL)
    assert once[0] == as_bag(expected)


def test_stream_state_holds_no_text(spark, scratch):
    lines = top_level_lines(corpus_stream(spark, os.path.join(tables_dir("odd"), "corpus_lines.parquet")))
    reduced = hit_lines(lines, ["sports"]).dropDuplicates(LINE_KEY)
    plan = reduced._jdf.queryExecution().analyzed().toString()
    keys = next(line for line in plan.splitlines() if "Deduplicate" in line)
    assert "text_digest" in keys and not any(part.strip().startswith("text#") for part in keys.replace("[", ",").split(","))


def test_windowed_hits_and_late_rows(spark, scratch):
    source = tables_dir("odd")
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "in"))
    staged = _land_in_pieces(spark, source, landing, seed=5)
    _move_into(staged, landing)
    stream = WindowedHitsStream(spark, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    stream.start(corpus_stream(spark, os.path.join(landing, "in"), max_files_per_trigger=1)).awaitTermination()
    _, expected = duckdb_rows(source, corpus_sql.WINDOWED_HITS_SQL)
    assert as_bag(stream.totals().collect()) == as_bag(expected)
    late = stream.late_rows()
    assert late.count() > 0
    window_end = F.date_trunc("hour", "written_at") + F.expr("INTERVAL 1 HOUR")
    assert late.where(F.col("ingested_at") <= window_end + F.expr("INTERVAL 2 HOURS")).count() == 0
    # Every window that is due has its exact totals, although its pieces landed in any order.
    clock = read_table(spark, source, "corpus_lines").where(~F.col("file_path").rlike("/|^[_.]")).agg(F.max("ingested_at")).first()[0]
    due = [row for row in expected if row[1] + dt.timedelta(hours=2) < clock]
    assert due and as_bag(stream.closed().collect()) == as_bag(due)


def test_deduplicated_stream_resumes_without_duplicates(spark, scratch):
    source = tables_dir("odd")
    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "in"))
    staged = _land_in_pieces(spark, source, landing, seed=11)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    _move_into(staged[:2], landing)
    deduplicate_stream(corpus_stream(spark, os.path.join(landing, "in")), out, checkpoint).awaitTermination()
    _move_into(staged[2:], landing)
    deduplicate_stream(corpus_stream(spark, os.path.join(landing, "in")), out, checkpoint).awaitTermination()
    got = spark.read.parquet(out).collect()
    _, expected = duckdb_rows(source, corpus_sql.DISTINCT_ROWS_SQL)
    assert as_bag(got) == as_bag(expected)


def test_profile_sink_quarantines_unexportable_names(spark, scratch):
    from .builders import corpus_from_texts

    corpus = corpus_from_texts(spark, {"tab\tname": ["sports"], "Fine Name": ["politics"], "Nohit": ["x"]})
    landing = os.path.join(scratch, "landing")
    corpus.write.parquet(landing)
    stream = KeywordCountStream(spark, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    stream.start(corpus_stream(spark, landing)).awaitTermination()
    assert sorted(r["entity"] for r in stream.profiles().collect()) == ["Fine Name", "tab\tname"]
    assert [r["entity"] for r in stream.quarantine().collect()] == ["tab\tname"]
