"""Small corpora that tests build row by row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kwtally.sources.tables import CORPUS_LINES_SCHEMA

WRITTEN = dt.datetime(2026, 3, 1, 12, 0, 0)


def corpus_from_texts(spark: SparkSession, files: dict[str, list[str | None]], batch_id: int = 1) -> DataFrame:
    """A landing table with one version of each file: file name -> its lines."""
    rows = []
    for path, lines in files.items():
        for line_no, text in enumerate(lines):
            rows.append((path, line_no, text, batch_id, WRITTEN, WRITTEN + dt.timedelta(minutes=5)))
    return spark.createDataFrame(rows, CORPUS_LINES_SCHEMA)


def corpus_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A landing table from full (file_path, line_no, text, batch_id, written_at, ingested_at) rows."""
    return spark.createDataFrame(rows, CORPUS_LINES_SCHEMA)
