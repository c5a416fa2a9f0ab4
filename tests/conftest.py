"""Shared fixtures: one local Spark session and the sample tables folders."""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["corpus_lines", "corpus_files", "saved_profiles", "keyword_lists", "documents"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 sample tables."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("kwtally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kwtally-test-checkpoints-"))
    return session


@pytest.fixture
def scratch() -> str:
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="kwtally-test-")


def normalized(value):
    """A comparable form of one result value: lists and maps become tuples."""
    if isinstance(value, dict):
        return tuple(sorted((k, normalized(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)) or hasattr(value, "asDict"):
        return tuple(normalized(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    return value


def as_bag(rows) -> list:
    """Rows as a sorted list of comparable tuples, so order does not matter."""
    return sorted((tuple(normalized(v) for v in r) for r in rows), key=repr)


def duckdb_rows(directory: str, sql: str) -> tuple[list[str], list]:
    """Runs SQL on DuckDB over views named after the tables of a folder."""
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{directory}/{table}.parquet')")
    result = con.execute(sql)
    return [d[0] for d in result.description], result.fetchall()
