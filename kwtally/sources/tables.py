"""Declared schemas of the input tables and a reader for a folder of them.

Every table is read with its schema declared, so nothing is inferred from the
files and a changed file fails loudly instead of silently changing types.
A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

CORPUS_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("compressed", T.BooleanType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

SAVED_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

KEYWORD_LISTS_SCHEMA = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
    ]
)

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCHEMAS = {
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "corpus_files": CORPUS_FILES_SCHEMA,
    "saved_profiles": SAVED_PROFILES_SCHEMA,
    "keyword_lists": KEYWORD_LISTS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one table of a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
