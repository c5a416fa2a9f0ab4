"""Intermediate tables written to the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.session import scratch_path


def write_through(df: DataFrame, name: str, group_bytes: int | None = None) -> DataFrame:
    """df computed once into a compressed table under the checkpoint folder, and read from there.

    Where rows hold long arrays or bytes, this takes far less room than a
    checkpoint, and later steps read only the columns they need.

    Writing and reading hold a whole row group in memory, and its size is only
    looked at every hundred rows. For rows of many kilobytes, group_bytes sets
    the size of a group and has it looked at after each row.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    if group_bytes:
        writer = writer.options(**{"parquet.block.size": group_bytes, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1})
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_in_order(df: DataFrame, name: str, *columns: str) -> DataFrame:
    """df as write_through gives it, sorted by columns, with an ``id`` that follows the order.

    Sorting looks at the rows twice, so they are first written as they come; that
    copy goes again once the sorted one stands.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-unordered")
    df.write.option("compression", "zstd").parquet(path)
    rows = spark.read.schema(df.schema).parquet(path).orderBy(*columns)
    ordered = write_through(rows.withColumn("id", F.monotonically_increasing_id()), name)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return ordered
