"""Reading the landed corpus: which lines a report run reads, and their entities.

The landing table holds one row per line of each delivered file version.
A report reads only the *current* lines:

* files at the top of the corpus root (no ``/`` in the path) that are not
  hidden (the name does not start with ``_`` or ``.``);
* of each path, only the version with the highest ``batch_id``, since a
  re-delivered file replaces the whole earlier file;
* rows identical in all columns once, since loaders sometimes land a row twice.

The entity of a line is its file's name, unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.functions.text import strip_bom, strip_trailing_cr
from kwtally.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small, distinct_rows
from kwtally.sources.tables import read_table

VERSION_KEY = ["file_path", "batch_id"]


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table of a tables folder, read with its declared schema."""
    return read_table(spark, tables_dir, "corpus_lines")


def is_top_level(path: Column) -> Column:
    """True for a file directly under the corpus root that is not hidden."""
    return ~path.contains("/") & ~path.startswith("_") & ~path.startswith(".")


def top_level_lines(corpus: DataFrame) -> DataFrame:
    """Rows of top-level, non-hidden files. The filter reaches the Parquet scan."""
    return corpus.where(is_top_level(F.col("file_path")))


def latest_versions(corpus: DataFrame) -> DataFrame:
    """One row per path: the highest batch_id it was delivered in.

    Only two columns are read and the maximum is combined map-side, so a path
    holding a large share of all rows costs one partial row per task.
    """
    return corpus.groupBy("file_path").agg(F.max("batch_id").alias("batch_id"))


def keep_latest(rows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Keeps the rows of ``rows`` that belong to their path's latest version.

    Meant for rows already aggregated per file version, where both sides are
    small; line-level rows go through current_lines instead. The version
    listing has one row per path, so an inner join keeps exactly the rows of
    the latest versions. Unlike a semi-join, the optimizer does not push it
    below the caller's aggregate, so it stays a join of two small aggregates
    instead of becoming a join of every hit keyed on a possibly hot path.
    """
    return rows.join(latest_versions(corpus), VERSION_KEY, "inner")


def distinct_top_level_lines(corpus: DataFrame) -> DataFrame:
    """Top-level rows of every version with exact repeats removed.

    The repeat check hashes all six columns, so the rows of one large file
    spread over every task rather than landing on one.
    """
    return distinct_rows(top_level_lines(corpus))


def current_lines(corpus: DataFrame, max_broadcast_paths: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The line rows a report run reads, all six columns, repeats removed.

    When the path listing is small enough to broadcast (checked first), older
    versions are dropped map-side before the one shuffle that removes repeats.
    Otherwise repeats are removed first and the version join shuffles, where
    adaptive execution splits a path that holds a large share of rows. That
    join is an inner join on the listing's unique key so the optimizer keeps
    it above the repeat removal rather than hashing every raw row by path.
    """
    top = top_level_lines(corpus)
    # The listing is saved once, so the size check and the join share one scan.
    listing = latest_versions(top).checkpoint(eager=True)
    latest, broadcast = broadcast_if_small(listing, max_broadcast_paths)
    if broadcast:
        return distinct_rows(top.join(latest, VERSION_KEY, "left_semi").select(*corpus.columns))
    return distinct_rows(top).join(latest, VERSION_KEY, "inner").select(*corpus.columns)


def scan_text_lines(lines: DataFrame) -> DataFrame:
    """One row per current line: file_path, line_no and the line's value.

    value is the text with one leading byte-order mark and one trailing CR
    removed; null text stays null and blank lines are kept.
    """
    return lines.select("file_path", "line_no", strip_trailing_cr(strip_bom(F.col("text"))).alias("value"))


def tag_file_entity(scanned: DataFrame) -> DataFrame:
    """Labels each scanned line with its entity, the last segment of its path."""
    return scanned.select(
        F.element_at(F.split(F.col("file_path"), "/", -1), -1).alias("entity"),
        F.col("value").alias("text"),
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Reads a directory of text files, one row per line: entity and text.

    This is the original layout of a corpus: one file per entity, named after
    it. Only files directly in the directory count: hidden files (names
    starting with ``_`` or ``.``) and all subfolders are left out. ``.gz`` files
    are decompressed; the entity keeps the file's full name. Large plain files
    are read by several tasks.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    depth = fs.makeQualified(root).toUri().getRawPath().rstrip("/").count("/") + 1
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    # The path without scheme and host; the names in it are URL-encoded, so a slash is always a folder.
    place = F.regexp_replace(F.col("_metadata.file_path"), "^[^/]+:(//[^/]*)?", "")
    top = raw.where(F.length(place) - F.length(F.replace(place, F.lit("/"), F.lit(""))) == depth)
    # '+' is itself in encoded names, while decoding would take it for a space.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    # The reader drops a file's own byte-order mark. One at the start of a later line belongs to its first word.
    text = F.when(F.startswith("value", F.lit("\ufeff")), F.concat(F.lit(" "), "value")).otherwise(F.col("value"))
    return top.select(name.alias("entity"), text.alias("text"))
