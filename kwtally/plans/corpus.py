"""Keyword counts and the two reports over the landed corpus.

Report A (dominance): for each keyword, the number of entities in which it is
the most frequent keyword. Report B (ranking groups): the entities that rank
the keywords in the same order.

The count stage reads the corpus once and is shaped for one where a file may
hold a large share of all lines:

1. Each line is reduced to its keyword hits and a digest of its text, and all
   lines of a file version without hits to one row. Only that is shuffled, to
   remove exact repeats.
2. Hits are counted per file version with a map-side combine.
3. Only then is each path's latest version chosen, among the counts.

Every ``*_query(spark, tables_dir)`` function reads a tables folder and
returns the result as a DataFrame; the ``*_job`` functions also write the
outputs a report run leaves behind.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.functions.keywords import checked_keywords
from kwtally.functions.profiles import check_profile_keywords, format_profile
from kwtally.functions.text import DEFAULT_KEYWORDS
from kwtally.operators.counts import keyword_counts, keyword_profiles
from kwtally.operators.ranking import (
    count_by_dominant,
    dominant_keyword,
    group_by_signature,
    rank_keywords,
    ranking_signature,
    signatures,
    sort_report,
)
from kwtally.operators.tokens import filter_keywords, keyword_hits, normalize_text, tokenize
from kwtally.operators.versions import count_versions, hit_lines, newest_version_counts
from kwtally.session import materialize, path_exists, scratch_path
from kwtally.sources.corpus import (
    current_lines,
    read_corpus_lines,
    read_text_files,
    scan_text_lines,
    tag_file_entity,
    top_level_lines,
)
from kwtally.sources.sinks import (
    OutputExistsError,
    quarantine_path,
    read_profile_lines,
    report_a_lines,
    report_b_lines,
    write_member_report,
    write_profiles,
    write_ranking_report,
    write_report,
)
from kwtally.sources.tables import CORPUS_LINES_SCHEMA

# ---------------------------------------------------------------------------
# Plans over a corpus DataFrame
# ---------------------------------------------------------------------------


def corpus_keyword_counts(corpus: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Keyword hits per entity and keyword over the current lines: entity, keyword, n."""
    lines = hit_lines(top_level_lines(corpus), keywords).dropDuplicates()
    return newest_version_counts(count_versions(lines)).drop("batch_id")


def dominance_report(counts: DataFrame) -> DataFrame:
    """Report A from keyword counts: keyword, n_entities."""
    return count_by_dominant(dominant_keyword(counts))


def ranking_report(counts: DataFrame) -> DataFrame:
    """Report B from keyword counts: signature, entities."""
    return group_by_signature(signatures(counts))


def current_entity_lines(corpus: DataFrame) -> DataFrame:
    """Current lines labelled with their entity: entity, text."""
    return tag_file_entity(scan_text_lines(current_lines(corpus)))


# ---------------------------------------------------------------------------
# Jobs that leave files behind
# ---------------------------------------------------------------------------


def _refuse_existing(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if path_exists(spark, path):
            raise OutputExistsError(path)


def read_corpus(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Reads a landed corpus dataset with its declared schema."""
    return spark.read.schema(CORPUS_LINES_SCHEMA).parquet(corpus_path)


def build_profiles_job(
    spark: SparkSession,
    corpus_path: str,
    profiles_path: str,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """First stage alone: counts hits per entity and saves them as profile lines.

    The lines replace any earlier copy at profiles_path, which is kept beside
    it. Entities whose names hold a tab, CR or LF go to the quarantine output.
    Returns the profiles: entity, counts and the saved line.
    """
    check_profile_keywords(checked_keywords(keywords))
    counts = materialize(corpus_keyword_counts(read_corpus(spark, corpus_path), keywords))
    profiles = keyword_profiles(counts)
    write_profiles(profiles, profiles_path)
    return profiles.withColumn("profile", format_profile(F.col("entity"), F.col("counts")))


def dominance_report_job(
    spark: SparkSession,
    corpus_path: str,
    report_path: str,
    profiles_path: str | None = None,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Report A run: saves profiles, then writes the report as one sorted file.

    Fails before writing anything when report_path exists. Profiles go to
    profiles_path (default: beside the report), in the place of any earlier
    copy.
    """
    check_profile_keywords(checked_keywords(keywords))
    _refuse_existing(spark, report_path)
    counts = materialize(corpus_keyword_counts(read_corpus(spark, corpus_path), keywords))
    write_profiles(keyword_profiles(counts), profiles_path or report_path.rstrip("/") + "_profiles")
    report = dominance_report(counts)
    write_report(report_a_lines(report), report_path)
    return report


def ranking_report_job(
    spark: SparkSession,
    corpus_path: str,
    report_path: str,
    profiles_path: str | None = None,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Report B run: saves profiles, then writes the report as one sorted file.

    Each line is the signature, a tab, then each entity followed by ';'.
    Groups with a name holding a tab, CR, LF or ';' go to the quarantine
    output. Fails before writing anything when either output exists.
    """
    check_profile_keywords(checked_keywords(keywords))
    _refuse_existing(spark, report_path, quarantine_path(report_path))
    counts = materialize(corpus_keyword_counts(read_corpus(spark, corpus_path), keywords))
    write_profiles(keyword_profiles(counts), profiles_path or report_path.rstrip("/") + "_profiles")
    report = ranking_report(counts)
    write_ranking_report(report, report_path)
    return report


def write_both_reports(counts: DataFrame, report_a_path: str, report_b_path: str) -> DataFrame:
    """Writes both reports from keyword counts and returns their lines: report, key, value.

    counts is read several times, so it should be saved or cheap. Report B
    groups whose names hold a delimiter are in the returned rows but go to the
    quarantine output instead of the file.
    """
    a_lines = report_a_lines(dominance_report(counts))
    b_report = ranking_report(counts)
    write_report(a_lines, report_a_path)
    write_ranking_report(b_report, report_b_path)
    return a_lines.select(F.lit("A").alias("report"), "key", "value").unionByName(
        report_b_lines(b_report).select(F.lit("B").alias("report"), "key", "value")
    )


def both_reports_job(
    spark: SparkSession,
    corpus_path: str,
    report_a_path: str,
    report_b_path: str,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Both reports from one read of the corpus, as their written lines.

    The counts are computed once and saved to the checkpoint folder; both
    reports are built from that copy, as write_both_reports describes.
    """
    _refuse_existing(spark, report_a_path, report_b_path, quarantine_path(report_b_path))
    counts = materialize(corpus_keyword_counts(read_corpus(spark, corpus_path), keywords))
    return write_both_reports(counts, report_a_path, report_b_path)


def text_directory_reports_job(
    spark: SparkSession,
    directory: str,
    report_a_path: str,
    report_b_path: str,
    keywords: Iterable[str] = DEFAULT_KEYWORDS,
) -> DataFrame:
    """Both reports from a directory of text files, each named after its entity.

    read_text_files says which files count. The files are read once. Returns
    the lines of both reports, as write_both_reports does. Fails before
    writing anything when an output exists.
    """
    _refuse_existing(spark, report_a_path, report_b_path, quarantine_path(report_b_path))
    counts = materialize(keyword_counts(keyword_hits(read_text_files(spark, directory), keywords)))
    return write_both_reports(counts, report_a_path, report_b_path)


# ---------------------------------------------------------------------------
# Queries over a tables folder
# ---------------------------------------------------------------------------


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_keyword_counts(read_corpus_lines(spark, tables_dir))


def _corpus_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/corpus_lines.parquet"


def scan_text_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current line: file_path, line_no, value."""
    return scan_text_lines(current_lines(read_corpus_lines(spark, tables_dir)))


def tag_file_entity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current line with its entity: entity, text."""
    return current_entity_lines(read_corpus_lines(spark, tables_dir))


def normalize_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current line, normalized: entity, text."""
    return normalize_text(current_entity_lines(read_corpus_lines(spark, tables_dir)))


def tokenize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence of the current lines: entity, token."""
    return tokenize(normalize_text(current_entity_lines(read_corpus_lines(spark, tables_dir))))


def filter_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per keyword hit of the current lines: entity, keyword."""
    return filter_keywords(tokenize(normalize_text(current_entity_lines(read_corpus_lines(spark, tables_dir)))))


def keyword_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per entity and keyword: entity, keyword, n."""
    return _counts(spark, tables_dir)


def keyword_profiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's counts as a map: entity, counts."""
    return keyword_profiles(_counts(spark, tables_dir))


def dominant_keyword_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's winning keyword: entity, keyword, n."""
    return dominant_keyword(_counts(spark, tables_dir))


def count_by_dominant_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities won per keyword: keyword, n_entities."""
    return count_by_dominant(dominant_keyword(_counts(spark, tables_dir)))


def rank_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's keywords numbered by rank: entity, keyword, n, rank."""
    return rank_keywords(_counts(spark, tables_dir))


def ranking_signature_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's ranking signature: entity, signature."""
    return ranking_signature(rank_keywords(_counts(spark, tables_dir)))


def group_by_signature_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities per signature: signature, entities."""
    return group_by_signature(ranking_signature(rank_keywords(_counts(spark, tables_dir))))


def sort_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report B with each row's place in the written file: signature, entities, position.

    The sorted rows are also written, as the one Report B file, to a fresh
    scratch folder.
    """
    report = materialize(ranking_report(_counts(spark, tables_dir)))
    write_ranking_report(report, f"{scratch_path(spark, 'sort_report')}/report")
    return sort_report(report, "signature")


def dominance_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report A run on the tables folder's corpus, outputs in a fresh scratch folder."""
    out = scratch_path(spark, "dominance_report")
    return dominance_report_job(spark, _corpus_path(tables_dir), f"{out}/report")


def ranking_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report B run on the tables folder's corpus, outputs in a fresh scratch folder."""
    out = scratch_path(spark, "ranking_report")
    return ranking_report_job(spark, _corpus_path(tables_dir), f"{out}/report")


def build_keyword_profiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First stage alone, saved to a fresh scratch folder: entity, counts, profile."""
    out = scratch_path(spark, "profiles")
    return build_profiles_job(spark, _corpus_path(tables_dir), f"{out}/profiles")


def both_reports_one_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reports' written lines from one corpus read: report, key, value."""
    out = scratch_path(spark, "both_reports")
    return both_reports_job(spark, _corpus_path(tables_dir), f"{out}/report_a", f"{out}/report_b")


def report_b_members_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report B as one row per signature and entity, also written as lines: signature, entity."""
    members = materialize(signatures(_counts(spark, tables_dir)).select("signature", "entity"))
    write_member_report(members, f"{scratch_path(spark, 'report_b_members')}/report")
    return members


def write_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report B written to a fresh scratch folder and read back: value."""
    out = scratch_path(spark, "write_report")
    write_ranking_report(materialize(ranking_report(_counts(spark, tables_dir))), f"{out}/report")
    return spark.read.text(f"{out}/report")


def write_profiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles written to a fresh scratch folder and read back: value."""
    out = scratch_path(spark, "write_profiles")
    write_profiles(keyword_profiles(materialize(_counts(spark, tables_dir))), f"{out}/profiles")
    return read_profile_lines(spark, f"{out}/profiles")

