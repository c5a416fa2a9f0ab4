"""Reports that explain and size the keyword counts.

These answer the questions a team asks around the two main reports: which
entities are left out and why, where ties decide a winner, how keywords
spread over lines, months and entities, which near-miss tokens whole-token
matching drops, and how large each entity's text is. The word-count reports
count every token, not just keywords.

Facts that only need the current version of each file are aggregated per
file version first and filtered to the latest version afterwards, so the
version filter joins two small aggregates instead of every line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwtally.functions.keywords import checked_keywords
from kwtally.functions.text import DEFAULT_KEYWORDS, normalize, token_count, token_pieces
from kwtally.operators.lines import contained_keywords, keyword_line_counts, keyword_pairs, line_facts, near_miss_pieces
from kwtally.operators.ranking import keyword_shares, signature_counts, signatures, tied_first, winner_margin
from kwtally.operators.sketches import PRECISE_LG_K, distinct_sketches, frequent_tokens, merge_distinct_sketches
from kwtally.operators.counts import keyword_counts
from kwtally.operators.tokens import keyword_hits, normalize_text, tokenize
from kwtally.plans.corpus import corpus_keyword_counts, current_entity_lines
from kwtally.sources.corpus import (
    distinct_top_level_lines,
    keep_latest,
    read_corpus_lines,
    top_level_lines,
)

VERSION = ("file_path", "batch_id")

# Quantiles of tokens per line that size partitions and expose long lines.
LINE_QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Tokens listed by approx_top_words and top_words_per_entity.
TOP_WORDS = 100
TOP_WORDS_PER_ENTITY = 10


def _latest_by_entity(per_version: DataFrame, corpus: DataFrame) -> DataFrame:
    current = keep_latest(per_version, top_level_lines(corpus))
    return current.withColumnRenamed("file_path", "entity").drop("batch_id")


def version_facts(corpus: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Per-line facts of every top-level version, repeats removed."""
    lines = distinct_top_level_lines(corpus).select(*VERSION, "written_at", "text")
    return line_facts(lines, keywords)


# ---------------------------------------------------------------------------
# Plans over a corpus DataFrame
# ---------------------------------------------------------------------------


def entity_text_stats(corpus: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Lines, tokens, keyword hits and longest line of each entity."""
    per_version = version_facts(corpus, keywords).groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.size("hits")).cast("bigint").alias("n_hits"),
        F.max("n_tokens").alias("max_line_tokens"),
    )
    return _latest_by_entity(per_version, corpus)


def entities_without_hits(corpus: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Entities that were read but hold no keyword, with their size."""
    stats = entity_text_stats(corpus, keywords)
    return stats.where(F.col("n_hits") == 0).select("entity", "n_lines", "n_tokens")


def keyword_totals(corpus: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Corpus-wide hits of each keyword, with the entities and lines it reaches."""
    per_line = version_facts(corpus, keywords).select(*VERSION, F.inline(keyword_line_counts(F.col("hits"))))
    per_version = per_line.groupBy(*VERSION, "keyword").agg(
        F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("n_lines")
    )
    return (
        _latest_by_entity(per_version, corpus)
        .groupBy("keyword")
        .agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("n_entities"), F.sum("n_lines").alias("n_lines"))
    )


def keyword_cooccurrence(corpus: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Lines and entities where two distinct keywords share a line."""
    pairs = version_facts(corpus, keywords).select(*VERSION, F.inline(keyword_pairs(F.col("hits"))))
    per_version = pairs.groupBy(*VERSION, "keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        _latest_by_entity(per_version, corpus)
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("n_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_entities"))
    )


def keyword_hits_by_month(corpus: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Hits per calendar month of writing and keyword, with entities reached."""
    facts = version_facts(corpus, keywords).where(F.size("hits") > 0)
    month = F.trunc(F.to_date("written_at"), "month").alias("month")
    hits = facts.select(*VERSION, month, F.explode("hits").alias("keyword"))
    per_version = hits.groupBy(*VERSION, "month", "keyword").agg(F.count(F.lit(1)).alias("hits"))
    return (
        _latest_by_entity(per_version, corpus)
        .groupBy("month", "keyword")
        .agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("n_entities"))
    )


def near_miss_tokens(corpus: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Tokens that contain a keyword without being it, per token and keyword."""
    words = checked_keywords(keywords)
    lines = distinct_top_level_lines(corpus).select(*VERSION, "text")
    misses = lines.select(*VERSION, F.explode(near_miss_pieces(token_pieces(normalize(F.col("text"))), words)).alias("token"))
    per_version = misses.groupBy(*VERSION, "token").agg(F.count(F.lit(1)).alias("n"))
    per_token = (
        _latest_by_entity(per_version, corpus)
        .groupBy("token")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_entities"))
    )
    return per_token.select(
        "token", F.explode(contained_keywords(F.col("token"), words)).alias("keyword"), "n", "n_entities"
    )


def current_tokens(corpus: DataFrame) -> DataFrame:
    """Every token of the current lines: entity, token."""
    return tokenize(normalize_text(current_entity_lines(corpus)))


def word_counts_by_entity(corpus: DataFrame) -> DataFrame:
    """Occurrences of every token per entity: entity, token, n.

    Tokens are counted per file version, combined map-side, and only then
    filtered to each path's newest version, so the version filter joins
    word-count rows rather than lines of text.
    """
    lines = distinct_top_level_lines(corpus).select(*VERSION, "text")
    per_version = tokenize(normalize_text(lines)).groupBy(*VERSION, "token").agg(F.count(F.lit(1)).alias("n"))
    return _latest_by_entity(per_version, corpus)


def word_frequencies(word_counts: DataFrame) -> DataFrame:
    """Corpus-wide occurrences of every token and the entities it occurs in."""
    return word_counts.groupBy("token").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_entities"))


def vocabulary_size_by_entity(word_counts: DataFrame) -> DataFrame:
    """Distinct tokens and all token occurrences per entity."""
    return word_counts.groupBy("entity").agg(F.count(F.lit(1)).alias("n_distinct"), F.sum("n").alias("n_tokens"))


def top_words_per_entity(word_counts: DataFrame, k: int = TOP_WORDS_PER_ENTITY) -> DataFrame:
    """Each entity's k most frequent tokens, ties broken by token ascending.

    The rank filter is applied per partition before the shuffle, so each task
    sends at most k rows per entity.
    """
    w = Window.partitionBy("entity").orderBy(F.desc("n"), F.asc("token"))
    ranked = word_counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k)


def approx_distinct_tokens_by_entity(corpus: DataFrame) -> DataFrame:
    """Estimated distinct tokens per entity from mergeable sketches.

    A sketch is built per file version straight from its repeat-free lines,
    then only the newest version's sketch of each path is kept: a join of
    two small tables, with no line-level version filter.
    """
    lines = distinct_top_level_lines(corpus).select(*VERSION, "text")
    tokens = tokenize(normalize_text(lines))
    per_version = distinct_sketches(tokens, list(VERSION), "token")
    current = _latest_by_entity(per_version, corpus)
    return merge_distinct_sketches(current, ["entity"])


def approx_keyword_reach(corpus: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Estimated entities reached by each keyword, merged from per-batch sketches.

    Hits are counted per file version and filtered to each path's newest
    version; a sketch of entities is then kept per keyword and upload batch,
    and merging them gives the reach over all batches, so a new batch only
    needs its own sketches.
    """
    lines = distinct_top_level_lines(corpus).select(*VERSION, "text")
    per_version = keyword_counts(keyword_hits(lines, keywords), by=VERSION)
    current = keep_latest(per_version, top_level_lines(corpus))
    per_batch = distinct_sketches(current, ["keyword", "batch_id"], "file_path", PRECISE_LG_K)
    return merge_distinct_sketches(per_batch, ["keyword"]).withColumnRenamed("n_distinct_est", "n_entities_est")


def approx_top_words(corpus: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The corpus's most frequent tokens, from one pass of bounded summaries."""
    return frequent_tokens(current_tokens(corpus), k)


def line_token_quantiles(corpus: DataFrame) -> DataFrame:
    """Quantiles of tokens per line, and the longest line: q, tokens.

    Lines are reduced to a digest and their number of tokens before repeats are
    removed, then to a histogram per file version. Versions are chosen and
    quantiles taken among histogram rows, of which there are few.
    """
    line = [c for c in corpus.columns if c != "text"]
    counted = top_level_lines(corpus).select(
        *line, F.sha2("text", 256).alias("text_digest"), token_count(normalize(F.col("text"))).alias("tokens")
    )
    histogram = counted.dropDuplicates().groupBy(*VERSION, "tokens").agg(F.count(F.lit(1)).alias("n_lines"))
    newest = F.max("batch_id").over(Window.partitionBy("file_path"))
    current = histogram.withColumn("newest", newest).where(F.col("batch_id") == F.col("newest"))
    lengths = current.groupBy("tokens").agg(F.sum("n_lines").alias("n_lines"))
    # One row per distinct length; their running sum gives the rank of each length's last line.
    upto = F.sum("n_lines").over(Window.orderBy("tokens")).alias("upto")
    ranked = lengths.select("tokens", upto, F.sum("n_lines").over(Window.partitionBy()).alias("total"))
    wanted = ranked.withColumn("q", F.explode(F.array(*[F.lit(q) for q in (*LINE_QUANTILES, 1.0)])))
    reached = wanted.where(F.col("upto") >= F.col("q") * F.col("total"))
    return reached.groupBy("q").agg(F.min("tokens").cast("bigint").alias("tokens")).orderBy("q")


# ---------------------------------------------------------------------------
# Queries over a tables folder
# ---------------------------------------------------------------------------


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_lines(spark, tables_dir)


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_keyword_counts(_corpus(spark, tables_dir))


def keyword_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, entities and lines reached per keyword."""
    return keyword_totals(_corpus(spark, tables_dir))


def entities_without_hits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities read but in neither report, with their size."""
    return entities_without_hits(_corpus(spark, tables_dir))


def tied_first_entities_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities whose top count is shared, where the tie rule decides."""
    return tied_first(_counts(spark, tables_dir))


def dominant_keyword_margin_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each winner's lead over the runner-up."""
    return winner_margin(_counts(spark, tables_dir))


def signature_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities per signature without the lists."""
    return signature_counts(signatures(_counts(spark, tables_dir)))


def keyword_share_by_entity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's share of its entity's hits."""
    return keyword_shares(_counts(spark, tables_dir))


def entity_text_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, tokens, hits and longest line per entity."""
    return entity_text_stats(_corpus(spark, tables_dir))


def near_miss_tokens_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens containing a keyword without being it."""
    return near_miss_tokens(_corpus(spark, tables_dir))


def keyword_cooccurrence_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and entities where two keywords share a line."""
    return keyword_cooccurrence(_corpus(spark, tables_dir))


def keyword_hits_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per calendar month of writing."""
    return keyword_hits_by_month(_corpus(spark, tables_dir))


def word_frequencies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token's corpus-wide count."""
    return word_frequencies(word_counts_by_entity(_corpus(spark, tables_dir)))


def word_counts_by_entity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token's count per entity."""
    return word_counts_by_entity(_corpus(spark, tables_dir))


def top_words_per_entity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's ten most frequent tokens."""
    return top_words_per_entity(word_counts_by_entity(_corpus(spark, tables_dir)))


def vocabulary_size_by_entity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tokens and all tokens per entity."""
    return vocabulary_size_by_entity(word_counts_by_entity(_corpus(spark, tables_dir)))


def approx_distinct_tokens_by_entity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of distinct tokens per entity."""
    return approx_distinct_tokens_by_entity(_corpus(spark, tables_dir))


def approx_keyword_reach_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of entities per keyword, merged from per-batch sketches."""
    return approx_keyword_reach(_corpus(spark, tables_dir))


def approx_top_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent tokens from per-partition bounded summaries."""
    return approx_top_words(_corpus(spark, tables_dir))


def line_token_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of tokens per line and the longest line."""
    return line_token_quantiles(_corpus(spark, tables_dir))
