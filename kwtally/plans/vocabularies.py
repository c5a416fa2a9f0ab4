"""Submitted vocabularies: checking every entry, and both reports per list.

Users submit keyword lists as typed: mixed case, stray spaces, duplicates,
empty entries and words that the tokenizer would split. Each entry gets a
status, and only 'ok' entries, in cleaned form, are counted. A list without
any 'ok' entry is refused as a whole.

All lists are counted in one pass over the corpus: tokens are matched
against the union of the lists' words, counted per file version, filtered to
the latest versions, and only then fanned out to the lists that hold each
word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwtally.functions.keywords import (
    STATUS_DUPLICATE,
    STATUS_EMPTY,
    STATUS_OK,
    STATUS_SPLITS,
    KeywordListError,
    clean_keyword,
)
from kwtally.functions.text import splits_token
from kwtally.operators.counts import keyword_counts
from kwtally.operators.ranking import count_by_dominant, dominant_keyword, group_by_signature, signatures, sort_report
from kwtally.operators.sizing import broadcast_if_small
from kwtally.operators.tokens import keyword_hits, normalize_text, tokenize
from kwtally.plans.analysis import entity_text_stats
from kwtally.session import materialize
from kwtally.sources.corpus import distinct_top_level_lines, keep_latest, read_corpus_lines, top_level_lines
from kwtally.sources.tables import read_table

LIST_ENTITY = ("list_id", "entity")

# Distinct words of all lists that are matched inside each line's row; a
# larger union is matched with a join.
MAX_INLINE_WORDS = 10_000


def validate_keyword_lists(lists: DataFrame) -> DataFrame:
    """A status for every entry: list_id, position, keyword, cleaned, status.

    Checks apply in order: 'empty' (null or blank), 'splits' (holds a
    character the tokenizer splits on), 'duplicate' (an earlier position of
    the list already has the same cleaned word as 'ok'), else 'ok'.
    """
    cleaned = clean_keyword(F.col("keyword"))
    base = (
        F.when(F.col("keyword").isNull() | (cleaned == ""), F.lit(STATUS_EMPTY))
        .when(splits_token(cleaned), F.lit(STATUS_SPLITS))
        .otherwise(F.lit(STATUS_OK))
    )
    checked = lists.select("list_id", "position", "keyword", cleaned.alias("cleaned"), base.alias("base"))
    first = Window.partitionBy("list_id", "cleaned", "base").orderBy("position")
    status = F.when(
        (F.col("base") == STATUS_OK) & (F.row_number().over(first) > 1), F.lit(STATUS_DUPLICATE)
    ).otherwise(F.col("base"))
    return checked.select(
        "list_id",
        "position",
        "keyword",
        F.when(F.col("base") == STATUS_OK, F.col("cleaned")).alias("cleaned"),
        status.alias("status"),
    )


def usable_vocabularies(lists: DataFrame) -> DataFrame:
    """The 'ok' words of every list that has any: list_id, keyword."""
    checked = validate_keyword_lists(lists)
    return checked.where(F.col("status") == STATUS_OK).select("list_id", F.col("cleaned").alias("keyword"))


def require_usable(lists: DataFrame, list_id: int) -> list[str]:
    """The cleaned 'ok' words of one list; refuses a list that has none.

    A list is at most a few thousand entries, so its words are read to the
    driver to parameterize a count.
    """
    rows = (
        usable_vocabularies(lists.where(F.col("list_id") == list_id))
        .orderBy("keyword")
        .select("keyword")
        .collect()
    )
    if not rows:
        raise KeywordListError(f"list {list_id} has no usable entry")
    return [r["keyword"] for r in rows]


def list_keyword_counts(
    corpus: DataFrame, vocabularies: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Hits per list, entity and keyword of the lists' words: list_id, entity, keyword, n.

    When the union of all lists' words is small enough (checked with a bounded
    read), each line's tokens are filtered against it in place and only hits
    become rows. A larger union is matched with a join instead, broadcast when
    it fits.
    """
    words = vocabularies.select("keyword").distinct()
    lines = distinct_top_level_lines(corpus).select("file_path", "batch_id", "text")
    inline = [r["keyword"] for r in words.limit(max_inline_words + 1).collect()]
    if not inline:
        return corpus.sparkSession.createDataFrame([], "list_id bigint, entity string, keyword string, n bigint")
    if len(inline) <= max_inline_words:
        hits = keyword_hits(lines, inline)
    else:
        matched, _ = broadcast_if_small(words.withColumnRenamed("keyword", "token"))
        hits = tokenize(normalize_text(lines)).join(matched, "token", "left_semi").withColumnRenamed("token", "keyword")
    per_version = keyword_counts(hits, by=("file_path", "batch_id"))
    current = keep_latest(per_version, top_level_lines(corpus)).withColumnRenamed("file_path", "entity")
    vocab, _ = broadcast_if_small(vocabularies)
    return current.join(vocab, "keyword").select("list_id", "entity", "keyword", "n")


def rank_entities_per_list(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Ranks the entities of each list by how much they write about it: list_id, entity, hits, score, rank.

    The score is BM25 over the list's keywords. counts has list_id, entity,
    keyword and n, and is read several times; sizes has entity and n_tokens for
    every entity. Equal scores are ranked by entity.
    """
    sizes = materialize(sizes.where("n_tokens > 0").select("entity", "n_tokens"))
    n_entities, mean = sizes.agg(F.count(F.lit(1)), F.avg("n_tokens")).first()
    if not n_entities:
        return counts.select("list_id", "entity", F.col("n").alias("hits"), F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("rank")).limit(0)
    reach = counts.select("entity", "keyword").distinct().groupBy("keyword").agg(F.count(F.lit(1)).alias("d"))
    weight = F.log(1 + (n_entities - F.col("d") + 0.5) / (F.col("d") + 0.5))
    damped = F.col("n") * 2.2 / (F.col("n") + 1.2 * (0.25 + 0.75 * F.col("n_tokens") / F.lit(mean)))
    scored = counts.join(reach, "keyword").join(sizes, "entity").groupBy("list_id", "entity")
    scored = scored.agg(F.sum("n").alias("hits"), F.sum(weight * damped).alias("score"))
    # One order over all lists, sorted in ranges; a list's own ranks start where it starts.
    placed = materialize(sort_report(scored.withColumn("order", F.struct("list_id", F.negative("score").alias("lowest"), "entity")), "order"))
    starts = placed.groupBy("list_id").agg(F.min("position").alias("start"))
    return placed.join(starts, "list_id").select("list_id", "entity", "hits", "score", (F.col("position") - F.col("start") + 1).alias("rank"))


def dominance_per_list(counts: DataFrame) -> DataFrame:
    """Report A per list: list_id, keyword, n_entities."""
    return count_by_dominant(dominant_keyword(counts, by=LIST_ENTITY), by=("list_id",))


def ranking_per_list(counts: DataFrame) -> DataFrame:
    """Report B per list: list_id, signature, entities."""
    return group_by_signature(signatures(counts, by=LIST_ENTITY), by=("list_id",))


def validate_keyword_list_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status of every submitted entry."""
    return validate_keyword_lists(read_table(spark, tables_dir, "keyword_lists"))


def _list_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = usable_vocabularies(read_table(spark, tables_dir, "keyword_lists"))
    return list_keyword_counts(read_corpus_lines(spark, tables_dir), vocab)


def dominance_report_per_list_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report A for every usable submitted list: list_id, keyword, n_entities."""
    return dominance_per_list(_list_counts(spark, tables_dir))


def ranking_report_per_list_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report B for every usable submitted list: list_id, signature, entities."""
    return ranking_per_list(_list_counts(spark, tables_dir))


def rank_entities_per_list_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entities that write most about each submitted list, ranked."""
    sizes = entity_text_stats(read_corpus_lines(spark, tables_dir))
    return rank_entities_per_list(materialize(_list_counts(spark, tables_dir)), sizes)
