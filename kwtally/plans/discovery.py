"""Reports that help to choose keywords and to check what was counted.

They look at words beyond the vocabulary: which words set an entity apart,
which stand next to each other, where phrases occur, and what surrounds each
keyword hit. Entities can also be grouped by how much weight they give the
keywords, where the ranking report only sees their order.

Lines are reduced to their tokens and a digest of the text before repeats are
removed, and wherever a report only needs counts, those are made per file version
before the newest version of each file is chosen. Pairs of words outnumber the
words of a line, so for them the lines of a file are brought together instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwtally.functions.keywords import KeywordListError, checked_keywords
from kwtally.functions.text import BYTE_ORDER_MARK, DEFAULT_KEYWORDS, SEPARATOR_MARKS, TOKEN_SPLITTERS, normalize, token_pieces
from kwtally.operators.ranking import keyword_shares
from kwtally.operators.sizing import broadcast_if_small
from kwtally.plans.analysis import word_counts_by_entity
from kwtally.plans.corpus import corpus_keyword_counts
from kwtally.session import materialize
from kwtally.sources.corpus import keep_latest, read_corpus_lines, top_level_lines

VERSION = ["file_path", "batch_id"]
BLOCK = [*VERSION, "block"]

#: Line numbers of a file that are worked on together where pairs of words are counted.
BLOCK_LINES = 10_000

#: Tokens shown on each side of a hit.
CONCORDANCE_WIDTH = 5
#: Groups that entity_groups_by_share makes, and the part of the entities that may lie nearer to another group.
SHARE_GROUPS, UNSETTLED_PART = 8, 0.01
#: Phrases counted when a job is given none.
DEFAULT_PHRASES = ("well being", "E-sports", "index.html", "of the", "the the", "the and the")


def line_tokens(corpus: DataFrame, keep: Column | None = None) -> DataFrame:
    """The tokens of every top-level line in order, repeated rows once: the columns but text, text_digest, tokens.

    keep is a condition on tokens; lines that don't meet it are left out before
    anything is shuffled.
    """
    tokens = F.filter(token_pieces(normalize(F.col("text"))), lambda t: t != "")
    lines = top_level_lines(corpus).withColumn("tokens", tokens).where(F.size("tokens") > 0)
    if keep is not None:
        lines = lines.where(keep)
    return lines.withColumn("text_digest", F.sha2("text", 256)).drop("text").dropDuplicates()


def keyword_concordance(
    corpus: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS, width: int = CONCORDANCE_WIDTH
) -> DataFrame:
    """Every keyword hit with up to width tokens before and after it on its line.

    Columns: entity, line_no, position (the hit's place among the line's
    tokens, from 1), keyword, before, after.
    """
    words = checked_keywords(keywords)
    lines = line_tokens(corpus, F.exists("tokens", lambda t: t.isin(words)))
    tokens = F.col("tokens")

    def shown(at: Column) -> Column:
        first = F.greatest(at - width, F.lit(1))
        return F.struct(
            at.cast("bigint").alias("position"),
            F.element_at(tokens, at).alias("keyword"),
            F.array_join(F.slice(tokens, first, at - first), " ").alias("before"),
            F.array_join(F.slice(tokens, at + 1, width), " ").alias("after"),
        )

    places = F.filter(F.sequence(F.lit(1), F.size(tokens)), lambda at: F.element_at(tokens, at).isin(words))
    current = keep_latest(lines.select(*VERSION, "line_no", F.inline(F.transform(places, shown))), top_level_lines(corpus))
    return current.drop("batch_id").withColumnRenamed("file_path", "entity")


def distinctive_words(word_counts: DataFrame) -> DataFrame:
    """How far each word sets its entity apart: entity, token, n, n_entities, score.

    The score is the word's share of the entity's tokens times the logarithm of
    all entities over those that use the word. word_counts (entity, token, n)
    is read three times, so it should be saved or cheap.
    """
    totals = word_counts.groupBy("entity").agg(F.sum("n").alias("n_tokens"))
    holders = word_counts.groupBy("token").agg(F.count(F.lit(1)).alias("n_entities"))
    rarity = F.log(F.lit(totals.count()) / F.col("n_entities"))
    counted = word_counts.join(totals, "entity").join(holders, "token")
    return counted.select("entity", "token", "n", "n_entities", (F.col("n") / F.col("n_tokens") * rarity).alias("score"))


def current_blocks(corpus: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The distinct lines of every path's newest version, dealt out by BLOCK: the landing columns, block, whole.

    A block holds the lines of one file version whose numbers lie within the same
    block_lines, so that what is grouped by BLOCK and more columns needs no further
    shuffle, however large a file is. whole tells that the file has no other block.
    """
    lines = top_level_lines(corpus).withColumn("block", F.floor(F.col("line_no") / block_lines))
    path = Window.partitionBy("file_path")
    blocks = lines.select(*BLOCK).distinct().withColumns(
        {"newest": F.max("batch_id").over(path), "whole": F.max("block").over(path) == F.min("block").over(path)}
    )
    newest = blocks.where(F.col("batch_id") == F.col("newest")).select(*BLOCK, "whole")
    return lines.repartition(*BLOCK).join(newest, BLOCK).dropDuplicates()


def neighbouring_words(corpus: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every ordered pair of words that follow each other on a line.

    Columns: word_a, word_b, n (occurrences), n_entities, lift (how many times
    more often than if words stood in random order).

    Pairs are counted where a file's lines lie together. Only those of files with
    more than one block are shuffled with their entity, to count it once.
    """
    words = F.filter(token_pieces(normalize(F.col("text"))), lambda t: t != "")
    lines = current_blocks(corpus, block_lines).select(*BLOCK, "whole", words.alias("tokens")).where(F.size("tokens") > 1)
    tokens = F.col("tokens")
    following = F.arrays_zip(
        F.slice(tokens, F.lit(1), F.size(tokens) - 1).alias("word_a"), F.slice(tokens, F.lit(2), F.size(tokens) - 1).alias("word_b")
    )
    pairs = lines.select(*BLOCK, "whole", F.inline(following))
    per_block = pairs.groupBy(*BLOCK, "whole", "word_a", "word_b").agg(F.count(F.lit(1)).alias("n"))
    of_cut_files = per_block.where(~F.col("whole")).groupBy("file_path", "word_a", "word_b").agg(F.sum("n").alias("n"))
    per_entity = per_block.where("whole").select("word_a", "word_b", "n").unionByName(of_cut_files.select("word_a", "word_b", "n"))
    counted = materialize(per_entity.groupBy("word_a", "word_b").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_entities")))
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Words are far fewer than pairs, so that pairs can mostly stay where they are.
    sides = {side: materialize(counted.groupBy(side).agg(F.sum("n").alias(f"n_{side}"))) for side in ("word_a", "word_b")}
    for side, sums in sides.items():
        counted = counted.join(broadcast_if_small(sums)[0], side)
    lift = F.col("n").cast("double") * total / (F.col("n_word_a").cast("double") * F.col("n_word_b"))
    return counted.select("word_a", "word_b", "n", "n_entities", lift.alias("lift"))


def phrase_tokens(phrase: str) -> list[str]:
    """The tokens of a phrase, cut by the rules for text."""
    spaced = phrase.removeprefix(BYTE_ORDER_MARK).lower().translate(dict.fromkeys(map(ord, SEPARATOR_MARKS + TOKEN_SPLITTERS), " "))
    return [token for token in spaced.split(" ") if token]


def phrase_counts(corpus: DataFrame, phrases: Sequence[str] = DEFAULT_PHRASES) -> DataFrame:
    """Occurrences of phrases of any number of words: phrase, entity, n.

    A phrase occurs where neighbouring tokens of a line equal its own, whatever
    marks and white space stand between them; occurrences may overlap. The
    phrase column holds its tokens with single spaces between them. A phrase
    without a token is refused.
    """
    cut = [phrase_tokens(p) for p in phrases]
    if not cut or not all(cut):
        raise KeywordListError("every phrase needs at least one word")
    by_length: dict[int, set[str]] = {}
    for tokens in cut:
        by_length.setdefault(len(tokens), set()).add(" ".join(tokens))
    firsts = sorted({tokens[0] for tokens in cut})
    tokens = F.col("tokens")
    lines = line_tokens(corpus, F.exists("tokens", lambda t: t.isin(firsts)))
    # Only places with a phrase's first word are joined and looked up.
    places = F.filter(F.sequence(F.lit(1), F.size(tokens)), lambda at: F.element_at(tokens, at).isin(firsts))
    lines = lines.select(*VERSION, "tokens", places.alias("places"))

    def found(size: int, wanted: set[str]) -> Column:
        joined = F.transform("places", lambda at: F.array_join(F.slice(tokens, at, size), " "))
        return F.filter(joined, lambda words: words.isin(sorted(wanted)))

    # Words joined near the end of a line are fewer, so they equal no phrase of this length.
    hits = lines.select(*VERSION, F.explode(F.concat(*[found(*part) for part in sorted(by_length.items())])).alias("phrase"))
    per_version = hits.groupBy(*VERSION, "phrase").agg(F.count(F.lit(1)).alias("n"))
    current = keep_latest(per_version, top_level_lines(corpus))
    return current.select("phrase", F.col("file_path").alias("entity"), "n")


def _distance(centre: Sequence[float]) -> Column:
    """The squared distance of the column ``point`` to a centre."""
    return sum(((F.col("point")[j] - F.lit(x)) * (F.col("point")[j] - F.lit(x)) for j, x in enumerate(centre)), F.lit(0.0))


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    """(distance, group_id) of the nearest centre; the first of equally near ones."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).cast("bigint").alias("group_id")) for i, c in enumerate(centres)]))


def group_by_share(counts: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS, k: int = SHARE_GROUPS) -> DataFrame:
    """Groups entities that give the keywords similar weight: entity, group_id.

    An entity is the point of its keywords' shares of all its hits. Centres are
    moved to the mean of their group until at most UNSETTLED_PART of the
    entities lie nearer to the centre of another one. Entities with equal
    shares are one point with a weight, so they always stay together. No group
    is empty; there are fewer than k only if there are fewer distinct points.

    The driver holds no more than the k centres.
    """
    words = checked_keywords(keywords)
    shares = keyword_shares(counts)
    point = F.array(*[F.coalesce(F.max(F.when(F.col("keyword") == w, F.col("share"))), F.lit(0.0)) for w in words])
    entities = materialize(shares.groupBy("entity").agg(point.alias("point")))
    points = materialize(entities.groupBy("point").agg(F.count(F.lit(1)).alias("weight")))
    heaviest = points.agg(F.max_by("point", F.struct("weight", "point"))).first()[0]
    if heaviest is None:
        return entities.select("entity", F.lit(0).cast("bigint").alias("group_id"))

    def farthest(centres: list[list[float]]) -> list[float] | None:
        """The point farthest from its nearest centre, unless every point is one."""
        distance = _nearest(centres)["distance"]
        return points.where(distance > 0).agg(F.max_by("point", F.struct(distance, "point"))).first()[0]

    def filled(centres: list[list[float]]) -> list[list[float]]:
        while len(centres) < k and (more := farthest(centres)) is not None:
            centres = [*centres, more]
        return centres

    centres = filled([heaviest])
    while True:
        group = _nearest(centres)["group_id"]
        means = [(F.sum(F.col("point")[j] * F.col("weight")) / F.sum("weight")).alias(f"m{j}") for j in range(len(words))]
        rows = points.groupBy(group.alias("group_id")).agg(*means).collect()
        moved = {row["group_id"]: [row[f"m{j}"] for j in range(len(words))] for row in rows}
        if len(moved) == len(centres):
            means = [moved[i] for i in range(len(centres))]
            own = F.element_at(F.array(*[_distance(c) for c in means]), group.cast("int") + 1)
            nearer = F.sum(F.when(own > _nearest(means)["distance"], F.col("weight")).otherwise(0))
            unsettled, total = points.agg(nearer, F.sum("weight")).first()
            if unsettled <= UNSETTLED_PART * total:
                return entities.select("entity", group.alias("group_id"))
            centres = means
        else:
            # A centre that lost all its points starts again from the point that fits worst.
            centres = filled(list(moved.values()))


# ---------------------------------------------------------------------------
# Queries over a tables folder
# ---------------------------------------------------------------------------


def keyword_concordance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyword hit with the five words before and after it."""
    return keyword_concordance(read_corpus_lines(spark, tables_dir))


def distinctive_words_by_entity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of every entity with how far it sets the entity apart."""
    return distinctive_words(materialize(word_counts_by_entity(read_corpus_lines(spark, tables_dir))))


def neighbouring_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of neighbouring words with how much more often than by chance it occurs."""
    return neighbouring_words(read_corpus_lines(spark, tables_dir))


def phrase_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of the default phrases per entity."""
    return phrase_counts(read_corpus_lines(spark, tables_dir))


def entity_groups_by_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight groups of entities that weigh the keywords alike."""
    return group_by_share(corpus_keyword_counts(read_corpus_lines(spark, tables_dir)))
