"""Toxicity scores from boosted trees over a few dense features.

The features measure how a text speaks rather than which words it uses: how
densely words of an abuse lexicon stand in it, how close they stand to words
that address a second person, and how much of it is capitals, marks or words
with letters replaced by look-alikes. The lexicon is learned from labelled
texts, as whole words and word beginnings, so that inflected forms count too.
Isotonic regression turns the trees' margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.labelled_sample import labelled_sample
from kwtally.llm.word_arrays import SUMMED_CHUNK_BYTES, Texts, mix, text_chunks
from kwtally.session import materialize

#: At most this many labelled documents of each class are learned from.
SAMPLE_PER_CLASS = 4_000
#: Lexicon entries kept, and the toxic sample texts an entry must occur in.
LEXICON_SIZE = 4_000
MIN_TOXIC_TEXTS = 4
#: Log ratio of an entry's share of toxic texts to its share of clean ones, at least.
MIN_WEIGHT = 1.5
#: Lengths in bytes of the word beginnings that can be entries.
PREFIX_BYTES = [5, 6, 7, 8, 10]
#: Words between an entry and a second person that count as near.
NEAR_WORDS = 4

#: Words that address a second person in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch euer tu toi ton ta tes te vous votre vos tú ti tus usted ustedes vosotros".split()

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 0x80) | np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_CAPITAL = np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_MARK = np.isin(_BYTES, list(b"!?*#$%&@"))
#: Signs that stand for letters inside a word.
_LOOK_ALIKE = np.arange(256, dtype=np.uint8)
for _sign, _letter in zip(b"013457@$", b"oieastas", strict=True):
    _LOOK_ALIKE[_sign] = _letter
_BETWEEN = ~(_LETTER | (_LOOK_ALIKE != _BYTES))

FEATURES = ["strongest", "hits", "density", "addressed", "capitals", "marks", "obfuscated", "words"]


@dataclass
class Lexicon:
    """Entries as sorted hashes of words and word beginnings, with their weights."""

    entries: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        self._seen = np.zeros(1 << 16, bool)
        self._seen[self.entries >> np.uint64(48)] = True

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The weight of each hash; 0 for those without an entry."""
        found = np.zeros(len(hashes))
        maybe = np.flatnonzero(self._seen[hashes >> np.uint64(48)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.entries, hashes[maybe]), len(self.entries) - 1)
            found[maybe] = np.where(self.entries[at] == hashes[maybe], self.weights[at], 0)
        return found


def _word_entries(texts: Texts) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Of each word: its text, its candidate entries, whether it is obfuscated, and whether it has a letter.

    The first array of entries is for whole words, the others for their
    beginnings; 0 where a word is too short.
    """
    texts = texts.folded()
    words = texts.words(_BETWEEN)
    plain = Texts(_LOOK_ALIKE[texts.data], texts.bounds)
    sizes = words.ends - words.starts
    entries = [plain.span_hashes(words.starts, words.ends)]
    # A beginning is told from an equal whole word by one more scramble.
    begin = plain.span_hashes(np.tile(words.starts, len(PREFIX_BYTES)), np.concatenate([np.minimum(words.starts + n, words.ends) for n in PREFIX_BYTES]))
    for n, hashes in zip(PREFIX_BYTES, np.split(begin, len(PREFIX_BYTES)), strict=True):
        entries.append(np.where(sizes > n, mix(hashes + np.uint64(n)), 0))
    letters = np.concatenate([[0], np.cumsum(_LETTER[texts.data], dtype=np.int64)])
    n_letters = letters[words.ends] - letters[words.starts]
    return words.owners(), entries, (n_letters > 1) & (n_letters < sizes), n_letters > 0


_SECOND_PERSON = np.sort(Texts(
    np.frombuffer("".join(SECOND_PERSON).encode(), np.uint8),
    np.concatenate([[0], np.cumsum([len(w.encode()) for w in SECOND_PERSON])]),
).span_hashes(
    np.concatenate([[0], np.cumsum([len(w.encode()) for w in SECOND_PERSON])])[:-1],
    np.cumsum([len(w.encode()) for w in SECOND_PERSON]),
))


def toxicity_features(texts: Texts, lexicon: Lexicon) -> np.ndarray:
    """One row of FEATURES for each text; zeros for a text without words."""
    owners, entries, obfuscated, wordy = _word_entries(texts)
    weights = np.max([lexicon.look_up(e) for e in entries], axis=0) if len(lexicon.entries) else np.zeros(len(owners))
    n = len(texts)
    words = np.maximum(np.bincount(owners[wordy], minlength=n), 1)
    hit = weights > 0
    strongest = np.zeros(n)
    np.maximum.at(strongest, owners[hit], weights[hit])

    # A hit is addressed when a second person stands within NEAR_WORDS words of it in the same text.
    persons = np.flatnonzero(np.isin(entries[0], _SECOND_PERSON))
    hits = np.flatnonzero(hit)
    addressed = np.zeros(len(hits), bool)
    if len(persons) and len(hits):
        after = np.searchsorted(persons, hits)
        for side in (np.maximum(after - 1, 0), np.minimum(after, len(persons) - 1)):
            near = persons[side]
            addressed |= (np.abs(near - hits) <= NEAR_WORDS) & (owners[near] == owners[hits])
    letters = np.maximum(texts.count(_LETTER[texts.data]), 1)
    total = np.bincount(owners, weights, minlength=n)
    return np.column_stack(
        [
            strongest,
            np.log1p(total),
            total / words,
            np.bincount(owners[hits][addressed], minlength=n) / words,
            texts.count(_CAPITAL[texts.data]) / letters,
            texts.count(_MARK[texts.data]) / words,
            np.bincount(owners[obfuscated], minlength=n) / words,
            np.log1p(np.bincount(owners[wordy], minlength=n)),
        ]
    )


def _lexicon_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each entry of a batch, the toxic and the clean texts it occurs in."""
    for batch in batches:
        for rows, texts in text_chunks(batch.column("text"), SUMMED_CHUNK_BYTES):
            toxic = batch.column("label")[rows.start : rows.stop].to_numpy(zero_copy_only=False) == 1
            owners, entries, _, _ = _word_entries(texts)
            table = np.rec.fromarrays([np.concatenate(entries), np.tile(owners, len(entries))], names="entry,owner")
            table = np.unique(table[table.entry != 0])
            found, which = np.unique(table.entry, return_inverse=True)
            in_toxic = np.bincount(which, toxic[table.owner], minlength=len(found)).astype(np.int64)
            yield pa.record_batch(
                {
                    "entry": pa.array(found.astype(np.int64), pa.int64()),
                    "n_toxic": pa.array(in_toxic),
                    "n_clean": pa.array(np.bincount(which, minlength=len(found)) - in_toxic, pa.int64()),
                }
            )


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """The entries that tell toxic texts of sample (text, label) from clean ones best."""
    totals = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    ratio = F.log((F.col("n_toxic") + 0.1) / (totals.get(1, 0) + 1)) - F.log(
        (F.col("n_clean") + 0.5) / (totals.get(0, 0) + 1)
    )
    best = (
        sample.select("text", "label")
        .mapInArrow(_lexicon_counts, "entry long, n_toxic long, n_clean long")
        .groupBy("entry")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .filter(F.col("n_toxic") >= MIN_TOXIC_TEXTS)
        .withColumn("weight", ratio)
        .filter(F.col("weight") >= MIN_WEIGHT)
        .orderBy(F.desc(F.col("weight") * F.sqrt("n_toxic")), "entry")
        .limit(LEXICON_SIZE)
        .select("entry", "weight")
        .collect()
    )
    entries = np.array([row.entry for row in best], np.int64).view(np.uint64)
    order = np.argsort(entries)
    return Lexicon(entries[order], np.array([row.weight for row in best])[order])


def _with_features(docs: DataFrame, lexicon: Lexicon, kept: dict[str, str]) -> DataFrame:
    """Columns kept (name -> type) of docs, and the features of each text as a vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch.column("text")):
                columns = {c: batch.column(c)[rows.start : rows.stop] for c in kept}
                features = pa.array(list(toxicity_features(texts, lexicon)), pa.list_(pa.float64()))
                yield pa.record_batch(columns | {"features": features})

    schema = ", ".join(f"{c} {t}" for c, t in kept.items()) + ", features array<double>"
    return docs.select(*kept, "text").mapInArrow(run, schema).withColumn("features", array_to_vector("features"))


@dataclass
class ToxicityModel:
    """Lexicon, trees, and the margins and probabilities between which calibration interpolates."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    margins: list[float]
    probabilities: list[float]


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fits lexicon, trees and calibration on separate parts of a bounded sample of labels (doc_id, toxic).

    None when the sample lacks one of the two labels in any part.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_PER_CLASS)
    sample = materialize(sample.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))))
    parts = [sample.filter("part < 5"), sample.filter("part between 5 and 7"), sample.filter("part > 7")]
    counts = sample.groupBy("part").pivot("label", [0, 1]).count().fillna(0).collect()
    for low, high in ((0, 4), (5, 7), (8, 9)):
        if not all(sum(row[kind] for row in counts if low <= row.part <= high) for kind in ("0", "1")):
            return None
    lexicon = learn_lexicon(parts[0])
    columns = {"label": "int", "weight": "double"}
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1, maxBins=64).fit(
        materialize(_with_features(parts[1], lexicon, columns).coalesce(2))
    )
    margins = trees.transform(_with_features(parts[2], lexicon, columns))
    margins = margins.select(F.col("label").cast("double"), "weight", _margin().alias("margin")).coalesce(1)
    curve = IsotonicRegression(featuresCol="margin", weightCol="weight").fit(materialize(margins))
    return ToxicityModel(lexicon, trees, list(curve.boundaries), list(curve.predictions))


def _margin():
    return vector_to_array("rawPrediction")[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) for every document; the score is the probability that the text is toxic.

    Null texts count as empty. Without a model every score is 0.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    scored = model.trees.transform(_with_features(docs, model.lexicon, {"doc_id": "long"}))
    return scored.select("doc_id", _interpolated(_margin(), model.margins, model.probabilities).alias("score"))


def _interpolated(x, knots: list[float], values: list[float]):
    """Piecewise linear function through (knots, values), constant outside of them."""
    result = F.lit(values[-1])
    for k in range(len(knots) - 2, -1, -1):
        step = knots[k + 1] - knots[k]
        line = values[k] + (x - knots[k]) * ((values[k + 1] - values[k]) / step if step else 0.0)
        result = F.when(x < knots[k + 1], line).otherwise(result)
    return F.when(x <= knots[0], F.lit(values[0])).otherwise(result)


def toxicity_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out)
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
