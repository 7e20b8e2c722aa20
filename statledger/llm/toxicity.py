"""Toxicity scores: boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from statledger.llm.pieces import cut, in_small_batches, slices
from statledger.llm.tables import keep

#: Most labelled documents that the lexicon and the trees learn from, and most lexicon entries.
SAMPLE = 20_000
LEXICON = 1000
#: Lengths of word beginnings that can be entries, to catch inflected forms.
STEMS = (5, 6)
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
                          "tú ti tuyo usted ustedes vosotros".split())
NEAR_WORDS = 4
#: Common insults in the same languages, entries from the start with the weight SEED_WEIGHT.
INSULTS = ("asshole bastard bitch clown creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron pathetic scum stupid "
           "trash vermin worthless abschaum arschloch dumm dummkopf trottel versager widerlich abruti connard crétin débile minable "
           "ordure salaud basura cabrón escoria estúpido gilipollas idiota imbécil inútil patético").split()
SEED_WEIGHT = 5.0
#: Digits and signs that stand in for letters.
DISGUISES = str.maketrans("013457@$!|", "oleastasil")
FEATURES = ("entries", "entry_density", "strongest", "mean_weight", "near_you", "capitals", "marks", "shouts", "disguised",
            "disguised_entries", "log_words")


def plain_word(word: str) -> tuple[str, bool]:
    """A word without case, signs and disguises, and whether it was disguised."""
    word = word.lower().strip(".,;:!?\"'()[]{}#&%*$-_")
    if word.isalpha():
        return word, False
    hidden = bool(re.search(r"[^\W\d_][\d@$!|*._-]+[^\W\d_]", word))
    return re.sub(r"[\W\d_]+", "", word.translate(DISGUISES)), hidden


def forms(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


def text_features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """One row of FEATURES per text; a text without words has zeros."""
    spaced = pc.replace_substring_regex(texts, r"\s+", " ")
    offsets, codes, distinct = cut(spaced)
    n = len(distinct)
    weight, you, hidden, some = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    for i, raw in enumerate(distinct):
        word, disguised = plain_word(raw)
        weight[i] = max(0.0, *(lexicon.get(f, 0.0) for f in forms(word)))
        you[i], hidden[i], some[i] = word in SECOND_PERSON, disguised, bool(word)
    starts = offsets[:-1]
    per_text = lambda values: np.add.reduceat(values, starts)
    words, hits = np.maximum(per_text(some[codes]), 1), weight[codes] > 0
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    addressed = np.zeros(len(codes), bool)
    spoken_to = np.flatnonzero(you[codes])
    for step in range(-NEAR_WORDS, NEAR_WORDS + 1):
        at = spoken_to + step
        fine = (at >= 0) & (at < len(codes))
        fine[fine] = text_of[at[fine]] == text_of[spoken_to[fine]]
        addressed[at[fine]] = True
    length = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    counted = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    entries = per_text(hits.astype(float))
    return np.column_stack([
        entries, 100 * entries / words, np.maximum.reduceat(weight[codes], starts), per_text(weight[codes]) / np.maximum(entries, 1),
        100 * per_text((hits & addressed).astype(float)) / words, counted(r"\p{Lu}") / length, counted(r"\p{P}|\p{S}") / length,
        counted(r"!") / length, per_text(hidden[codes]) / words, per_text((hits & (hidden[codes] > 0)).astype(float)), np.log(words)])


def features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with its ``text`` column replaced by ``features`` (array of doubles), as last column."""
    others = [c for c in docs.columns if c != "text"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            rows = text_features(texts, lexicon)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(list(rows))], [*others, "features"])

    return in_small_batches(docs).select(*others, "text").mapInArrow(work, docs.select(*others).schema.add("features", ArrayType(DoubleType())))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with their log-odds.

    Counts distinct texts, so copies of one text weigh as one.  An entry must occur in
    several texts and be mostly toxic even at the cautious end of its estimate.
    """
    rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, toxic = [], []
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = {f for raw in set(text.split()) for f in forms(plain_word(raw)[0]) if len(f) > 2}
                entries += found
                toxic += [label] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array(toxic, pa.int32())], ["entry", "toxic"])

    counted = (in_small_batches(labelled).select("text", "toxic").where("text IS NOT NULL").mapInArrow(of_texts, "entry string, toxic int")
               .groupBy("entry").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")))
    share = F.col("bad") / F.col("n")
    low = share - 1.5 * F.sqrt((share * (1 - share) + 1 / F.col("n")) / F.col("n"))
    found = (counted.where("bad >= 4").withColumn("low", low).where(F.col("low") > max(0.3, 2 * rate))
             .orderBy(F.desc(F.col("low") * F.log("bad")), "entry").limit(LEXICON).collect())
    return dict.fromkeys(INSULTS, SEED_WEIGHT) | {r["entry"]: float(np.log((r["bad"] + 0.5) / (r["n"] - r["bad"] + 0.5)) + 4) for r in found}


class ToxicityModel:
    """A lexicon, boosted trees and their calibration."""

    def __init__(self, lexicon: dict[str, float], trees: GBTClassificationModel | None, curve: IsotonicRegressionModel | None, rate: float):
        self.lexicon, self.trees, self.curve, self.rate = lexicon, trees, curve, rate

    def raw(self, docs: DataFrame) -> DataFrame:
        rows = features(docs, self.lexicon).withColumn("features", array_to_vector("features"))
        chance = vector_to_array(F.col("probability"))[1]
        return self.trees.transform(rows).withColumn("chance", chance).drop("features", "rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
        """The key and ``score``, the calibrated chance that a whole text is toxic; NULL text counts as empty."""
        source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        if self.trees is None:
            return source.select(F.col("key").alias(key), F.lit(self.rate).alias("score"))
        scored = self.curve.transform(self.raw(source))
        # Calibration has steps; a trace of the trees' own order remains within each of them.
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.999 * F.col("prediction") + 0.001 * F.col("chance")))
        return scored.select(F.col("key").alias(key), score.alias("score"))


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from about ``sample`` labelled documents, picked by their key's hash.

    Half of them teach the lexicon, a quarter the trees and a quarter the calibration, so each
    step sees the one before it as it does on new texts.  With one class only, every
    document gets the share of toxic labels as its score.
    """
    marks = labels.where("toxic IS NOT NULL").select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(1, marks.count()))
    lot = F.pmod(F.xxhash64("key", F.lit("toxicity")), F.lit(1_000_000))
    picked = marks.where(lot < int(share * 1_000_000)).dropDuplicates(["key"])
    rows = keep(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(picked, "key")
                .dropDuplicates(["text"]).withColumn("part", F.pmod(F.xxhash64("key", F.lit("part")), F.lit(4))), "toxic-sample")
    classes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    rate = classes.get(1, 0) / max(1, sum(classes.values()))
    seen = [{r["toxic"] for r in rows.where(p).select("toxic").distinct().collect()} for p in ("part = 2", "part = 3")]
    if any(len(s) < 2 for s in seen):
        return ToxicityModel({}, None, None, rate)
    lexicon = learn_lexicon(rows.where("part < 2"))
    model = ToxicityModel(lexicon, None, None, rate)
    ready = features(rows.where("part = 2").select("toxic", "text"), lexicon).withColumn("features", array_to_vector("features"))
    model.trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, minInstancesPerNode=3, seed=7).fit(keep(ready, "toxic-features"))
    judged = keep(model.raw(rows.where("part = 3").select("toxic", "text")), "toxic-scores")
    model.curve = IsotonicRegression(labelCol="toxic", featuresCol="chance").fit(judged)
    return model
