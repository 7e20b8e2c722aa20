"""Language identification with Kneser-Ney character models in sorted hash arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statledger.llm.pieces import cut, in_small_batches, slices
from statledger.llm.tables import free_name

#: Characters of an n-gram, and the most documents of a language that a model learns from.
ORDER = 4
SAMPLE = 2000
DISCOUNT = 0.75
UNSEEN = 1e-7
NO_LANGUAGE = "und"
#: A text is rejected if its cross-entropy is more than MARGIN times the median of its language, taken over one
#: in HELD_OUT sampled documents; the models learn from the others. Short texts vary more: of n letters, they may lie
#: SPREAD / sqrt(n) further off, and with fewer letters than LETTERS they say too little.
MARGIN, HELD_OUT, SPREAD, LETTERS = 1.5, 5, 3.0, 20


def hashes(points: np.ndarray) -> np.ndarray:
    """One 64-bit hash per row of code points."""
    out = np.zeros(len(points), np.uint64)
    for column in points.T:
        out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Level:
    """For the n-grams of one length that any language has seen: sorted hashes and, by
    language, their probability; for their contexts the weight left to shorter n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shorter):
        keys, order = np.unique(hashes(grams), return_index=True)
        grams, counts = grams[order], counts[order]
        self.keys = keys
        self.contexts, of = np.unique(hashes(grams[:, :-1]), return_inverse=True)
        totals, kinds = (np.zeros((len(self.contexts), counts.shape[1])) for _ in range(2))
        np.add.at(totals, of, counts)
        np.add.at(kinds, of, counts > 0)
        self.left = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0).astype(np.float32)
        own = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals[of], 1)
        self.chances = (own + self.left[of] * shorter(grams[:, 1:])).astype(np.float32)
        self.shorter = shorter

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        wanted = hashes(grams)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        out, unseen = self.chances[at], np.flatnonzero(self.keys[at] != wanted)
        if len(unseen):
            contexts = hashes(grams[unseen, :-1])
            at = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
            left = np.where((self.contexts[at] == contexts)[:, None], self.left[at], np.float32(1))
            out[unseen] = left * self.shorter(grams[unseen, 1:])
        return out


class LanguageModels:
    """``counts`` has one row per n-gram of length ORDER and one column per language."""

    def __init__(self, grams: list[str], counts: np.ndarray, languages: list[str]):
        self.languages, self.limits = languages, np.full(len(languages), np.inf)
        points = np.array([[ord(c) for c in g] for g in grams], np.uint32).reshape(-1, ORDER)
        levels = [(points, counts.astype(float))]
        for _ in range(ORDER - 1):  # a shorter n-gram counts by how many characters it follows
            longer, seen = levels[-1]
            shorter, of = np.unique(longer[:, 1:], axis=0, return_inverse=True)
            kinds = np.zeros((len(shorter), len(languages)))
            np.add.at(kinds, of.ravel(), seen > 0)
            levels.append((shorter, kinds))
        self.score = lambda grams: np.full((len(grams), len(languages)), np.float32(UNSEEN))
        for grams_, counts_ in reversed(levels):
            self.score = Level(grams_, counts_, self.score)

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per word the summed log-probabilities by language and the characters predicted."""
        lengths = np.array([len(w) + 1 if w else 0 for w in words])
        out = np.zeros((len(words), len(self.languages)))
        some = np.flatnonzero(lengths)
        if len(some):
            pad = " " * (ORDER - 1)
            points = np.frombuffer("".join(f"{pad}{w} " for w in words if w).encode("utf-32-le", "surrogatepass"), np.uint32)
            windows = np.lib.stride_tricks.sliding_window_view(points, ORDER)
            ends = np.cumsum(lengths[some] + ORDER - 1)
            firsts = np.cumsum(lengths[some]) - lengths[some]
            rows = np.arange(lengths.sum()) + np.repeat((ORDER - 1) * np.arange(len(some)), lengths[some])
            assert ends[-1] == len(points)
            out[some] = np.add.reduceat(np.log(self.score(windows[rows])), firsts, axis=0)
        return out, lengths

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text the cross-entropy by language, and its number of predicted characters."""
        plain = pc.utf8_lower(pc.replace_substring_regex(texts, r"\P{L}+", " "))
        offsets, codes, distinct = cut(plain)
        sums, lengths = self.words(distinct)
        n = np.add.reduceat(lengths[codes], offsets[:-1])
        return -np.add.reduceat(sums[codes], offsets[:-1], axis=0) / np.maximum(n, 1)[:, None], n


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = SAMPLE) -> LanguageModels | None:
    """Models from about ``sample`` whole documents of each language, picked by their key's hash.

    Rows without text or language are left out.  Their n-grams are counted in Spark; what
    reaches the driver are the distinct n-grams of the sample.  None if nothing is labelled.
    Limits for rejection come from further documents, which the models have not seen: on their
    own documents they are surer than on any other.  The median keeps a few odd texts from
    moving a limit.  A language without such documents has no limit.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    wanted = sample * HELD_OUT / (HELD_OUT - 1)
    shares = {r["lang"]: min(1.0, wanted / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for item in shares.items() for x in item)), F.col("lang"))
    picked = rows.where(F.pmod(F.xxhash64("key", F.lit("language")), F.lit(1_000_000)) < share * 1_000_000)
    held_out = F.pmod(F.xxhash64("key", F.lit("limits")), F.lit(HELD_OUT)) == 0
    words = (picked.where(~held_out).select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).where("word <> ''")
             .groupBy("lang", "word").count())
    padded = words.select("lang", "count", F.concat(F.lit(" " * (ORDER - 1)), "word", F.lit(" ")).alias("word"))
    grams = (padded.select("lang", "count", F.explode(F.expr(
        f"transform(sequence(1, length(word) - {ORDER - 1}), i -> substring(word, i, {ORDER}))")).alias("gram"))
        .groupBy("gram").pivot("lang", sorted(shares)).agg(F.sum("count")).toPandas())
    if not len(grams):
        return None
    models = LanguageModels(list(grams["gram"]), grams[sorted(shares)].fillna(0).to_numpy(), sorted(shares))
    usual = identify(picked.where(held_out), models, key="key").where(f"letters >= {LETTERS}").groupBy("lang_pred").agg(
        F.percentile_approx("cross_entropy", 0.5, 10_000)).collect()
    for name, median in usual:
        models.limits[models.languages.index(name)] = median * MARGIN
    return models


#: What identification returns for a text.
RESULT = (("lang_pred", "string"), ("score", "double"), ("cross_entropy", "double"), ("letters", "long"), ("rejected", "boolean"))


def judged(models: LanguageModels | None, texts: pa.Array) -> list[pa.Array]:
    """The columns of RESULT for texts without NULL."""
    if models:
        entropy, n = models.texts(texts)
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(best)), best]
        apart = np.exp(-np.minimum(n, 100)[:, None] * (entropy - least[:, None]))
        scores = np.where(n > 0, 1 / apart.sum(axis=1), 0.0)
        names = np.where(n > 0, np.array(models.languages, object)[best], NO_LANGUAGE)
        rejected = (n == 0) | ((n >= LETTERS) & (least > models.limits[best] + SPREAD / np.sqrt(np.maximum(n, 1))))
    else:
        n = pc.count_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        least, scores, names, rejected = np.zeros(len(n)), np.zeros(len(n)), [NO_LANGUAGE] * len(n), n == 0
    return [pa.array(list(names), pa.string()), pa.array(scores, pa.float64()), pa.array(least, pa.float64()),
            pa.array(n, pa.int64()), pa.array(rejected, pa.bool_())]


def identify(docs: DataFrame, models: LanguageModels | None, text: str = "text", key: str = "doc_id",
             carry: list[str] | None = None) -> DataFrame:
    """Per document its ``carry`` columns (default: the key), ``lang_pred``, ``score``, ``cross_entropy``, ``letters`` and ``rejected``.

    The language with the lowest cross-entropy per character wins, the first by name in a
    tie.  Texts without letters are "und" and rejected; others are rejected if even the
    best model finds them unlikelier than its calibrated limit.  Without models all are "und"
    and those with letters stay.
    """
    carry = [key] if carry is None else carry
    schema = docs.select(*carry).schema
    source = docs.select(*carry, docs[text].alias(free_name(docs, "judged_text")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, name, 4 << 20):
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], *judged(models, texts)], [*carry, *(c for c, _ in RESULT)])

    name = source.columns[-1]
    for column, kind in RESULT:
        schema = schema.add(column, kind)
    return in_small_batches(source).mapInArrow(work, schema)


def drop_unidentified(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose language is rejected, by models learnt from their own labels."""
    models = learn(docs, text, lang, key)

    @F.arrow_udf("boolean")
    def rejected(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([judged(models, part)[-1] for _, part in slices(iter([batch]), "text", 4 << 20)] or [pa.array([], pa.bool_())])

    return in_small_batches(docs).where(~rejected(docs[text]))
