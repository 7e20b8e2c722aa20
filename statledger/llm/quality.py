"""Quality rules: counted faults of a text, and how far it is from its language's usual characters and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from statledger.llm.pieces import cut, slices
from statledger.llm.tables import free_name, keep

#: What separates words, as a character class.
BLANKS = r"\x20\x09-\x0D"
#: Characters that are counted as symbols.
SYMBOLS = "#*$%&|<>"
#: Words of a window that must not come twice, and the share of words in such windows that a text may have.
WINDOW, MOST_REPEATED = 5, 0.2
FEWEST_WORDS = 10
#: Most common words of a language that are compared, and most languages that get a reference.
COMMON, LANGUAGES = 50, 1000
#: Character classes: white space, capitals, digits, stops, loud marks, other signs, letters of two bytes, wider characters, small letters.
CLASSES = ("blank", "capital", "digit", "stop", "loud", "sign", "accented", "wide", "small")
#: Farthest Jensen-Shannon distance from the language's reference, and the length from which it is judged:
#: in shorter texts chance alone moves the shares too much.
CHARACTERS = {"farthest": 0.3, "from": 300}
WORDS = {"farthest": 0.4, "from": 100}


def _classes() -> np.ndarray:
    """Class of a character by its first byte; the bytes after the first have none (len(CLASSES))."""
    kinds = np.full(256, CLASSES.index("sign"))
    for name, members in (("blank", [32, *range(9, 14)]), ("capital", range(65, 91)), ("digit", range(48, 58)), ("small", range(97, 123)),
                          ("stop", b".,;:'\"()-"), ("loud", b"!?"), ("accented", range(0xC3, 0xE0)), ("wide", [0xC2, *range(0xE0, 0xF8)])):
        kinds[[*members]] = CLASSES.index(name)
    kinds[0x80:0xC0] = len(CLASSES)
    return kinds


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def repeated_words(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words lie in a window of WINDOW words that its text holds twice or more.

    ``codes`` numbers the words and ``text`` their texts, both in order.  Windows are numbered by
    pairing the numbers of shorter ones, so equal numbers mean equal words.
    """
    n = len(codes) - WINDOW + 1
    if n < 2:
        return np.zeros(len(codes), bool)
    window = text[:n].astype(np.int64)
    for i in range(WINDOW):
        window = pd.factorize(window * (int(codes.max()) + 1) + codes[i:n + i])[0]
    twice = (np.bincount(window)[window] > 1) & (text[:n] == text[WINDOW - 1:])
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[:n] += twice
    edges[WINDOW:WINDOW + n] -= twice
    return np.cumsum(edges)[:-1] > 0


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, how many lines with a word equal an earlier line."""
    offsets, codes, lines = cut(texts, "\n")
    worded = pc.match_substring_regex(pa.array(lines, pa.large_string()), f"[^{BLANKS}]").to_numpy(zero_copy_only=False)[codes]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[worded]
    later = pd.Series(text * (len(lines) + 1) + codes[worded]).duplicated().to_numpy()
    return np.bincount(text[later], minlength=len(texts))


def common_words(docs: DataFrame, text: str, language: str) -> DataFrame:
    """(language, words): the COMMON most frequent words of each of the LANGUAGES languages with the most words."""
    words = (docs.where(F.col(language).isNotNull()).select(F.col(language).alias("language"), F.explode(F.split(text, f"[{BLANKS}]+")).alias("word"))
             .where("word <> ''").groupBy("language", "word").count())
    order = Window.partitionBy("language").orderBy(F.desc("count"), "word")
    return (words.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON)
            .groupBy("language").agg(F.sum("count").alias("n"), F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("words"))
            .orderBy(F.desc("n"), "language").limit(LANGUAGES).select("language", "words"))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def measure(docs: DataFrame, common: dict[str, list[str]], text: str, language: str) -> DataFrame:
    """``docs`` without its text, with a ``quality`` struct of counts and shares.

    ``alike`` is the text's language if it has a reference; texts without a language are likened to the
    one whose common words they hold most of.  ``characters`` has the share of each class, ``words``
    that of each common word and, last, of all others.
    """
    kinds = _classes()
    blank, symbol = kinds == CLASSES.index("blank"), np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
    places = {name: {w: i for i, w in enumerate(words)} for name, words in common.items()}
    others = [c for c in docs.columns if c not in (text, "quality")]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [*((c, pa.int64()) for c in counts), ("n_chars", pa.int64()), ("alike", pa.string()),
              ("characters", pa.list_(pa.float64())), ("words", pa.list_(pa.float64()))]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "measured_text"):
            texts = pa.concat_arrays([texts])  # own buffers, from offset 0
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:ends[-1]]
            held = np.where(blank[raw], np.uint8(32), raw)
            spaced = pa.LargeStringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(held), offset=texts.offset)
            offsets, codes, distinct = cut(spaced)
            real = (np.array(distinct, object) != "")[codes] if len(codes) else np.zeros(0, bool)
            offsets, codes = np.concatenate([[0], np.cumsum(real)])[offsets], codes[real]
            n_words, n = np.diff(offsets), len(texts)
            owner = np.repeat(np.arange(n), np.diff(ends))
            by_class = np.bincount(owner * (len(CLASSES) + 1) + kinds[raw[ends[0]:]], minlength=n * (len(CLASSES) + 1)).reshape(n, -1)[:, :-1]
            n_chars = by_class.sum(axis=1)
            text_of = np.repeat(np.arange(n), n_words)

            def shares(name: str) -> np.ndarray:
                place = places[name]
                at = np.array([place.get(w, len(place)) for w in distinct], np.int64)
                found = np.bincount(text_of * (COMMON + 1) + at[codes], minlength=n * (COMMON + 1)).reshape(n, -1)
                found[:, [len(place), COMMON]] = found[:, [COMMON, len(place)]]  # all other words come last
                return found / np.maximum(n_words, 1)[:, None]

            stated = batch.column("measured_language").to_pylist()
            known = {name: shares(name) for name in (places if None in stated else {*stated} & {*places})}
            alike = [s if s is not None else max(known, key=lambda k: (1 - known[k][i, -1], k), default=None) for i, s in enumerate(stated)]
            words = [known[a][i] if a in known else None for i, a in enumerate(alike)]
            values = [n_words, n_chars - by_class[:, CLASSES.index("blank")], _sums(symbol[raw], ends), repeated_lines(texts),
                      _sums(repeated_words(codes, text_of), offsets), n_chars, [a if a in known else None for a in alike],
                      list(by_class / np.maximum(n_chars, 1)[:, None]), words]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f"kept_{i}") for i in range(len(others))), *(pa.array(v, t) for v, (_, t) in zip(values, fields))],
                [*(f"kept_{i}" for i in range(len(others))), *(name for name, _ in fields)])

    source = docs.select(*(F.col(c).alias(f"kept_{i}") for i, c in enumerate(others)), F.col(text).alias("measured_text"),
                         F.col(language).cast("string").alias("measured_language"))
    schema = source.drop("measured_text", "measured_language").schema
    for name, kind in fields:
        schema = schema.add(name, from_arrow_type(kind))
    return source.mapInArrow(work, schema).select(*(F.col(f"kept_{i}").alias(c) for i, c in enumerate(others)),
                                                  F.struct(*(name for name, _ in fields)).alias("quality"))


def judge_quality(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` without its text, with a ``quality`` struct that says whether each text is worth keeping.

    A text fails the base rules with fewer than FEWEST_WORDS words or too many words in repeated
    windows.  It fails the comparison if its character classes or its use of common words are too far from the
    average text of its language by Jensen-Shannon distance; both are judged only from a minimum
    length on.  References count every text that passes the base rules once, whatever its length.
    Texts in a language without a reference are judged by the base rules alone.  NULL texts are empty
    and fail.  Repeated rows are judged one by one, and a ``quality`` column of ``docs`` is replaced.
    """
    common = {r.language: r.words for r in common_words(docs, text, language).collect()}  # COMMON words for LANGUAGES languages at most
    measured = keep(measure(docs, common, text, language), "quality")
    q = F.col("quality")
    failed = (q["n_words"] < FEWEST_WORDS) | (q["n_repeat_words"] > MOST_REPEATED * q["n_words"])
    shares = (measured.where(~failed & q["alike"].isNotNull())
              .select(q["alike"].alias("reference"), F.posexplode(F.concat(q["characters"], q["words"])).alias("place", "share"))
              .groupBy("reference", "place").agg(F.round(F.avg("share"), 9).alias("share"))
              .groupBy("reference").agg(F.sort_array(F.collect_list(F.struct("place", "share")))["share"].alias("shares")))
    usual = free_name(measured, "usual")
    joined = measured.join(F.broadcast(shares.select(F.struct("*").alias(usual))), q["alike"] == F.col(f"{usual}.reference"), "left")  # a row per language
    far = {"character_distance": divergence(q["characters"], F.slice(f"{usual}.shares", 1, len(CLASSES))),
           "word_distance": divergence(q["words"], F.slice(f"{usual}.shares", len(CLASSES) + 1, COMMON + 1))}
    unlike = (((q["n_chars"] >= CHARACTERS["from"]) & (far["character_distance"] > CHARACTERS["farthest"]))
              | ((q["n_words"] >= WORDS["from"]) & (far["word_distance"] > WORDS["farthest"])))
    judged = F.struct(*(q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                      failed.alias("base_failed"), *(v.alias(k) for k, v in far.items()),
                      (~failed & ~F.coalesce(unlike, F.lit(False))).alias("kept"))
    return joined.withColumn("quality", judged).drop(usual)
