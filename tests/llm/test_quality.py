"""Quality rules against plain counts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from statledger.llm.quality import judge_quality

WORDS = {"en": "the of and to in was it that he for with on as his they be at one have this".split(),
         "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()}


def _text(language, n, draw):
    made = ["".join(draw.choices("aeinrst" + ("äöü" if language == "de" else "w"), k=draw.randint(3, 9))) for _ in range(n)]
    return " ".join(draw.choice(WORDS[language]) if draw.random() < 0.5 else w for w in made)


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = (text or "").split("\n")
    later = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), later, len(again)


@pytest.fixture(scope="module")
def judged(spark):
    draw = random.Random(5)
    clean = [(f"{lang}{i}", _text(lang, draw.randint(10, 400), draw), lang if i % 10 else None) for lang in WORDS for i in range(60)]
    odd = [("null", None, "en"), ("empty", "", None), ("blank", " \t\n\x0b", "en"), ("few", "one two\n\none two\r\n", "en"), ("wide", "中文 é ß 🙂　x " * 9, "xx"),
           ("again", "a b c d e f " * 30, "en"), ("lines", "\n".join(["same line here", " ", " ", "same line here"] * 3), "de"), ("short", "a b c d", None),
           ("loud", " ".join(w.upper() + "!!" for w in _text("en", 200, draw).split()), "en"), ("table", " | # | ".join(_text("de", 200, draw).split()), None),
           ("foreign", _text("de", 300, draw), "en"), ("digits", " ".join(str(draw.random()) for _ in range(200)), "en")]
    rows = clean + odd + clean[:1]
    docs = spark.createDataFrame([(k, t, la, "x", 1) for k, t, la in rows], "doc_id string, text string, lang string, reference string, n_words int")
    return rows, docs, judge_quality(docs.repartition(3))


def test_counts_match_plain_ones(judged):
    rows, docs, found = judged
    assert found.columns == [*(c for c in docs.columns if c != "text"), "quality"] and found.count() == len(rows)
    texts = {k: t for k, t, _ in rows}
    for r in found.collect():
        q = r.quality
        own = _counts(texts[r.doc_id])
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == own, r.doc_id
        assert q.base_failed == (own[0] < 10 or 100 * own[4] > 20 * own[0])


def test_clean_texts_stay_and_odd_ones_go(judged):
    kept = {r.doc_id: r.quality.kept for r in judged[2].collect()}
    assert all(ok for k, ok in kept.items() if k[:2] in WORDS and k[2:].isdigit())
    assert [k for k in ("null", "empty", "blank", "few", "again", "short", "loud", "table", "foreign", "digits") if kept[k]] == []


def test_without_languages_or_rows(spark, judged):
    nameless = judge_quality(judged[1].withColumn("lang", F.lit(None).cast("string")))
    assert nameless.where("quality.kept").count() == nameless.where("NOT quality.base_failed").count()
    assert judge_quality(judged[1].limit(0)).count() == 0
