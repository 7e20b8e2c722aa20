"""Aligned tokens of two tokenizers against the plain encodings of whole texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statledger.llm.alignment import Aligner, align_tokens, rate_links, shared_cuts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = ["the ", "quick", "er ", " ", "  ", "\n", "é", "für ", "中", "　", " ", "'s", "12", "<|endoftext|>", "<s>", "\t", ".", ", ", "€", "🙂", "\x00", "ж "]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(Path(FILES[0]).read_text(encoding="utf-8"), Path(FILES[1]).read_bytes())


def _plain(aligner, text):
    """(n_a, n_b, groups, links) from the encodings of a whole text."""
    a, b = aligner.first.encode(" " + (text or ""), add_special_tokens=False).ids, aligner.second.encode(text or "")
    own, other = [aligner.written[i] for i in a], [aligner.pieces[i] for i in b]
    if not text or b"".join(own) != b"".join(other) or b"".join(own) != f" {text}".encode():
        return 0, 0, "", []
    ends = [[sum(map(len, side[:i + 1])) for i in range(len(side))] for side in (own, other)]
    groups, links, x, y = [], [], 0, 0
    for end in sorted({*ends[0]} & {*ends[1]}):
        i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(f"{','.join(map(str, a[x:i]))}|{','.join(map(str, b[y:j]))}")
        links.append((a[i - 1], b[j - 1]))
        x, y = i, j
    return len(a), len(b), ";".join(groups), links


def test_cuts_are_all_shared_ends():
    draw = random.Random(1)
    for _ in range(500):
        a, b = ([*sorted({*draw.choices(range(1, 60), k=draw.randint(0, 40))}), 60] for _ in range(2))
        assert shared_cuts(a, b) == [(a.index(e) + 1, b.index(e) + 1) for e in sorted({*a} & {*b})]


def test_documents_match_whole_encodings(spark, aligner):
    draw = random.Random(2)
    texts = [None, "", " ", "a▁b", "one two", "one two", "x " * 3000, "y" * 3000, *("".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, "taken") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    aligned = align_tokens(docs, *FILES)
    found = {r.doc_id: r for r in aligned.collect()}
    rated = {r.doc_id: r for r in rate_links(aligned).collect()}
    plain = {i: _plain(aligner, t) for i, t in enumerate(texts)}
    counts = Counter(link for *_, links in plain.values() for link in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert len(found) == len(rated) == len(texts)
    for i, (n_a, n_b, groups, links) in plain.items():
        row, own = found[i], [counts[link] for link in links]
        assert (row.n_a, row.n_b, row.groups, row.n_groups) == (n_a, n_b, groups, len(links))
        assert [(p >> 32, p & 0xFFFFFFFF) for p in row.links] == links
        assert (rated[i].n_links, rated[i].count_sum) == (len(links), sum(own))
        assert rated[i].n_best == sum(counts[link] == highest[link[1]] for link in links)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rate_links(align_tokens(docs, *FILES)).count() == 0
    assert rate_links(align_tokens(spark.range(2).select(F.col("id").alias("doc_id"), F.lit("").alias("text")), *FILES)).count() == 2
