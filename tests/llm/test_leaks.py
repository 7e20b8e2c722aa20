"""The steps of the leak search: words as numbers and sums of blocks."""

from __future__ import annotations

import numpy as np

from statledger.llm.leaks import Items, coarser, encoded


def test_texts_become_the_numbers_of_item_words(spark):
    items = Items([("a", "Größe zählt, two 2", None)])
    texts = ["", "TWO--größe; three", "  2 ", None]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "key long, text_mark long, text string")
    found = {r.key: np.frombuffer(r.words, items.kind).tolist() for r in encoded(docs, items).collect()}
    number = items.vocab
    assert found == {0: [0], 1: [number["two"], number["größe"], 0], 2: [0, number["2"], 0]}


def test_longer_blocks_sum_all_shorter_ones():
    sums = np.arange(14.0).reshape(7, 2)
    for times in (1, 2, 4, 8):
        assert np.array_equal(coarser(sums, times), np.add.reduceat(sums, np.arange(0, 7, times)))
