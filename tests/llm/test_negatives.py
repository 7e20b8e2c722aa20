"""Hard negatives against a full ranking in numpy. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statledger.llm import negatives
from statledger.llm.negatives import Columns, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def _ranked(rows, anchors):
    fine = [(i, label, np.floor(256 * np.array([*v, *[0.0] * (8 - len(v))]))) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, vector in fine:
        if i in anchors:
            scored = sorted((-int(vector @ v), j, other) for j, other, v in fine if j != i)
            for score, j, _ in [s for s in scored if s[2] == label][:5]:
                unlike = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
                out |= {(i, j, n, k, -score, -s) for n, (s, k, _) in enumerate(unlike, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 8))
    made = [(i, [float(np.float32(x)) for x in centres[i % 3] + draw.normal(size=8) * 0.6], int(i % 4), "x") for i in range(400)]
    made += [(400 + i, made[i][1], 3 - i % 4, "x") for i in range(40)]  # copies under other labels give ties
    odd = [(500, None, 1, "x"), (501, [None] * 8, 1, "x"), (502, [math.nan] * 8, 1, "x"), (503, [math.inf] * 8, 1, "x"), (504, made[0][1], None, "x"),
           (None, made[0][1], 1, "x"), (505, [], 1, "x"), (506, [0.0] * 8, 1, "x"), (507, [1.0, 2.0], 2, "x")]
    return made + odd


def test_matches_a_full_ranking(spark, rows, monkeypatch):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    anchors = {i for i, *_ in rows if i is not None and i % 20 == 0} | {505, 506, 507}
    expected = _ranked(rows, anchors)
    assert len(expected) > 500
    is_anchor = F.col("vec_id").isin(*anchors)
    assert {tuple(r) for r in hard_negatives(vectors, is_anchor).collect()} == expected
    monkeypatch.setattr(negatives, "ANCHORS", 7)  # several passes
    several = hard_negatives(vectors, is_anchor).collect()
    assert {tuple(r) for r in several} == expected and len(several) == len(expected)


def test_scan_keeps_exactly_the_range():
    draw = np.random.default_rng(4)
    block, anchor = Columns(np.floor(draw.normal(size=(30, 500)) * 50)), np.floor(draw.normal(size=30) * 50)
    products = anchor @ block.values
    low, high = np.quantile(products, [0.7, 0.9])
    found, scores = block.scan(anchor, np.arange(0, 500, 2), low, high)
    assert found.tolist() == [i for i in range(0, 500, 2) if low <= products[i] <= high]
    assert scores.tolist() == products[found].tolist()


def test_without_rows_or_anchors(spark, rows):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame(rows[:9], SCHEMA), F.lit(False)).count() == 0
    with pytest.raises(Exception, match="too large"):
        hard_negatives(spark.createDataFrame([(1, [3e38], 1, "x"), (2, [3e38], 1, "x")], SCHEMA), F.lit(True)).count()
