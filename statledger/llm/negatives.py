"""Hard negatives: for an anchor and one of its positives, the rows of other labels that score almost as high."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statledger.llm.tables import keep

#: Anchors that one pass over the rows serves; they and their best rows so far are all a task remembers.
ANCHORS = 8192
#: Dimensions that are read before candidates are dropped.
STEP = 8
#: Doubles hold whole numbers exactly up to here.
EXACT = 2.0 ** 53


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One vector per line; shorter ones end in zeros and longer ones are cut."""
    lengths, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    line = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    out[line[place < width], place[place < width]] = flat[place < width]
    return out


@dataclass
class Columns:
    """A block of vectors by dimension, with the smallest and largest value of each."""

    values: np.ndarray

    def __post_init__(self) -> None:
        self.lows, self.highs = self.values.min(axis=1), self.values.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose inner product with the anchor is from ``low`` to ``high``, and the products.

        The anchor's dimensions are read from its largest to its smallest.  What the unread ones can add
        at least and at most bounds each product, and rows that can't end up in the range are dropped.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        order = order[anchor[order] != 0]
        ends = np.sort([anchor[order] * self.lows[order], anchor[order] * self.highs[order]], axis=0)
        if np.abs(ends).max(axis=0).sum() >= EXACT:
            raise ValueError("scores are too large to be exact; use a smaller scale")
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in ends)
        sums = np.zeros(len(rows))
        for at in range(0, len(order), STEP):
            dims = order[at:at + STEP]
            sums += anchor[dims] @ (self.values[dims] if len(rows) == self.values.shape[1] else self.values[np.ix_(dims, rows)])
            left = at + len(dims)
            possible = (sums + most[left] >= low) & (sums + least[left] <= high)
            rows, sums = rows[possible], sums[possible]
            if not len(rows):
                break
        fine = (sums >= low) & (sums <= high)
        return rows[fine], sums[fine]


@dataclass
class Best:
    """The ``most`` highest scores from ``low`` to ``high``; equal scores go by the smaller id."""

    low: float
    high: float
    most: int

    def __post_init__(self) -> None:
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    @property
    def floor(self) -> float:
        """The least score that can still get in."""
        return self.scores[-1] if len(self.scores) == self.most else self.low

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        inside = (scores >= self.floor) & (scores <= self.high)
        ids, scores = np.append(self.ids, ids[inside]), np.append(self.scores, scores[inside])
        first = np.lexsort((ids, -scores))[:self.most]
        self.ids, self.scores = ids[first], scores[first]


def best_rows(rows: DataFrame, anchors: pa.Table, windows: list[list[tuple[float, float]]], most: int, same_label: bool) -> DataFrame:
    """For each anchor and each of its score ``windows``, the ``most`` highest rows of its own label, or of others.

    Columns: the numbers ``anchor`` and ``window``, ``id``, ``score`` and ``rank``.  Every task scans
    its rows block by block and returns its own best; they are ranked together afterwards.
    """
    width = int(pc.max(pc.list_value_length(anchors["vector"])).as_py() or 0)
    vectors = matrix(anchors["vector"].combine_chunks(), width)
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_pylist()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[Best(*w, most) for w in own] for own in windows]
        for batch in batches:
            if not batch.num_rows:
                continue
            block, own_ids = Columns(matrix(batch.column("vector"), width).T.copy()), batch.column("id").to_numpy()
            of_label = batch.column("label").to_numpy(zero_copy_only=False)
            fitting = {label: np.flatnonzero((of_label == label) == same_label) for label in {*labels}}
            for i, held in enumerate(best):
                if held and len(fitting[labels[i]]):
                    found, scores = block.scan(vectors[i], fitting[labels[i]], min(b.floor for b in held), max(b.high for b in held))
                    others = own_ids[found] != ids[i]
                    for b in held:
                        b.add(own_ids[found[others]], scores[others])
        for i, held in enumerate(best):
            for w, b in enumerate(held):
                if len(b.ids):
                    yield pa.RecordBatch.from_pydict({"anchor": pa.array([i] * len(b.ids), pa.int32()), "window": pa.array([w] * len(b.ids), pa.int32()),
                                                      "id": b.ids, "score": b.scores.astype(np.int64)})

    found = rows.select("id", "label", "vector").mapInArrow(search, "anchor int, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For every anchor and each of its positives, its hardest negatives.

    A score is the inner product of two vectors whose components are first multiplied by ``scale`` and
    rounded down.  An anchor's positives are the highest other rows of its label; the negatives of
    a positive are the highest rows of other labels that score between ``percent`` of it.  Equal scores go by the smaller id.
    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows without an id, a label or a vector take no part, nor do those with NULL or non-finite
    components.  Shorter vectors count as zero beyond their end.  Ids should be unique: rows that share one are
    never matched with each other.  Each pass compares ANCHORS anchors with all rows, wherever they lie, so no
    label or row is a hot key.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    # Blocks of few labels have narrower ranges, which bound scores better.
    rows = keep(vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(fine, F.lit(False)))
                .select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), whole.alias("vector"),
                        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
                .sortWithinPartitions("label"), "scaled-vectors")
    anchors = rows.where("is_anchor")
    passes = -(-anchors.count() // ANCHORS)
    anchors = keep(anchors.repartition(max(passes, 1)).select("id", "label", "vector", F.spark_partition_id().alias("pass")), "anchors")
    parts = []
    for number in range(passes):
        own = anchors.where(F.col("pass") == number).drop("pass").toArrow()  # about ANCHORS vectors
        like = keep(best_rows(rows, own, [[(-np.inf, np.inf)]] * len(own), positives, True), "positives")
        by_anchor = [[] for _ in range(len(own))]
        for r in like.orderBy("anchor", "rank").collect():  # ``positives`` for each
            by_anchor[r.anchor].append(r.score)
        low, high = percent
        windows = [[(-(-low * s // 100), high * s // 100) for s in scores] for scores in by_anchor]
        ids = anchors.sparkSession.createDataFrame(pa.table({"anchor": pa.array(range(len(own)), pa.int32()), "anchor_id": own["id"]}))
        unlike = best_rows(rows, own, windows, negatives, False).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        pairs = like.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        parts.append(keep(unlike.join(pairs, ["anchor", "window"]).join(ids, "anchor")
                          .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "negatives"))
    none = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionAll, parts or [anchors.sparkSession.createDataFrame([], none)])
