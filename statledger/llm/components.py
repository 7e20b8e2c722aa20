"""Connected components of links, on numpy arrays inside a task and on DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statledger.llm.tables import keep


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 the smallest node that links reach."""
    roots = np.arange(n)
    while True:
        a, b = roots[left], roots[right]
        if np.array_equal(a, b):
            return roots
        low = np.minimum(a, b)
        np.minimum.at(roots, a, low)
        np.minimum.at(roots, b, low)
        while not np.array_equal(up := roots[roots], roots):
            roots = up


class Forest:
    """Links between nodes 0 to n - 1, folded into one star per component as they come."""

    def __init__(self, n: int, most: int = 1 << 20):
        self.roots, self.most, self.held, self.pending = np.arange(n), most, 0, []

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self.pending.append((left, right))
        self.held += len(left)
        if self.held > self.most:
            self.fold()

    def fold(self) -> np.ndarray:
        nodes = np.arange(len(self.roots))
        left, right = (np.concatenate([own, *(p[i] for p in self.pending)])
                       for i, own in enumerate((nodes, self.roots)))
        self.roots, self.held, self.pending = local_roots(len(nodes), left, right), 0, []
        return self.roots


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long); root is the smallest node reached.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours.  Each round roughly squares the reach
    of a link.  Minima are combined before the shuffle, and only links (never documents)
    are written between rounds.
    """
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .distinct(), "links")
    mark = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if found == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        mark = found
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u")
        edges = keep(small.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                                    F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
                                  .alias("e")).select("e.*").where("u <> v").distinct(), "links")
