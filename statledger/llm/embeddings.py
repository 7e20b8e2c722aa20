"""Near-duplicate vectors by cosine: tiles in principal-component order with early stopping."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statledger.llm.components import Forest, components
from statledger.llm.tables import keep

#: Vectors of one tile; a task compares two tiles at a time, in strips of STRIP rows. Every tile travels to all
#: tiles near it, so larger ones mean fewer copies: of 64 components, two tiles take 34 MB.
TILE = 32_768
STRIP = 128
#: Leading components by which tiles are laid out, and those that the first product covers.
GRID_DIMS = 2
LEAD_DIMS = 24
#: Room for rounding in single precision; every pair that passes is decided in double precision.
SLACK = 1e-4


def usable(vector: Column, dims: int) -> Column:
    """Whether a vector has ``dims`` finite components, not all of them zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(fine & (F.size(vector) == dims) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors) -> np.ndarray:
    rows = np.array(list(map(np.asarray, vectors)), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Orthonormal axes (dims x dims), widest first, from the second moments of all unit vectors.

    Each task adds up its own dims x dims matrix; its lines are summed by number.
    """
    def moments(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for part in parts:
            if len(part):
                rows = unit_rows(part["embedding"])
                total += rows.T @ rows
        yield pd.DataFrame({"line": range(dims), "sums": list(total)})

    lines = (vectors.select("embedding").mapInPandas(moments, "line int, sums array<double>")
             .select("line", F.posexplode("sums")).groupBy("line", "pos").agg(F.sum("col").alias("sum")))
    matrix = np.zeros((dims, dims))
    for line, pos, value in lines.collect():  # dims squared values, whatever the number of vectors
        matrix[line, pos] = value
    return np.linalg.eigh(matrix)[1][:, ::-1].copy()


def compare(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of a and b whose cosine reaches the threshold.

    Both hold unit vectors in principal-component order.  The product over the leading
    components plus the product of what their remaining components' lengths allow is
    an upper bound of the cosine; only pairs that can still reach the threshold are
    multiplied out in double precision.
    """
    lead = min(LEAD_DIMS, a.shape[1])

    def bounded(rows: np.ndarray) -> np.ndarray:
        rest = np.linalg.norm(rows[:, lead:], axis=1, keepdims=True)
        return np.hstack([rows[:, :lead], rest]).astype(np.float32)

    across = bounded(b).T.copy()
    for at in range(0, len(a), STRIP):
        x, y = np.nonzero(bounded(a[at:at + STRIP]) @ across >= threshold - SLACK)
        for part in range(0, len(x), 1 << 16):
            i, j = x[part:part + (1 << 16)] + at, y[part:part + (1 << 16)]
            real = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
            if real.any():
                yield i[real], j[real]


def linked_vectors(source: DataFrame, dims: int, threshold: float) -> DataFrame:
    """The distinct vectors with ``dims`` components that link: ``same``, ``component`` and ``links``."""
    fine = source.where(usable(F.col("embedding"), dims))
    classes = keep(fine.groupBy("embedding").agg(F.min("key").alias("first"), F.count("*").alias("n"))
                   .withColumn("node", F.monotonically_increasing_id()), "vectors")
    axes = principal_axes(classes, dims)
    width, lead = float(np.sqrt(2 - 2 * threshold)) + 1e-6, min(GRID_DIMS, dims)

    def located(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                rows = unit_rows(part["embedding"]) @ axes
                cells = np.floor(rows[:, :lead] / width).astype(int)
                yield pd.DataFrame({"cell": list(cells), "node": part["node"], "n": part["n"],
                                    "row": [r.tobytes() for r in rows]})

    rows = keep(classes.select("embedding", "node", "n").mapInPandas(located, "cell array<int>, node long, n long, row binary"), "rotated")
    # Cells number (2 / width) ** GRID_DIMS at most; the larger ones are cut into tiles by hash.
    cuts = {tuple(cell): -(-n // TILE) for cell, n in rows.groupBy("cell").count().collect()}
    sizes = [(list(c), n) for c, n in cuts.items()]
    grid = rows.sparkSession.createDataFrame(sizes, "cell array<int>, cuts int")

    def packed(tile: pd.DataFrame) -> pd.DataFrame:
        """The tile's vectors in one row, and the pairs that it is part of."""
        own = (*map(int, tile["cell"].iloc[0]), int(tile["cut"].iloc[0]))
        near = [(*cell, cut) for step in itertools.product((-1, 0, 1), repeat=lead)
                for cell in [tuple(o + s for o, s in zip(own, step))] for cut in range(cuts.get(cell, 0))]
        return pd.DataFrame({"own": [str([own, own])], "pairs": [[str(sorted((own, other))) for other in near]], "nodes": [tile["node"].to_numpy().tobytes()],
                             "counts": [tile["n"].to_numpy().tobytes()], "rows": [b"".join(tile["row"])]})

    def matched(pair: pd.DataFrame) -> pd.DataFrame:
        sides = [(np.frombuffer(s.nodes, np.int64), np.frombuffer(s.counts, np.int64),
                  np.frombuffer(s.rows).reshape(-1, dims)) for s in pair.itertuples()]
        single = bool(pair["alone"].iloc[0])
        if len(sides) == 1 and not single:  # no vector was dealt to the other tile
            return pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
        (left, left_n, a), (right, right_n, b) = sides[0], sides[-1]
        nodes = left if single else np.concatenate([left, right])
        shift, links, forest = 0 if single else len(left), np.zeros(len(nodes), np.int64), Forest(len(nodes))
        for i, j in compare(a, b, threshold):
            if single:
                i, j = i[i != j], j[i != j]
            links += np.bincount(i, right_n[j], len(nodes)).astype(np.int64)
            if not single:
                links += np.bincount(j + shift, left_n[i], len(nodes)).astype(np.int64)
            forest.add(i, j + shift)
        roots = forest.fold()
        some = np.flatnonzero(links)
        return pd.DataFrame({"node": nodes[some], "links": links[some], "root": nodes[roots[some]]})

    cut = F.pmod(F.xxhash64("node"), F.col("cuts")).alias("cut")
    tiles = (rows.join(F.broadcast(grid), "cell").select("cell", cut, "node", "n", "row").groupBy("cell", "cut")
             .applyInPandas(packed, "own string, pairs array<string>, nodes binary, counts binary, rows binary"))
    dealt = keep(tiles, "tiles").select(F.explode("pairs").alias("pair"), "own", "nodes", "counts", "rows").withColumn("alone", F.col("pair") == F.col("own"))
    found = keep(dealt.drop("own").groupBy("pair").applyInPandas(matched, "node long, links long, root long"), "vector-links")

    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "of")
    known = (classes.join(linked, "node", "left").join(roots, F.col("node") == F.col("of"), "left")
             .where("n > 1 OR links > 0").withColumn("root", F.coalesce("root", "node")))
    smallest = known.groupBy("root").agg(F.min("first").alias("component"))
    return known.join(smallest, "root").select(F.col("embedding").alias("same"), "component",
                                               (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"))


def near_vectors(vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per vector the key, ``n_links`` (others within the threshold), ``component_id`` and ``kept``.

    Equal vectors are compared once and counted as often as they occur.  Unit vectors whose
    cosine reaches the threshold lie within sqrt(2 - 2 * threshold) of each other, so in a grid of
    that width over the leading components only neighbouring cells meet.  Vectors of different
    lengths don't link, and those that are NULL, zero or hold NULL or non-finite components link
    with nothing.  Work still grows with the square of the vectors in neighbouring cells.
    """
    source = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("embedding"))
    lengths = [r[0] for r in source.groupBy(F.size("embedding").alias("n")).count().where("n > 0").orderBy("n").collect()]
    known = reduce(DataFrame.unionAll, [linked_vectors(source, dims, threshold) for dims in lengths or [1]])
    component = F.coalesce("component", "key")
    return source.join(known, source["embedding"] == known["same"], "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))
