"""Near-duplicates by SimHash: fingerprints that differ in a few bits, compared tile by tile."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statledger.llm.components import Forest, components
from statledger.llm.pieces import in_small_batches
from statledger.llm.tables import free_name, keep

#: Most fingerprints of one tile; a task compares two tiles at a time.
TILE = 2048
SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles.

    Words lie between ASCII white space and A-Z are lower-cased.  A text with fewer words
    than a shingle is one shingle; one without words, or NULL, has the fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int, text: str = "text") -> DataFrame:
    """``docs`` with a last column ``fingerprint`` (the 64 bits as a signed long); a column of that name is replaced."""
    docs = docs.drop(*(c for c in docs.columns if c.lower() == "fingerprint"))

    @F.pandas_udf("long")
    def of_texts(texts):
        import pandas as pd
        marks = np.array([fingerprint(t, words) for t in texts], dtype=np.uint64)
        return pd.Series(marks.view(np.int64))

    return in_small_batches(docs).withColumn("fingerprint", of_texts(F.col(text)))


def compare_tiles(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Link the fingerprints of each tile, or pair of tiles, that differ in ``radius`` bits or fewer.

    Rows come sorted by group and population count.  A row is compared with the ones
    after it until the group ends or the counts differ beyond the radius.  Groups come out
    as one star of links per component, never as all their pairs.
    """
    def linked(keys: np.ndarray, ones: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        forest, row, step = Forest(len(marks)), np.arange(len(marks)), 1
        while True:
            row = row[row + step < len(marks)]
            row = row[(keys[row] == keys[row + step]) & (ones[row + step] - ones[row] <= radius)]
            if not len(row):
                break
            near = row[np.bitwise_count(marks[row] ^ marks[row + step]) <= radius]
            if len(near):
                forest.add(near, near + step)
            step += 1
        roots = forest.fold()
        far = np.flatnonzero(roots != np.arange(len(marks)))
        return pa.RecordBatch.from_arrays([pa.array(marks[far].view(np.int64)),
                                           pa.array(marks[roots[far]].view(np.int64))], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            held.append((batch["key"].to_numpy(), batch["ones"].to_numpy(),
                         batch["fingerprint"].to_numpy().view(np.uint64)))
            rows = tuple(map(np.concatenate, zip(*held)))
            whole = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            if whole:  # the last group may go on in the next batch
                yield linked(*(r[:whole] for r in rows))
            held = [tuple(r[whole:] for r in rows)]
        if held:
            yield linked(*held[0])

    return compare


def link_fingerprints(marks: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that join all ``marks`` (distinct longs) within ``radius`` bits of each other.

    Two fingerprints within the radius agree in one of radius + 1 equal parts, so tiles are
    laid within the fingerprints that share a part.  Where more than ``tile`` do, they are
    split by population count and hash; each of these tiles meets those whose counts
    lie within the radius, and all other pairs of tiles are skipped.
    """
    parts = radius + 1
    width = -(-64 // parts)
    blocks = F.array(*(F.struct(F.lit(i).alias("part"), F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(
        F.lit((1 << min(width, 64 - i * width)) - 1 if width < 64 else -1)).alias("value")) for i in range(parts)))
    rows = marks.select("fingerprint", F.bit_count("fingerprint").cast("int").alias("ones"), F.explode(blocks).alias("block"))
    cells = rows.groupBy("block", "ones").agg(F.count("*").alias("n"))
    crowded = (cells.groupBy("block").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct(
        "ones", F.ceil(F.col("n") / tile).cast("int")))).alias("grid")).where(F.col("n") > tile).drop("n"))
    # In a crowded block a row goes to every pair of tiles that its own tile is part of.
    tiles = F.expr(f"""
        transform(array(named_struct('ones', ones, 'cut', pmod(xxhash64(fingerprint), grid[ones]))), own ->
          transform(flatten(transform(
            filter(map_keys(grid), o -> abs(o - ones) <= {radius}),
            o -> transform(sequence(0, grid[o] - 1), c -> named_struct('ones', o, 'cut', cast(c AS bigint))))),
            other -> xxhash64(block, least(own, other), greatest(own, other))))[0]""")
    keyed = rows.join(crowded, "block", "left").select(
        "fingerprint", "ones", F.explode(F.when(F.col("grid").isNull(), F.array(F.xxhash64("block")))
                                         .otherwise(tiles)).alias("key"))
    return (keyed.repartition("key").sortWithinPartitions("key", "ones")
            .mapInArrow(compare_tiles(radius), "a long, b long"))


def _grouped(docs: DataFrame, words: int, radius: int, key: str) -> DataFrame:
    """key, text_mark, fingerprint, group and first: the last two NULL for documents that stand alone."""
    marked = keep(fingerprints(docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("text_mark"), "text"),
                               words).drop("text"), "fingerprints")
    nodes = keep(marked.groupBy("fingerprint").agg(F.min("key").alias("first"), F.count("*").alias("n")), "nodes")
    roots = components(link_fingerprints(nodes.select("fingerprint"), radius))
    linked = nodes.join(roots, F.col("fingerprint") == F.col("node"), "left").where(
        "n > 1 OR root IS NOT NULL").select(F.col("fingerprint").alias("mark"), "first",
                                            F.coalesce("root", "fingerprint").alias("group"))
    smallest = linked.groupBy("group").agg(F.min("first").alias("first"))
    classes = linked.drop("first").join(smallest, "group")
    return marked.join(classes, F.col("fingerprint") == F.col("mark"), "left").drop("mark")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3, key: str = "doc_id") -> DataFrame:
    """Per document the key, ``fingerprint`` (long) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest key that links reach.  Equal fingerprints are one node,
    so a group of copies costs as much as one document.  Documents without words all have
    the fingerprint 0 and so are one group.  A group whose keys are all NULL has a NULL id.
    """
    return _grouped(docs, words, radius, key).select(
        F.col("key").alias(key), "fingerprint",
        F.when(F.col("group").isNull(), F.col("key")).otherwise(F.col("first")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3, key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key.

    Rows are told apart by key and text, so rows that repeat a key with other texts are
    judged one by one, and of fully repeated rows one stays.
    """
    groups = keep(_grouped(docs, words, radius, key).where(F.col("group").isNotNull())
                  .groupBy("group", "key", "text_mark").agg(F.count("*").alias("n")), "groups")
    best = groups.groupBy("group").agg(F.min(F.struct(F.col("key").isNull(), "key", "text_mark")).alias("best"))
    judged = groups.join(best, "group").withColumn("stays", F.col("key").eqNullSafe(F.col("best.key"))
                                                   & (F.col("text_mark") == F.col("best.text_mark")))

    def same(rows: DataFrame):
        return docs[key].eqNullSafe(rows["key"]) & (F.xxhash64(docs["text"]) == rows["text_mark"])

    gone = judged.where("NOT stays OR n > 1").select("key", "text_mark")
    repeated = judged.where("stays AND n > 1").select("key", "text_mark")
    mark = free_name(docs, "text_mark")
    once = (docs.join(repeated, same(repeated), "left_semi").withColumn(mark, F.xxhash64("text"))
            .dropDuplicates([key, mark]).drop(mark))
    return docs.join(gone, same(gone), "left_anti").unionByName(once)
