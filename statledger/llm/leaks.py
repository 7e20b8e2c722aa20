"""Benchmark items in a corpus: latent semantic search, then word-order and answer checks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from statledger.llm.pieces import in_small_batches, slices
from statledger.llm.tables import keep

#: A passage is PASSAGE blocks and starts at every block.  Blocks have BLOCK words, and fewer for
#: short items, which would be lost in the text around them.
BLOCK, PASSAGE = 16, 3
#: Words of a text that are searched at once, a multiple of BLOCK.
STRETCH = 1 << 14
#: Latent dimensions, extra random directions, and passages that are multiplied at once.
DIMS, EXTRA, AT_ONCE = 128, 16, 64
#: Items that are looked for at once; more are done in further passes.
ITEMS = 2000
#: Cosine of a candidate; share of an item's words found in order for a copy, and for a
#: paraphrase, which must also hold this share of the answer's words.
COSINE, COPY, PARAPHRASE, ANSWER = 0.45, 0.85, 0.6, 0.5
WORD = re.compile(r"[^\W_]+")


def in_order(masks: dict[int, int], words: list[int], length: int) -> int:
    """Length of the longest common subsequence; ``masks`` has a bit per place of each word of the item."""
    full = (1 << length) - 1
    row = full
    for word in words:
        if mask := masks.get(word):
            met = row & mask
            row = ((row + met) | (row - met)) & full
    return length - row.bit_count()


class Items:
    """A block of benchmark items: their words, and the numbers of all distinct words from 1."""

    def __init__(self, rows: list[tuple]):
        self.ids = [r[0] for r in rows]
        words = [WORD.findall(r[1].lower()) for r in rows]
        self.vocab = {w: i for i, w in enumerate(sorted({w for ws in words for w in ws}), 1)}
        self.codes = [np.array([self.vocab[w] for w in ws], np.int64) for ws in words]
        self.masks = []
        for codes in self.codes:
            masks: dict[int, int] = {}
            for place, code in enumerate(codes.tolist()):
                masks[code] = masks.get(code, 0) | 1 << place
            self.masks.append(masks)
        # Without an answer of its own, an item is answered by its last sentence.
        answers = [r[2] if r[2] else re.split(r"(?<=[.!?])\s+", r[1].strip())[-1] for r in rows]
        self.answers = [{self.vocab.get(w, 0) for w in WORD.findall(a.lower())} for a in answers]

    @property
    def kind(self) -> str:
        return "<u2" if len(self.vocab) < 1 << 16 else "<u4"


def encoded(docs: DataFrame, items: Items) -> DataFrame:
    """key, text_mark and ``words``: the number of each word of a text, 0 for words of no item."""
    known, kind = pa.array(items.vocab, pa.large_string()), items.kind

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", 4 << 20):
            words = pc.split_pattern(pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\p{L}\p{N}]+", " ")), " ")
            numbers = (pc.fill_null(pc.index_in(words.flatten(), value_set=known), -1).to_numpy() + 1).astype(kind)
            offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
            found = [numbers[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["text_mark"], pa.array(found, pa.binary())], ["key", "text_mark", "words"])

    kept = docs.select("key", "text_mark").schema
    return in_small_batches(docs).where("text IS NOT NULL").select("key", "text_mark", "text").mapInArrow(encode, kept.add("words", "binary"))


def block_for(length: int) -> int:
    """Words of a block, a power of 2, so that a passage is about as long as an item of ``length`` words."""
    return min(BLOCK, 1 << ((length + 1) // 2).bit_length() - 1)


def blocks_of(words: np.ndarray, block: int) -> np.ndarray:
    """The words in rows of ``block``, the last one filled up with 0."""
    padded = np.zeros(max(1, -(-len(words) // block)) * block, np.int64)
    padded[:len(words)] = words
    return padded.reshape(-1, block)


def coarser(sums: np.ndarray, times: int) -> np.ndarray:
    """The sums of blocks that are ``times`` as long; the last one may be shorter."""
    longer = sums[::times].copy()
    for step in range(1, times):
        more = sums[step::times]
        longer[:len(more)] += more
    return longer


def passages(vectors: np.ndarray) -> np.ndarray:
    """Sums of PASSAGE neighbouring rows, one for each row that starts a passage."""
    sums = vectors.copy()
    for step in range(1, PASSAGE):
        sums[:len(vectors) - step] += vectors[step:]
    return sums[:max(1, len(vectors) - PASSAGE + 1)]


def spotted(texts: pa.Array, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The item words of some texts and the number of the passage that each is in, AT_ONCE passages at a time.

    Passages don't overlap here, and the last one of a text may be shorter.
    """
    found = [np.frombuffer(raw.as_buffer(), kind) for raw in texts]
    lengths = np.array([len(words) for words in found], np.int64)
    spots = -(-lengths // (BLOCK * PASSAGE))
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    places = places // (BLOCK * PASSAGE) + np.repeat(np.cumsum(spots) - spots, lengths)
    words = np.concatenate([np.zeros(0, kind), *found])
    some = np.flatnonzero(words)
    words, places = words[some], places[some]
    cuts = np.searchsorted(places, np.arange(0, spots.sum() + AT_ONCE, AT_ONCE))
    for number, (first, end) in enumerate(zip(cuts, cuts[1:])):
        if first < end:
            yield words[first:end], places[first:end] - number * AT_ONCE


def summed(table: DataFrame, work, rows: int, columns: int) -> np.ndarray:
    """Sum over all tasks of the ``rows`` x ``columns`` matrix that ``work`` makes of a task's word arrays.

    Tasks send strips of their matrices, and the strips of one place are added as they arrive.
    """
    strip = max(1, (1 << 18) // columns)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, columns))
        for batch in batches:
            work(total, batch["words"])
        for first in range(0, rows, strip):
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([total[first:first + strip].tobytes()])], ["first", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, sums in zip(batch["first"].to_pylist(), batch["sums"]):
                totals[first] = totals.get(first, 0) + np.frombuffer(sums.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         ["first", "sums"])

    kind = "first long, sums binary"
    out = np.zeros((rows, columns))
    for first, sums in table.select("words").mapInArrow(partial, kind).repartition("first").mapInArrow(add, kind).collect():
        out[first:first + strip] = np.frombuffer(sums).reshape(-1, columns)  # as many rows as the items have words
    return out


def latent_axes(table: DataFrame, items: Items) -> np.ndarray:
    """Each word's weighted place in the latent space, one row per word number.

    The axes are the leading right singular vectors of the TF-IDF matrix of all documents'
    passages by a randomised range finder: one pass multiplies random directions by the
    matrix and its transpose, a second finds the singular vectors within their range.
    """
    size, kind = len(items.vocab) + 1, items.kind

    def frequencies(total: np.ndarray, texts: pa.Array) -> None:
        for raw in texts:
            words = np.frombuffer(raw.as_buffer(), kind)
            places = np.sort(np.arange(len(words)) // (BLOCK * PASSAGE) * size + words)
            places = places[np.diff(places, prepend=-1) > 0]
            total[:, 0] += np.bincount(places % size, minlength=size)
            total[0, 0] += len(words) // (BLOCK * PASSAGE) + 1 - (0 in words)

    counts = summed(table, frequencies, size, 1)[:, 0]
    idf = np.log((1 + counts[0]) / (1 + np.minimum(counts, counts[0])))
    idf[0] = 0
    width = min(DIMS + EXTRA, size)

    def product(directions: np.ndarray):
        def multiply(total: np.ndarray, texts: pa.Array) -> None:
            column = np.zeros(size, np.int64)
            for words, spots in spotted(texts, kind):
                distinct = np.flatnonzero(np.bincount(words, minlength=size))
                column[distinct] = np.arange(len(distinct))
                cells = np.bincount(spots * len(distinct) + column[words], minlength=AT_ONCE * len(distinct))
                counts = cells.reshape(AT_ONCE, -1).astype(float)
                total[distinct] += counts.T @ (counts @ directions[distinct])
        return multiply

    start = np.random.default_rng(11).standard_normal((size, width)) * idf[:, None]
    basis, _ = np.linalg.qr(summed(table, product(start), size, width) * idf[:, None])
    inner = basis.T @ (summed(table, product(basis * idf[:, None]), size, width) * idf[:, None])
    strength, turn = np.linalg.eigh((inner + inner.T) / 2)
    leading = np.argsort(-strength)[:DIMS]
    leading = leading[strength[leading] > 1e-9 * max(strength.max(), 1e-300)]
    # Divided by their strength, directions of common words count no more than those of rare ones.
    axes = basis @ turn[:, leading] / np.sqrt(strength[leading])
    return (axes * idf[:, None]).astype(np.float32)


def find_items(docs: DataFrame, items: Items) -> DataFrame:
    table = keep(encoded(docs, items), "leak-words")
    axes, kind = latent_axes(table, items), items.kind
    wanted = np.array([axes[c].sum(axis=0) for c in items.codes])
    wanted /= np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-12)

    blocks = np.array([block_for(len(c)) for c in items.codes])
    groups = [(int(block), np.flatnonzero(blocks == block)) for block in np.unique(blocks)]

    def candidates(words: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """First and end word of passages, the item that each is like, and their cosine."""
        finest = groups[0][0]
        for start in range(0, len(words), STRETCH):
            sums = axes[blocks_of(words[start:start + STRETCH + (PASSAGE - 1) * BLOCK], finest)].sum(axis=1)
            for block, own in groups:
                spots = passages(coarser(sums, block // finest))
                spots /= np.maximum(np.linalg.norm(spots, axis=1, keepdims=True), 1e-12)
                cosines = spots @ wanted[own].T
                likely = cosines >= COSINE
                if not likely.any():
                    continue
                # Of neighbouring candidates the best one is checked.
                likely[1:] &= cosines[1:] >= cosines[:-1]
                likely[:-1] &= cosines[:-1] > cosines[1:]
                for place, item in zip(*np.nonzero(likely)):
                    first = start + int(place) * block
                    yield first, first + PASSAGE * block, int(own[item]), float(cosines[place, item])

    def judge(words: np.ndarray, first: int, end: int, item: int) -> tuple[float, float]:
        length = len(items.codes[item])
        near = words[max(0, first - length):end + length]
        near = near[near > 0].tolist()
        masks, present = items.masks[item], set(near)
        # No more can be in order than occurs at all, which rules out most passages.
        if sum(masks[w].bit_count() for w in present & masks.keys()) < PARAPHRASE * length:
            return 0.0, 0.0
        answer = items.answers[item] - {0}
        return in_order(masks, near, length) / length, len(answer & present) / len(answer) if answer else 1.0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, raw in enumerate(batch["words"]):
                words = np.frombuffer(raw.as_buffer(), kind)
                best: dict[int, tuple] = {}
                for first, end, item, cosine in candidates(words):
                    share, answer = judge(words, first, end, item)
                    if share >= COPY or share >= PARAPHRASE and answer >= ANSWER:
                        best[item] = max(best.get(item, (0.0,)), (share, answer, cosine))
                found += [(row, item, *best[item]) for item in sorted(best)]
            rows, which, shares, answers, near = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(rows, pa.int64())), batch["text_mark"].take(pa.array(rows, pa.int64())),
                 pa.array([items.ids[i] for i in which], pa.string()), pa.array(near, pa.float64()),
                 pa.array(shares, pa.float64()), pa.array(answers, pa.float64())],
                ["key", "text_mark", "item", "cosine", "in_order", "answer"])

    schema = docs.select("key", "text_mark").schema.add("item", StringType())
    for name in ("cosine", "in_order", "answer"):
        schema = schema.add(name, DoubleType())
    return table.mapInArrow(search, schema)


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, word for word or paraphrased.

    Returns the key, ``text_mark`` (hash of the text), the item, ``cosine``, ``in_order`` (share of the
    item's words found in order) and ``answer`` (share of its answer's words found).  Every
    passage of every whole text is searched.  Items are read in blocks of ITEMS, so
    their number is not limited; items without words match nothing.  An ``answer`` column of the
    benchmark is used if there is one.
    """
    source = docs.select(F.col(key).alias("key"), F.xxhash64("text").alias("text_mark"), "text")
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    asked = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select(F.col(item).cast("string").alias("item"), "text", answer.alias("answer"))
    n = asked.count()
    parts = max(1, -(-n // ITEMS))
    found = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct().orderBy("item", "text").collect()
        if rows:
            more = find_items(source, Items([tuple(r) for r in rows]))
            found = more if found is None else found.unionAll(more)
    if found is None:
        found = source.where("false").selectExpr("key", "text_mark", "'' AS item", "0D AS cosine", "0D AS in_order", "0D AS answer")
    return found.withColumn("item", F.col("item").cast(benchmark.schema[item].dataType)).withColumnsRenamed({"key": key, "item": item})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that contain a benchmark item, told apart by key and text."""
    found = keep(leaks(docs, benchmark, key).select(F.col(key).alias("key"), "text_mark").distinct(), "leaks")
    same = docs[key].eqNullSafe(found["key"]) & (F.xxhash64(docs["text"]) == found["text_mark"])
    return docs.join(found, same, "left_anti")
