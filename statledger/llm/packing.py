"""Token ids in fixed-width bit-packed blocks, in key order, with random access."""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statledger.llm.pieces import Memo, cut, gather, slices

#: Ids of a block; a document never spans two blocks, so a longer one has a block of its own.
BLOCK_IDS = 1 << 18
#: Lower-case letters that normalisation leaves alone, and words of them.
LETTERS = "[a-zß-öø-ÿ]"
PLAIN = re.compile(f"{LETTERS}+")
BLOCKS = pa.schema([("file", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                    ("bits", pa.int32()), ("keys", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                    ("data", pa.binary())])
BLOCKS_DDL = ("file int, block int, start long, n_ids long, bits int, keys array<long>, ends array<long>, data binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in exactly ``bits`` bits, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(spread, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, first: int, end: int) -> np.ndarray:
    """Ids ``first`` to ``end`` of packed ``data``; only their bytes are touched."""
    if bits == 16:
        return np.frombuffer(data, "<u2", end - first, 2 * first).astype("<u4")
    at = first * bits
    raw = np.frombuffer(data, np.uint8, -(-end * bits // 8) - at // 8, at // 8)
    spread = np.unpackbits(raw, bitorder="little")[at % 8:][:(end - first) * bits].reshape(-1, bits)
    wide = np.zeros((end - first, 32), np.uint8)
    wide[:, :bits] = spread
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def byte_symbols() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable Latin-1 as itself, the rest from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def encoder(tokenizer: Tokenizer):
    """Ids of many texts at once, for tokenizers that drop white space, case and composition.

    Such a tokenizer gives a text the ids of its words and marks one after the other, so each
    distinct piece is encoded once and its ids are copied to where it occurs.  Plain words go
    straight to the tokenizer's model; everything else goes through all of its steps.
    """
    model, symbols = tokenizer.model, byte_symbols()

    def ids_of(new: list[str]) -> list[bytes]:
        out = []
        for piece in new:
            if PLAIN.fullmatch(piece):
                written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(symbols)
                out.append(array("I", [t.id for t in model.tokenize(written)]).tobytes())
            else:
                out.append(array("I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes())
        return out

    known = Memo(ids_of)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has."""
        texts = pc.replace_substring(texts, "\n", " ")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens keep their case
            texts = pc.ascii_lower(texts)
        # A letter and a mark never share a token, so the mark can be a piece of its own.
        texts = pc.replace_substring_regex(texts, f"({LETTERS})([,.])", r"\1 \2")
        offsets, codes, distinct = cut(texts)
        found = known(distinct)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        sums = np.concatenate([[0], np.cumsum(lengths[codes])])
        return gather(np.frombuffer(b"".join(found), "<u4"), lengths, codes), np.diff(sums[offsets])

    return encode


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
                       key: str = "doc_id", block_ids: int = BLOCK_IDS) -> None:
    """Write the token ids of every whole text to ``path``, in ascending order of the key.

    Documents are range-partitioned by key, so each task writes one run of consecutive keys.
    A block holds its keys, where each document's ids end, and the ids packed in the fewest
    bits that hold the vocabulary.  NULL text is empty; ``end_id`` closes each document.
    NULL keys come first, and rows with equal keys follow each other by their text's hash.
    """
    model = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = max(1, (max(Tokenizer.from_str(model).get_vocab_size() - 1, end_id or 0)).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file = encoder(Tokenizer.from_str(model)), TaskContext.get().partitionId()
        block = start = held = 0
        keys: list[int | None] = []
        ids: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            ends, flat = np.cumsum([len(x) for x in ids]), np.concatenate(ids)
            row = {"file": file, "block": block, "start": start, "n_ids": len(flat), "bits": bits,
                   "keys": keys, "ends": ends, "data": pack(flat, bits)}
            return pa.RecordBatch.from_pylist([row], schema=BLOCKS)

        for batch, texts in slices(batches, "text"):
            flat, counts = encode(texts)
            for name, own in zip(batch.column("key").to_pylist(), np.split(flat, np.cumsum(counts)[:-1])):
                if end_id is not None:
                    own = np.append(own, np.uint32(end_id))
                if keys and held + len(own) > block_ids:
                    yield close()
                    block, start, held, keys, ids = block + 1, start + held, 0, [], []
                keys.append(name)
                ids.append(own)
                held += len(own)
        if keys:
            yield close()

    ordered = (docs.select(F.col(key).cast("long").alias("key"), "text").repartitionByRange("key")
               .sortWithinPartitions("key", F.xxhash64("text")))
    ordered.mapInArrow(write, BLOCKS_DDL).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The written blocks, with ``start`` counted from the first id of all files."""
    blocks = spark.read.schema(BLOCKS_DDL).parquet(path)
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("n"))  # one row per written partition
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(files), "file").withColumn("start", F.col("start") + F.col("before")).drop("before")


def document_tokens(blocks: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document its key, the place of its first id among all ids, their number and their crc32.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"], np.int64)
                first = np.concatenate([[0], ends[:-1]])
                ids = unpack(row["data"], row["bits"], 0, row["n_ids"])
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(first, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], pa.int64()), pa.array(first + row["start"]), pa.array(ends - first),
                     pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    found = blocks.select("start", "n_ids", "bits", "keys", "ends", "data").mapInArrow(
        read, "key long, start long, n_tokens long, ids_crc32 long")
    return found.withColumnRenamed("key", key)
