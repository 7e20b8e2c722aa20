"""Which tokens of two tokenizers stand for the same bytes, and which token pairs the corpus links most."""

from __future__ import annotations

import gc
import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain, zip_longest
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from statledger.llm.packing import byte_symbols
from statledger.llm.pieces import Memo, gather, slices

#: A word that byte-level encodings split nowhere but before its mark.
PLAIN = re.compile(r" ([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)")
MARKS = ",.\n"
#: Most distinct pieces whose alignment a task remembers.
REMEMBERED = 150_000
#: Most pairs of token ends whose shared cuts a task remembers; many pieces split at the same places.
PATTERNS = 1 << 15
#: What pieces must not hold if texts are cut between letters and marks and behind ends of lines.
ACROSS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ][,.\n]|\n.")
SPACE = "▁"  # how the pieces of the second tokenizer write a space


def shared_cuts(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Places in two rising sequences of token ends, which share their last one, where tokens of both end together.

    Divide and conquer: in an interval the common end nearest to the middle is looked up by
    bisection, then both halves are treated alike.  An interval without one is a group.
    """
    found, waiting = [], [(0, len(a), 0, len(b))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        if a1 - a0 > 1 and b1 - b0 > 1:
            middle = (a0 + a1 - 1) // 2
            for i in chain.from_iterable(zip_longest(range(middle, a1 - 1), range(middle - 1, a0 - 1, -1))):
                if i is not None and b[j := bisect_left(b, a[i], b0, b1 - 1)] == a[i]:
                    waiting += (i + 1, a1, j + 1, b1), (a0, i + 1, b0, j + 1)
                    break
            else:
                found.append((a1, b1))
        else:
            found.append((a1, b1))
    return found


def _cuts(raw: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where neither tokenizer has a token that goes on: see ``Aligner``."""
    solid, letter = np.zeros(256, bool), np.zeros(256, bool)
    solid[0x21:0x7F] = letter[[*range(65, 91), *range(97, 123)]] = True
    follows = solid.copy()  # white space beyond ASCII begins with C2, E1, E2 or E3
    follows[0xC3:0xE1] = follows[0xE4:0xF5] = True

    def behind_letter(at: np.ndarray) -> np.ndarray:
        last = raw[at - 1]
        return letter[last] | ((raw[at - 2] == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7))  # not the signs × and ÷

    space, mark, line = (np.flatnonzero(np.isin(raw[2:-1], [*wanted])) + 2 for wanted in (b" ", MARKS.encode(), b"\n"))
    return np.concatenate([space[(solid[raw[space - 1]] | behind_letter(space)) & follows[raw[space + 1]]], mark[behind_letter(mark)],
                           line[solid[raw[line - 1]] & follows[raw[line + 1]]] + 1])


class Aligner:
    """Encodes texts with two tokenizers and groups their tokens at shared ends.

    The first is a byte-level encoding and gets a space before the text, as the second adds one
    itself.  Neither has tokens that go on behind a lone space, between a letter and a mark or behind a
    line's end, so texts are cut there and each distinct piece is encoded and aligned once.
    Tokenizers without this property get whole texts.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.first, self.second = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.first.encode_special_tokens = True
        self.model, stated = self.first.model, json.loads(byte_level)
        symbols = {s: b for b, s in byte_symbols().items()}
        self.symbols = byte_symbols()
        self.written = [b""] * (max(self.first.get_vocab(True).values()) + 1)
        for token, i in self.first.get_vocab(True).items():
            self.written[i] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        splitter = stated.get("pre_tokenizer") or {}
        self.plain = not stated.get("normalizer") and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
        self.cuttable = self.plain and not any(SPACE in p.lstrip(SPACE) or ACROSS.search(p) for p in names)
        self.before = {text: len(self.second.encode(text)) for text in ("a", "\n")}
        self.known = Memo(self.align, REMEMBERED)
        self.cuts = lru_cache(PATTERNS)(shared_cuts)

    def encode_first(self, text: str) -> list[int]:
        word = PLAIN.fullmatch(text) if self.plain else None
        if word:
            written = self.symbols[32] + (word[1] if text.isascii() else word[1].encode().decode("latin-1").translate(self.symbols))
            ids = [t.id for t in self.model.tokenize(written)]
            return ids + [t.id for t in self.model.tokenize(word[2])] if word[2] else ids
        return self.first.encode(text, add_special_tokens=False).ids

    def align(self, texts: list[str]) -> list[tuple]:
        """Per piece: (tokens of the first, tokens of the second, groups, links), or () if bytes differ."""
        out, written, pieces = [], self.written, self.pieces
        # The second tokenizer puts a space before all it gets, so pieces that lack one get what may stand before them.
        before = ["" if t[0] == " " else "a" if t[0] in MARKS else "\n" for t in texts]
        encoded = self.second.encode([lead + t if lead else t[1:] for lead, t in zip(before, texts)], num_threads=1)
        for text, lead, b in zip(texts, before, encoded):
            if lead:
                del b[:self.before[lead]]
            a, raw = self.encode_first(text), text.encode()
            own, other = [written[i] for i in a], [pieces[i] for i in b]
            if b"".join(own) != raw or b"".join(other) != raw:
                out.append(())
                continue
            groups, links, a0, b0 = [], array("q"), 0, 0
            for a1, b1 in self.cuts((*accumulate(map(len, own)),), (*accumulate(map(len, other)),)):
                groups.append(f"{a[a0]}|{b[b0]}" if a1 - a0 == b1 - b0 == 1 else
                              f"{','.join(map(str, a[a0:a1]))}|{','.join(map(str, b[b0:b1]))}")
                links.append(a[a1 - 1] << 32 | b[b1 - 1])
                a0, b0 = a1, b1
            out.append((len(a), len(b), ";".join(groups), links.tobytes()))
        return out

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """(offsets, codes, distinct): text i is made of the pieces codes[offsets[i]:offsets[i + 1]]."""
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        starts = ends[:-1]
        if self.cuttable and len(texts):
            raw = np.frombuffer(texts.buffers()[2], np.uint8)[:ends[-1]]
            at = _cuts(raw)
            begins = np.zeros(len(raw), bool)
            begins[at[at >= ends[0]]] = begins[starts] = True
            starts = np.flatnonzero(begins)
        bounds = np.append(starts, ends[-1])
        coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), texts.buffers()[2]).dictionary_encode()
        return np.searchsorted(bounds, ends), coded.indices.to_numpy(), coded.dictionary.to_pylist()


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id") -> DataFrame:
    """Per document how the tokens of two tokenizers stand for each other.

    Columns: the key, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``groups`` as ``a1,a2|b1;a3|b2,b3`` (the
    ids between two places where tokens of both end) and ``links``, one id pair ``a << 32 | b`` for each such
    place: the two tokens that end there.  Texts are taken whole and special tokens in them are plain
    text.  NULL and empty texts, and those that a tokenizer's tokens don't spell out byte for byte,
    have no tokens.  Repeated rows are aligned one by one.
    """
    byte_level, pieces = Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # the remembered pieces hold no cycles, and looking for some takes longer than the work
        aligner, space, nothing = Aligner(byte_level, pieces), pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        for batch, texts in slices(batches, "text"):
            filled = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
            offsets, codes, distinct = aligner.cut(pc.binary_join_element_wise(space, texts, nothing))
            found = aligner.known(distinct)
            good = np.array([bool(f) for f in found])
            fine = filled & (np.diff(np.concatenate([[0], np.cumsum(~good[codes])])[offsets]) == 0)
            counts = np.array([f[:2] if f else (0, 0) for f in found], np.int64).reshape(-1, 2)
            sums = np.diff(np.vstack([[[0, 0]], np.cumsum(counts[codes], axis=0)])[offsets], axis=0) * fine[:, None]
            groups = [f[2] if f else "" for f in found]
            texts_of = [";".join([groups[c] for c in codes[a:b].tolist()]) if ok else "" for a, b, ok in zip(offsets, offsets[1:], fine)]
            own = codes[np.repeat(fine, np.diff(offsets))]
            lengths = np.array([len(f[3]) // 8 if f else 0 for f in found], np.int64)
            flat = gather(np.frombuffer(b"".join(f[3] for f in found if f), np.int64), lengths, own)
            n_links = np.diff(np.concatenate([[0], np.cumsum(lengths[codes])])[offsets]) * fine
            links = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_links)]), pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *map(pa.array, (sums[:, 0], sums[:, 1], n_links)), pa.array(texts_of, pa.string()), links],
                ["key", "n_a", "n_b", "n_groups", "groups", "links"])

    source = docs.select(docs[key].alias("key"), "text")
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(align, f"key {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>").withColumnRenamed("key", key)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with, in place of ``links``, how common its linked pairs are in the whole table.

    ``n_links`` is their number, ``count_sum`` adds up how often each pair is linked in all documents, and
    ``n_best`` counts the links whose pair is the most common one of its second token (ties included).

    Of two tokens that end together one's bytes end the other's, so however large the corpus is,
    there are no more pairs than the vocabularies have bytes.  Their counts go to every task.
    """
    pairs = aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().toArrow()
    order = np.argsort(pairs["pair"].to_numpy())
    known, counts = pairs["pair"].to_numpy()[order], pairs["count"].to_numpy()[order].astype(np.int64)
    second = known & 0xFFFFFFFF
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    best = (counts == highest[second]).astype(np.int64)
    others = [c for c in aligned.columns if c != "links"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(links), 0).to_numpy(zero_copy_only=False))])
            at = np.searchsorted(known, links.flatten().to_numpy(zero_copy_only=False))
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[at])])[ends]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(np.diff(ends), pa.int64()), *map(pa.array, sums)],
                                             [*others, "n_links", "n_best", "count_sum"])

    schema = aligned.select(others).schema.add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    return aligned.mapInArrow(rate, schema)
