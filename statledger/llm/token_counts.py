"""Exact token counts of every prefix of a text, for byte-level pair encodings."""

from __future__ import annotations

import json
from collections.abc import Iterator
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from statledger.llm.packing import byte_symbols
from statledger.llm.pieces import Memo, cut, slices

#: How byte-level encodings split text before merging: contractions, then runs of letters,
#: digits or other marks with one leading space, then white space up to the last one.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RUN = regex.compile(r"\s{2,}")
#: One letter short, these contractions are a mark and a letter.
SHORT_ENDS = ("'re", "'ve", "'ll")
#: White space next to a space, special tokens, and the mark at which texts are cut.
WIDE = r"[\s\x{0b}\x{85}\p{Z}] | [\s\x{0b}\x{85}\p{Z}]|<\||\x{00}"
#: Most pairs of tokens whose fit a task remembers.
PAIRS = 400_000


class PrefixCounter:
    """Token counts at every byte of a text.

    A pair encoding's tokens for a prefix end in one token, and the tokens before it are
    those of the shorter prefix.  So the count at a byte is one more than the count where the
    last token starts, and the last token is the one that fits behind the token before it.
    Each distinct word is worked out once.
    """

    def __init__(self, tokenizer_json: str):
        self.model = Tokenizer.from_str(tokenizer_json).model
        stated = json.loads(tokenizer_json)
        self.special = [t["content"] for t in stated["added_tokens"] if t["special"]]
        plain = {t["content"] for t in stated["added_tokens"]}
        self.symbols = byte_symbols()
        self.vocab = {t for t in stated["model"]["vocab"] if t not in plain}
        self.longest = max(map(len, self.vocab))
        self.fits: dict[tuple[str, str], bool] = {}
        self.before, self.last, self.counts = "", [""], [0]

    def fit(self, before: str, token: str) -> bool:
        known = self.fits.get((before, token))
        if known is None:
            if len(self.fits) > PAIRS:
                self.fits.clear()
            known = [t.value for t in self.model.tokenize(before + token)] == [t for t in (before, token) if t]
            self.fits[before, token] = known
        return known

    def word(self, text: str) -> bytes | list[int]:
        """Counts after 1, 2, ... bytes of a text that the encoding doesn't split.

        What it shares with the start of the word before it is not worked out again.
        """
        written = text if text.isascii() and text.isalpha() else text.encode().decode("latin-1").translate(self.symbols)
        vocab, fits, last, counts = self.vocab, self.fits, self.last, self.counts
        same = len(commonprefix((self.before, written)))
        del last[same + 1:], counts[same + 1:]
        self.before = written
        for end in range(same + 1, len(written) + 1):
            for start in range(end - self.longest if end > self.longest else 0, end):
                token = written[start:end]
                if token in vocab:
                    fit = fits.get((last[start], token))
                    if self.fit(last[start], token) if fit is None else fit:
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
        return bytes(counts[1:]) if counts[-1] < 256 and len(counts) < 256 else counts[1:]

    def plain(self, text: str) -> bytes | list[int]:
        """Counts after each byte of a text without special tokens."""
        parts = SPLIT.findall(text)
        found = list(map(self.word, parts))
        if len(found) == 1 and parts[0] not in SHORT_ENDS and not text.isspace():
            return found[0]
        base, out = 0, []
        for part, counts in zip(parts, found):
            if part in SHORT_ENDS:
                counts = [1, 2, counts[2]]
            out += [base + c for c in counts]
            base += counts[-1]
        for run in RUN.finditer(text):  # cut inside white space, all of it is one part
            first = len(text[:run.start()].encode())
            counts = self.word(run.group())
            before = out[first - 1] if first else 0
            out[first:first + len(counts)] = [before + c for c in counts]
        return out

    def prefixes(self, text: str) -> bytes | list[int]:
        """Counts after each byte of a text; special tokens count once, at their last byte."""
        if not any(s in text for s in self.special):
            return self.plain(text)
        out: list[int] = []
        for piece in filter(None, regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)):
            counts, base = self.plain(piece), out[-1] if out else 0
            out += [base + c for c in counts]
            if piece in self.special:
                out[-1] = base + 1
        return out


def _joined(parts: list[bytes | list[int]], before: np.ndarray) -> np.ndarray:
    """Counts after each byte of a text, from those of its pieces and the tokens before each piece."""
    if all(type(p) is bytes for p in parts):
        own = np.frombuffer(b"".join(parts), np.uint8)
    else:
        own = np.array([c for p in parts for c in p], np.int64)
    return (own + np.repeat(before, [len(p) for p in parts])).astype("<i4")


def _fitting(text: str, counts: bytes | list[int], budget: int) -> int:
    """Bytes of the longest prefix of whole characters that has ``budget`` tokens or fewer."""
    raw = np.frombuffer(text.encode() + b" ", np.uint8)[1:]
    fine = np.flatnonzero((np.array([*counts], np.int64) <= budget) & ((raw & 0xC0) != 0x80))
    return int(fine[-1]) + 1 if len(fine) else 0


def token_counts(docs: DataFrame, tokenizer_file: str, budget: int, key: str = "doc_id",
                 with_prefixes: bool = False) -> DataFrame:
    """Per document the key, ``n_bytes``, ``n_tokens`` and ``fit_bytes``.

    Counts are those of the tokenizer for the whole text (NULL: empty), without added tokens.
    ``fit_bytes`` is the length of the longest prefix within ``budget`` tokens, read off the
    stored counts.  ``with_prefixes`` adds ``prefix_tokens``, the count after every byte as
    little-endian 32-bit integers, which answers any other cut the same way.
    """
    stated = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(stated)

        def of_pieces(new: list[str]) -> list[list[int]]:
            found = {p: counter.prefixes(p) for p in sorted(new)}
            return [found[p] for p in new]

        known = Memo(of_pieces)

        for batch, texts in slices(batches, "text"):
            # The encoding always splits before a lone space and between a letter and a mark.
            # Texts with wider white space are counted whole.
            whole = pc.match_substring_regex(texts, WIDE).to_pylist()
            parted = pc.replace_substring_regex(pc.replace_substring(texts, " ", "\0 "), r"([a-zA-Zß-öø-ÿ])([,.\n])", "\\1\0\\2")
            offsets, codes, distinct = cut(parted, "\0")
            counts = known(distinct)
            totals = np.array([c[-1] if c else 0 for c in counts], np.int64)
            n_tokens, fits, stored = [], [], []
            for i, (first, end) in enumerate(zip(offsets, offsets[1:])):
                if whole[i]:
                    text = texts[i].as_py()
                    own = counter.prefixes(text)
                    n_tokens.append(own[-1] if own else 0)
                    fits.append(_fitting(text, own, budget))
                    stored.append(np.array([*own], "<i4").tobytes() if with_prefixes else None)
                    continue
                upto = np.cumsum(totals[codes[first:end]])
                n_tokens.append(int(upto[-1]))
                beyond = int(np.searchsorted(upto, budget, side="right"))  # the first piece that ends beyond the budget
                pieces = [distinct[c] for c in codes[first:first + beyond]] if beyond < len(upto) else []
                fits.append(len("".join(pieces).encode()) + _fitting(
                    distinct[codes[first + beyond]], counts[codes[first + beyond]], budget - int(upto[beyond - 1] if beyond else 0))
                    if beyond < len(upto) else -1)
                own = codes[first:end]
                stored.append(_joined([counts[c] for c in own], upto - totals[own]).tobytes() if with_prefixes else None)
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            fits = pa.array(fits, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), n_bytes, pa.array(n_tokens, pa.int64()),
                 pc.if_else(pc.less(fits, 0), n_bytes, fits), pa.array(stored, pa.binary())],
                ["key", "n_bytes", "n_tokens", "fit_bytes", "prefix_tokens"])

    source = docs.select(docs[key].alias("key"), "text")
    kind = source.schema["key"].dataType.simpleString()
    found = source.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long, fit_bytes long, prefix_tokens binary")
    return (found if with_prefixes else found.drop("prefix_tokens")).withColumnRenamed("key", key)
