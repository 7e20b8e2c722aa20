"""Cut texts into pieces and handle each distinct piece once per batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text that are cut at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20
#: Bytes of rows that Spark hands to Python at once.
BATCH_BYTES = 4 << 20
#: Most distinct pieces that a task remembers.
MEMO = 400_000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that hands rows to Python in batches of about BATCH_BYTES.

    Limited by rows alone, a batch of long texts could fill the memory of a worker.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batches in runs of at most ``most`` bytes of text, with the text column (NULL as empty)."""
    for batch in batches:
        texts = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            gone = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, gone + most, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def cut(texts: pa.Array, at: str = " ") -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(offsets, codes, distinct): text i is ``at.join(distinct[c] for c in codes[offsets[i]:offsets[i + 1]])``."""
    lists = pc.split_pattern(texts, at)
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0], coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


class Memo:
    """Values of the distinct pieces a task has met; those not met for long are forgotten."""

    def __init__(self, make: Callable[[list[str]], list], most: int = MEMO):
        self.make, self.most = make, most
        self.recent: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def __call__(self, keys: list[str]) -> list:
        if len(self.recent) > self.most // 2:
            self.recent, self.older = {}, self.recent
        new = []
        for key in keys:
            if key not in self.recent:
                if key in self.older:
                    self.recent[key] = self.older[key]
                else:
                    new.append(key)
        self.recent.update(zip(new, self.make(new)))
        return [self.recent[k] for k in keys]


def gather(flat: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` (run k has lengths[k] items) that codes name, one after the other."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[codes]
    ends = np.cumsum(taken)
    return flat[np.repeat((starts[codes] - ends + taken).astype(np.int32), taken)
                + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]
