"""Passages of benchmark items in texts.

Every item is compared with all windows of its own number of words. Windows and items have
64-bit SimHash fingerprints of their five-word shingles. An index of the values of four 16-bit
blocks finds each item within the radius of a window: two fingerprints that differ in at most r
bits differ in at most r / 4 bits in one of the blocks. The items found are then compared exactly, by
shingles weighted with their number. Windows that share too few shingles with the benchmark to
reach the similarity with any item are left out before fingerprints are made.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import LOWER, PLAIN_WORD_BYTES, find_words, hash_runs, hash_text, hash_words, joined, pieces

LEAK = "array<struct<item:bigint,first_word:bigint,n_words:bigint,similarity:double>>"
#: Characters of benchmark text sent to the tasks at once; a larger benchmark takes more passes.
ITEM_CHARACTERS = 8 << 20


def _simhash(shingles: np.ndarray) -> np.ndarray:
    """Fingerprint of each row of shingle hashes: the bits that over half of them have."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(*shingles.shape, 8), axis=2, bitorder="little")
    return np.packbits(2 * bits.sum(1, dtype=np.int32) > shingles.shape[1], axis=1, bitorder="little").view("<u8").ravel()


class Benchmark:
    """Items with their shingles, fingerprints and multi-index."""

    def __init__(self, items: list[tuple[int | None, str]], shingle: int, similarity: float, radius: int):
        self.shingle, self.similarity, self.radius = shingle, similarity, radius
        words = [(item, hash_text(text, PLAIN_WORD_BYTES)) for item, text in items]
        words = [(item, w) for item, w in words if len(w)]
        self.ids = [item for item, _ in words]
        self.lengths = np.array([len(w) for _, w in words], np.int64)
        self.width = {n: min(shingle, n) for n in set(self.lengths.tolist())}
        shingles = [hash_runs(w, self.width[len(w)]) for _, w in words]
        self.counts = [Counter(s.tolist()) for s in shingles]
        self.known = {k: np.unique(np.concatenate([s for s, n in zip(shingles, self.lengths.tolist()) if self.width[n] == k])) for k in set(self.width.values())}
        self.prints = np.concatenate([np.zeros(0, np.uint64), *(_simhash(s[None]) for s in shingles)])
        self.index = {}
        for length in self.width:
            own = np.flatnonzero(self.lengths == length)
            for block in range(4):
                values, at = np.unique(self._block(self.prints[own], block), return_inverse=True)
                self.index[length, block] = values, own[np.argsort(at, kind="stable")], np.append(0, np.cumsum(np.bincount(at)))

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return (prints >> np.uint64(16 * block)).astype(np.uint16)

    def within_radius(self, prints: np.ndarray, length: int) -> set[tuple[int, int]]:
        """(window, item) for all items of ``length`` words that differ from a window in at most ``radius`` bits."""
        found = set()
        for block in range(4):
            values, items, first = self.index[length, block]
            window, value = np.nonzero(np.bitwise_count(self._block(prints, block)[:, None] ^ values) <= self.radius // 4)
            low, n = first[value], first[value + 1] - first[value]
            item = items[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            window = np.repeat(window, n)
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= self.radius
            found.update(zip(window[close].tolist(), item[close].tolist()))
        return found

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items it has, each with its most similar window."""
        data, offsets = joined(texts)
        data = LOWER[data]
        starts, lengths, bounds = find_words(data, offsets, PLAIN_WORD_BYTES)
        hashes = hash_words(data, starts, lengths)
        best: list[dict[int, tuple]] = [{} for _ in range(len(bounds) - 1)]
        for width, known in self.known.items():
            shingles = hash_runs(hashes, width)
            rough = np.zeros(1 << 20, bool)
            rough[known & np.uint64((1 << 20) - 1)] = True
            shared = rough[shingles & np.uint64((1 << 20) - 1)]
            maybe = np.flatnonzero(shared)
            shared[maybe] = known[np.minimum(np.searchsorted(known, shingles[maybe]), len(known) - 1)] == shingles[maybe]
            if not shared.any():
                continue
            before = np.append(0, np.cumsum(shared))
            for length in sorted(n for n, k in self.width.items() if k == width):
                n = length - width + 1
                if len(shingles) < n:
                    continue
                enough = np.ceil(2 * self.similarity / (1 + self.similarity) * n - 1e-9)
                at = np.flatnonzero(before[n:] - before[:-n] >= enough)
                text = np.searchsorted(bounds, at, "right") - 1
                fits = at + length <= bounds[text + 1]
                if length < self.shingle:
                    fits &= bounds[text + 1] - bounds[text] == length
                at, text = at[fits], text[fits]
                for low in range(0, len(at), 256):
                    self._verify(shingles, at[low : low + 256], text[low : low + 256], bounds, n, length, best)
        return [[{"item": self.ids[i], "first_word": -first, "n_words": int(self.lengths[i]), "similarity": s} for i, (s, first) in sorted(b.items())] for b in best]

    def _verify(self, shingles: np.ndarray, at: np.ndarray, text: np.ndarray, bounds: np.ndarray, n: int, length: int, best: list) -> None:
        windows = shingles[at[:, None] + np.arange(n)]
        for w, item in self.within_radius(_simhash(windows), length):
            own = Counter(windows[w].tolist())
            both = sum((own & self.counts[item]).values())
            similarity = both / (2 * n - both)
            if similarity >= self.similarity:
                found = best[text[w]]
                found[item] = max(found.get(item, (0.0, 0)), (similarity, int(bounds[text[w]] - at[w])))


def _leaks_of(benchmark: Benchmark):
    @F.pandas_udf(LEAK)
    def leaks(texts: pd.Series) -> pd.Series:
        column = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        return pd.Series([x for part in pieces(column, 2 << 20) for x in benchmark.leaks(part.column("text"))], dtype=object)

    # Not deterministic for the planner, so that a filter on the result does not run it twice.
    return leaks.asNondeterministic()


def with_leaks(docs: DataFrame, text_column: str, items: DataFrame, item_id: str, item_text: str, name: str = "leaks", shingle: int = 5, similarity: float = 0.8, radius: int = 19) -> DataFrame:
    """``docs`` with a column ``name`` of the benchmark items that each text has.

    An entry has ``item``, ``first_word``, ``n_words`` and ``similarity`` of the most similar
    window; a text without any has an empty list. Words are runs of letters, digits and
    non-ASCII characters, A-Z in lower case. An item with fewer than ``shingle`` words,
    such as a name, is found only where it is the whole text. Null and wordless texts and items match nothing; items that repeat an id are all
    looked for, and one without an id has a null ``item``. A column ``name`` of ``docs`` is
    replaced. Items go to the tasks in groups of bounded size, with one pass for each group.
    """
    items = items.select(F.col(item_id).cast("bigint").alias("item"), F.col(item_text).alias("text")).filter(F.col("text").isNotNull())
    groups = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARACTERS + 1
    found = F.array().cast(LEAK)
    for group in range(groups):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group).distinct().collect()
        benchmark = Benchmark(sorted(((r.item, r.text) for r in part), key=lambda i: (i[0] is None, i[0] or 0, i[1])), shingle, similarity, radius)

        found = F.concat(found, _leaks_of(benchmark)(F.col(text_column)))
    return docs.withColumn(name, found)
