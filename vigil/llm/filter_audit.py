"""What each filter of a chain removes, for every order in which the filters could run.

Five filters have 32 subsets. For each document, a word of 32 bits says which subsets it would
survive. Adding up every bit position over the words gives the survivors of each subset, and
from these follows all that one may ask about any order of the filters. The words are added
upright: one logical operation on three words adds up all their positions at once and leaves
two words, a sum and a carry, so few bits are ever looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word has a bit for every subset of the filters, so there are at most five of these.
WORD_BITS = 32


def survival_words(filters: int) -> np.ndarray:
    """For each set of failed filters, the word with a bit for every subset that has none of them."""
    subsets = range(2**filters)
    return np.array([sum(1 << s for s in subsets if not s & failed) for failed in subsets], np.uint32)


def count_positions(words: np.ndarray) -> np.ndarray:
    """How many of ``words`` have each bit set, by carry-save addition."""
    total, weight = np.zeros(WORD_BITS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            either = a ^ b
            carries.append(a & b | either & c)
            words = np.concatenate([either ^ c, words[3 * third :]])
        total += weight * (words[:, None] >> np.arange(WORD_BITS, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return total


def _count_survivors(filters: int, labels: int):
    words = survival_words(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            survives = words[batch.column("failed").to_numpy()]
            marks = [np.ones(len(survives), bool), *(batch.column(f"label{i}").to_numpy(zero_copy_only=False) for i in range(labels))]
            parts = batch.column("part").dictionary_encode()
            order = np.argsort(parts.indices.to_numpy(), kind="stable")
            ends = np.cumsum(np.bincount(parts.indices.to_numpy(), minlength=len(parts.dictionary)))
            for part, rows in zip(parts.dictionary, np.split(order, ends[:-1])):
                counts = np.concatenate([count_positions(survives[rows[mark[rows]]])[: len(words)] for mark in marks])
                at = np.flatnonzero(counts)
                yield pa.record_batch([pa.array([part.as_py()] * len(at), pa.string()), at.astype(np.int32), counts[at]], names=["part", "at", "n"])

    return run


def _orders(names: list[str], labels: list[str]):
    """A function that turns the survivors of one part into a row for each order and step."""
    full = 2 ** len(names) - 1
    order = np.array(list(permutations(range(len(names)))))
    bit = 1 << order
    after = np.cumsum(bit, 1)
    texts = ["".join(names[f] for f in o) for o in order.tolist()]

    def run(counts: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros((1 + len(labels), full + 1), np.int64)
        n.reshape(-1)[counts["at"]] = counts["n"]
        removed = n[:, after - bit] - n[:, after]
        summed = np.bincount(order.ravel(), removed[0].ravel(), len(names)).astype(np.int64)
        columns = {
            "kept": n[0, after],
            "removed": removed[0],
            "redundant": n[0, 0] - n[0, bit] - removed[0],
            "unique_fails": n[0, full - bit] - n[0, full],
            "shapley": summed[order],
        } | {f"{label}_lost": removed[1 + i] for i, label in enumerate(labels)}
        steps = np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(order))
        return pd.DataFrame({"part": counts["part"].iloc[0], "filter_order": np.repeat(texts, len(names)), "step": steps} | {k: v.ravel() for k, v in columns.items()})

    return run


def audit_filters(docs: DataFrame, part: Column, fails: Mapping[str, Column], labels: Mapping[str, Column]) -> DataFrame:
    """A row for each ``part`` of ``docs``, order of the filters and step, with what is removed there.

    ``fails`` names up to five filters by one letter each and says which documents fail them;
    ``labels`` names marks whose losses are wanted, such as good documents. A null condition
    counts as false, a null part as the empty text; each row of ``docs`` counts, repeated ones
    too, and an empty table gives no rows. Of the part's documents, a row counts those ``kept``
    after the step, ``removed`` by it, failing its filter but removed earlier (``redundant``),
    failing its filter alone (``unique_fails``), and for each label those removed
    (``<label>_lost``). ``shapley`` is what the filter removes in all orders together.
    """
    names = list(fails)
    if not 1 <= len(names) <= 5:
        raise ValueError("an audit takes one to five filters")
    failed = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(fails.values())), F.lit(0))
    marks = [F.coalesce(mark, F.lit(False)).alias(f"label{i}") for i, mark in enumerate(labels.values())]
    rows = docs.select(F.coalesce(part, F.lit("")).alias("part"), failed.cast("int").alias("failed"), *marks)
    survivors = rows.mapInArrow(_count_survivors(len(names), len(labels)), "part string, at int, n bigint").groupBy("part", "at").agg(F.sum("n").alias("n"))
    counts = ["kept", "removed", "redundant", "unique_fails", "shapley", *(f"{label}_lost" for label in labels)]
    return survivors.groupBy("part").applyInPandas(_orders(names, list(labels)), "part string, filter_order string, step int, " + ", ".join(f"`{c}` bigint" for c in counts))
