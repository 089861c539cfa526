"""Near-duplicate vectors of the same label, by a join of low-dimensional subspaces.

Vectors are scaled to length one and rotated at random, which spreads their differences evenly,
and their coordinates are cut into blocks. Two vectors within a squared distance are within that
distance's proportional share in at least one block. So vectors are joined block by block on
eight coordinates, and only pairs that are close in a block are checked exactly.

The vectors of a label are dealt into chunks of bounded size, and each pair of chunks is one group
of the join: it holds every vector once, for all blocks together.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.llm.components import connected, merge_labels
from vigil.session import materialize

BLOCK_WIDTH = 8
#: About how many vectors a chunk has; a task holds two chunks at a time.
CHUNK = 8192


@cache
def _rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def _blocks(width: int) -> list[int]:
    """Where each block of coordinates starts."""
    return list(range(0, max(1, width - width % BLOCK_WIDTH), BLOCK_WIDTH))


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in rotated coordinates; each row comes out alike whatever rows are with it."""
    unit = vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.einsum("ij,kj->ik", unit, _rotation(vectors.shape[1]))


def _budgets(width: int, similarity: float) -> np.ndarray:
    """Squared distance for each block, in proportion to its coordinates, with room for rounding."""
    sizes = np.diff([*_blocks(width), width])
    return 2 * (1 - similarity) * sizes / width * (1 + 1e-9) + 1e-12


def _close_in_a_block(rotated: np.ndarray, one: np.ndarray, two: np.ndarray, similarity: float, rows_at_once: int = 128):
    """Pairs of positions from ``one`` and ``two`` that are close in at least one block, part by part."""
    width = rotated.shape[1]
    sides = []
    for part, budget in zip(np.split(rotated, _blocks(width)[1:], axis=1), _budgets(width, similarity)):
        square, ones = (part * part).sum(1, keepdims=True), np.ones((len(part), 1))
        # The product of a left and a right row is their squared distance, negated.
        left, right = np.hstack([2 * part, -square, -ones]), np.hstack([part, ones, square])
        sides.append((left[one].astype(np.float32), right[two].astype(np.float32).T, np.float32(-budget - 1e-5)))
    for low in range(0, len(one), rows_at_once):
        close = np.zeros((len(one[low : low + rows_at_once]), len(two)), bool)
        for left, right, least in sides:
            close |= left[low : low + rows_at_once] @ right >= least
        a, b = np.divmod(np.flatnonzero(close), len(two))
        yield one[a + low], two[b]


def _chunk_links(similarity: float):
    """Number of links and a link to one member of the group, for each linked vector of two chunks."""

    def run(pair: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(pair["vector"]).astype(np.float64)
        length, copies, chunk = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), pair["copies"].to_numpy(), pair["chunk"].to_numpy()
        one, two = (np.flatnonzero(chunk == pair[side].iloc[0]) for side in ("one", "two"))
        within = pair["one"].iloc[0] == pair["two"].iloc[0]
        label, n = np.arange(len(pair)), np.zeros(len(pair), np.int64)
        for a, b in _close_in_a_block(_rotated(vectors), one, two, similarity):
            if within:
                a, b = a[a < b], b[a < b]
            for at in range(0, len(a), 1 << 16):
                x, y = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
                cosine = np.einsum("ij,ij->i", vectors[x], vectors[y]) / (length[x] * length[y])
                x, y = x[cosine >= similarity], y[cosine >= similarity]
                np.add.at(n, x, copies[y])
                np.add.at(n, y, copies[x])
                label = merge_labels(label, x, y)
        linked = np.flatnonzero(n)
        first = pair["first"].to_numpy()
        return pd.DataFrame({"a": first[linked], "b": first[label[linked]], "n": n[linked]})

    return run


def chunk_pairs(distinct: DataFrame) -> DataFrame:
    """Every vector once for each pair of chunks (``one``, ``two``) of its label that its own ``chunk`` is in."""
    key = ["label", "width"]
    sized = distinct.withColumn("width", F.size("vector"))
    crowded = materialize(sized.groupBy(*key).count().filter(F.col("count") > CHUNK).select(*key, F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks")), "crowded-labels")
    chunked = sized.join(crowded, key, "left").withColumn("chunks", F.coalesce("chunks", F.lit(1))).withColumn("chunk", F.pmod(F.xxhash64("first"), F.col("chunks")).cast("int"))
    paired = chunked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumns({"one": F.least("chunk", "other"), "two": F.greatest("chunk", "other")})
    return paired.select(*key, "one", "two", "chunk", "first", "copies", "vector")


def near_duplicate_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str, similarity: float = 0.93) -> DataFrame:
    """Links and group of every vector: (id, n_links, component).

    Two vectors of the same label and width are linked if their cosine is at least
    ``similarity``; ``component`` is the smallest id that links reach. Rows without id or
    label, and vectors that are null, zero or have a null or non-finite component, are linked
    with nothing. Equal vectors are compared as one and counted by their number.
    """
    # Single-precision numbers stay so until they are compared, which halves what is written and shuffled.
    single = isinstance(vectors.schema[vector_column].dataType.elementType, T.FloatType)
    vector = F.col(vector_column).cast("array<float>" if single else "array<double>")
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("string").alias("label"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    distinct = materialize(rows.filter(usable).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    paired = chunk_pairs(distinct)
    links = materialize(paired.groupBy("label", "width", "one", "two").applyInPandas(_chunk_links(similarity), "a bigint, b bigint, n bigint"), "vector-links")
    counts, groups = links.groupBy("a").agg(F.sum("n").alias("n")), connected(links)
    found = distinct.join(counts, distinct["first"] == counts["a"], "left").join(groups, distinct["first"] == groups["node"], "left")
    found = materialize(found.select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")), "vector-groups")
    named = rows.withColumn("label", F.when(usable, F.col("label"))).join(found, ["label", "vector"], "left")
    return named.select("id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "id").alias("component"))
