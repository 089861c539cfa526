"""Connected components of links between ids, within one task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of linked positions; each position ends with the smallest one of its group.

    ``label`` names an earlier member of each position's group, at first the position itself.
    """
    while True:
        apart = label[a] != label[b]
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label[label] != label).any():
            label = label[label]


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(links: DataFrame) -> DataFrame:
    """The component of every id in ``links`` (a, b), named by its smallest id: (node, component).

    Alternates two steps until nothing changes: each id hands its lowest neighbour to its
    larger neighbours, then to its smaller ones. Both are a minimum per id and a join, so an
    id with very many links is combined before the shuffle or split by the skew join, and the
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = materialize(links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        large = materialize(edges.join(low.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b")).distinct(), "links")
        low = materialize(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(low, "a").filter(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
        before, state = state, _state(edges)
        if before == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
