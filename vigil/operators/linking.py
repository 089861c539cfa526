"""Groups of records that any number of links connects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def linked_groups(links: DataFrame) -> DataFrame:
    """The group of every id in ``links`` (a, b), named by its smallest id: (id, group_id).

    Two steps alternate until nothing changes: an id hands its lowest neighbour to its larger
    neighbours, then to its smaller ones. Each is a minimum and a join, so an id with very many
    links is combined before the shuffle, and the rounds grow with the logarithm of the longest
    chain.
    """
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "links")
    before, state = None, _state(edges)
    while before != state:
        each = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialize(each.groupBy("a").agg(F.least("a", F.min("b")).alias("lowest")), "lowest")
        handed = edges.join(lowest.withColumnRenamed("a", "b"), "b").select("a", F.col("lowest").alias("b")).distinct()
        handed = materialize(handed, "links")
        lowest = materialize(handed.groupBy("a").agg(F.min("b").alias("lowest")), "lowest")
        smaller = handed.join(lowest, "a").where(F.col("b") != F.col("lowest")).select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        edges = materialize(smaller.unionByName(lowest.withColumnRenamed("lowest", "b")).distinct(), "links")
        before, state = state, _state(edges)
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
    return members.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("group_id")).distinct())
