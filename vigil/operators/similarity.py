"""Similarity join: which sets have enough items in common, without comparing all pairs.

Two sets that share 65% of their items share at least one of the rarest few of either. So each
set is listed only under its rarest items (its prefix), sets meet where they are listed under
the same item, and the pairs found are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize


def _least_common(size: Column, percent: int) -> Column:
    """The fewest common items that a set of ``size`` has with any set similar to it."""
    return F.ceil(size * percent / 100).cast("int")


def similar_pairs(sets: DataFrame, group: list[str], percent: int) -> DataFrame:
    """Pairs (a, b), each once with a < b, of sets whose common items are ``percent`` of all items of both.

    ``sets`` has an ``id`` that occurs once and ``items``, an array of distinct values that
    isn't empty. Only sets that agree in the ``group`` columns are compared. Give equal sets one
    id: they would all meet each other. ``sets`` is read more than once.
    """
    listed = sets.select("id", *group, F.explode("items").alias("item"))
    counts = listed.groupBy("item").agg(F.count(F.lit(1)).alias("sets"))
    ranked = listed.join(counts, "item").groupBy("id", *group).agg(F.array_sort(F.collect_list(F.struct("sets", "item"))).alias("ranked"))
    ranked = ranked.select("id", *group, F.col("ranked.item").alias("items"), F.size("ranked").alias("size"))
    prefix = F.slice("items", F.lit(1), F.col("size") - _least_common(F.col("size"), percent) + 1)
    met = materialize(ranked.withColumn("item", F.explode(prefix)), "set-prefixes")
    a, b = met.alias("a"), met.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ["item", *group]]
    close = (F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent) & (F.col("a.id") < F.col("b.id"))
    common = F.size(F.array_intersect("a.items", "b.items"))
    pairs = a.join(b, [*same, close]).where(common * 100 >= (F.col("a.size") + F.col("b.size") - common) * percent)
    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
