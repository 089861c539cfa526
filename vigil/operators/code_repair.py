"""Nearest allowed codes for values that are no allowed code.

Two texts are at most two edits apart only if taking up to two characters out of each can make
them equal. So values and codes meet where such shortened forms agree, and only those pairs are
compared, by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import materialize

MOST_EDITS = 2


def _shortened(text: Column) -> Column:
    """``text`` without each one of its characters."""
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), without)).otherwise(F.array().cast("array<string>"))


def _forms(text: Column) -> Column:
    """``text`` and all it becomes by taking out one or two characters."""
    once = _shortened(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _shortened))))


def nearest_codes(values: DataFrame, codes: DataFrame) -> DataFrame:
    """Each of ``values`` with the codes at its smallest distance, if that is two edits or fewer.

    ``values`` has distinct texts ``value``, ``codes`` distinct texts ``code``; neither has NULL.
    Letter case does not count, everything else does. A value has a row for each code that ties
    for the smallest distance: (value, code, distance).
    """
    longest = codes.agg(F.max(F.length(F.upper("code")))).first()[0]
    if longest is None:
        longest = -MOST_EDITS - 1
    # A much longer value has no code near it, and very many forms.
    wanted = values.withColumn("upper_value", F.upper("value")).where(F.length("upper_value") <= longest + MOST_EDITS)
    known = codes.withColumn("upper_code", F.upper("code"))
    met = wanted.withColumn("form", F.explode(_forms(F.col("upper_value")))).join(known.withColumn("form", F.explode(_forms(F.col("upper_code")))), "form")
    near = met.select("value", "code", "upper_value", "upper_code").distinct().withColumn("distance", F.levenshtein("upper_value", "upper_code", MOST_EDITS))
    best = Window.partitionBy("value")
    return near.where(F.col("distance") >= 0).withColumn("least", F.min("distance").over(best)).where(F.col("distance") == F.col("least")).select("value", "code", "distance")
