"""The smallest combinations of values whose rows nearly always fail.

A combination explains enough failures only if each of its values does. So rare values are
dropped first, rows that are then alike are counted together, and only what is left is combined.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.values import quoted
from vigil.session import materialize

CAUSES = "cause array<struct<field: string, value: string>>, matching_rows bigint, failing_rows bigint"


def _choices(fields: list[str]) -> Column:
    """Every way to choose one or more of the fields, as the array of field and value of each."""
    pair = {f: F.struct(F.lit(f).alias("field"), F.col(quoted(f))["value"].alias("value")) for f in fields}
    every = [F.when(~F.exists(F.array(*[F.col(quoted(f)) for f in chosen]), lambda x: x.isNull()), F.array(*[pair[f] for f in chosen])) for n in range(1, len(fields) + 1) for chosen in combinations(fields, n)]
    return F.array_compact(F.array(*every))


def failure_causes(rows: DataFrame, fields: list[str], failed: str, least_share: float = 0.9, least_part: float = 0.002) -> DataFrame:
    """Minimal combinations of one value for each of some ``fields`` that explain failures.

    ``failed`` is a boolean column. A combination is a cause if at least ``least_share`` of the
    rows that have all its values fail, if these are at least ``least_part`` of all failures,
    and if no part of it is a cause by itself. Values are compared as text, and NULL is one.
    Returns (cause, matching_rows, failing_rows) with the cause's values sorted by field; there
    is none without failures. At most ``1 / least_part`` values of a field are combined.
    """
    fields = sorted(fields)
    # A value is wrapped, so that a NULL value differs from a value that was dropped.
    wrapped = [F.struct(F.col(quoted(f)).cast("string").alias("value")).alias(f) for f in fields]
    alike = rows.select(*wrapped, F.col(quoted(failed)).alias("__failed")).groupBy(*map(quoted, fields)).agg(F.count(F.lit(1)).alias("__rows"), F.count_if("__failed").alias("__fails"))
    alike = materialize(alike, "alike-rows")
    total = alike.agg(F.sum("__fails")).first()[0] or 0
    if not total:
        return rows.sparkSession.createDataFrame([], CAUSES)
    enough = F.col("failing_rows") >= F.lit(Decimal(str(least_part))) * F.lit(total)
    each = alike.select(F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(quoted(f))["value"].alias("value")) for f in fields])).alias("v"), "__fails")
    common = each.groupBy("v").agg(F.sum("__fails").alias("failing_rows")).where(enough).select("v.field", "v.value")
    common = materialize(common, "common-values")
    for f in fields:
        values = common.where(F.col("field") == f).select(F.struct("value").alias("__value"), F.lit(True).alias("__common"))
        alike = alike.join(F.broadcast(values), F.col(quoted(f)).eqNullSafe(F.col("__value")), "left").withColumn(f, F.when(F.col("__common"), F.col(quoted(f)))).drop("__value", "__common")
    alike = alike.groupBy(*map(quoted, fields)).agg(F.sum("__rows").alias("__rows"), F.sum("__fails").alias("__fails"))
    counts = alike.select(F.explode(_choices(fields)).alias("cause"), "__rows", "__fails").groupBy("cause").agg(F.sum("__rows").alias("matching_rows"), F.sum("__fails").alias("failing_rows"))
    found = materialize(counts.where(enough & (F.col("failing_rows") >= F.lit(Decimal(str(least_share))) * F.col("matching_rows"))), "causes")
    # Drop what has a smaller cause in it: all parts of each one are looked up among the others.
    parts = F.expr("transform(sequence(1, shiftleft(1, size(cause)) - 2), chosen -> filter(cause, (x, i) -> (shiftright(chosen, i) & 1) = 1))")
    larger = found.where(F.size("cause") > 1).select(F.col("cause").alias("whole"), F.explode(parts).alias("cause")).join(found, "cause", "left_semi")
    return found.join(larger.select(F.col("whole").alias("cause")).distinct(), "cause", "left_anti")
