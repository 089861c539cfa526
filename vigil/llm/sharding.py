"""Shards of bounded size by extendible hashing.

A document's place is given by the bits of its hash. A bucket is a prefix of those bits; only
a bucket over the byte limit splits on one more bit, so each document ends in the shortest
prefix whose documents fit. The directory holds one entry for each prefix of a fixed depth that
occurs, naming how many of its bits make the bucket. Prefixes still too large at that depth get
a deeper directory of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.values import quoted
from vigil.llm.columns import free_name
from vigil.session import materialize

#: Directory entries for each shard that is needed at least, as a power of two.
SPARE_BITS = 6
_HASH_BITS = 64


def _directory(rows: DataFrame, shallow: int, deep: int, limit: int) -> DataFrame:
    """For each prefix of ``deep`` bits, the bits of its bucket; null if even the whole prefix is too large."""
    cells = rows.groupBy(F.substring("bits", 1, deep).alias("entry")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(shallow), F.lit(deep)))).withColumn("bucket", F.expr("substring(entry, 1, depth)"))
    fitting = prefixes.groupBy("depth", "bucket").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).filter((F.col("bytes") <= limit) | (F.col("rows") == 1))
    found = prefixes.select("entry", "depth", "bucket").join(fitting.select("depth", "bucket", F.lit(True).alias("fits")), ["depth", "bucket"], "left")
    return found.groupBy("entry").agg(F.min(F.when(F.col("fits"), F.col("depth"))).alias("depth"))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their number ``n`` among those of equal ``bits``, from 0.

    Rows are numbered where they are written, and only one count for each task and value is
    added up, so many equal rows never meet in one task.
    """
    rows = materialize(rows.withColumn("at", F.monotonically_increasing_id()), "repeated-rows").withColumn("task", F.shiftright("at", 33))
    rows = rows.withColumn("n", F.row_number().over(Window.partitionBy("bits", "task").orderBy("at")) - 1)
    counts = rows.groupBy("bits", "task").agg(F.count(F.lit(1)).alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("bits").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(counts.select("bits", "task", before.alias("before")), ["bits", "task"]).withColumn("n", F.col("n") + F.col("before"))


def assign_shards(docs: DataFrame, id_column: str, text_column: str, limit: int, shard: str = "shard") -> DataFrame:
    """``docs`` with the name of each row's shard in column ``shard``.

    A shard's texts have at most ``limit`` bytes of UTF-8 together, unless it is a single row
    that is larger by itself. Rows that agree in id and text have the same bits; if they are too
    large together, they are dealt out to shards by their number. Null texts count as empty, null ids as any other id. A
    shard's name is ``s`` followed by its prefix of hash bits, and by the part if equal rows fill
    several. A column ``shard`` of ``docs`` is
    replaced.
    """
    # Each hash fills a constant for null, so that rows without id or text have a place too.
    bits: Column = F.lpad(F.bin(F.xxhash64(F.col(id_column), F.col(text_column))), _HASH_BITS, "0")
    rows = materialize(docs.select(bits.alias("bits"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("bigint").alias("bytes")), "sizes")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    shallow, deep = 0, min(_HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    place = free_name(docs, "place")
    out, depth, depths = docs.withColumn(place, bits), F.lit(None).cast("int"), []
    while True:
        directory = materialize(_directory(rows, shallow, deep, limit), "directory")
        entry, found = free_name(docs, f"entry{deep}"), free_name(docs, f"depth{deep}")
        out = out.withColumn(entry, F.substring(place, 1, deep)).join(directory.select(F.col("entry").alias(entry), F.col("depth").alias(found)), entry, "left").drop(entry)
        depth = F.coalesce(depth, F.col(found))
        depths.append(found)
        large = directory.filter(F.col("depth").isNull()).select("entry")
        if deep == _HASH_BITS or large.isEmpty():
            break
        rows = materialize(rows.withColumn("entry", F.substring("bits", 1, deep)).join(large, "entry", "left_semi").select("bits", "bytes"), "sizes")
        shallow, deep = deep + 1, min(_HASH_BITS, deep + SPARE_BITS)
    name = F.concat(F.lit("s"), F.col(place).substr(F.lit(1), F.coalesce(depth, F.lit(_HASH_BITS))))
    named = out.withColumn(shard, name)
    columns = [c for c in named.columns if c not in (place, *depths)]
    if large.isEmpty():
        return named.select(*map(quoted, columns))
    # Equal rows that are too large together: as many to a shard as fit.
    apart = named.filter(depth.isNull()).select(F.struct(*map(quoted, columns)).alias("row"), F.col(place).alias("bits"), F.greatest(F.octet_length(text_column), F.lit(1)).alias("bytes"))
    part = F.floor(F.col("n") / F.greatest(F.floor(F.lit(limit) / F.col("bytes")), F.lit(1)))
    dealt = _numbered(apart).select(F.col("row").withField(quoted(shard), F.concat(F.lit("s"), "bits", F.lit("-"), part)).alias("row"))
    return named.filter(depth.isNotNull()).select(*map(quoted, columns)).unionByName(dealt.select("row.*"))
