"""A Merkle tree over a table: one root that every row can be proved to belong to.

Every row is a leaf. The leaves of a part (a source, say) make a tree, and the tops of the
parts make another, whose top is the root. Three consecutive nodes make one of the next level.

Only every fourth level is stored. A proof needs the nodes between as well: the stored nodes
below one stored node hold all it takes to make those again, so each such group makes them when
proofs are drawn, gives its leaves their siblings, and forgets them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.joins import checked_broadcast
from vigil.session import materialize

#: Nodes that make one node of the next level.
RUN = 3
#: Levels from one stored level to the next.
STRIDE = 4
#: Stored nodes below one node of the next stored level, at most.
_WIDTH = RUN**STRIDE

_PATH = "array<struct<before: string, after: string>>"


def digest(*values: str | Column) -> Column:
    """SHA-256, in lower-case hex, of values that are kept apart by their lengths.

    Each value counts as its number of UTF-8 bytes, a colon and its text; null as ``-``.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def siblings_digest(proof: str | Column) -> Column:
    """One SHA-256 for all siblings in a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``: the tree's root only for the leaf it was drawn for."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _placed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (part, key, digest, row) with each one's place ``n`` in its part and the part's ``size``.

    The sort runs over the whole cluster, so a large part fills many tasks. A part's place is
    found from one row for each task that it reaches into.
    """
    kept = materialize(nodes.withColumn("tie", F.monotonically_increasing_id()), "leaves")
    keys = [F.col(c).asc_nulls_first() for c in ("part", "key", "digest", "tie")]
    ordered = kept.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("key", "tie")
    ordered = materialize(ordered.select("*", F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("task")), "leaves-in-order")
    stretches = ordered.groupBy("part", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    part = Window.partitionBy("part")
    before = F.coalesce(F.sum("rows").over(part.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = stretches.select(F.col("part").alias("_part"), F.col("task").alias("_task"), (before - F.col("first")).alias("shift"), F.sum("rows").over(part).alias("size"))
    stretches = materialize(stretches, "stretches")
    same = F.col("part").eqNullSafe(F.col("_part")) & (F.col("task") == F.col("_task"))
    return ordered.join(checked_broadcast(stretches, stretches.count()), same).select("part", (F.col("at") + F.col("shift")).alias("n"), "size", "digest", "row")


def _next_level(nodes: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(RUN)), lambda at: F.sha2(F.array_join(F.slice(nodes, at, F.lit(RUN)), ""), 256))


def _between(nodes: DataFrame, *kept: str) -> DataFrame:
    """Groups of stored nodes with the levels between them and the next stored node: ``level0`` to ``level4``.

    A part that has come down to one node stays as it is.
    """
    group = F.floor(F.col("n") / _WIDTH).alias("group")
    out = nodes.groupBy("part", "size", group).agg(F.array_sort(F.collect_list(F.struct("n", "digest", *kept))).alias("nodes")).withColumn("level0", F.col("nodes.digest"))
    for i in range(STRIDE):
        below = F.col(f"level{i}")
        out = out.withColumn(f"level{i + 1}", F.when(F.col("size") > RUN**i, _next_level(below)).otherwise(below))
    return out


def _stored(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels above the leaves; the last has one node for each part."""
    size, levels, below = leaves.agg(F.max("size")).first()[0] or 0, [], leaves
    while size > 1 or not levels:
        above = _between(below).select("part", F.col("group").alias("n"), F.ceil(F.col("size") / _WIDTH).alias("size"), F.element_at(f"level{STRIDE}", 1).alias("digest"))
        below = materialize(above, "level")
        levels.append(below)
        size = -(-size // _WIDTH)
    return levels


def _siblings(n: Column) -> Column:
    """The siblings of node ``n`` on each level of its group, as text before and after it."""
    steps = []
    for i in range(STRIDE):
        at = F.floor((n % _WIDTH) / RUN**i).cast("int")
        first = at - at % RUN
        before, after = F.slice(F.col(f"level{i}"), first + 1, at - first), F.slice(F.col(f"level{i}"), at + 2, first + RUN - 1 - at)
        steps.append(F.when(F.col("size") > RUN**i, F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))))
    return F.array_compact(F.array(*steps))


def _drawn(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Each leaf's ``row`` with its proof, from ``tops`` (part, top, root, proof) downwards."""
    above = tops.withColumn("n", F.lit(0).cast("bigint"))
    for nodes in [*levels[-2::-1], leaves]:
        kept = ["row"] if nodes is leaves else []
        above = above.select(F.col("part").alias("_part"), F.col("n").alias("_n"), "top", "root", F.col("proof").alias("_proof"))
        groups = _between(nodes, *kept).join(above, F.col("part").eqNullSafe(F.col("_part")) & (F.col("group") == F.col("_n")))
        each = F.transform("nodes", lambda x: F.struct(x["n"].alias("n"), *[x[c].alias(c) for c in kept], _siblings(x["n"]).alias("steps")))
        above = groups.select("part", "top", "root", "_proof", F.explode(each).alias("node")).select("part", "top", "root", "node.n", *[f"node.{c}" for c in kept], F.concat("node.steps", "_proof").alias("proof"))
    return above


def with_proofs(rows: DataFrame, part: str, order: str, leaf: str) -> DataFrame:
    """Build the tree of ``rows`` and add to each row ``subroot``, ``root`` and ``proof``.

    ``leaf`` is a column of digests (see :func:`digest`). Leaves ascend by ``order`` within their
    ``part``, and by digest where they agree in that; equal rows are leaves of their own. Parts
    ascend by their bytes, with null first. ``subroot`` is the top of the part's tree, ``root``
    that of all. ``proof`` holds, from the leaf's level up, the siblings ``before`` and ``after``
    the node on the way to the root; :func:`fold` follows it. A tree of one leaf is that leaf.
    Columns that ``rows`` already has under these names are replaced; an empty table stays empty.
    Rows are shuffled whole, so select only the columns that are needed beside the digest.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "proof")]).alias("row")
    leaves = _placed(rows.select(F.col(part).alias("part"), F.col(order).alias("key"), F.col(leaf).alias("digest"), row))
    levels = _stored(leaves)
    subroots = _placed(levels[-1].select(F.lit(0).alias("part"), F.col("part").alias("key"), "digest", F.struct("part", "digest").alias("row")))
    upper = _stored(subroots)
    root = upper[-1].select("part", F.col("digest").alias("top"), F.col("digest").alias("root"), F.array().cast(_PATH).alias("proof"))
    tops = materialize(_drawn(subroots, upper, root).select("row.part", F.col("row.digest").alias("top"), "root", "proof"), "subroots")
    return _drawn(leaves, levels, tops).select("row.*", F.col("top").alias("subroot"), "root", "proof")
