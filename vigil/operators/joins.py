"""Join building blocks with explicit size checks and hot-key handling.

Three joins carry the quality rules: a value against the list of duplicated values
(uniqueness), a value against a lookup table (allowed values), and a record against the list
of failing identifiers (quarantine). Each right side is counted before it is broadcast, and
only broadcast when the count is within :class:`vigil.session.Tuning`; otherwise the join
shuffles, and adaptive execution splits the partitions that very common values swell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.values import col_of, quoted, value_text
from vigil.session import DEFAULT_TUNING, Tuning, materialize


def checked_broadcast(side: DataFrame, rows: int, tuning: Tuning = DEFAULT_TUNING) -> DataFrame:
    """Hint a broadcast only for a side within the limits of rows, already counted, and bytes."""
    if rows > tuning.broadcast_rows:
        return side
    size = side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(side) if int(str(size)) <= tuning.broadcast_bytes else side


def flag_duplicates(df: DataFrame, column: str, flag: str, tuning: Tuning = DEFAULT_TUNING) -> DataFrame:
    """Add boolean ``flag``: the row's non-NULL ``column`` value occurs in two or more rows.

    Plan: count rows per value (partial aggregation combines a hot value map-side), keep the
    values seen more than once and write them to shared storage. If that list is small it is
    broadcast and the table is never shuffled. Otherwise both sides are shuffled to a left
    join, in which adaptive execution splits the partitions that common values swell.
    """
    v = col_of(column)
    counts = (
        df.where(v.isNotNull())
        .groupBy(v.alias("__dup_value"))
        .agg(F.count(F.lit(1)).alias("__dup_rows"))
        .where(F.col("__dup_rows") > 1)
    )
    dups = materialize(counts, f"duplicates-{column}")
    n = dups.count()
    if n == 0:
        return df.withColumn(flag, F.lit(False))
    marks = dups.select("__dup_value", F.lit(True).alias("__dup_mark"))

    def attach(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = left.join(right, left[quoted(column)] == right["__dup_value"], "left")
        return joined.withColumn(flag, F.coalesce(F.col("__dup_mark"), F.lit(False))).drop(
            "__dup_value", "__dup_mark"
        )

    return attach(df, checked_broadcast(marks, n, tuning))


def lookup_keys(lookup: DataFrame, key: str) -> DataFrame:
    """The non-NULL keys of a lookup table; NULL keys never allow anything. Repeated keys
    stay: the existence join below does not multiply rows, so no de-duplication is needed."""
    return lookup.select(col_of(key).alias("__lookup_key")).where(F.col("__lookup_key").isNotNull())


def flag_missing(
    df: DataFrame,
    column: str | Column,
    keys: DataFrame,
    key_rows: int,
    flag: str,
    tuning: Tuning = DEFAULT_TUNING,
) -> DataFrame:
    """Add boolean ``flag``: the non-NULL value is equal to no key of the lookup.

    A left join with the distinct keys: broadcast when ``key_rows`` (the counted keys, repeats
    included) is within the limits, otherwise shuffled. Adaptive execution splits a common
    value's rows in a left join, which it does not do in an existence join.
    """
    value = df[quoted(column)] if isinstance(column, str) else column
    marks = keys.distinct().select("__lookup_key", F.lit(True).alias("__lookup_hit"))
    if not df.isStreaming and key_rows > tuning.broadcast_rows:
        marks = materialize(marks, "lookup-keys")
    joined = df.join(checked_broadcast(marks, key_rows, tuning), value == marks["__lookup_key"], "left")
    return joined.withColumn(flag, value.isNotNull() & F.col("__lookup_hit").isNull()).drop("__lookup_key", "__lookup_hit")


def drop_failing_records(
    df: DataFrame,
    record_id: str,
    bad_ids: DataFrame,
    tuning: Tuning = DEFAULT_TUNING,
    counts: tuple[bool, int] | None = None,
) -> DataFrame:
    """Keep the rows whose identifier, as text, is not NULL-safely among ``bad_ids``.

    ``bad_ids`` has one distinct text column ``__bad_id`` and should already be written to
    storage, as it is counted here (unless ``counts``, whether a NULL identifier failed and
    how many non-NULL identifiers did, are given). When more identifiers fail than may be broadcast, the
    anti join shuffles; adaptive execution splits a partition that a hot identifier swells.
    A NULL identifier counts as one record: if any failure carries a NULL identifier every
    row with a NULL identifier goes. NULLs are handled by that one flag, not
    by a join key, so rows with a NULL identifier never meet in one task.
    """
    if counts is None:
        row = bad_ids.agg(
            F.count_if(F.col("__bad_id").isNull()).alias("nulls"),
            F.count_if(F.col("__bad_id").isNotNull()).alias("ids"),
        ).first()
        counts = (row["nulls"] > 0, row["ids"])
    has_null, n = counts
    ids = bad_ids.where(F.col("__bad_id").isNotNull())
    present = df.where(col_of(record_id).isNotNull())
    if n > 0:
        ids = checked_broadcast(ids, n, tuning)
        present = present.join(ids, value_text(record_id, df.schema[record_id].dataType) == ids["__bad_id"], "left_anti")
    if has_null:
        return present
    return present.unionByName(df.where(col_of(record_id).isNull()))
