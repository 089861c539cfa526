"""Quarantine: hold back every record of a source that has a violation in that source.

A record is everything that shares an identifier: when one row with identifier ``x`` fails,
all rows with ``x`` are held back, passing ones included. Identifiers compare NULL-safely as
text, so the NULL identifier is one record. Violations of other sources remove nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.values import col_of, value_text
from vigil.operators.joins import checked_broadcast, drop_failing_records
from vigil.session import DEFAULT_TUNING, Tuning, materialize, materialize_counted


def distinct_failing(dead_letter: DataFrame, source_name: str) -> DataFrame:
    """Distinct identifiers (as text, NULL included) with a violation in ``source_name``."""
    return (
        dead_letter.where(F.col("source_name") == F.lit(source_name))
        .select(F.col("record_identifier_value").alias("__bad_id"))
        .distinct()
    )


def failing_identifiers(dead_letter: DataFrame, source_name: str) -> DataFrame:
    """The distinct failing identifiers, written once to shared storage because the quarantine
    both counts and joins them."""
    return materialize(distinct_failing(dead_letter, source_name), f"failing-ids-{source_name}")


def quarantine_sources(
    sources: dict[str, tuple[DataFrame, str]],
    dead_letter: DataFrame,
    tuning: Tuning = DEFAULT_TUNING,
) -> dict[str, DataFrame]:
    """Quarantine several sources of one run: ``{name: (frame, record_id)}`` to clean frames.

    The failing identifiers of all sources come from one pass over the dead letter, written
    once and counted per source as they are written.
    """
    if not sources:
        return {}
    counts = {}
    for i, name in enumerate(sources):
        mine = F.col("source_name") == name
        counts[f"nulls{i}"] = F.count_if(mine & F.col("__bad_id").isNull())
        counts[f"ids{i}"] = F.count_if(mine & F.col("__bad_id").isNotNull())
    ids, found = materialize_counted(
        dead_letter.where(F.col("source_name").isin(list(sources)))
        .select("source_name", F.col("record_identifier_value").alias("__bad_id"))
        .distinct(),
        "failing-ids",
        **counts,
    )
    out = {}
    for i, (name, (df, record_id)) in enumerate(sources.items()):
        mine = ids.where(F.col("source_name") == name).select("__bad_id")
        out[name] = drop_failing_records(df, record_id, mine, tuning, (found[f"nulls{i}"] > 0, found[f"ids{i}"]))
    return out


def quarantine(
    df: DataFrame,
    dead_letter: DataFrame,
    source_name: str,
    record_id: str,
    tuning: Tuning = DEFAULT_TUNING,
) -> DataFrame:
    """The rows of ``df`` whose identifier has no violation of ``source_name``; all columns kept."""
    return drop_failing_records(df, record_id, failing_identifiers(dead_letter, source_name), tuning)


def held_back(
    df: DataFrame,
    dead_letter: DataFrame,
    source_name: str,
    record_id: str,
    tuning: Tuning = DEFAULT_TUNING,
) -> DataFrame:
    """The complement of :func:`quarantine`: rows removed because their record failed."""
    bad = failing_identifiers(dead_letter, source_name)
    counts = bad.agg(
        F.count_if(F.col("__bad_id").isNull()).alias("nulls"),
        F.count_if(F.col("__bad_id").isNotNull()).alias("ids"),
    ).first()
    has_null = counts["nulls"] > 0
    ids = checked_broadcast(bad.where(F.col("__bad_id").isNotNull()), counts["ids"], tuning)
    present = df.where(col_of(record_id).isNotNull())
    removed = present.join(ids, value_text(record_id, df.schema[record_id].dataType) == ids["__bad_id"], "left_semi")
    if has_null:
        removed = removed.unionByName(df.where(col_of(record_id).isNull()))
    return removed


def failing_records(df: DataFrame, failing: DataFrame, record_id: str, tuning: Tuning = DEFAULT_TUNING) -> DataFrame:
    """The rows of :func:`held_back`, from those rows of ``df`` that fail themselves (``failing``, already written).

    Only identifiers are shuffled. The rows of records that fail in part are read from ``df``;
    such records are few, as most have one row.
    """
    rid = value_text(record_id, df.schema[record_id].dataType)
    rows = df.select(rid.alias("__id"), F.lit(1).alias("__passing")).unionByName(failing.select(rid.alias("__id"), F.lit(-1).alias("__passing")))
    partly = rows.groupBy("__id").agg(F.sum("__passing").alias("__passing"), F.min("__passing").alias("__least"))
    partly = materialize(partly.where((F.col("__passing") > 0) & (F.col("__least") < 0)).select("__id"), "partly-failing")
    ids = checked_broadcast(partly, partly.count(), tuning)
    same = rid.eqNullSafe(F.col("__id"))
    return failing.join(ids, same, "left_anti").unionByName(materialize(df.join(ids, same, "left_semi"), "partly-failing-rows"))


def released(df: DataFrame, dead_letter: DataFrame, source_name: str, record_id: str, tuning: Tuning = DEFAULT_TUNING) -> DataFrame:
    """The rows of :func:`quarantine`, for a source of which few records pass.

    The identifiers that pass are found first and are joined with the rows, which are not
    shuffled while that list is small.
    """
    rid = value_text(record_id, df.schema[record_id].dataType)
    ids = quarantine(df.select(rid.alias("__id")).distinct(), dead_letter, source_name, "__id", tuning)
    ids = materialize(ids, "passing-ids")
    return df.join(checked_broadcast(ids, ids.count(), tuning), rid.eqNullSafe(F.col("__id")), "left_semi")
