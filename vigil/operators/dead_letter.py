"""Dead letter: one row per input row per failed check, for every source of a run.

``validate`` turns failure conditions into dead-letter rows: each row is exploded into one
entry per failed check. The projection is built-in expressions only, so it stays in
whole-stage codegen, and all row-local rules of a source share one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import values as V
from vigil.operators.checks import Check, checks_from_mapping, flag_failures
from vigil.session import DEFAULT_TUNING, RunContext, Tuning

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("field_value", T.StringType()),
        T.StructField("record_identifier_name", T.StringType()),
        T.StructField("record_identifier_value", T.StringType()),
        T.StructField("run_time", T.TimestampType()),
    ]
)
DEAD_LETTER_COLUMNS = [f.name for f in DEAD_LETTER_SCHEMA.fields]


def empty_dead_letter(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DEAD_LETTER_SCHEMA)


def _needed_columns(df: DataFrame, record_id: str, checks: list[Check]) -> list[str]:
    """Columns the checks read; a custom predicate may read any column, so it keeps all."""
    if any(c.rule.kind == "custom" for c in checks):
        return df.columns
    wanted = {record_id} | {c.source_column for c in checks} | {c.reported_column for c in checks}
    return [c for c in df.columns if c in wanted]


def violations_from_flags(
    flagged: DataFrame,
    conditions: list[Column],
    checks: list[Check],
    source_name: str,
    record_id: str,
    ctx: RunContext,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Dead-letter rows from a frame and one failure condition per check.

    ``carry`` names columns of the frame to keep beside the dead-letter columns, such as a
    business date to aggregate violations by.

    Each row becomes an array with one entry per check (NULL where it passes), which is
    exploded and filtered; the explode and the filter stay in the scan's codegen stage.
    """
    if not checks:
        return empty_dead_letter(flagged.sparkSession)
    dtypes = {f.name: f.dataType for f in flagged.schema.fields}
    entries = []
    for check, failed in zip(checks, conditions):
        reported = check.reported_column
        value = V.value_text(V.col_of(reported), dtypes.get(reported, T.StringType()))
        entries.append(
            F.when(
                failed,
                F.struct(
                    F.lit(check.check_type).alias("check_type"),
                    F.lit(check.rule.details).alias("details"),
                    F.lit(check.field).alias("field_name"),
                    value.alias("field_value"),
                ),
            )
        )
    rid = V.value_text(V.col_of(record_id), dtypes[record_id])
    exploded = (
        flagged.select(rid.alias("record_identifier_value"), *carry, F.explode(F.array(*entries)).alias("v"))
        .where(F.col("v").isNotNull())
    )
    return exploded.select(
        F.lit(ctx.run_id).alias("run_id"),
        F.col("v.check_type").alias("check_type"),
        F.col("v.details").alias("details"),
        F.lit(source_name).alias("source_name"),
        F.col("v.field_name").alias("field_name"),
        F.col("v.field_value").alias("field_value"),
        F.lit(record_id).alias("record_identifier_name"),
        F.col("record_identifier_value"),
        ctx.run_time_col().alias("run_time"),
        *carry,
    )


def validate(
    df: DataFrame,
    source_name: str,
    record_id: str,
    ctx: RunContext,
    mapping=None,
    checks: list[Check] | None = None,
    lookups=None,
    date_formats=None,
    tuning: Tuning = DEFAULT_TUNING,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """All violations of one source: the rules of every mapped column plus extra checks.

    ``mapping`` gives each column zero or more semantic types; a blank or unknown type adds no
    check. ``checks`` adds hand-written or edited checks. Lookup tables that a rule needs must
    be in ``lookups`` (name to DataFrame) or the call fails before any work.
    """
    if not source_name or not record_id:
        raise ValueError("a source name and a record identifier are required")
    if record_id not in df.columns:
        raise ValueError(f"record identifier {record_id!r} is not a column of {source_name}")
    all_checks = checks_from_mapping(mapping, date_formats) + list(checks or [])
    if not all_checks:
        return empty_dead_letter(df.sparkSession)
    needed = _needed_columns(df, record_id, all_checks)
    pruned = df.select(*map(V.quoted, dict.fromkeys([*needed, *carry])))
    flagged, conditions = flag_failures(pruned, all_checks, ctx, lookups, tuning)
    return violations_from_flags(flagged, conditions, all_checks, source_name, record_id, ctx, tuple(carry))


def failing_rows(
    df: DataFrame,
    ctx: RunContext,
    mapping=None,
    checks: list[Check] | None = None,
    lookups=None,
    date_formats=None,
    tuning: Tuning = DEFAULT_TUNING,
) -> DataFrame:
    """The rows of ``df`` that fail any check of :func:`validate`, once each and with all columns."""
    all_checks = checks_from_mapping(mapping, date_formats) + list(checks or [])
    flagged, conditions = flag_failures(df, all_checks, ctx, lookups, tuning)
    return flagged.where(reduce(Column.__or__, conditions, F.lit(False))).select(*map(V.quoted, df.columns))


def violations_from_query(
    failing: DataFrame,
    field: str,
    check_type: str,
    details: str,
    source_name: str,
    record_id: str,
    ctx: RunContext,
) -> DataFrame:
    """Dead-letter rows from the result of a check written as a whole query.

    ``failing`` has a row for each violation, with at least the columns ``record_id`` and ``field``.
    """
    missing = [c for c in (record_id, field) if c not in failing.columns]
    if missing:
        raise ValueError(f"the check on {field!r} of {source_name} does not return {', '.join(missing)}")
    text = {c: V.value_text(V.col_of(c), failing.schema[c].dataType) for c in (record_id, field)}
    return failing.select(
        F.lit(ctx.run_id).alias("run_id"),
        F.lit(check_type).alias("check_type"),
        F.lit(details).alias("details"),
        F.lit(source_name).alias("source_name"),
        F.lit(field).alias("field_name"),
        text[field].alias("field_value"),
        F.lit(record_id).alias("record_identifier_name"),
        text[record_id].alias("record_identifier_value"),
        ctx.run_time_col().alias("run_time"),
    )


def dead_letter(*frames: DataFrame) -> DataFrame:
    """UNION ALL of violation frames, in the fixed dead-letter schema."""
    frames = [f.select(*DEAD_LETTER_COLUMNS) for f in frames if f is not None]
    if not frames:
        raise ValueError("dead_letter needs at least one frame; use empty_dead_letter for none")
    return reduce(lambda a, b: a.unionByName(b), frames)
