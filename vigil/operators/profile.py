"""Column profiling over whole tables: logical types, semantic-type suggestions, sketches.

Each profile is one aggregation pass over the table: every column contributes a few
counters to a single ``agg``, the tiny one-row result is exploded into one row per column,
and nothing but those per-column summaries is ever brought to the driver.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.values import col_of, quoted
from vigil.operators.checks import LookupTables, as_lookup_tables, checks_for, flag_failures
from vigil.operators.rules import SEMANTIC_TYPES, TYPE_SYNONYMS
from vigil.session import DEFAULT_TUNING, RunContext, Tuning

# Shapes of text values, checked after trimming spaces.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
FLOAT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Below this pass rate no semantic type is suggested.
MIN_PASS_RATE = 0.2
VALUE_ROWS = "__value_rows"


def as_text(df: DataFrame, column: str) -> Column:
    """The value as the text a file export would hold: digits for numbers, timestamps with
    microseconds, strings unchanged."""
    dtype = df.schema[column].dataType.simpleString()
    c = col_of(column)
    if dtype.startswith("timestamp"):
        return F.date_format(c, TIMESTAMP_TEXT_FORMAT)
    return c if dtype == "string" else c.cast("string")


def infer_column_types(df: DataFrame, source_name: str) -> DataFrame:
    """The narrowest logical type all values of each column fit: integer, float, boolean or
    text. Missing values (NULL, or empty after trimming spaces) are ignored; a column with no
    other value is float."""
    aggs = []
    for i, column in enumerate(df.columns):
        t = F.trim(as_text(df, column))
        present = t.isNotNull() & (t != "")
        aggs += [
            F.count_if(present).alias(f"p{i}"),
            F.count_if(present & ~t.rlike(INTEGER_TEXT)).alias(f"i{i}"),
            F.count_if(present & ~t.rlike(FLOAT_TEXT)).alias(f"f{i}"),
            F.count_if(present & ~F.lower(t).isin("true", "false")).alias(f"b{i}"),
        ]
    totals = df.agg(*aggs)
    entries = []
    for i, column in enumerate(df.columns):
        dtype = (
            F.when(F.col(f"p{i}") == 0, "float")
            .when(F.col(f"i{i}") == 0, "integer")
            .when(F.col(f"f{i}") == 0, "float")
            .when(F.col(f"b{i}") == 0, "boolean")
            .otherwise("text")
        )
        entries.append(F.struct(F.lit(column).alias("field"), dtype.alias("dtype")))
    return totals.select(F.explode(F.array(*entries)).alias("s")).select(
        F.lit(source_name).alias("source_name"), "s.field", "s.dtype"
    )


def name_tokens(column: str) -> set[str]:
    return {t for t in re.split(r"[^a-z0-9]+", column.lower()) if t}


def candidate_types(column: str, known: set[str] | None = None) -> list[str]:
    """Semantic types a column name suggests: all words of the type's name are tokens of the
    column name, or a token is a synonym of the type. Lookup types need their table."""
    tokens = name_tokens(column)
    out = set()
    for type_name, rules in SEMANTIC_TYPES.items():
        if known is not None and any(r.kind == "in_lookup" and r.args[0].table not in known for r in rules):
            continue
        words = set(type_name.lower().split())
        if words <= tokens:
            out.add(type_name)
    for token in tokens:
        if token in TYPE_SYNONYMS:
            out.add(TYPE_SYNONYMS[token])
    return sorted(out)


def _pass_rates(df: DataFrame, pairs: list[tuple[str, str]], ctx: RunContext, lookups: LookupTables, tuning: Tuning) -> DataFrame | None:
    """The negated share of non-NULL values that pass each (column, type), from one pass: (user_field, neg_rate, type).

    A frame with the column ``VALUE_ROWS`` has one row for each value and says there how many rows have it.
    """
    if not pairs:
        return None
    rows = F.col(VALUE_ROWS) if VALUE_ROWS in df.columns else F.lit(1)
    checks, owners = [], []
    for idx, (column, type_name) in enumerate(pairs):
        for check in checks_for(column, type_name):
            if check.rule.kind not in ("not_null", "unique"):
                checks.append(check)
                owners.append(idx)
    used = dict.fromkeys([*(c for c, _ in pairs), *(c for c in df.columns if c == VALUE_ROWS)])
    flagged, conditions = flag_failures(df.select(*map(quoted, used)), checks, ctx, lookups, tuning)
    fails: dict[int, list[Column]] = {}
    for idx, cond in zip(owners, conditions):
        fails.setdefault(idx, []).append(cond)
    aggs = []
    for idx, (column, type_name) in enumerate(pairs):
        present = col_of(column).isNotNull()
        repeated = [rows > 1] if any(c.rule.kind == "unique" for c in checks_for(column, type_name)) else []
        failed = reduce(lambda a, b: a | b, [*fails.get(idx, []), *repeated], F.lit(False))
        aggs += [F.sum(F.when(present, rows)).alias(f"n{idx}"), F.sum(F.when(present & ~failed, rows).otherwise(0)).alias(f"ok{idx}")]
    entries = []
    for idx, (column, type_name) in enumerate(pairs):
        rate = F.when(F.col(f"n{idx}") > 0, F.col(f"ok{idx}") / F.col(f"n{idx}")).otherwise(F.lit(0.0))
        entries.append(F.struct(F.lit(column).alias("user_field"), (-rate).alias("neg_rate"), F.lit(type_name).alias("type")))
    return flagged.agg(*aggs).select(F.explode(F.array(*entries)).alias("s")).select("s.*")


def suggest_semantic_types(
    df: DataFrame,
    source_name: str,
    ctx: RunContext,
    lookups=None,
    overrides: dict[str, str] | None = None,
    tuning: Tuning = DEFAULT_TUNING,
) -> DataFrame:
    """One suggested semantic type per column, or '' when none fits.

    Candidates come from the column name; each is scored by the share of non-NULL values that
    pass the type's rules other than completeness (uniqueness and lookups included). Columns
    whose values may have to be unique are counted by value, so no row is joined with the
    list of repeated values; all others take one pass together. The best rate wins, ties go to the alphabetically first type, and a best rate
    below 0.2 suggests nothing. ``overrides`` replace the suggestion of the columns they name.
    """
    lookups = as_lookup_tables(lookups)
    known = lookups.names()
    pairs = [(c, t) for c in df.columns for t in candidate_types(c, known)]
    repeats_matter = {c for c, t in pairs if any(check.rule.kind == "unique" for check in checks_for(c, t))}
    scored = [_pass_rates(df, [p for p in pairs if p[0] not in repeats_matter], ctx, lookups, tuning)]
    for column in df.columns:
        if column in repeats_matter:
            values = df.where(col_of(column).isNotNull()).groupBy(col_of(column).alias(column)).agg(F.count(F.lit(1)).alias(VALUE_ROWS))
            scored.append(_pass_rates(values, [p for p in pairs if p[0] == column], ctx, lookups, tuning))
    none = F.explode(F.array(*[F.struct(F.lit(c).alias("user_field"), F.lit(1.0).alias("neg_rate"), F.lit("").alias("type")) for c in df.columns]))
    scored.append(df.sparkSession.range(1).select(none.alias("s")).select("s.*"))
    scored = reduce(DataFrame.unionByName, [s for s in scored if s is not None])
    best = scored.groupBy("user_field").agg(F.min(F.struct("neg_rate", "type")).alias("best"))
    mapped = F.when(-F.col("best.neg_rate") >= MIN_PASS_RATE, F.col("best.type")).otherwise(F.lit(""))
    for column, type_name in (overrides or {}).items():
        mapped = F.when(F.col("user_field") == column, F.lit(type_name or "")).otherwise(mapped)
    return best.select(F.lit(source_name).alias("source_name"), "user_field", mapped.alias("mapped_field"))


def approx_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row and NULL counts and a HyperLogLog++ estimate of distinct non-NULL values per
    column (relative standard deviation ``rsd``)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, column in enumerate(df.columns):
        aggs += [
            F.count_if(col_of(column).isNull()).alias(f"n{i}"),
            F.approx_count_distinct(col_of(column), rsd).alias(f"d{i}"),
        ]
    totals = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("field"), F.col(f"n{i}").alias("nulls"), F.col(f"d{i}").alias("distinct_estimate"))
        for i, c in enumerate(df.columns)
    ]
    return totals.select(F.col("__rows"), F.explode(F.array(*entries)).alias("s")).select(
        "s.field",
        F.col("__rows").cast("bigint").alias("rows"),
        F.col("s.nulls").cast("bigint").alias("nulls"),
        F.col("s.distinct_estimate").cast("double").alias("distinct_estimate"),
    )


def mapping_from_suggestions(suggestions: DataFrame) -> dict[str, dict[str, str]]:
    """Collect suggestions (one small row per column) into ``{source: {column: type}}``."""
    out: dict[str, dict[str, str]] = {}
    for row in suggestions.where(F.col("mapped_field") != "").collect():
        out.setdefault(row["source_name"], {})[row["user_field"]] = row["mapped_field"]
    return out
