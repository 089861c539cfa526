"""Checks: rules bound to columns, evaluated as failure flags on a DataFrame.

``flag_failures`` adds one boolean column per check, True where the row fails it. Row-local
checks become plain Column expressions evaluated in a single projection, so any number of
them costs one scan. Uniqueness adds one aggregation per distinct checked column and lookup
checks one join per lookup; both are built in :mod:`vigil.operators.joins`.

A NULL value fails only the completeness check. Number and date rules read text strictly:
a non-NULL value that does not parse fails the rule (see :mod:`vigil.functions.values`).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import values as V
from vigil.operators import joins
from vigil.operators.rules import (
    COMPLETENESS,
    UNIQUENESS,
    VALIDITY,
    TIMELINESS,
    Lookup,
    Rule,
    rules_for,
)
from vigil.session import DEFAULT_TUNING, RunContext, Tuning


@dataclass(frozen=True)
class Check:
    """A rule applied to one column.

    ``field`` is the name reported in dead-letter rows; ``column`` is the column of the frame
    that holds the value (they differ for nested fields such as ``lines.unit_price`` checked
    on an exploded frame). ``value_column`` names what a custom check reports as its value.
    """

    field: str
    rule: Rule
    column: str | None = None
    value_column: str | None = None
    date_format: str | None = None

    @property
    def source_column(self) -> str:
        return self.column or self.field

    @property
    def reported_column(self) -> str:
        return self.value_column or self.source_column

    @property
    def check_type(self) -> str:
        return self.rule.check_type


# Constructors for each kind of check; ``details`` overrides the message.


def not_null(column: str, details: str | None = None) -> Check:
    return Check(column, Rule("not_null", COMPLETENESS, details or f"{column} is missing"))


def unique(column: str, details: str | None = None) -> Check:
    return Check(column, Rule("unique", UNIQUENESS, details or f"{column} occurs in more than one row"))


def contains(column: str, text: str, details: str | None = None) -> Check:
    return Check(column, Rule("contains", VALIDITY, details or f"{column} does not contain {text!r}", (text,)))


def min_length(column: str, n: int, details: str | None = None) -> Check:
    return Check(column, Rule("min_length", VALIDITY, details or f"{column} has fewer than {n} characters", (n,)))


def exact_length(column: str, n: int, details: str | None = None) -> Check:
    return Check(column, Rule("exact_length", VALIDITY, details or f"{column} does not have exactly {n} characters", (n,)))


def pattern(column: str, regex: str, details: str | None = None) -> Check:
    return Check(column, Rule("pattern", VALIDITY, details or f"{column} does not match {regex}", (regex,)))


def positive(column: str, details: str | None = None) -> Check:
    return Check(column, Rule("positive", VALIDITY, details or f"{column} is not a number above 0"))


def at_least(column: str, low, details: str | None = None) -> Check:
    return Check(column, Rule("at_least", VALIDITY, details or f"{column} is not a number of {low} or more", (low,)))


def between(column: str, low, high, details: str | None = None) -> Check:
    return Check(
        column, Rule("between", VALIDITY, details or f"{column} is not a number from {low} to {high}", (low, high))
    )


def not_future(column: str, date_format: str | None = None, details: str | None = None) -> Check:
    return Check(
        column,
        Rule("not_future", VALIDITY, details or f"{column} is not a valid date on or before the as-of date"),
        date_format=date_format,
    )


def recent(column: str, months: int = 12, date_format: str | None = None, details: str | None = None) -> Check:
    return Check(
        column,
        Rule("recent", TIMELINESS, details or f"{column} is not a valid date within {months} months of the as-of date", (months,)),
        date_format=date_format,
    )


def in_lookup(column: str, table: str, key: str, details: str | None = None) -> Check:
    return Check(
        column,
        Rule("in_lookup", VALIDITY, details or f"{column} is not in {table}.{key}", (Lookup(table, key),)),
    )


def custom(field: str, check_type: str, predicate: str | Column, details: str | None = None,
           value_column: str | None = None) -> Check:
    """A user's own check: rows where ``predicate`` (SQL text or a Column) is true fail.

    The predicate may use any column of the source and any function registered in the session.
    """
    return Check(
        field,
        Rule("custom", check_type, details or f"{field} fails a custom check", (predicate,)),
        value_column=value_column,
    )


def checks_for(column: str, semantic_type: str, field_name: str | None = None,
               date_format: str | None = None) -> list[Check]:
    """The checks a semantic type implies for one column; none for a blank or unknown type."""
    return [
        Check(field_name or column, rule, column=column, date_format=date_format)
        for rule in rules_for(semantic_type)
    ]


def mapping_pairs(mapping) -> list[tuple[str, str]]:
    """Normalise a column-to-type mapping into (column, semantic type) pairs.

    Accepts ``{column: type}``, ``{column: [types]}``, a list of ``(column, type)`` pairs or a
    list of ``{"user_field": ..., "mapped_field": ...}`` records. A column may carry several
    types; blank types are dropped.
    """
    pairs: list[tuple[str, str]] = []
    if mapping is None:
        return pairs
    if isinstance(mapping, Mapping):
        items = mapping.items()
    else:
        items = []
        for entry in mapping:
            if isinstance(entry, Mapping):
                items.append((entry["user_field"], entry.get("mapped_field")))
            else:
                items.append(tuple(entry))
    for column, types in items:
        for t in [types] if isinstance(types, str) or types is None else types:
            if t and t.strip():
                pairs.append((column, t.strip()))
    return pairs


def checks_from_mapping(mapping, date_formats: Mapping[str, str] | None = None) -> list[Check]:
    date_formats = date_formats or {}
    out: list[Check] = []
    for column, semantic_type in mapping_pairs(mapping):
        out.extend(checks_for(column, semantic_type, date_format=date_formats.get(column)))
    return out


class LookupTables:
    """Lookup tables by name, each reduced to its non-NULL keys and counted once."""

    def __init__(self, tables: Mapping[str, DataFrame] | None = None):
        self._tables = dict(tables or {})
        self._keys: dict[tuple[str, str], tuple[DataFrame, int]] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> set[str]:
        return set(self._tables)

    def prepare(self, lookups: Iterable[Lookup]) -> None:
        """Count the non-NULL keys of the given lookups, all in one Spark job."""
        todo = list(dict.fromkeys((lk.table, lk.key) for lk in lookups if (lk.table, lk.key) not in self._keys))
        if not todo:
            return
        keyed = {ref: joins.lookup_keys(self._tables[ref[0]], ref[1]) for ref in todo}
        tagged = [k.select(F.lit(i).alias("__ref")) for i, k in enumerate(keyed.values())]
        union = tagged[0]
        for t in tagged[1:]:
            union = union.unionByName(t)
        sizes = union.agg(*[F.count_if(F.col("__ref") == i).alias(f"n{i}") for i in range(len(tagged))]).first()
        for i, (ref, keys) in enumerate(keyed.items()):
            self._keys[ref] = (keys, int(sizes[f"n{i}"]))

    def keys(self, lookup: Lookup) -> tuple[DataFrame, int]:
        self.prepare([lookup])
        return self._keys[(lookup.table, lookup.key)]


def as_lookup_tables(lookups) -> LookupTables:
    return lookups if isinstance(lookups, LookupTables) else LookupTables(lookups)


def require_lookups(checks: Iterable[Check], lookups: LookupTables) -> None:
    """Fail before any work when a lookup rule names a table that was not supplied."""
    missing = sorted(
        {c.rule.args[0].table for c in checks if c.rule.kind == "in_lookup"} - lookups.names()
    )
    if missing:
        raise ValueError(f"lookup tables not supplied: {', '.join(missing)}")


def _text(c: Column, dtype: T.DataType) -> Column:
    return c if V.is_text(dtype) else V.value_text(c, dtype)


def _number_test(kind: str, args: tuple):
    """The passing condition of a number rule, as a function of the numeric value."""
    if kind == "positive":
        return lambda v: v > 0
    if kind == "at_least":
        return lambda v: v >= args[0]
    return lambda v: (v >= args[0]) & (v <= args[1])


def row_predicate(check: Check, dtype: T.DataType, ctx: RunContext) -> Column:
    """True where the row fails a row-local check; never NULL."""
    rule = check.rule
    c = V.col_of(check.source_column)
    kind = rule.kind
    if kind == "not_null":
        return c.isNull()
    if kind == "custom":
        predicate = rule.args[0]
        expr = F.expr(predicate) if isinstance(predicate, str) else predicate
        return F.coalesce(expr, F.lit(False))
    fmt = check.date_format or ctx.date_format
    if kind == "contains":
        failed = ~_text(c, dtype).contains(rule.args[0])
    elif kind == "min_length":
        failed = F.length(_text(c, dtype)) < rule.args[0]
    elif kind == "exact_length":
        failed = F.length(_text(c, dtype)) != rule.args[0]
    elif kind == "pattern":
        failed = ~_text(c, dtype).rlike(rule.args[0])
    elif kind in ("positive", "at_least", "between"):
        passed = V.number_test(c, dtype, _number_test(kind, rule.args))
        if V.is_floating(dtype):
            passed = passed & ~F.isnan(c)
        failed = ~F.coalesce(passed, F.lit(False))
    elif kind in ("not_future", "recent"):
        d = V.parsed_date(c, dtype, fmt)
        if kind == "not_future":
            too_far = d > ctx.as_of_col()
        else:
            too_far = d < F.add_months(ctx.as_of_col(), -int(rule.args[0]))
        failed = d.isNull() | too_far
    else:
        raise ValueError(f"{kind} is not a row-local check")
    return F.coalesce(c.isNotNull() & failed, F.lit(False))


def flag_failures(
    df: DataFrame,
    checks: list[Check],
    ctx: RunContext,
    lookups=None,
    tuning: Tuning = DEFAULT_TUNING,
) -> tuple[DataFrame, list[Column]]:
    """Failure conditions, one per check, over the returned frame.

    Uniqueness and lookup checks add a boolean column each (from their join); row-local checks
    are returned as expressions over the source columns and are not materialised as columns,
    so that the optimizer sees each predicate once, where it is used.
    """
    lookups = as_lookup_tables(lookups)
    require_lookups(checks, lookups)
    lookups.prepare(c.rule.args[0] for c in checks if c.rule.kind == "in_lookup")
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    out = df
    conditions: list[Column] = []
    dup_flags: dict[str, str] = {}
    for i, check in enumerate(checks):
        kind = check.rule.kind
        column = check.source_column
        if kind != "custom" and column not in dtypes:
            raise ValueError(f"column {column!r} is not in the source")
        if kind == "unique":
            if column not in dup_flags:
                dup_flags[column] = f"__dup_{i}"
                out = joins.flag_duplicates(out, column, dup_flags[column], tuning)
            conditions.append(F.col(dup_flags[column]))
        elif kind == "in_lookup":
            name = f"__missing_{i}"
            keys, n = lookups.keys(check.rule.args[0])
            out = joins.flag_missing(out, column, keys, n, name, tuning)
            conditions.append(F.col(name))
        else:
            conditions.append(row_predicate(check, dtypes.get(column, T.StringType()), ctx))
    return out, conditions
