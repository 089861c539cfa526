"""The quality-gated job: read, validate, write the dead letter, quarantine, transform, write.

A job is a plain dict::

    {
      "data_sources": {alias: {"type": ..., <connector keys>,
                               "record_id": column, "mapping": {column: semantic type},
                               "checks": [custom checks], "remove_checks": [(field, check type)],
                               "date_formats": {column: pattern}}},
      "lookups": {name: <source entry> or DataFrame},
      "custom_functions": [{"name", "function", "return_type", "params"?}],
      "steps": [{"name", "sql"}, ...],
      "data_sink": {name: <sink entry>},
      "dead_letter": {"path": ..., "format": "parquet"},
      "as_of": "2024-12-31", "run_id": ..., "run_time": ...,
    }

A custom check has ``field``, ``check_type``, ``details`` and either ``predicate``, Spark SQL
that is true for failing rows, or ``query``, a whole SELECT over the sources by their aliases
that returns the record identifier and the field of every violation.

Plan shape: each checked source is scanned once for all its row-local rules; uniqueness and
lookup rules add one aggregation or join each. The dead letter is written once, before any
sink, and the quarantine reads the failing identifiers back from what was written, so no
check runs twice. Sources that can change between reads (databases, topics) are snapshotted
to shared storage first so that checks and quarantine see the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from vigil.functions.udfs import register_functions
from vigil.operators import checks as C
from vigil.operators.checks import LookupTables, checks_from_mapping, require_lookups
from vigil.operators.dead_letter import dead_letter, validate, violations_from_query
from vigil.operators.quarantine import quarantine_sources
from vigil.plans.steps import register_views, run_steps
from vigil.session import DEFAULT_TUNING, RunContext, Tuning, materialize
from vigil.sources.connectors import VOLATILE_TYPES, check_config, read_source, write_sink


@dataclass
class JobResult:
    result: DataFrame | None
    dead_letter: DataFrame | None
    clean: dict[str, DataFrame] = field(default_factory=dict)
    sources: dict[str, DataFrame] = field(default_factory=dict)
    context: RunContext | None = None
    dead_letter_path: str | None = None
    sinks_written: list[str] = field(default_factory=list)


def custom_checks(entries) -> list[C.Check]:
    """Checks written or edited by the user: ``{field, check_type, predicate, details?,
    value_column?}``; the predicate is Spark SQL that is true for failing rows."""
    out = []
    for e in entries or []:
        if isinstance(e, C.Check):
            out.append(e)
        elif "query" not in e:
            out.append(C.custom(e["field"], e.get("check_type", "Validity"), e["predicate"],
                                e.get("details"), e.get("value_column")))
    return out


def source_checks(cfg: Mapping) -> list[C.Check]:
    """All checks of one source: its mapped rules, minus removed ones, plus its own checks."""
    mapped = checks_from_mapping(cfg.get("mapping", cfg.get("mappings")), cfg.get("date_formats"))
    removed = {(r["field"], r["check_type"]) if isinstance(r, Mapping) else tuple(r)
               for r in cfg.get("remove_checks", [])}
    kept = [c for c in mapped if (c.field, c.check_type) not in removed]
    return kept + custom_checks(cfg.get("checks"))


def query_checks(cfg: Mapping) -> list[Mapping]:
    """The checks of one source that are written as a whole query."""
    return [e for e in cfg.get("checks") or [] if isinstance(e, Mapping) and "query" in e]


def write_dead_letter(dl: DataFrame, target) -> DataFrame:
    """Overwrite the dead-letter dataset, always Parquet, and return what was written, read back."""
    path = target["path"] if isinstance(target, Mapping) else str(target)
    fmt = target.get("format", "parquet") if isinstance(target, Mapping) else "parquet"
    if fmt != "parquet":
        raise ValueError(f"the dead letter is written as parquet, not {fmt!r}")
    dl.write.mode("overwrite").format(fmt).save(path)
    return dl.sparkSession.read.format(fmt).load(path)


def write_sinks(df: DataFrame, sinks: Mapping[str, Mapping] | list) -> list[str]:
    """Write one result to every sink in config order, each replacing its old contents.

    Every sink entry is checked before anything is written. With more than one sink the result
    is written once to shared storage and each sink copies from there, so it is computed once.
    A failing sink raises after the earlier sinks were written; those stay written.
    """
    entries = list(sinks.items()) if isinstance(sinks, Mapping) else [(str(i), s) for i, s in enumerate(sinks)]
    for _, cfg in entries:
        check_config(cfg, sink=True)
    source = materialize(df, "result") if len(entries) > 1 else df
    written = []
    for name, cfg in entries:
        write_sink(source, cfg)
        written.append(name)
    return written


def run_job(spark: SparkSession, config: Mapping, tuning: Tuning = DEFAULT_TUNING) -> JobResult:
    ctx = RunContext.create(config.get("as_of"), config.get("run_id"), config.get("run_time"),
                            config.get("date_format", "dd/MM/yyyy"))
    source_cfgs: Mapping[str, Mapping] = config["data_sources"]
    sink_cfgs = config.get("data_sink") or {}
    for cfg in source_cfgs.values():
        check_config(cfg)
    for cfg in (sink_cfgs.values() if isinstance(sink_cfgs, Mapping) else sink_cfgs):
        check_config(cfg, sink=True)

    register_functions(spark, config.get("custom_functions"), config.get("allow_python_source", False))

    lookup_cfgs = config.get("lookups") or {}
    lookups = LookupTables({
        name: (cfg if isinstance(cfg, DataFrame) else read_source(spark, cfg))
        for name, cfg in lookup_cfgs.items()
    })
    plans = {alias: source_checks(cfg) for alias, cfg in source_cfgs.items()}
    queries = {alias: query_checks(cfg) for alias, cfg in source_cfgs.items()}
    checked = [alias for alias in source_cfgs if plans[alias] or queries[alias]]
    for alias, checks in plans.items():
        require_lookups(checks, lookups)
        if alias in checked and not source_cfgs[alias].get("record_id"):
            raise ValueError(f"source {alias!r} has checks but no record_id")

    sources: dict[str, DataFrame] = {}
    for alias, cfg in source_cfgs.items():
        df = read_source(spark, cfg)
        if str(cfg.get("type", "")).lower() in VOLATILE_TYPES and (alias in checked or any(queries.values())):
            df = materialize(df, f"snapshot-{alias}")
        sources[alias] = df

    frames = [
        validate(sources[alias], alias, source_cfgs[alias]["record_id"], ctx, checks=checks,
                 lookups=lookups, tuning=tuning)
        for alias, checks in plans.items() if checks
    ]
    if any(queries.values()):
        for alias, df in sources.items():
            df.createOrReplaceTempView(alias)
    frames += [
        violations_from_query(spark.sql(e["query"]), e["field"], e.get("check_type", "Validity"),
                              e.get("details") or f"{e['field']} fails a custom check", alias,
                              source_cfgs[alias]["record_id"], ctx)
        for alias, entries in queries.items() for e in entries
    ]
    dl = None
    dl_target = config.get("dead_letter")
    if frames:
        dl = dead_letter(*frames)
        dl = write_dead_letter(dl, dl_target) if dl_target else materialize(dl, "dead-letter")

    identified = {alias: (sources[alias], source_cfgs[alias]["record_id"]) for alias in checked}
    cleaned = quarantine_sources(identified, dl, tuning) if dl is not None else {}
    clean = {alias: cleaned.get(alias, df) for alias, df in sources.items()}
    result = None
    if config.get("steps"):
        result = run_steps(spark, clean, config["steps"], dl)
    else:
        register_views(clean, dl)
        result = clean[list(clean)[-1]] if clean else None
    written = write_sinks(result, sink_cfgs) if (sink_cfgs and result is not None) else []
    dl_path = dl_target.get("path") if isinstance(dl_target, Mapping) else dl_target
    return JobResult(result, dl, clean, sources, ctx, dl_path, written)
