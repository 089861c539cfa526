"""SQL steps: the user's statements, run in order over the clean sources.

Each source is visible under its own alias and as ``filtered_<alias>``; each step's result is
visible to later steps under the step's name; the dead letter is ``DeadLetterTable``. Names
are resolved by Spark's analyzer, so the SQL text is never rewritten, and every step stays a
lazy plan that Catalyst optimizes together with the steps it reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

DEAD_LETTER_VIEW = "DeadLetterTable"


def step_list(steps) -> list[tuple[str, str]]:
    """Normalise steps: one SQL string, ``(name, sql)`` pairs or ``{name, sql}`` records."""
    if steps is None:
        return []
    if isinstance(steps, str):
        return [("result", steps)]
    out = []
    for i, step in enumerate(steps):
        if isinstance(step, Mapping):
            out.append((step.get("name") or f"step_{i + 1}", step["sql"]))
        elif isinstance(step, str):
            out.append((f"step_{i + 1}", step))
        else:
            name, sql = step
            out.append((name, sql))
    return out


def register_views(tables: Mapping[str, DataFrame], dead_letter: DataFrame | None = None) -> None:
    """Register each frame under its alias and as ``filtered_<alias>``."""
    for alias, df in tables.items():
        df.createOrReplaceTempView(alias)
        df.createOrReplaceTempView(f"filtered_{alias}")
    if dead_letter is not None:
        dead_letter.createOrReplaceTempView(DEAD_LETTER_VIEW)


def run_steps(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    steps: Sequence,
    dead_letter: DataFrame | None = None,
) -> DataFrame:
    """Run the steps in order; the result of the last one is returned."""
    pairs = step_list(steps)
    if not pairs:
        raise ValueError("no SQL steps to run")
    register_views(tables, dead_letter)
    result = None
    for name, sql in pairs:
        result = spark.sql(sql)
        result.createOrReplaceTempView(name)
    return result
