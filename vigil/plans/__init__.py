"""Jobs and reports built from the operators: each reads tables, validates, and computes.

Some jobs have a DuckDB statement of their result beside their code, ``<name>.sql``; tests
compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(name: str) -> str:
    """The DuckDB statement of what job ``name`` returns, over tables registered by name."""
    return (_HERE / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
