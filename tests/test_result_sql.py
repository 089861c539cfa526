"""Every job that has a DuckDB statement of its result returns the same rows as that statement."""

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows
from vigil.plans import customer_revenue, dimensions, feed, ingest_reports, invoices, matching, profiling, result_sql, result_sql_names, reports, revenue_changes, rule_checks, sql_examples

MODULES = [rule_checks, customer_revenue, reports, profiling, invoices, feed, dimensions, sql_examples, ingest_reports, matching, revenue_changes]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


NAMES = [n for n in result_sql_names() if job(n) is not None]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_result_sql(spark, name, folder):
    data_dir = data_root() / folder
    if not data_dir.exists():
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(name)(spark, str(data_dir)), result_sql(name), str(data_dir))
