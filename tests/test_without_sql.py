"""Jobs without an exact SQL statement, checked against brute-force or exact computations."""

from collections import Counter

import pytest

from tests.conftest import data_root
from tests.oracle import duckdb_rows, normalized
from vigil.plans import profiling, result_sql, sql_examples
from vigil.plans import customer_revenue as cr
from vigil.operators.dead_letter import dead_letter, validate


@pytest.fixture(scope="module")
def odd():
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd tables")
    return str(path)


def test_custom_upper_matches_full_case_mapping(spark, odd):
    rows = sql_examples.custom_upper_udf(spark, odd).collect()
    assert rows
    for r in rows:
        name = r["customer_name"]
        assert r["upper_name"] == (name.upper() if name else None)


def test_approx_profile_counts_exact_and_distinct_within_five_percent(spark, odd):
    got = {r["field"]: r for r in profiling.approx_column_profile(spark, odd).collect()}
    cols, _ = duckdb_rows("SELECT * FROM txn_records LIMIT 0", odd)
    assert set(got) == set(cols)
    for c in cols:
        _, [(rows, nulls, distinct)] = duckdb_rows(
            f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM txn_records", odd)
        r = got[c]
        assert (r["rows"], r["nulls"]) == (rows, nulls)
        assert abs(r["distinct_estimate"] - distinct) <= 0.05 * max(distinct, 1)


def test_amount_quantiles_are_within_one_percent_of_rank(spark, odd):
    got = {r["month"]: r for r in profiling.approx_amount_quantiles(spark, odd).collect()}
    _, rows = duckdb_rows(
        "SELECT strftime(CAST(try_strptime(transaction_date, '%d/%m/%Y') AS DATE), '%Y-%m') AS month, "
        "CAST(trim(order_amount) AS DOUBLE) AS amount FROM txn_records "
        "WHERE regexp_full_match(transaction_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
        "AND try_strptime(transaction_date, '%d/%m/%Y') IS NOT NULL "
        "AND regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\\.[0-9]+)?')", odd)
    by_month = {}
    for month, amount in rows:
        by_month.setdefault(month, []).append(amount)
    assert set(got) == set(by_month)
    for month, amounts in by_month.items():
        amounts.sort()
        n = len(amounts)
        assert got[month]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            value = got[month][col]
            ranks = [i for i, a in enumerate(amounts, 1) if a == value]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1)


def test_auto_mapped_validation_uses_the_suggested_mapping(spark, odd):
    _, suggested = duckdb_rows(result_sql("suggest_semantic_types"), odd)
    mapping = {}
    for source, column, semantic_type in suggested:
        if semantic_type:
            mapping.setdefault(source, {})[column] = semantic_type
    tables = cr.lookups(spark, odd)
    expected = dead_letter(
        validate(cr.transactions(spark, odd), cr.TRANSACTIONS, "txn_id", cr.context(), mapping=mapping[cr.TRANSACTIONS], lookups=tables),
        validate(cr.members(spark, odd), cr.MEMBERS, "customer_id", cr.context(), mapping=mapping[cr.MEMBERS], lookups=tables),
    )
    assert Counter(normalized(profiling.auto_mapped_validation(spark, odd).collect())) == Counter(normalized(expected.collect()))
