"""Retail jobs on a few rows with answers worked out by hand. All rows are made up for these tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from vigil.plans import customer_history, feed, retail_jobs
from vigil.plans import customer_revenue as cr
from vigil.plans.invoices import INVOICE_SCHEMA
from vigil.plans.job import run_job
from vigil.session import materialize

TXN = "txn_id long, customer_id string, email string, phone string, date_of_birth string, postal_code string, transaction_date string, order_amount string, product_code string, account_number string, quantity string, currency_code string, tax_rate string, source_file string, ingested_at timestamp_ntz"
MEMBER = "customer_id string, customer_name string, membership_status string, join_date string, last_purchase_date string, country_code string, website_url string, age string, updated_at timestamp_ntz"
RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
DAY = dt.datetime(2024, 12, 1)


def txn(i, **changed):
    row = dict(txn_id=i, customer_id="1", email="a@b.cd", phone="0123456789", date_of_birth="01/02/1990", postal_code="P1", transaction_date="05/06/2024", order_amount="10.00", product_code="AB1", account_number="12345678", quantity="1", currency_code="EUR", tax_rate="5", source_file="f", ingested_at=DAY)
    return tuple((row | changed).values())


def member(i, **changed):
    row = dict(customer_id=i, customer_name="Ann", membership_status="gold", join_date="01/01/2024", last_purchase_date="01/06/2024", country_code="DE", website_url=None, age="30", updated_at=DAY)
    return tuple((row | changed).values())


def message(offset, txn_id, partition=0, **changed):
    row = dict(txn_id=txn_id, customer_id="1", email="a@b.cd", transaction_date="05/06/2024", order_amount="3.00", product_code="AB1", currency_code="EUR")
    return None, json.dumps(row | changed).encode(), "t", partition, offset, DAY, 0


def invoice(number, customer=1, lines=(("AB1", 2, 1.5),), currency="EUR"):
    return number, customer, DAY, currency, 5.0, None if lines is None else list(lines), None


@pytest.fixture()
def folder(spark, scratch):
    def write(**tables):
        tables = {
            "valid_postcodes": ([("P1",)], "postcode string"), "valid_products": ([("AB1",)], "code string"),
            "valid_countries": ([("DE",)], "code string"), "valid_currencies": ([("EUR",)], "code string"),
        } | tables
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_edited_checks(spark, folder):
    rows = [
        txn(1), txn(1), txn(2, transaction_date="01/01/2001"), txn(3, transaction_date="soon"), txn(4, transaction_date=None),
        txn(5, phone="123456789"), txn(6, phone="12345678"), txn(7, customer_id="2"), txn(8, customer_id=None), txn(9, email=None), txn(9),
    ]
    members = [member("1", join_date="01/01/2000"), member("1", join_date="31/02/2024"), member("2", join_date="06/06/2024"), member("2"), member("2"), member(None)]
    got = retail_jobs.edited_checks_job(spark, folder(txn_records=(rows, TXN), member_records=(members, MEMBER)))
    assert ids(got) == [1, 1, 2, 3, 5, 8]
    assert got.columns == [c.split()[0] for c in TXN.split(", ")]


def test_query_check_must_name_the_record(spark):
    source = {"type": "dataframe", "dataframe": spark.range(2), "record_id": "id", "checks": [{"field": "id", "query": "SELECT 1 AS other FROM s"}]}
    with pytest.raises(ValueError, match="does not return id"):
        run_job(spark, {"data_sources": {"s": source}})


def test_last_clean_source_is_saved(spark, folder):
    docs = [invoice("INV-1"), invoice("INV-2", lines=()), invoice("INV-3", lines=None), invoice("INV-4", currency="XXX"), invoice("INV-4"), invoice(None)]
    got = retail_jobs.save_clean_source_job(spark, folder(invoice_docs=(docs, INVOICE_SCHEMA), member_records=([member("1", age="x")], MEMBER)))
    lines = {r.invoice_number: r.lines for r in got.collect()}
    assert {k: None if v is None else len(v) for k, v in lines.items()} == {"INV-1": 1, "INV-2": 0, "INV-3": None}


def test_repaired_transactions_are_released(spark, folder):
    rows = [
        txn(1), txn(2, order_amount="1,234.50"), txn(3, product_code="ab1", currency_code="eur"), txn(4, transaction_date="2024-06-05", date_of_birth="1990-02-01"),
        txn(5, transaction_date="2024-02-31"), txn(6, email=None), txn(6, currency_code="eur"), txn(7, currency_code="eur"), txn(7),
    ]
    got = {(r.txn_id, r.order_amount, r.product_code, r.currency_code, r.transaction_date, r.date_of_birth) for r in retail_jobs.transaction_repair_job(spark, folder(txn_records=(rows, TXN))).collect()}
    same = ("AB1", "EUR", "05/06/2024", "01/02/1990")
    assert got == {(2, "1234.50", *same), (3, "10.00", *same), (4, "10.00", *same), (7, "10.00", *same)}


def test_revenue_per_channel(spark, folder):
    later = DAY + dt.timedelta(days=1)
    rows = [txn(1, order_amount="0.004"), txn(2, order_amount="0.004"), txn(3, order_amount="5"), txn(3, order_amount="7", ingested_at=later), txn(4, email=None), txn(5, customer_id="9")]
    messages = [message(1, 11), message(2, 11, order_amount="4.00"), message(3, 12, customer_id="2", currency_code=None), message(4, 13), message(5, 13, email="bad")]
    docs = [invoice("INV-000001"), invoice("INV-000002", customer=2, lines=None), invoice("INV-000003", customer=None)]
    members = [member("1", age="x"), member("1", updated_at=later), member("2"), member("3")]
    data = folder(txn_records=(rows, TXN), member_records=(members, MEMBER), feed_messages=(messages, RECORD), invoice_docs=(docs, INVOICE_SCHEMA))
    got = {(r[0], r[1]): tuple(r)[2:] for r in retail_jobs.customer_channel_revenue_job(spark, data).collect()}
    assert got == {("1", "EUR"): (Decimal("7.01"), Decimal("4.00"), 3.0), ("2", None): (0, Decimal("3.00"), 0.0), ("2", "EUR"): (0, 0, 0.0)}


def test_feed_revenue_counts_the_last_message_of_each_transaction(spark):
    rows = [(0, 1, 1, "1"), (0, 5, 1, "2.004"), (1, 5, 1, "3.004"), (0, 2, 2, "4.004"), (0, 3, 3, "1")]
    clean = spark.createDataFrame([(*r, "05/06/2024", None if r[2] == 3 else "EUR") for r in rows], "partition int, offset long, txn_id long, order_amount string, transaction_date string, currency_code string")
    got = {tuple(r) for r in feed.revenue_per_day(clean, cr.context()).collect()}
    assert got == {(dt.date(2024, 6, 5), "EUR", 2, Decimal("7.01")), (dt.date(2024, 6, 5), None, 1, Decimal("1.00"))}


def test_compared_runs_read_the_transactions_once(spark, folder, monkeypatch):
    """Besides counting keys, one scan each stores the transactions that arrived once and the others."""
    early = DAY - dt.timedelta(days=9)
    rows = [
        txn(1, email=None, ingested_at=early), txn(2, email=None, ingested_at=early), txn(2), txn(3, email=None), txn(None, email=None, ingested_at=early),
        txn(4, email=None, ingested_at=early), txn(4, email=None, ingested_at=early), txn(5, ingested_at=early), txn(5, email=None),
        txn(6, email=None, ingested_at=early), txn(6, ingested_at=early + dt.timedelta(days=1)), txn(7, transaction_date="15/12/2023", ingested_at=early),
    ]
    scans = []

    def counted(df, name):
        scans.append(df._jdf.queryExecution().executedPlan().toString().count("txn_records.parquet"))
        return materialize(df, name)

    monkeypatch.setattr(customer_history, "materialize", counted)
    got = customer_history.dead_letter_comparison_job(spark, folder(txn_records=(rows, TXN)))
    assert {tuple(r) for r in got.collect()} == {("email", "Completeness", 2, 1, 2), ("transaction_date", "Timeliness", 1, 0, 0)}
    assert sum(scans) == 2
