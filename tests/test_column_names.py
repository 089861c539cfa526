"""Columns with dots in their names, and dates in columns that are not text."""

import datetime as dt

from vigil.operators.profile import approx_profile, infer_column_types, suggest_semantic_types
from vigil.plans.job import run_job
from vigil.session import RunContext


def orders(spark):
    # Made-up orders; 20240230 is no day.
    rows = [(1, "a@b.com", "P1", 20240102), (2, "bad", "P1", 20240103), (3, None, "P9", 20240104), (4, "d@b.com", "P1", 20240230), (5, "e@b.com", "P1", 20240105)]
    return spark.createDataFrame(rows, "`order.id` long, `e.mail` string, `product.code` string, order_date long")


def test_job_over_columns_with_dots(spark, scratch):
    orders(spark).write.parquet(f"{scratch}/in")
    spark.createDataFrame([("P1",)], "`the.code` string").write.parquet(f"{scratch}/codes")
    source = {"type": "parquet", "path": f"{scratch}/in", "record_id": "order.id", "mapping": {"order.id": "Customer ID", "e.mail": "Email Address", "order_date": "Transaction Date"}, "date_formats": {"order_date": "yyyyMMdd"}}
    source["remove_checks"] = [("order.id", "Validity")]
    run_job(spark, {"data_sources": {"o": source}, "data_sink": {"x": {"type": "parquet", "path": f"{scratch}/out"}}, "dead_letter": {"path": f"{scratch}/dl"}, "as_of": "2024-12-31"})
    found = spark.read.parquet(f"{scratch}/dl").select("record_identifier_value", "field_name").distinct().collect()
    assert {tuple(r) for r in found} == {("2", "e.mail"), ("3", "e.mail"), ("4", "order_date")}
    assert {r["order.id"] for r in spark.read.parquet(f"{scratch}/out").collect()} == {1, 5}


def test_profiles_of_columns_with_dots(spark):
    df = orders(spark)
    assert {r.field: r.nulls for r in approx_profile(df).collect()}["e.mail"] == 1
    assert infer_column_types(df, "o").count() == 4


def test_types_are_suggested_for_dates_held_as_numbers(spark):
    ctx = RunContext.create(as_of=dt.date(2024, 12, 31), date_format="yyyyMMdd")
    df = spark.createDataFrame([(20240102, dt.date(2024, 1, 2))], "transaction_date long, order_amount date")
    found = {r.user_field: r.mapped_field for r in suggest_semantic_types(df, "o", ctx).collect()}
    assert found == {"transaction_date": "Transaction Date", "order_amount": ""}


def test_types_of_unique_values_are_suggested_without_joining_rows(spark, monkeypatch):
    def joined(*_):
        raise AssertionError("rows were joined with the list of repeated values")

    monkeypatch.setattr("vigil.operators.joins.flag_duplicates", joined)
    ctx = RunContext.create(dt.date(2024, 12, 31))
    for repeats, want in ((0, "Invoice Number"), (9, "")):
        rows = [(f"INV{i:08d}",) for i in range(10 - repeats)] + [("INV99999999",)] * (repeats + 1 if repeats else 0) + [(None,)]
        found = suggest_semantic_types(spark.createDataFrame(rows, "invoice_number string"), "o", ctx).collect()
        assert [(r.user_field, r.mapped_field) for r in found] == [("invoice_number", want)]
