"""Small inputs with answers worked out by hand. All values are made up for these tests."""

import datetime as dt

import pytest

from vigil.functions.values import parsed_date
from vigil.operators.joins import flag_missing, lookup_keys
from vigil.operators.upsert import VersionedTable
from vigil.plans.feed import parse_messages
from vigil.plans.job import run_job, write_dead_letter
from vigil.session import Tuning
from vigil.sources.kafka import KafkaTopic
from vigil.sources.mongodb import MongoCollection

from pyspark.sql import types as T


def test_records_with_floating_identifiers_are_held_back(spark):
    rows = [(1.5, "a@b.cd"), (12345678.0, None), (23456789.0, "a@b.cd"), (0.0001, None)]
    source = spark.createDataFrame(rows, "id double, email string")
    result = run_job(spark, {"data_sources": {"s": {"type": "dataframe", "dataframe": source, "record_id": "id", "mapping": {"email": "Email Address"}}}})
    assert sorted(r.id for r in result.clean["s"].collect()) == [1.5, 23456789.0]


def test_job_without_steps_writes_its_last_clean_source(spark, scratch):
    first = spark.createDataFrame([(1, "x@y.zz")], "id long, email string")
    last = spark.createDataFrame([(7, "x@y.zz"), (8, None)], "id long, email string")
    entry = lambda df: {"type": "dataframe", "dataframe": df, "record_id": "id", "mapping": {"email": "Email Address"}}
    result = run_job(spark, {"data_sources": {"a": entry(first), "b": entry(last)}, "data_sink": {"out": {"type": "parquet", "path": f"{scratch}/out"}}})
    assert result.sinks_written == ["out"]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(7, "x@y.zz")]


@pytest.mark.parametrize("fmt, good, bad", [
    ("dd MMM yyyy", "05 Mar 2024", "05 03 2024"),
    ("d/M/yyyy", "5/3/2024", "5/3/24"),
    ("yyyy-MM-dd'T'HH:mm:ss", "2024-03-05T10:11:12", "2024-03-05 10:11:12"),
    ("dd/MM/yyyy", "05/03/2024", "5/3/2024"),
    ("yyyy-MM-dd'T'HH:mm:ssXXX", "2024-03-05T10:11:12+02:00", "2024-03-05T10:11:12"),
    ("d MMMM y", "5 March 2024", "5 March 24"),
])
def test_date_formats(spark, fmt, good, bad):
    df = spark.createDataFrame([(good,), (bad,)], "d string")
    assert [r[0] for r in df.select(parsed_date("d", T.StringType(), fmt)).collect()] == [dt.date(2024, 3, 5), None]


def test_text_after_a_message_makes_it_malformed(spark):
    values = ['{"txn_id": 1}', ' {"txn_id": 1} ', '{"txn_id": 1} x }', '{"txn_id": 1} {"txn_id": 2}', '{"txn_id": 1}, {"txn_id": 2}']
    records = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    got = {r.offset: r["__malformed"] for r in parse_messages(records).collect()}
    assert got == {0: False, 1: False, 2: True, 3: True, 4: True}


def test_messages_are_read_strictly_and_amounts_keep_their_digits(spark):
    # Made-up messages: single quotes and NaN are no JSON; numbers keep the digits that were sent.
    values = ["{'txn_id': 2}", '{"txn_id": 3, "order_amount": NaN}', '{"txn_id": 4, "order_amount": 12345678.90}', '{"txn_id": 5, "order_amount": "12.90"}',
              '{"txn_id": 6, "email": "\\"order_amount\\": 5,", "order_amount": 12.90 }', '{"txn_id": "7"}', '{"txn_id": 8, "order_amount": null}', '{"txn_id": 9, "order_amount": 5']
    records = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    got = [(r["__malformed"], r.order_amount) for r in sorted(parse_messages(records).collect(), key=lambda r: r.offset)]
    assert [m for m, _ in got] == [True, True, False, False, False, True, False, True]
    assert [a for m, a in got if not m] == ["12345678.90", "12.90", "12.90", None]


def test_unfinished_commit_does_not_stop_later_merges(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    rows = lambda *r: spark.createDataFrame(list(r), "id long, at long")
    table.merge_latest(rows((1, 1)), "id", ["at"])
    left = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch}/t/_commits/000002/_temporary/0")
    left.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(left)
    assert sorted(map(tuple, table.merge_latest(rows((1, 2), (2, 1)), "id", ["at"]).collect())) == [(1, 2), (2, 1)]


def test_missing_values_are_the_same_with_and_without_broadcast(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "v string")
    keys = lookup_keys(spark.createDataFrame([("a",), ("a",), (None,)], "k string"), "k")
    for tuning in (Tuning(), Tuning(broadcast_rows=0), Tuning(broadcast_bytes=0)):
        got = flag_missing(df, "v", keys, 2, "missing", tuning).collect()
        assert sorted((str(r.v), r.missing) for r in got) == [("None", False), ("a", False), ("a", False), ("b", True)]


def test_dead_letter_is_parquet_only(spark, scratch):
    with pytest.raises(ValueError, match="parquet"):
        write_dead_letter(spark.range(1), {"path": f"{scratch}/dl", "format": "csv"})
