"""Latest-version merges: independent of extract order and repetition; loads survive a crash."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigil.operators.upsert import VersionedTable, latest_versions
from vigil.plans import dimensions
from vigil.sources.files import read_table


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_member_merge_ignores_order_and_repeats(spark, sf001, scratch):
    members = read_table(spark, sf001, "member_records")
    parts = members.randomSplit([1.0, 1.0, 1.0], seed=7)
    expected = rows(latest_versions(members, dimensions.MEMBER_KEY, dimensions.MEMBER_ORDER))
    a = VersionedTable(spark, f"{scratch}/a")
    for p in parts:
        dimensions.merge_members(a, p)
    b = VersionedTable(spark, f"{scratch}/b")
    for p in reversed(parts + [parts[0]]):
        dimensions.merge_members(b, p)
    assert rows(a.read()) == rows(b.read()) == expected
    assert a.read().where(F.col("customer_id").isNull()).count() == 0


def test_latest_version_tie_breaks(spark):
    df = spark.createDataFrame(
        [("k", "2024-01-01", "Gold", "Ann", "x"), ("k", "2024-01-01", "Silver", "Ann", "y"),
         ("k", "2023-01-01", "Zinc", "Zed", "z"), (None, "2025-01-01", "Gold", "Ann", "n")],
        "customer_id string, updated_at string, membership_status string, customer_name string, note string",
    )
    out = latest_versions(df, "customer_id", ["updated_at", "membership_status", "customer_name"]).collect()
    assert [tuple(r) for r in out] == [("k", "2024-01-01", "Silver", "Ann", "y")]


def test_incremental_load_in_runs_equals_one_run(spark, sf001, scratch):
    txn = read_table(spark, sf001, "txn_records")
    cutoffs = txn.select(F.percentile_approx("ingested_at", [0.3, 0.7], 1000)).first()[0]
    one = VersionedTable(spark, f"{scratch}/one")
    dimensions.load_transactions(one, txn)
    runs = VersionedTable(spark, f"{scratch}/runs")
    for cut in cutoffs:
        dimensions.load_transactions(runs, txn, until=cut)
    dimensions.load_transactions(runs, txn)
    dimensions.load_transactions(runs, txn)
    assert rows(one.read()) == rows(runs.read())
    assert runs.read().groupBy("txn_id").count().where("count > 1").count() == 0


def test_incremental_load_restarts_after_a_failed_commit(spark, sf001, scratch, monkeypatch):
    txn = read_table(spark, sf001, "txn_records")
    cut = txn.select(F.percentile_approx("ingested_at", 0.5, 1000)).first()[0]
    table = VersionedTable(spark, f"{scratch}/t")
    dimensions.load_transactions(table, txn, until=cut)
    mark = table.high_water_mark()
    original = VersionedTable.commit

    def fail_after_data(self, df, high_water_mark=None, replace=False):
        df.write.mode("errorifexists").parquet(f"{self.root}/orphan")
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(VersionedTable, "commit", fail_after_data)
    with pytest.raises(RuntimeError):
        dimensions.load_transactions(table, txn)
    monkeypatch.setattr(VersionedTable, "commit", original)
    assert table.high_water_mark() == mark
    dimensions.load_transactions(table, txn)
    full = VersionedTable(spark, f"{scratch}/full")
    dimensions.load_transactions(full, txn)
    assert rows(table.read()) == rows(full.read())


def test_layers_are_compacted_and_resolve_newest_first(spark, sf001, scratch):
    members = read_table(spark, sf001, "member_records")
    parts = members.randomSplit([1.0] * 5, seed=3)
    table = VersionedTable(spark, f"{scratch}/layers", max_layers=3)
    for p in parts:
        dimensions.merge_members(table, p)
        assert len(table.layers()) <= 3
    expected = rows(latest_versions(members, dimensions.MEMBER_KEY, dimensions.MEMBER_ORDER))
    assert rows(table.read()) == expected
    assert table.read().groupBy("customer_id").count().where("count > 1").count() == 0


def test_rows_of_a_layer_are_counted_while_written(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/table")
    two_parts = spark.range(5).unionByName(spark.range(5, 7).where("id > 5"))
    monkeypatch.setattr(type(two_parts), "count", lambda df: pytest.fail("the layer is read again to count its rows"))
    table.commit(two_parts)
    table.commit(spark.range(0))
    assert [layer["rows"] for layer in table.layers()] == [6, 0]
