"""Plan shape: fused rules scan a source once, stay in the JVM, and joins are size-checked."""

from pyspark.sql import functions as F
import datetime as dt

from vigil.operators.dead_letter import validate
from vigil.operators.joins import lookup_keys, flag_missing, flag_duplicates
from vigil.plans import customer_revenue as cr
from vigil.session import RunContext, Tuning

CTX = RunContext.create(as_of=dt.date(2024, 12, 31), run_id="p", run_time=dt.datetime(2025, 1, 1))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_local_rules_share_one_scan_and_no_python(spark, sf001):
    txn = cr.transactions(spark, sf001)
    row_local = {k: v for k, v in cr.TRANSACTIONS_MAPPING.items() if v not in ("Postal Code", "Product Code", "Currency Code")}
    plan = plan_text(validate(txn, "transactions", "txn_id", CTX, mapping=row_local))
    assert plan.count("txn_records.parquet") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Generate" in plan


def test_scan_reads_only_checked_columns(spark, sf001):
    txn = cr.transactions(spark, sf001)
    plan = plan_text(validate(txn, "transactions", "txn_id", CTX, mapping={"email": "Email Address"}))
    assert "ReadSchema: struct<txn_id:bigint,email:string>" in plan


def test_lookup_rules_broadcast_counted_lookups(spark, sf001):
    txn = cr.transactions(spark, sf001)
    dl = validate(txn, "transactions", "txn_id", CTX, mapping={"currency_code": "Currency Code"},
                  lookups=cr.lookups(spark, sf001, ("valid_currencies",)))
    assert "BroadcastHashJoin" in plan_text(dl) or "BroadcastExchange" in plan_text(dl)


def test_duplicate_flags_agree_across_join_strategies(spark):
    rows = [(i, "hot" if i % 3 else f"v{i % 7}") for i in range(60)] + [(100, None), (101, "solo")]
    df = spark.createDataFrame(rows, "id int, v string")
    results = []
    for tuning in (Tuning(), Tuning(broadcast_rows=0), Tuning(broadcast_rows=5)):
        flagged = flag_duplicates(df, "v", "dup", tuning)
        results.append(sorted((r["id"], r["dup"]) for r in flagged.collect()))
    assert results[0] == results[1] == results[2]
    flags = dict(results[0])
    assert flags[100] is False and flags[101] is False and flags[1] is True


def test_common_values_are_split_when_nothing_is_broadcast(spark):
    """Nine in ten rows share a value; the joins for lookups and for repeats divide them over tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        value = F.when(F.col("id") % 10 > 0, "common").otherwise(F.col("id").cast("string"))
        df = spark.range(0, 200_000, 1, 8).select("id", value.alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("filler"))
        keys = lookup_keys(df.where("v != 'common'"), "v")
        for flagged in (flag_missing(df, "v", keys, 20_000, "f", Tuning(broadcast_rows=0)), flag_duplicates(df.unionByName(df), "v", "f", Tuning(broadcast_rows=0))):
            flagged.write.format("noop").mode("overwrite").save()
            flagged.collect()
            assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
