"""The job runner: order of writes, sinks, functions and config errors."""

import os

import pytest

from vigil.functions.udfs import CUSTOM_UPPER, register_functions, type_ddl
from vigil.plans.job import run_job


def sources(spark, scratch):
    # Made-up purchase and member rows in the shape of the two file exports.
    txn = spark.createDataFrame(
        [("1", "a@x", "10.00", "01/12/2024"), ("2", "bad", "5.00", "01/12/2024"), ("3", "c@x", "-1", "01/12/2024"),
         ("4", "d@x", "2.50", "01/12/2024"), ("4", "d@x", "2.50", "01/12/2024")],
        "customer_id string, email string, order_amount string, transaction_date string",
    )
    mem = spark.createDataFrame([("1", "ann"), ("2", "bob"), ("3", "cy"), ("4", "")], "customer_id string, customer_name string")
    txn.write.csv(f"{scratch}/txn", header=True)
    mem.write.option("sep", "\t").csv(f"{scratch}/mem", header=True)
    return {
        "t": {"type": "csv", "path": f"{scratch}/txn", "record_id": "customer_id",
              "mapping": {"email": "Email Address", "order_amount": "Order Amount", "transaction_date": "Transaction Date"}},
        "m": {"type": "tsv", "path": f"{scratch}/mem", "record_id": "customer_id"},
    }


STEPS = [
    {"name": "joined", "sql": "SELECT custom_upper(m.customer_name) AS name, CAST(t.order_amount AS DECIMAL(10,2)) AS amount "
                              "FROM filtered_t AS t JOIN m ON t.customer_id = m.customer_id"},
    {"name": "result", "sql": "SELECT name, SUM(amount) AS total FROM joined GROUP BY name"},
]


def config(spark, scratch, **extra):
    return {"data_sources": sources(spark, scratch), "custom_functions": [CUSTOM_UPPER], "steps": STEPS,
            "data_sink": {"out": {"type": "parquet", "path": f"{scratch}/out"}, "copy": {"type": "csv", "path": f"{scratch}/copy"}},
            "dead_letter": {"path": f"{scratch}/dl"}, "as_of": "2024-12-31", "run_id": "j1", "run_time": "2025-01-01 00:00:00",
            **extra}


def test_job_writes_dead_letter_and_identical_sinks(spark, scratch):
    result = run_job(spark, config(spark, scratch))
    out = spark.read.parquet(f"{scratch}/out").collect()
    copy = spark.read.csv(f"{scratch}/copy", header=True).collect()
    assert {(r[0], float(r[1])) for r in out} == {(None, 5.0), ("ANN", 10.0)}
    assert sorted((r[0], float(r[1])) for r in copy if r[0]) == [("ANN", 10.0)]
    dl = spark.read.parquet(f"{scratch}/dl")
    assert sorted(r["record_identifier_value"] for r in dl.collect()) == ["2", "3"]
    assert result.sinks_written == ["out", "copy"]


def test_dead_letter_is_written_before_a_failing_sink(spark, scratch):
    cfg = config(spark, scratch)
    cfg["data_sink"] = {"bad": {"type": "jdbc", "url": "jdbc:derby:/nonexistent/db", "table": "x"}}
    with pytest.raises(Exception):
        run_job(spark, cfg)
    assert spark.read.parquet(f"{scratch}/dl").count() == 2


def test_no_checks_leaves_dead_letter_path_untouched(spark, scratch):
    cfg = config(spark, scratch)
    cfg["data_sources"]["t"].pop("mapping")
    os.makedirs(f"{scratch}/dl")
    with open(f"{scratch}/dl/keep.txt", "w") as f:
        f.write("earlier contents")
    result = run_job(spark, cfg)
    assert result.dead_letter is None and os.path.exists(f"{scratch}/dl/keep.txt")


def test_unknown_sink_format_fails_before_anything_is_written(spark, scratch):
    cfg = config(spark, scratch)
    cfg["data_sink"] = {"bad": {"type": "file", "path": f"{scratch}/x", "format": "xml"}}
    with pytest.raises(ValueError):
        run_job(spark, cfg)
    assert not os.path.exists(f"{scratch}/dl")


def test_removed_and_custom_checks_take_effect(spark, scratch):
    cfg = config(spark, scratch)
    cfg["data_sources"]["t"]["remove_checks"] = [{"field": "email", "check_type": "Validity"}]
    cfg["data_sources"]["m"]["checks"] = [{"field": "customer_name", "predicate": "customer_name = ''", "check_type": "Validity"}]
    result = run_job(spark, cfg)
    got = sorted((r["source_name"], r["record_identifier_value"]) for r in result.dead_letter.collect())
    assert got == [("m", "4"), ("t", "3")]


def test_python_functions_need_a_callable_or_opt_in(spark):
    source = "def shout(s):\n    return s.upper() + '!' if s else None\n"
    with pytest.raises(ValueError):
        register_functions(spark, [{"name": "shout", "function": source, "return_type": "StringType"}])
    register_functions(spark, [{"name": "shout", "function": source, "return_type": "StringType"}], allow_python_source=True)
    register_functions(spark, [{"name": "twice", "function": lambda x: None if x is None else 2 * x, "return_type": "IntegerType()"}])
    row = spark.sql("SELECT shout('a') AS s, twice(21) AS t").first()
    assert (row["s"], row["t"]) == ("A!", 42)
    assert type_ddl("DecimalType(12, 2)") == "decimal(12,2)" and type_ddl("int") == "int"


def test_rerun_replaces_the_dead_letter(spark, scratch):
    cfg = config(spark, scratch)
    run_job(spark, cfg)
    first = spark.read.parquet(f"{scratch}/dl").count()
    run_job(spark, cfg)
    assert spark.read.parquet(f"{scratch}/dl").count() == first == 2
