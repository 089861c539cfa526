"""Connectors: file round trips keep every value; remote connectors build scoped options."""

import datetime as dt
import math

import pytest

from vigil.sources import connectors, files, object_store
from vigil.sources.kafka import KafkaTopic, message_columns
from vigil.sources.mongodb import MongoCollection
from vigil.sources.object_store import AdlsLocation, S3Location

# Made-up values chosen to break naive CSV handling.
ODD = [
    ("1", None, " lead", "x,y", 'q"uote', "line\nbreak", "tab\there", "Zoë", "", "  "),
    ("01", "", "trail ", "", "", "", "", "", None, None),
]
ODD_SCHEMA = "a string, b string, c string, d string, e string, f string, g string, h string, i string, j string"


@pytest.mark.parametrize("fmt", ["csv", "tsv", "json", "parquet"])
def test_text_round_trip_is_exact(spark, scratch, fmt):
    df = spark.createDataFrame(ODD, ODD_SCHEMA)
    path = f"{scratch}/{fmt}"
    files.write_file(df, path, fmt)
    files.write_file(df, path, fmt)
    back = files.read_file(spark, path, fmt, schema=ODD_SCHEMA if fmt == "json" else None)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD, key=repr)


def test_json_keeps_nested_lists_nan_and_microseconds(spark, scratch):
    schema = "id string, ts timestamp_ntz, rate double, lines array<struct<q:bigint,p:double>>"
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    df = spark.createDataFrame([("a", ts, float("nan"), [(1, 2.5), (None, None)]), ("b", None, None, []), ("c", ts, 1.0, None)], schema)
    files.write_json(df, f"{scratch}/j")
    back = {r["id"]: r for r in files.read_json(spark, f"{scratch}/j", schema=schema).collect()}
    assert back["a"]["ts"] == ts and math.isnan(back["a"]["rate"])
    assert [tuple(x) for x in back["a"]["lines"]] == [(1, 2.5), (None, None)]
    assert back["b"]["lines"] == [] and back["c"]["lines"] is None


def test_unknown_format_fails_before_any_io():
    with pytest.raises(ValueError):
        files.check_format("xml")
    with pytest.raises(ValueError):
        connectors.check_config({"type": "s3", "bucket": "b", "file_path": "k", "format": "orc"})
    with pytest.raises(ValueError):
        connectors.check_config({"type": "ftp"})


def test_object_store_options_are_scoped_and_secret():
    adls = AdlsLocation("abfss://c@acct.dfs.core.windows.net/x/y.tsv", "tsv", "KEY")
    assert adls.options() == {"fs.azure.account.key.acct.dfs.core.windows.net": "KEY"} and "KEY" not in repr(adls)
    s3 = S3Location("bkt", "/a/b.parquet", "parquet", "ID", "SECRET", "eu-west-1")
    assert s3.uri == "s3a://bkt/a/b.parquet"
    assert all(k.startswith("fs.s3a.bucket.bkt.") for k in s3.options()) and "SECRET" not in repr(s3)


def test_mongo_collection_defaults_to_database():
    assert MongoCollection("mongodb://h", "shop").options()["collection"] == "shop"
    assert MongoCollection("mongodb://h", "shop", "invoices").collection_name == "invoices"


def test_kafka_messages_are_key_and_value_text(spark):
    df = spark.createDataFrame([("k", "v", 1), (None, None, 2)], "key string, value string, other int")
    assert [tuple(r) for r in message_columns(df).collect()] == [("k", "v"), (None, None)]
    with pytest.raises(ValueError):
        message_columns(df.drop("value"))
    opts = KafkaTopic("b:9092", "t", "earliest").read_options()
    assert opts["subscribe"] == "t" and opts["startingOffsets"] == "earliest"


S3_FILE = {"bucket": "b", "file_path": "/in/x", "format": "json", "access_key_id": "made-up-id", "secret_access_key": "made-up-secret", "region": "eu-west-1"}
ADLS_FILE = {"abfss_path": "abfss://c@acct.dfs.core.windows.net/in/x", "format": "tsv", "access_key": "made-up-key"}


def test_object_stores_hand_on_path_format_and_scoped_credentials(monkeypatch):
    """The keys are made up for the test; nothing is read or written."""
    calls = []
    monkeypatch.setattr(object_store, "read_file", lambda spark, path, fmt, schema, options: calls.append((path, fmt, options)))
    monkeypatch.setattr(object_store, "write_file", lambda df, path, fmt, options: calls.append((path, fmt, options)))
    s3, adls = object_store.S3Location.from_config(S3_FILE), object_store.AdlsLocation.from_config(ADLS_FILE)
    object_store.read_s3(None, s3, options={"x": "1"})
    object_store.write_s3(None, s3)
    object_store.read_adls(None, adls)
    object_store.write_adls(None, adls, options={"x": "1"})
    keys = {
        "fs.s3a.bucket.b.access.key": "made-up-id", "fs.s3a.bucket.b.secret.key": "made-up-secret",
        "fs.s3a.bucket.b.endpoint.region": "eu-west-1", "fs.s3a.bucket.b.endpoint": "s3.eu-west-1.amazonaws.com",
    }
    account = {"fs.azure.account.key.acct.dfs.core.windows.net": "made-up-key"}
    assert calls == [
        ("s3a://b/in/x", "json", {**keys, "x": "1"}), ("s3a://b/in/x", "json", keys),
        (ADLS_FILE["abfss_path"], "tsv", account), (ADLS_FILE["abfss_path"], "tsv", {**account, "x": "1"}),
    ]


@pytest.mark.parametrize("use", [object_store.read_s3, object_store.write_s3])
def test_unknown_format_stops_before_any_access(use):
    with pytest.raises(ValueError, match="unsupported file format"):
        use(None, object_store.S3Location.from_config({**S3_FILE, "format": "xlsx"}))


@pytest.mark.parametrize("fmt", ["csv", "tsv"])
def test_files_without_line_breaks_in_fields_are_split(spark, scratch, fmt):
    rows = spark.range(20_000).selectExpr("cast(id as string) AS id", "repeat('x', 50) AS filler").coalesce(1)
    files.write_file(rows, f"{scratch}/{fmt}", fmt)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128k")
    try:
        whole = files.read_file(spark, f"{scratch}/{fmt}", fmt)
        split = files.read_file(spark, f"{scratch}/{fmt}", fmt, options={"multiLine": "false"})
        assert whole.rdd.getNumPartitions() == 1
        assert split.rdd.getNumPartitions() > 4
        assert sorted(split.collect()) == sorted(whole.collect()) == sorted(rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
