"""Boundary cases of every check kind and of the quarantine, on rows built here."""

import datetime as dt

import pytest

from vigil.operators import checks as C
from vigil.operators.dead_letter import validate
from vigil.operators.quarantine import quarantine, quarantine_sources
from vigil.operators.rules import NAME_PATTERN, SSN_PATTERN, URL_PATTERN, ZIP_PATTERN
from vigil.session import RunContext

CTX = RunContext.create(as_of=dt.date(2024, 2, 29), run_id="t", run_time=dt.datetime(2024, 3, 1))


def failing_values(spark, values, check, lookups=None, dtype="string"):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"id int, v {dtype}")
    dl = validate(df, "src", "id", CTX, checks=[check], lookups=lookups)
    return sorted(values[int(r["record_identifier_value"])] for r in dl.collect()) if dl.count() else []


def check_cases(spark, check, passes, fails, **kw):
    got = failing_values(spark, passes + fails, check, **kw)
    assert sorted(got, key=repr) == sorted(fails, key=repr)


def test_not_null(spark):
    check_cases(spark, C.not_null("v"), ["", " ", "x"], [None])


def test_unique_counts_every_copy(spark):
    check_cases(spark, C.unique("v"), [None, None, "a", "A"], ["b", "b", "b"])


def test_contains(spark):
    check_cases(spark, C.contains("v", "@"), ["@", "a@b", None], ["a.b", ""])


def test_min_length_counts_characters(spark):
    check_cases(spark, C.min_length("v", 10), ["abcdefghij", "éééééééééé", None], ["123456789"])


def test_exact_length(spark):
    check_cases(spark, C.exact_length("v", 10), ["0000000001"], ["000000001", "00000000001"])


def test_name_pattern(spark):
    check_cases(spark, C.pattern("v", NAME_PATTERN), ["Ann Lee", " "], ["O'Neil", "Zoë", "", "Ann\n"])


def test_ssn_pattern(spark):
    check_cases(spark, C.pattern("v", SSN_PATTERN), ["000-00-0000"], ["000000000", "123-45-6789\n"])


def test_zip_pattern(spark):
    check_cases(spark, C.pattern("v", ZIP_PATTERN), ["00501"], ["1234", "12345-6789", "12345\n"])


def test_url_pattern(spark):
    check_cases(
        spark, C.pattern("v", URL_PATTERN),
        ["https://site.test/posts", "ftp://files.test", "http://ab"],
        ["HTTP://a.test", "http://a", "http://a.test/x y", "site.test", "http:// a.test"],
    )


def test_positive_reads_text_strictly(spark):
    check_cases(spark, C.positive("v"), ["0.01", " 5 ", "+3"], ["0", "-1", "abc", "NaN", "1,204.50", "1e3"])


def test_positive_on_doubles_fails_nan(spark):
    got = failing_values(spark, [0.01, 0.0, float("nan"), None], C.positive("v"), dtype="double")
    assert len(got) == 2 and 0.0 in got


def test_at_least(spark):
    check_cases(spark, C.at_least("v", 0), ["0", "0.00"], ["-0.01"])


def test_between(spark):
    check_cases(spark, C.between("v", 0, 120), ["0", "120", "42.5"], ["-1", "120.5", "forty"])


def test_not_future(spark):
    check_cases(spark, C.not_future("v"), ["29/02/2024", "01/01/1990"], ["01/03/2024", "31/02/2020", "2024-01-01", "1/1/2020"])


def test_recent_uses_calendar_year(spark):
    check_cases(spark, C.recent("v"), ["28/02/2023", "01/01/2030"], ["27/02/2023", "bad"])


def test_in_lookup_ignores_null_keys(spark):
    lookup = spark.createDataFrame([("A",), (None,), ("A",)], "code string")
    check_cases(spark, C.in_lookup("v", "codes", "code"), ["A", None], ["B", "a", ""], lookups={"codes": lookup})


def test_missing_lookup_fails_before_work(spark):
    df = spark.createDataFrame([(1, "A")], "id int, v string")
    with pytest.raises(ValueError, match="lookup tables not supplied"):
        validate(df, "src", "id", CTX, checks=[C.in_lookup("v", "codes", "code")])


def test_custom_check_reads_several_columns(spark):
    df = spark.createDataFrame([(1, 5, 3), (2, 1, 3), (3, None, 3)], "id int, a int, b int")
    dl = validate(df, "src", "id", CTX, checks=[C.custom("a", "Validity", "a > b", value_column="a")])
    assert [(r["record_identifier_value"], r["field_value"]) for r in dl.collect()] == [("1", "5")]


def test_null_fails_only_completeness(spark):
    df = spark.createDataFrame([(1, None)], "id int, v string")
    dl = validate(df, "src", "id", CTX, mapping={"v": "SSN"})
    assert [(r["check_type"], r["field_value"]) for r in dl.collect()] == [("Completeness", None)]


def test_dead_letter_row_shape(spark):
    df = spark.createDataFrame([(7, "x")], "id bigint, v string")
    row = validate(df, "src", "id", CTX, mapping={"v": "Email Address"}).first().asDict()
    assert row["run_id"] == "t" and row["source_name"] == "src" and row["field_name"] == "v"
    assert row["record_identifier_name"] == "id" and row["record_identifier_value"] == "7"
    assert row["check_type"] == "Validity" and row["run_time"] == dt.datetime(2024, 3, 1)


def test_typed_values_render_as_text(spark):
    from decimal import Decimal

    df = spark.createDataFrame(
        [(1, Decimal("-1.50"), dt.date(2030, 1, 1), 150, 120.0)],
        "id int, salary decimal(12,2), hired date, age int, rate double",
    )
    dl = validate(df, "s", "id", CTX, mapping={"salary": "Salary", "hired": "Hire Date", "age": "Age", "rate": "Tax Rate"})
    assert sorted(r["field_value"] for r in dl.collect()) == ["-1.50", "120.0", "150", "2030-01-01"]


def test_quarantine_null_identifiers_are_one_record(spark):
    df = spark.createDataFrame([(None, -1), (None, 1), (1, -1), (1, 1), (2, 1)], "id int, v int")
    dl = validate(df, "a", "id", CTX, checks=[C.at_least("v", 0)])
    other = validate(spark.createDataFrame([(2, -5)], "id int, v int"), "b", "id", CTX, checks=[C.at_least("v", 0)])
    kept = quarantine(df, dl.unionByName(other), "a", "id")
    assert [tuple(r) for r in kept.collect()] == [(2, 1)]


def test_failing_identifiers_are_counted_while_written(spark, monkeypatch):
    """Sources with NULL, repeated and no failing identifiers are quarantined without reading those again to count them."""
    df = spark.createDataFrame([("1",), ("1",), ("2",), (None,), (None,)], "id string")
    failed = [("a", "1"), ("a", "1"), ("a", None), ("b", "2"), ("other", "1")]
    dl = spark.createDataFrame(failed, "source_name string, record_identifier_value string")
    with monkeypatch.context() as m:
        m.setattr(type(df), "collect", lambda df: pytest.fail("failing identifiers are read again to count them"))
        clean = quarantine_sources({name: (df, "id") for name in ("a", "b", "c")}, dl)
    kept = {name: sorted(str(r.id) for r in rows.collect()) for name, rows in clean.items()}
    assert kept == {"a": ["2"], "b": ["1", "1", "None", "None"], "c": ["1", "1", "2", "None", "None"]}
