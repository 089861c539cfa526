"""Properties of validation and quarantine over generated rows with odd values."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigil.operators.dead_letter import failing_rows, validate
from vigil.operators.quarantine import failing_records, held_back, quarantine, released
from vigil.operators.checks import checks_from_mapping
from vigil.session import RunContext, Tuning

CTX = RunContext.create(as_of=dt.date(2024, 12, 31), run_id="p", run_time=dt.datetime(2025, 1, 1))
MAPPING = {"email": "Email Address", "amount": "Order Amount", "day": "Transaction Date", "acct": "Account Number"}
SCHEMA = "id string, email string, amount string, day string, acct string"

ids = st.one_of(st.none(), st.sampled_from(["1", "2", "3", " 1", "01"]))
emails = st.one_of(st.none(), st.sampled_from(["a@b", "", "ab", "A@B ", "é@x"]))
amounts = st.one_of(st.none(), st.sampled_from(["1", "0", "-2", " 3.50", "NaN", "abc", "1,2"]))
days = st.one_of(st.none(), st.sampled_from(["31/12/2024", "30/12/2023", "31/02/2024", "2024-01-01", "01/01/2030"]))
accts = st.one_of(st.none(), st.sampled_from(["0123456789", "0123456789", "12345", "abcdefghij"]))
rows = st.lists(st.tuples(ids, emails, amounts, days, accts), min_size=0, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def as_multiset(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(data=rows)
def test_clean_and_held_back_add_up_to_the_input(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    dl = validate(df, "s", "id", CTX, mapping=MAPPING)
    kept, removed = as_multiset(quarantine(df, dl, "s", "id")), as_multiset(held_back(df, dl, "s", "id"))
    assert kept + removed == as_multiset(df)
    assert not (set(kept) & set(removed))


@SETTINGS
@given(data=rows)
def test_fused_validation_equals_rule_by_rule(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    fused = as_multiset(validate(df, "s", "id", CTX, mapping=MAPPING))
    single = Counter()
    for check in checks_from_mapping(MAPPING):
        single += as_multiset(validate(df, "s", "id", CTX, checks=[check]))
    assert fused == single


@SETTINGS
@given(data=rows)
def test_results_do_not_depend_on_partitioning_or_join_plan(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    base = as_multiset(validate(df.repartition(1), "s", "id", CTX, mapping=MAPPING))
    shuffled = as_multiset(validate(df.repartition(5), "s", "id", CTX, mapping=MAPPING, tuning=Tuning(broadcast_rows=0)))
    hot_split = as_multiset(validate(df.repartition(3), "s", "id", CTX, mapping=MAPPING, tuning=Tuning(broadcast_rows=1)))
    assert base == shuffled == hot_split


@SETTINGS
@given(data=rows)
def test_rerunning_on_clean_rows_only_removes_through_uniqueness(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    mapping = {k: v for k, v in MAPPING.items() if k != "acct"}
    once = quarantine(df, validate(df, "s", "id", CTX, mapping=mapping), "s", "id")
    twice = quarantine(once, validate(once, "s", "id", CTX, mapping=mapping), "s", "id")
    assert as_multiset(once) == as_multiset(twice)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_narrow_steps_hold_back_and_release_the_same_rows(spark, broadcast_rows):
    ctx, tuning = CTX, Tuning(broadcast_rows=broadcast_rows)
    rows = [(i % 23 or None, f"{i}", "a@b" if i % 4 else "ab") for i in range(60)] + [(100 + i % 9, "same", "ab") for i in range(20)] + [(200, "same", "a@b")] * 2
    df = spark.createDataFrame(rows, "id long, other string, email string")
    mapping = {"email": "Email Address"}
    dl = validate(df, "s", "id", ctx, mapping=mapping)
    held = failing_records(df, failing_rows(df, ctx, mapping=mapping), "id", tuning)
    assert as_multiset(held) == as_multiset(held_back(df, dl, "s", "id"))
    assert as_multiset(released(df, dl, "s", "id", tuning)) == as_multiset(quarantine(df, dl, "s", "id"))
