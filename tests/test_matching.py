"""Similar names, near codes, repeated charges and linked customers against plain searches.

All names, codes and charges are made up for these tests.
"""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from vigil.operators.code_repair import nearest_codes
from vigil.operators.linking import linked_groups
from vigil.operators.similarity import similar_pairs
from vigil.plans.customer_history import compare_dead_letters, revenue_per_linked_customer, with_status_of_day
from vigil.plans.matching import alike_members, code_repairs, repeats_within_a_day


def test_similar_pairs_are_those_of_all_pairs(spark):
    rng = random.Random(1)
    sets = [(i, rng.choice("xy"), sorted(rng.sample("abcdefghijklmnop", rng.randint(1, 9)))) for i in range(200)]
    want = {(a[0], b[0]) for a in sets for b in sets if a[0] < b[0] and a[1] == b[1]
            and 100 * len({*a[2]} & {*b[2]}) >= 65 * len({*a[2]} | {*b[2]})}
    got = similar_pairs(spark.createDataFrame(sets, "id long, g string, items array<string>"), ["g"], 65).collect()
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_names_match_whatever_their_case_accents_and_order(spark):
    rows = [("1", "José María Pérez", "ES", "40"), ("2", "PEREZ, jose-maria", "ES", "40"), ("3", "Perez Jose Maria", "ES", "41"),
            ("4", "jose maria perez", "ES", "40"), ("5", "...", "ES", "40"), ("6", "...", "ES", "40"), ("7", None, "ES", "40"),
            ("8", "Ann Lee", None, "40"), ("9", "Ann Lee", None, "40")]
    got = alike_members(spark.createDataFrame(rows, "customer_id string, customer_name string, country_code string, age string")).collect()
    assert sorted(map(tuple, got)) == [("1", 2, "2"), ("2", 2, "1"), ("4", 2, "1")]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_codes_are_those_of_all_codes(spark):
    rng = random.Random(2)
    word = lambda low: "".join(rng.choices("abAß1 ", k=rng.randint(low, 6)))
    codes, values = {word(1) for _ in range(60)}, {word(0) for _ in range(150)} | {"x" * 500, "", "a" * 8}
    want = []
    for v in values:
        near = {c: edits(v.upper(), c.upper()) for c in codes}
        want += [(v, c, d) for c, d in near.items() if d == min(near.values()) <= 2]
    frame = lambda texts, name: spark.createDataFrame([(t,) for t in texts], f"{name} string")
    assert sorted(map(tuple, nearest_codes(frame(values, "value"), frame(codes, "code")).collect())) == sorted(want)
    assert nearest_codes(frame(values, "value"), frame([], "code")).collect() == []


def test_repairs_count_rows_and_ignore_repeated_codes(spark):
    txn = spark.createDataFrame([("prd1",), ("prd1",), ("PRD1",), (None,), ("zzzzzzz",)], "code_seen string")
    codes = spark.createDataFrame([("PRD1",), ("PRD1",), (None,)], "code string")
    assert [tuple(r) for r in code_repairs(txn, "code_seen", codes).collect()] == [("code_seen", "prd1", "PRD1", 0, 2)]


def test_repeated_charges_within_a_day(spark):
    at = dt.datetime(2024, 3, 31, 23, 59, 59, 500_000)
    later = lambda **k: at + dt.timedelta(**k)
    rows = [
        (1, "c", "12.50", "EUR", at), (2, "c", " 12.5", "EUR", later(seconds=1)), (3, "c", "+012.500", "EUR", later(hours=24, seconds=1)),
        (4, "c", "12.5", "EUR", later(hours=48, seconds=1, microseconds=1)), (5, "c", "12.5", "USD", later(seconds=2)), (6, None, "12.5", "EUR", at), (7, None, "12.5", "EUR", at),
        (8, "d", "-5", "EUR", at), (9, "d", "-5", "EUR", at), (11, "d", "100", "EUR", at), (10, "d", "100.0", "EUR", at), (12, "d", "10", "EUR", at), (13, "d", "abc", "EUR", at), (14, "d", "1" * 45, "EUR", at), (15, "d", "1" * 45, "EUR", later(microseconds=1_999_999)),
    ]
    got = repeats_within_a_day(spark.createDataFrame(rows, "txn_id long, customer_id string, order_amount string, currency_code string, ingested_at timestamp_ntz")).collect()
    assert sorted(map(tuple, got)) == [(2, "c", " 12.5", 1, 1), (3, "c", "+012.500", 2, 86400), (11, "d", "100", 10, 0), (15, "d", "1" * 45, 14, 1)]


def test_status_is_the_newest_before_the_end_of_the_day(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    members = [(rng.choice(["a", "b", None]), rng.choice(["Gold", "Silver", None]), start + dt.timedelta(hours=6 * rng.randint(0, 60))) for _ in range(40)]
    members += members[:5]
    txn = [(i, rng.choice(["a", "b", "c", None]), (start + dt.timedelta(days=rng.randint(-3, 16))).strftime("%d/%m/%Y"), "1") for i in range(80)]
    txn += [txn[0], (99, "a", None, "1")]
    want = []
    for i, c, day, amount in txn:
        end = dt.datetime.strptime(day, "%d/%m/%Y") + dt.timedelta(days=1) if day else start - dt.timedelta(days=9)
        known = max(((at, s is not None, s or "", s) for m, s, at in members if m == c and c and at < end), default=(None,) * 4)
        want.append((i, c, day, amount, known[3], known[0]))
    got = with_status_of_day(spark.createDataFrame(txn, "txn_id long, customer_id string, transaction_date string, order_amount string"),
                             spark.createDataFrame(members, "customer_id string, membership_status string, updated_at timestamp_ntz")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_linked_customers_share_contacts_through_any_number_of_links(spark):
    rng = random.Random(4)
    pick = lambda n: rng.choice([None, "", *(f"{i}" for i in range(n))])
    rows = [(f"{rng.randint(0, 60)}", pick(60), pick(60), pick(60), rng.choice(["EUR", "USD"]), f"{rng.randint(1, 999)}.005") for _ in range(90)]
    rows += [(f"9{i}", None, None, "chain" if i == 0 else None, "EUR", "1") for i in range(3)] + [(None, "1", "1", "1", "EUR", "5")]
    group = {r[0]: r[0] for r in rows if r[0]}
    for _ in group:
        shared = defaultdict(list)
        for r in rows:
            for i in (1, 2, 3):
                if r[0] and r[i]:
                    shared[i, r[i]].append(r[0])
        for ids in shared.values():
            low = min(group[i] for i in ids)
            for i in ids:
                group[i] = min(group[i], low)
    totals = defaultdict(Decimal)
    for r in rows:
        if r[0]:
            totals[group[r[0]], r[4]] += Decimal(r[5])
    want = {k: (sum(g == k[0] for g in group.values()), (v + Decimal("1e-9")).quantize(Decimal("0.01"))) for k, v in totals.items()}
    got = revenue_per_linked_customer(spark.createDataFrame(rows, "customer_id string, email string, phone string, account_number string, currency_code string, order_amount string")).collect()
    assert {(r.group_id, r.currency_code): (r.customers, r.total_amount) for r in got} == want


@pytest.mark.parametrize("earlier, later, want", [
    ([("1", "a", "V"), ("2", "a", "V")], [("2", "a", "V"), ("3", "a", "V"), ("3", "a", "C")], {("a", "V", 1, 1, 1), ("a", "C", 1, 0, 0)}),
    ([], [], set()),
])
def test_compared_dead_letters(spark, earlier, later, want):
    frame = lambda rows: spark.createDataFrame(rows, "record_identifier_value string, field_name string, check_type string")
    assert {tuple(r) for r in compare_dead_letters(frame(earlier), frame(later)).collect()} == want


def test_contacts_of_one_customer_cost_no_links(spark, monkeypatch):
    seen = []
    monkeypatch.setattr("vigil.plans.customer_history.linked_groups", lambda links: seen.append(links.where("a != b").count()) or linked_groups(links))
    rows = [(f"{i}", f"mail {i}", f"phone {i}", "one" if i < 3 else f"account {i}", "EUR", "1") for i in range(9)]
    got = revenue_per_linked_customer(spark.createDataFrame(rows, "customer_id string, email string, phone string, account_number string, currency_code string, order_amount string")).collect()
    assert seen == [2]
    assert sorted((r.group_id, r.customers) for r in got) == [("0", 3), *((f"{i}", 1) for i in range(3, 9))]
