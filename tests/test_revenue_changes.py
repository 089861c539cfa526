"""Revenue kept by changes equals a full computation, however records are split; all rows are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from vigil.plans.revenue_changes import RevenueState

TXN = "txn_id long, customer_id string, order_amount string, source_file string, ingested_at timestamp_ntz"
MEMBER = "customer_id string, membership_status string, updated_at timestamp_ntz"


def made_up():
    rng = random.Random(9)
    at = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 150))
    txn = [(rng.randint(1, 40), rng.choice(["a", "b", "c", None]), rng.choice(["1.005", "20", "-3", "abc", None]), "f", at()) for _ in range(120)]
    members = [(rng.choice(["a", "b", "d", None]), rng.choice(["Gold", "Silver", None]), at()) for _ in range(15)]
    return txn + txn[:5], members + members[:2]


def expected(txn, members):
    out = {}
    for month in sorted({r[-1].strftime("%Y-%m") for r in txn + members}):
        known = lambda rows: sorted((r for r in rows if r[0] is not None and r[-1].strftime("%Y-%m") <= month), key=lambda r: (r[-1], *((v is not None, str(v)) for v in r[-2:0:-1])))
        current = {r[0]: r for r in sorted(known(txn), key=lambda r: (r[4], r[3], r[2] is not None, r[2] or "", r[1] is not None, r[1] or ""))}
        status = {r[0]: r[1] for r in sorted(known(members), key=lambda r: (r[2], r[1] is not None, r[1] or ""))}
        for _, customer, amount, *_ in current.values():
            if customer in status and amount in ("1.005", "20"):
                n, total = out.get((month, status[customer]), (0, Decimal(0)))
                out[month, status[customer]] = n + 1, total + Decimal(amount)
    return {k: (n, (total + Decimal("1e-9")).quantize(Decimal("0.01"))) for k, (n, total) in out.items()}


@pytest.mark.parametrize("splits", [[None], [dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 20, 7), None]])
def test_revenue_does_not_depend_on_the_runs(spark, scratch, splits):
    txn, members = made_up()
    frames = spark.createDataFrame(txn, TXN), spark.createDataFrame(members, MEMBER)
    state = RevenueState(spark, f"{scratch}/state")
    for until in splits:
        state.add(*frames, until)
        state = RevenueState(spark, f"{scratch}/state")  # as after a restart
    state.add(*frames)  # everything is in already
    got = {(r.month, r.membership_status): (r.transactions, r.amount) for r in state.revenue().collect()}
    assert got == expected(txn, members)
