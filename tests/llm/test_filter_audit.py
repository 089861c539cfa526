"""The filter audit against filters that run one after the other."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from vigil.llm import filter_audit, queries

SCHEMA = "part string, a boolean, b boolean, c boolean, good boolean, label0 string"


def audit(df):
    return filter_audit.audit_filters(df, F.col("part"), {x.upper(): F.col(x) for x in "abc"}, {"good": F.col("good")})


def test_positions_are_counted_like_bits():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1000):
        words = rng.integers(0, 2**32, n, np.uint32)
        assert filter_audit.count_positions(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def test_audit_matches_filters_run_in_every_order(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["x", "y", "", None]), *(rng.choice([True, False, None]) for _ in range(4)), "z") for _ in range(300)]
    rows += [rows[0]] * 50
    want, shapley = {}, Counter()
    for part in {r[0] or "" for r in rows}:
        mine = [r for r in rows if (r[0] or "") == part]
        for order in permutations("ABC"):
            left = mine
            for step, f in enumerate(order, 1):
                at = 1 + "ABC".index(f)
                gone, left = [r for r in left if r[at]], [r for r in left if not r[at]]
                alone = sum(bool(r[at]) and sum(map(bool, r[1:4])) == 1 for r in mine)
                want[part, "".join(order), step] = len(left), len(gone), sum(bool(r[at]) for r in mine) - len(gone), alone, sum(bool(r[4]) for r in gone)
                shapley[part, f] += len(gone)
    got = audit(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost) for r in got} == want
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got)
    assert len(got) == len(want)


def test_no_documents_give_no_rows(spark):
    assert audit(spark.createDataFrame([], SCHEMA)).collect() == []


def test_report_counts_lengths_capitals_symbols_and_copies(spark, scratch):
    texts = ["w " * 250, " ".join(f"w{i}" for i in range(200)), "A" * 300 + " x" * 300, "a|b", "a|b", None, "", " ".join(f"w{i}" for i in range(200_000))]
    spark.createDataFrame([(i, t, "s", "e") for i, t in enumerate(texts)], "doc_id long, text string, source string, quality string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (3, None, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = {(r.filter_order, r.step): r for r in queries.filter_audit_report(spark, scratch).collect()}
    assert [got["ABCDE", i].removed for i in range(1, 6)] == [4, 2, 0, 0, 0]
    assert [got["EDCBA", i].removed for i in range(1, 6)] == [2, 1, 1, 1, 1]
    assert (got["ABCDE", 5].kept, got["ABCDE", 1].toxic_lost, got["ABCDE", 1].good_lost) == (2, 1, 0)
