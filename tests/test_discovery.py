"""Dependencies, references, causes and drift against full searches of small made-up tables."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from vigil.operators.causes import failure_causes


def dependencies_of(rows, names):
    out, determined = set(), defaultdict(list)
    for size in range(1, len(names)):
        for chosen in combinations(range(len(names)), size):
            groups = defaultdict(list)
            for r in rows:
                groups[tuple(r[i] for i in chosen)].append(r)
            for c in range(len(names)):
                if 2 * len(groups) > len(rows) or c in chosen or any({*d} <= {*chosen} for d in determined[c]):
                    continue
                breaking = len(rows) - sum(max(Counter(r[c] for r in g).values()) for g in groups.values())
                if 10 * breaking <= len(rows):
                    determined[c].append(chosen)
                    out.add((",".join(names[i] for i in chosen), names[c], breaking))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_causes_are_those_of_every_combination(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(600):
        a, b, c = rng.choice(["1", "2", None]), rng.choice("xyz"), rng.choice([*"pqrstuvw", *(str(i) for i in range(300))])
        rows.append((a, b, c, (a, b) == ("1", "x") or (a, c) == (None, "p") or b == "z" and rng.random() < 0.92 or rng.random() < 0.05))
    fails, seen, want = sum(r[3] for r in rows), {}, set()
    for size in (1, 2, 3):
        for fields in combinations(range(3), size):
            groups = defaultdict(list)
            for r in rows:
                groups[tuple((f, r[f]) for f in fields)].append(r[3])
            for cause, failed in groups.items():
                if 10 * sum(failed) >= 9 * len(failed) and 100 * sum(failed) >= fails and not any(part in seen for n in range(1, size) for part in combinations(cause, n)):
                    seen[cause] = True
                    want.add((tuple(("abc"[f], v) for f, v in cause), len(failed), sum(failed)))
    got = failure_causes(spark.createDataFrame(rows, "b string, c string, a string, failed boolean").toDF("a", "b", "c", "failed"), ["c", "a", "b"], "failed", least_part=0.01).collect()
    assert {(tuple(map(tuple, r.cause)), r.matching_rows, r.failing_rows) for r in got} == want and len(got) == len(want)


def test_without_failures_there_is_no_cause(spark):
    assert failure_causes(spark.createDataFrame([("x", False)], "a string, failed boolean"), ["a"], "failed").collect() == []
