"""The manifest's digests, proofs and root against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vigil.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root and, for each leaf, its siblings before and after it on every level."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, n in enumerate(at):
            first = n - n % 3
            paths[i].append(("".join(leaves[first:n]), "".join(leaves[n + 1 : first + 3])))
            at[i] = n // 3
        leaves = [sha("".join(leaves[i : i + 3])) for i in range(0, len(leaves), 3)]
    return leaves[0], paths


def proved(df):
    leaves = df.withColumn("leaf", manifest.digest("id", "text"))
    return manifest.with_proofs(leaves, "source", "id", "leaf").withColumn("found", manifest.fold("leaf", "proof")).collect()


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 250, None: 4, "": 1, "é": 82, "b": 81}, {"a": 3, "b": 1}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1000, s, None if i % 11 == 0 else f"t{i}\n" * (i % 3), "x") for s, n in sizes.items() for i in range(n)]
    rows += [rows[0], (None, "a", "", "x"), (5, "a", "y" * 100_000, "x")]
    got = proved(spark.createDataFrame(rows, "id long, source string, text string, root string").repartition(7))
    assert len(got) == len(rows)
    parts = {}
    for i, s, t, _ in rows:
        leaf = sha("".join("-" if v is None else f"{len(str(v))}:{v}" for v in (i, t)))
        parts.setdefault(s, []).append((i is not None, i or 0, leaf))
    trees = {s: tree([leaf for *_, leaf in sorted(parts[s])]) for s in sorted(parts, key=lambda s: (s is not None, (s or "").encode()))}
    root, upper = tree([top for top, _ in trees.values()])
    want = [(leaf[-1], top, root, path + up) for (s, (top, paths)), up in zip(trees.items(), upper) for leaf, path in zip(sorted(parts[s]), paths)]
    assert sorted((r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got) == sorted(want)
    assert all(r.found == r.root for r in got)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, "s", f"text {i}") for i in range(20)], "id long, source string, text string")
    leaves = rows.withColumn("leaf", manifest.digest("id", "text")).withColumn("other", manifest.digest("id", F.concat("text", F.lit(" "))))
    got = manifest.with_proofs(leaves, "source", "id", "leaf").select(manifest.fold("other", "proof").alias("found"), "root").collect()
    assert len(got) == 20 and all(r.found != r.root for r in got)


def test_an_empty_table_has_no_proofs(spark):
    assert proved(spark.createDataFrame([], "id long, source string, text string")) == []
