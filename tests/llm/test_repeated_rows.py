"""Shards and leaks when rows repeat or items are short; the texts are made up for these tests."""

from collections import Counter

from vigil.llm.decontamination import with_leaks
from vigil.llm.sharding import assign_shards


def test_equal_rows_are_dealt_out_within_the_limit(spark):
    rows = [(1, "x" * 10, "a")] * 50 + [(2, "y" * 30, "b")] * 3 + [(None, None, "c")] * 4 + [(3, "z", "d")]
    got = assign_shards(spark.createDataFrame(rows, "id long, text string, bits string").repartition(6), "id", "text", 25).collect()
    assert Counter(r.bits for r in got) == {"a": 50, "b": 3, "c": 4, "d": 1}
    sizes, members = Counter(), Counter(r.shard for r in got)
    for r in got:
        sizes[r.shard] += len(r.text or "")
    assert all(size <= 25 or members[shard] == 1 for shard, size in sizes.items())
    assert len({r.shard for r in got if r.bits == "a"}) <= 26


def test_a_short_item_is_found_only_as_a_whole_text(spark):
    docs = spark.createDataFrame([(1, "paris"), (2, "We went to Paris by train, all of us."), (3, "one two three four five six"), (4, None)], "id long, text string")
    items = spark.createDataFrame([(7, "Paris"), (8, "one two three four five six"), (9, "")], "id long, text string")
    got = with_leaks(docs, "text", items, "id", "text").collect()
    assert {r.id: [x["item"] for x in r.leaks] for r in got} == {1: [7], 2: [], 3: [8], 4: []}
    assert all(not r.leaks for r in with_leaks(docs, "text", items.limit(0), "id", "text").collect())
