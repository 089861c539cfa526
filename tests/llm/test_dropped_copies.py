"""Which documents stay when near-duplicates go; the texts are made up for these tests."""

import random

from vigil.llm.near_duplicates import drop_near_duplicates

SCHEMA = "doc_id long, text string, extra string"


def test_texts_decide_even_if_they_share_an_id(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=80)) for _ in range(6)]
    rows = [(1, texts[0], "a"), (1, texts[1], "b"), (2, texts[0].upper(), "c"), (3, texts[2], "d"), (3, texts[2], "d"), (3, texts[3], "e"),
            (4, texts[4], "f"), (None, texts[4], "g"), (None, texts[4], "g"), (5, texts[1] + " ", "h"), (5, texts[5], "i"), (6, None, "j"), (7, "", "k")]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        got = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), "doc_id", "text")
        assert got.columns == ["doc_id", "text", "extra"]
        assert sorted(r.extra for r in got.collect()) == ["a", "b", "d", "e", "f", "g", "g", "i", "j"]
