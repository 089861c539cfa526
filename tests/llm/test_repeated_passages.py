"""Removal of repeated passages against a search of every run of words, on small made-up texts."""

import random

import pytest

from vigil.llm.substring_dedup import remove_repeats


def expected(rows, length):
    """Kept text and removed spans of each row, by comparing every run with those of earlier documents."""
    last = float("inf")
    runs = {}
    for doc, text in rows:
        words = (text or "").split()
        for i in range(len(words) - length + 1):
            run = tuple(words[i : i + length])
            runs[run] = min(runs.get(run, last), last if doc is None else doc)
    out = []
    for doc, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - length + 1):
            if runs[tuple(words[i : i + length])] < (last if doc is None else doc):
                gone.update(range(i, i + length))
        spans = [(i, next(n for n in range(i, len(words) + 1) if n not in gone) - i) for i in sorted(gone) if i - 1 not in gone]
        out.append((doc, len(words), len(gone), spans, " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def made_up(vocabulary, seed):
    """Texts of few words, so that anchors meet in many surroundings; with copies, repeated ids and odd rows."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(vocabulary)], k=rng.randint(0, 60))) for _ in range(80)]
    texts += [texts[3], texts[3], f"{texts[8]} {texts[9]} {texts[11]}", f"end {texts[9]}", "w0 " * 200, "w0 " * 90, None, "", " \n ", "w1"]
    rows = [(rng.randint(0, 70), t) for t in texts]
    return [*rows, rows[5], (None, texts[6]), (None, texts[7])]


@pytest.mark.parametrize("common", [0, 40, 1 << 16])
@pytest.mark.parametrize("length, vocabulary", [(1, 200), (2, 40), (5, 3), (13, 2), (13, 500), (20, 1)])
def test_removed_spans_are_those_of_every_earlier_run(spark, length, vocabulary, common):
    rows = made_up(vocabulary, length)
    found = remove_repeats(spark.createDataFrame(rows, "doc long, text string").repartition(5), "doc", "text", length, common)
    got = [(r.id, r.n_words, r.n_removed, [(s.first, s.words) for s in r.spans], r.kept) for r in found.collect()]
    assert sorted(got, key=repr) == expected(rows, length)


def test_few_words_have_no_repeats(spark):
    rows = spark.createDataFrame([(1, "a b c d e f g h i j"), (2, "a")], "doc long, text string").coalesce(1)
    assert {r.id: r.n_removed for r in remove_repeats(rows, "doc", "text").collect()} == {1: 0, 2: 0}
