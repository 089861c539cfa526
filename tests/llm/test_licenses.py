"""Licence labels and places of phrases, against a plain search of made-up texts."""

import random
import re

from vigil.llm.license_scan import PHRASES, STATEMENTS, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Labels that a statement of another licence rightly brings with it.
ALSO = {"agpl": {"gpl"}, "lgpl": {"gpl"}, "gpl": {"gpl"}, "apache-2.0": {"apache"}, "cc-by-nc": {"cc"}, "cc-by-sa": {"cc"}}


def scan(spark, texts, **options):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc long, text string").repartition(4)
    return {r.id: r for r in scan_licenses(rows, "doc", "text", **options).collect()}


def test_places_of_phrases_match_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["CC", "by", "general", "Public", "license", "all", "rights", "reserved", "é"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ". "]) for _ in range(rng.randint(0, 300))) for _ in range(60)]
    texts += [None, "", "cc by " * 20_000, "by cc"]
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        places, labels = [], set()
        for label, phrase in PHRASES:
            wanted = phrase.split()
            found = [at for at in range(len(words)) if words[at : at + len(wanted)] == wanted]
            places += found
            labels.update([label] * bool(found))
        assert (got[i].n_words, got[i].n_places, got[i].first_word, got[i].last_word) == (len(words), len(places), min(places, default=None), max(places, default=None))
        assert got[i].phrase_labels == ",".join(sorted(labels))


def test_each_statement_gets_its_own_label(spark):
    rng = random.Random(4)
    texts = []
    for _, statement in STATEMENTS:
        words = statement.split()
        if len(words) > 15:
            words[7] = "changed"
        around = [f"word{rng.randint(0, 99)}" for _ in range(40)]
        texts.append(" ".join([*around, *words, *around]))
    got = scan(spark, texts)
    for i, (label, _) in enumerate(STATEMENTS):
        found = set(got[i].labels.split(","))
        assert label in found and found <= {label} | ALSO.get(label, set()), (label, found)


def test_words_of_a_statement_in_other_order_do_not_count(spark):
    rng = random.Random(5)
    long = [text.split() for _, text in STATEMENTS if len(text.split()) > 12]
    texts = [" ".join(rng.sample(words, len(words)) * 3) for words in long]
    assert {r.labels for r in scan(spark, texts, phrases=()).values()} == {""}
