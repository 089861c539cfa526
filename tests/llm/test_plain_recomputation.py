"""Model scores and benchmark leaks against plain recomputation over small made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigil.llm.decontamination import with_leaks
from vigil.llm.ngram_model import score_texts

END = "\n"
FOLDS = 4


def plain_scores(texts, training):
    """Log10 probability of each text: deleted interpolation with the estimates themselves, not rounded to steps."""
    tokens = [[*(t or "").lower().split(), END] for t in texts]
    pairs = [list(zip([END, *ws], ws)) for ws in tokens]
    words, together = Counter(), Counter()
    for i in training:
        words.update(tokens[i])
        together.update(pairs[i])
    total, equal = words.total(), 1 / (len(words) + 1)
    held_out = []
    for fold in range(FOLDS):
        own = [i for i in training if i % FOLDS == fold]
        own_words, own_pairs = Counter(), Counter()
        for i in own:
            own_words.update(tokens[i])
            own_pairs.update(pairs[i])
        for (a, b), n in own_pairs.items():
            seen = words[a] - own_words[a]
            both = together[a, b] - n
            held_out.append((seen.bit_length(), n, (both / max(seen, 1), (words[b] - own_words[b]) / (total - own_words.total()), equal)))
    weights = {bucket: [1 / 3] * 3 for bucket in range(66)}
    for _ in range(60):
        shares = {bucket: [0.1] * 3 for bucket in weights}
        for bucket, n, estimates in held_out:
            parts = [w * p for w, p in zip(weights[bucket], estimates)]
            for k in range(3):
                shares[bucket][k] += n * parts[k] / sum(parts)
        weights = {bucket: [x / sum(share) for x in share] for bucket, share in shares.items()}
    out = []
    for text in pairs:
        score = 0.0
        for a, b in text:
            w = weights[words[a].bit_length()]
            score += math.log10(w[0] * together[a, b] / max(words[a], 1) + w[1] * words[b] / total + w[2] * equal)
        out.append(score)
    return out


def test_model_scores_match_a_plain_model(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(120):
        at, words = rng.randrange(50), []
        for _ in range(rng.randint(1, 60)):
            at = (at * 7 + 3) % 50 if rng.random() < 0.6 else min(int(rng.expovariate(0.05)), 300)
            words.append(f"Word{at}")
        texts.append(" ".join(words))
    texts += [None, "", texts[0], "never seen before"]
    training = [i for i in range(len(texts)) if i % 5 and i < 120]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc long, text string").coalesce(1)
    got = {r.id: r.score for r in score_texts(rows, "doc", "text", (F.col("doc") % 5 != 0) & (F.col("doc") < 120)).collect()}
    for i, score in enumerate(plain_scores(texts, training)):
        assert got[i] == pytest.approx(score, rel=0.01, abs=0.02)


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_leaks_match_a_search_of_every_window(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [rng.choices(vocabulary, k=rng.randint(15, 80)) for _ in range(25)]
    texts = []
    for i in range(150):
        passage = list(items[i % len(items)])
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(passage))
            passage[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 2))
        texts.append([*rng.choices(vocabulary, k=rng.randint(0, 50)), *passage, *rng.choices(vocabulary, k=rng.randint(0, 50))])
    expected = {}
    for i, words in enumerate(texts):
        for j, item in enumerate(items):
            own, best = shingles(item), (0.0, 0)
            for at in range(len(words) - len(item) + 1):
                window = shingles(words[at : at + len(item)])
                best = max(best, ((own & window).total() / (own | window).total(), -at))
            if best[0] >= 0.8:
                expected[i, j] = (pytest.approx(best[0]), -best[1])
    docs = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(texts)], "doc long, text string")
    benchmark = spark.createDataFrame([(j, ", ".join(t)) for j, t in enumerate(items)], "item long, text string")
    found = with_leaks(docs, "text", benchmark, "item", "text").collect()
    assert len(expected) > 60
    assert {(r.doc, leak.item): (leak.similarity, leak.first_word) for r in found for leak in r.leaks} == expected


def test_an_empty_benchmark_leaks_nowhere(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc long, text string")
    none = spark.createDataFrame([], "item long, text string")
    assert [r.leaks for r in with_leaks(docs, "text", none, "item", "text").collect()] == [[], []]
