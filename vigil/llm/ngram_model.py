"""A word-pair language model with deleted interpolation, fitted to a corpus and applied to it.

The probability of a word after another mixes three estimates: how often the pair follows its
first word, how common the word is, and an equal share for every word. The weights depend on
how often the first word was seen. They are learned by expectation-maximisation on deleted
counts: each fold of a block's training texts is predicted from all counts but its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import chunks
from vigil.llm.words import LOWER, find_words, hash_words, mix
from vigil.session import materialize

SCORES = "id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
#: The token after the last word of every text, and before the first of the next.
END = np.uint64(0x5851F42D4C957F2D)
FOLDS = 4
#: Estimates are grouped by this many steps per factor of two when weights are learned.
STEPS = 4
_WORD, _PAIR = 0, 1


def _tokens(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of a block, hashes of each token with the one before, and each text's start."""
    data, starts = chunks.block_text(block)
    data = LOWER[data]
    first, lengths, bounds = find_words(data, starts)
    bounds = bounds + np.arange(len(bounds))
    tokens = np.full(bounds[-1], END)
    word = np.ones(len(tokens), bool)
    word[bounds[1:] - 1] = False
    tokens[word] = hash_words(data, first, lengths)
    before = np.append(END, tokens[:-1])
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens), bounds


def _questions(shards: int):
    def ask(block: dict) -> Iterator[dict]:
        tokens, pairs, bounds = _tokens(block)
        learned = np.repeat(np.asarray(block["flags"], bool), np.diff(bounds))
        for kind, stream in ((_WORD, tokens), (_PAIR, pairs)):
            keys, at = np.unique(stream, return_inverse=True)
            yield from chunks.questions(block["chunk"], kind, keys, np.bincount(at[learned], minlength=len(keys)).astype(np.int32), shards)

    return ask


def _count(notes: np.ndarray, first: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, int, int]:
    counts = np.add.reduceat(notes, first, dtype=np.int64)
    return counts[key], int(counts.sum()), int((counts > 0).sum())


def _bucket(seen: np.ndarray) -> np.ndarray:
    """0 for a word never seen, else one more than the whole part of its count's base-two logarithm."""
    return np.where(seen > 0, np.frexp(np.maximum(seen, 1))[1], 0)


def _deleted_estimates(total: int):
    """Of every fold's pairs: the estimates from all counts but the fold's own, in steps, with their number."""

    def use(block: dict, counts: dict[int, np.ndarray]) -> Iterator[dict]:
        tokens, pairs, bounds = _tokens(block)
        word = np.unique(tokens, return_inverse=True)[1]
        _, where, pair = np.unique(pairs, return_index=True, return_inverse=True)
        second, end = word[where], np.searchsorted(np.unique(tokens), END)
        first = np.where(where > 0, word[where - 1], end)
        fold = np.where(np.asarray(block["flags"], bool), np.arange(len(bounds) - 1) % FOLDS, -1)
        fold = np.repeat(fold, np.diff(bounds))
        found = []
        for f in range(FOLDS):
            own = fold == f
            words = counts[_WORD] - np.bincount(word[own], minlength=len(counts[_WORD]))
            own_pairs = np.bincount(pair[own], minlength=len(where))
            p = np.flatnonzero(own_pairs)
            context, left = words[first[p]], max(total - int(own.sum()), 1)
            with np.errstate(divide="ignore"):
                steps = [np.where(x > 0, np.round(-STEPS * np.log2(x)), 999).astype(np.int64) for x in ((counts[_PAIR] - own_pairs)[p] / np.maximum(context, 1), words[second[p]] / left)]
            found.append(np.column_stack([(_bucket(context) * 1000 + steps[0]) * 1000 + steps[1], own_pairs[p]]))
        keys, at = np.unique(np.concatenate(found)[:, 0], return_inverse=True)
        for key, n in zip(keys.tolist(), np.bincount(at, np.concatenate(found)[:, 1], len(keys)).tolist()):
            yield {"estimates": key, "n": n}

    return use


def learn_weights(estimates: np.ndarray, n: np.ndarray, words: int, rounds: int = 60) -> np.ndarray:
    """Weights of the pair, word and equal-share estimates for each bucket of first words."""
    bucket, rest = np.divmod(estimates, 1_000_000)
    steps = np.column_stack(np.divmod(rest, 1000))
    p = np.column_stack([np.where(steps == 999, 0.0, 2.0 ** (-steps / STEPS)), np.full(len(n), 1 / (words + 1))])
    weights = np.full((66, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[bucket] * p
        share *= (n / share.sum(1))[:, None]
        got = np.column_stack([np.bincount(bucket, share[:, k], 66) for k in range(3)]) + 0.1
        weights = got / got.sum(1, keepdims=True)
    return weights


def _scores(total: int, distinct: int, weights: np.ndarray):
    def use(block: dict, counts: dict[int, np.ndarray]) -> Iterator[dict]:
        tokens, pairs, bounds = _tokens(block)
        seen = counts[_WORD][np.unique(tokens, return_inverse=True)[1]]
        together = counts[_PAIR][np.unique(pairs, return_inverse=True)[1]]
        context = np.append(seen[tokens == END][:1], seen[:-1])
        w = weights[_bucket(context)]
        p = w[:, 0] * together / np.maximum(context, 1) + w[:, 1] * seen / max(total, 1) + w[:, 2] / (distinct + 1)
        base = np.log10((seen + 0.5) / (total + 0.5 * (distinct + 1)))
        sums = [np.add.reduceat(x, bounds[:-1]).tolist() for x in (seen > 0, base, np.log10(p))] if len(bounds) > 1 else [[]] * 3
        for i, (doc, flag, size) in enumerate(zip(block["ids"], block["flags"], np.diff(bounds).tolist())):
            yield {"id": doc, "training": flag, "n_tokens": size, "n_known": int(sums[0][i]), "train_tokens": total, "base_score": sums[1][i], "score": sums[2][i]}

    return use


def score_texts(docs: DataFrame, id_column: str, text_column: str, training: Column) -> DataFrame:
    """Fit the model to the texts for which ``training`` holds and score every text with it.

    Words are runs of bytes other than white space, with A-Z in lower case; each text ends
    with one more token. Returns a row for each row of ``docs``: ``id``, ``training``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (all training
    tokens), ``base_score`` (log10 probability from smoothed word counts alone) and ``score``
    (log10 probability under the model). A null text counts as empty, a null ``training`` as
    false; repeated rows are scored, and learned from, as often as they occur.
    """
    blocks = chunks.pack(docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(training, F.lit(False)).alias("flag"), F.col(text_column).alias("text")))
    asked = chunks.ask(blocks, _questions(chunks.shard_count(blocks)))
    answers = materialize(chunks.answer(asked, np.int32, _count), "counts")
    total, distinct = answers.filter(F.col("kind") == _WORD).agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    kinds = {_WORD: np.int64, _PAIR: np.int64}
    told = answers.select("chunk", "kind", "shard", "answer")
    deleted = chunks.with_answers(blocks, told, kinds, _deleted_estimates(total), "estimates bigint, n double")
    rows = deleted.groupBy("estimates").agg(F.sum("n").alias("n")).orderBy("estimates").collect()
    weights = learn_weights(np.array([r.estimates for r in rows], np.int64), np.array([r.n for r in rows], float), distinct)
    return chunks.with_answers(blocks, told, kinds, _scores(total, distinct, weights), SCORES)
