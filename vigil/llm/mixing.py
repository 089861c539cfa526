"""A sample of documents whose sources, languages and topics have given shares of the words.

Iterative proportional fitting scales the words of every combination of source, language and
topic until the totals of all three match their targets. Each combination's scale is the
probability with which its documents are kept. It is at most 1, so a scarce category keeps all
its documents and falls short of its share, and the sample keeps its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.values import quoted
from vigil.llm.columns import free_name

#: Stands for all values without a target of their own; it gets the rest of the weight.
OTHER = "(other)"


def _category(column: Column, targets: dict[str, float]) -> Column:
    return F.when(column.isin([k for k in targets if k != OTHER]), column).otherwise(F.lit(OTHER))


def _factors(words: np.ndarray, odds: np.ndarray, want: np.ndarray, most: float) -> np.ndarray:
    """For each row, the factor of ``odds`` with which ``words * min(most, odds)`` adds up to ``want``, or as near as it gets."""
    order = np.argsort(-odds, axis=1)
    words, odds = np.take_along_axis(words, order, 1), np.take_along_axis(odds, order, 1)
    # With the first cells of a row at the limit, the others share what is left.
    left = want[:, None] - (np.cumsum(words, 1) - words) * min(most, 1)
    weight = np.cumsum((words * odds)[:, ::-1], 1)[:, ::-1]
    factor = np.divide(left, weight, out=np.zeros_like(odds), where=weight > 0)
    fits = (weight > 0) & (factor * odds <= most * (1 + 1e-12))
    least = np.where((words > 0) & (odds > 0), odds, np.inf).min(1, initial=np.inf)
    return np.where(fits.any(1), factor[np.arange(len(odds)), fits.argmax(1)], 1 / least)


def rake(words: np.ndarray, targets: list[np.ndarray], size: float | None = None, rounds: int = 500, close: float = 1e-9) -> np.ndarray:
    """The chance of each cell of ``words``, which has one axis for each list of target shares.

    With a ``size``, the chances keep that share of all words. A category with fewer words than
    its share keeps them all; what it lacks, all if it has no words, goes to the others of its axis.
    Without one, the chances are the largest that give every category with words its share.
    """
    most = np.inf if size is None else 1.0
    have = [words.sum(tuple(a for a in range(words.ndim) if a != axis)) for axis in range(words.ndim)]
    total = min([words.sum() * (1 if size is None else size), *(h[s > 0].sum() for h, s in zip(have, targets))])
    wants = []
    for h, shares in zip(have, targets):
        odds = np.divide(shares, h, out=np.zeros_like(h), where=h > 0)
        wants.append(h * np.minimum(most, odds * _factors(h[None], odds[None], np.array([total]), most)))
    odds = np.ones_like(words)
    for _ in range(rounds):
        off = 0.0
        for axis, want in enumerate(wants):
            rows = [np.moveaxis(x, axis, 0).reshape(len(want), -1) for x in (words, odds)]
            scale = _factors(*rows, want, most)
            off = max(off, float(np.abs(scale[want > 0] - 1).max(initial=0)))
            odds = odds * scale.reshape([-1 if a == axis else 1 for a in range(words.ndim)])
            # Targets that no sample meets together drive the odds apart without end.
            odds = np.where(odds > 0, np.clip(odds, 1e-100, 1e100), 0)
        if off < close:
            break
    odds = np.where(words > 0, odds, 0)
    return odds / (odds.max(initial=0) or 1) if size is None else np.minimum(odds, 1)


def mixing_probabilities(docs: DataFrame, text_column: str, targets: dict[str, tuple[Column, dict[str, float]]], seed: int = 17, size: float | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``probability`` and ``kept`` for a sample with target shares.

    ``targets`` gives for each marginal a column and the shares of its values. Values without
    a share, null among them, are one category that gets the rest of the weight; so the number
    of combinations, which alone reaches the driver, is bounded by the targets. ``size`` is the
    share of all words to keep; categories too scarce for their share of it are kept whole. Without
    it, the sample is the largest whose expected words match all marginals, which one scarce
    category makes small. Whether a row is kept depends on
    ``seed`` and a hash of the row, so a repeated run keeps the same rows and equal rows stay
    or go together. Null and wordless texts count as one word. Columns of ``docs`` named like the
    three new ones are replaced.
    """
    shares = {name: {**{k: float(v) for k, v in given.items()}, OTHER: max(0.0, 1 - sum(v for k, v in given.items() if k != OTHER))} for name, (_, given) in targets.items()}
    marks = {free_name(docs, f"share_of_{name}"): _category(column, shares[name]) for name, (column, _) in targets.items()}
    draw, chance = free_name(docs, "draw"), free_name(docs, "chance")
    row = F.xxhash64(F.lit(seed), *[F.col(quoted(c)) for c, kind in docs.dtypes if "map<" not in kind])
    counted = docs.withColumns({**marks, draw: F.shiftrightunsigned(row, 11) / F.lit(float(1 << 53)), "n_words": F.greatest(F.coalesce(F.regexp_count(text_column, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("bigint")})
    cells = counted.groupBy(*marks).agg(F.sum("n_words").alias("words")).collect()
    places = [{k: i for i, k in enumerate(s)} for s in shares.values()]
    words = np.zeros([len(p) for p in places])
    for cell in cells:
        words[tuple(p[cell[m]] for p, m in zip(places, marks))] = cell.words
    scale = rake(words, [np.array(list(s.values())) for s in shares.values()], size)
    rows = [(*(cell[m] for m in marks), float(scale[tuple(p[cell[m]] for p, m in zip(places, marks))])) for cell in cells]
    table = docs.sparkSession.createDataFrame(rows, ", ".join(f"{m} string" for m in marks) + f", {chance} double")
    chosen = counted.join(F.broadcast(table), list(marks), "left")
    return chosen.withColumns({"probability": F.col(chance), "kept": F.col(draw) < F.col(chance)}).drop(draw, chance, *marks)
