"""Language of a text from a bidirectional gated recurrent network over its bytes.

Two gated layers read the bytes, one forwards and one backwards. At every byte their states
give a probability for each language; a text's probabilities are the mean over its bytes.
The network is small, so it is trained in seconds by backpropagation through time on a bounded
sample of labelled texts and then applied to whole texts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.columns import free_name
from vigil.llm.words import joined, pieces

UNKNOWN = "und"
#: Texts are read in stretches of this many bytes; each starts with empty states.
STRETCH = 96
#: Fills up short stretches; no UTF-8 text has this byte.
_PAD = 255


@dataclass
class Network:
    """Weights of both directions. Update gates come before candidate states in the columns.

    ``inputs`` (2, 256, 2h) has each byte's part, ``states`` (2, h, 2h) that of the state before,
    ``out`` (2, h, languages) and ``bias`` make the languages' scores.
    """

    inputs: np.ndarray
    states: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @staticmethod
    def create(languages: int, hidden: int, rng: np.random.Generator) -> "Network":
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return Network(draw(2, 256, 2 * hidden), draw(2, hidden, 2 * hidden), draw(2, hidden, languages), np.zeros(languages, np.float32))

    def read(self, text: np.ndarray, way: int, gates: list | None = None) -> np.ndarray:
        """States (steps, stretches, h) after each byte of ``text`` (steps, stretches) in one direction.

        Half of each update gate's input goes through the hyperbolic tangent, which gives the
        logistic function, so one call serves gates and candidates.
        """
        hidden = self.states.shape[1]
        half = np.repeat(np.array([0.5, 1], np.float32), hidden)
        table, recur = self.inputs[way] * half, self.states[way] * half
        table[_PAD, :hidden] = -1e4
        state = np.zeros((text.shape[1], hidden), np.float32)
        states = np.empty((*text.shape, hidden), np.float32)
        for t in range(len(text)) if way == 0 else range(len(text) - 1, -1, -1):
            g = table[text[t]]
            g += state @ recur
            np.tanh(g, out=g)
            update, new = g[:, :hidden], g[:, hidden:]
            update *= 0.5
            update += 0.5
            if gates is not None:
                gates.append((t, state, g))
            state = state + update * (new - state)
            states[t] = state
        return states

    def probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        p = np.exp(np.minimum(forward @ self.out[0] + backward @ self.out[1] + self.bias, 60))
        p /= p.sum(-1, keepdims=True)
        return p

    def gradients(self, text: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
        gates: tuple[list, list] = ([], [])
        states = [self.read(text, way, gates[way]) for way in (0, 1)]
        error = self.probabilities(*states)
        error[:, np.arange(text.shape[1]), language] -= 1
        error *= (text != _PAD)[..., None] / np.float32(text.size)
        hidden = self.states.shape[1]
        d_in, d_state, d_out = (np.zeros_like(x) for x in (self.inputs, self.states, self.out))
        for way in (0, 1):
            d_out[way] = np.tensordot(states[way], error, ([0, 1], [0, 1]))
            from_out = error @ self.out[way].T
            carried, steps = np.zeros_like(from_out[0]), np.empty((*text.shape, 2 * hidden), np.float32)
            for t, before, g in reversed(gates[way]):
                carried = carried + from_out[t]
                update, new = g[:, :hidden], g[:, hidden:]
                d = steps[t]
                d[:, :hidden] = carried * (new - before) * update * (1 - update)
                d[:, hidden:] = carried * update * (1 - new * new)
                d_state[way] += before.T @ d
                carried = carried * (1 - update) + d @ self.states[way].T
            one_hot = np.zeros((text.size, 256), np.float32)
            one_hot[np.arange(text.size), text.ravel()] = 1
            d_in[way] = one_hot.T @ steps.reshape(-1, 2 * hidden)
        return [d_in, d_state, d_out, error.sum((0, 1))]


def train(samples: list[bytes], languages: np.ndarray, hidden: int = 8, steps: int = 220, batch: int = 256, seed: int = 7) -> Network:
    """Fit a network to samples with their languages' numbers, by the Adam method."""
    rng = np.random.default_rng(seed)
    net = Network.create(int(languages.max()) + 1, hidden, rng)
    weights = [net.inputs, net.states, net.out, net.bias]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    by_language = [np.flatnonzero(languages == k) for k in range(int(languages.max()) + 1)]
    for step in range(1, steps + 1):
        chosen = np.array([rng.choice(by_language[k % len(by_language)]) for k in range(batch)])
        text = np.full((batch, STRETCH), _PAD, np.uint8)
        for row, k in enumerate(chosen):
            at = rng.integers(max(1, len(samples[k]) - STRETCH + 1))
            part = np.frombuffer(samples[k][at : at + STRETCH], np.uint8)
            text[row, : len(part)] = part
        rate = 0.03 * min(1, 2 * (1 - (step - 1) / steps))
        for w, d, m, v in zip(weights, net.gradients(np.ascontiguousarray(text.T), languages[chosen]), first, second):
            m += 0.1 * (d - m)
            v += 0.01 * (d * d - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def text_probabilities(net: Network, texts: pa.Array, together: int = 1024) -> np.ndarray:
    """Mean probability of each language over all bytes of each text."""
    data, offsets = joined(texts)
    sizes = np.diff(offsets)
    stretches = -(-sizes // STRETCH)
    before = np.append(0, np.cumsum(stretches))
    start = np.repeat(offsets[:-1], stretches) + (np.arange(before[-1]) - np.repeat(before[:-1], stretches)) * STRETCH
    end = np.repeat(offsets[1:], stretches)
    padded = np.append(data, np.full(STRETCH, _PAD, np.uint8))
    sums = np.empty((len(start), len(net.bias)), np.float64)
    for low in range(0, len(start), together):
        at = start[low : low + together] + np.arange(STRETCH)[:, None]
        filler = at >= end[low : low + together]
        text = padded[at]
        text[filler] = _PAD
        p = net.probabilities(net.read(text, 0), net.read(text, 1))
        p[filler] = 0
        sums[low : low + together] = p.sum(0)
    return np.add.reduceat(sums, before[:-1], axis=0) / sizes[:, None] if len(sizes) else sums


def labelled_sample(docs: DataFrame, text_column: str, language_column: str, per_language: int, characters: int) -> DataFrame:
    """Up to ``per_language`` stretches of text for each language: (language, sample).

    The languages become the network's outputs, so their counts may reach the driver. Rows are
    drawn by a hash before anything is shuffled, and each gives ``characters`` characters from a place that
    depends on the hash too.
    """
    rows = docs.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).filter("language is not null and text is not null")
    known = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}
    if not known:
        return rows.select("language", F.col("text").alias("sample"))
    share = F.create_map(*[F.lit(x) for k, n in known.items() for x in (k, min(1.0, 2.0 * per_language / n))])
    rows = rows.withColumn("draw", F.xxhash64("text", F.monotonically_increasing_id())).filter(F.pmod("draw", F.lit(1 << 30)) < share[F.col("language")] * (1 << 30))
    sample = F.substring("text", (F.pmod(F.shiftright("draw", 30), F.greatest(F.length("text") - characters, F.lit(1)).cast("bigint")) + 1).cast("int"), F.lit(characters))
    rows = rows.select("language", "draw", sample.alias("sample"))
    order = F.row_number().over(Window.partitionBy("language").orderBy("draw", "sample"))
    return rows.withColumn("n", order).filter(F.col("n") <= per_language).select("language", "sample")


def detect_languages(docs: DataFrame, text_column: str, labelled: DataFrame, language_column: str, per_language: int = 500, characters: int = 600) -> DataFrame:
    """``docs`` with ``language`` and ``language_score``, learned from the texts of ``labelled``.

    The network is fitted to at most ``per_language`` stretches of ``characters`` characters
    for each language of ``labelled``; everything else works on whole texts. A text that is
    null or has no letter, and every text if nothing is labelled, gets language ``und`` and
    score 0. The score is the mean probability of the language, from 0 to 1. Columns of ``docs``
    named like the two new ones are replaced.
    """
    sample = labelled_sample(labelled, text_column, language_column, per_language, characters).orderBy("language", "sample").collect()
    names = sorted({r.language for r in sample})
    letters = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    if not names:
        return docs.withColumns({"language": F.lit(UNKNOWN), "language_score": F.lit(0.0)})
    net = train([r["sample"].encode() for r in sample], np.array([names.index(r.language) for r in sample]))

    @F.pandas_udf("language string, language_score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            column = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            found = [text_probabilities(net, part.column("text")) for part in pieces(column, 1 << 20)]
            p = np.concatenate(found) if found else np.zeros((0, len(names)))
            yield pd.DataFrame({"language": np.array(names, object)[p.argmax(1)], "language_score": np.clip(p.max(1), 0, 1)})

    # Not deterministic for the planner, so that a filter on the result does not run it twice.
    both = free_name(docs, "found")
    found = docs.withColumn(both, F.when(letters, detect.asNondeterministic()(F.col(text_column))))
    return found.withColumns({"language": F.coalesce(f"{both}.language", F.lit(UNKNOWN)), "language_score": F.coalesce(f"{both}.language_score", F.lit(0.0))}).drop(both)
