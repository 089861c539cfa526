"""Removal of passages that an earlier document already has, by seed and extend.

Seeds are anchors: of the short runs in every run of ``min_words`` words, winnowing picks one by
its hash, so equal long runs have equal anchors at the same place. Documents meet where they share
an anchor. There the words to both sides are compared one by one, for all places of the anchor
together: places stay in one group as long as they agree. Matches of at least ``min_words`` words
count, and those that adjoin or overlap merge into the longest repeated span.

An anchor at more than ``COMMON`` places would gather too much in one task. It is extended to
whole runs of ``min_words`` words before documents meet, which spreads its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm import chunks
from vigil.llm.words import find_words, hash_runs, hash_words, mix, single_spaced, whole_runs
from vigil.session import materialize

CLEANED = "id bigint, n_words bigint, n_removed bigint, spans array<struct<first:bigint,words:bigint>>, kept string"
#: Places of an anchor that are compared in one task.
COMMON = 1 << 12
#: A document without an id comes after all others.
_LAST = np.iinfo(np.int64).max
#: What is known of an anchor: only one document has it, several do, or it is very common.
_ALONE, _SHARED, _TOO_COMMON = 0, 1, 2
#: Most words by which an anchor is shorter than a run; one bit of a byte for each place in the run.
_MOST_AROUND = 7


def _around(length: int) -> int:
    """By how many words anchors are shorter than runs of ``length`` words."""
    return min(length - max(1, length // 2), _MOST_AROUND)


def _place(around: int) -> np.dtype:
    """A place of an anchor: its document and the words before and after it, as hashes."""
    return np.dtype([("doc", np.int64), ("words", np.uint64, (2 * around,))])


def _first_docs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the smallest document of each, and the number of each value's key."""
    distinct, at = np.unique(keys, return_inverse=True)
    first = np.full(len(distinct), _LAST)
    np.minimum.at(first, at, docs)
    return distinct, first, at


class _Anchors:
    """The words of a block's texts, their runs of ``length`` words and the anchor of each run."""

    def __init__(self, block: dict, length: int):
        self.length, self.around = length, _around(length)
        self.data, starts = chunks.block_text(block)
        self.first, self.lengths, self.bounds = find_words(self.data, starts)
        self.hashes = hash_words(self.data, self.first, self.lengths)
        self.text = np.repeat(np.arange(len(block["ids"])), np.diff(self.bounds))
        self.docs = np.array([_LAST if i is None else i for i in block["ids"]], np.int64)[self.text]
        self.runs = np.flatnonzero(whole_runs(self.bounds, length))
        short = hash_runs(self.hashes, length - self.around)
        lowest, span = np.arange(len(short)), 1
        while span < self.around + 1 and len(self.runs):
            step = min(span, self.around + 1 - span)
            left, right = lowest[:-step], lowest[step:]
            lowest = np.where(short[right] < short[left], right, left)
            span += step
        self.at, self.of_run = np.unique(lowest[self.runs], return_inverse=True)
        self.seeds = short[self.at]

    def places(self, known: np.ndarray) -> _Places:
        """Where matches may be, given what is known of each distinct anchor in order."""
        known = known[np.unique(self.seeds, return_inverse=True)[1]]
        shared = self.at[known == _SHARED]
        whole = self.runs[known[self.of_run] == _TOO_COMMON]
        return _Places(self, shared, self.seeds[known == _SHARED], whole)


class _Places:
    """Places of shared anchors and of whole runs; equal surroundings in a block are sent once."""

    def __init__(self, anchors: _Anchors, shared: np.ndarray, seeds: np.ndarray, whole: np.ndarray):
        self.anchors, self.shared = anchors, len(shared)
        self.at = np.concatenate([shared, whole])
        keys = np.concatenate([seeds, hash_runs(anchors.hashes, anchors.length)[whole]])
        words = np.zeros((len(keys), 2 * anchors.around), np.uint64)
        after = anchors.length - anchors.around
        for i, step in enumerate([*range(-1, -anchors.around - 1, -1), *range(after, after + anchors.around)]):
            there = np.clip(shared + step, 0, len(anchors.text) - 1)
            inside = (there == shared + step) & (anchors.text[there] == anchors.text[shared])
            words[: self.shared, i] = np.where(inside, anchors.hashes[there], 0)
        alike = keys
        for column in words.T:
            alike = mix(alike * np.uint64(0x9E3779B97F4A7C15) + column)
        self.docs = anchors.docs[self.at]
        _, self.first, self.group = _first_docs(alike, self.docs)
        one = np.zeros(len(self.first), np.int64)
        one[self.group] = np.arange(len(keys))
        self.order = np.argsort(keys[one], kind="stable")
        self.keys = keys[one][self.order]
        self.notes = np.zeros(len(one), _place(anchors.around))
        self.notes["doc"], self.notes["words"] = self.first[self.order], words[one][self.order]

    def repeated(self, answers: np.ndarray) -> np.ndarray:
        """Starts of the runs that an earlier document has; bit i of an answer: the run from i words before."""
        bits = np.empty(len(answers), np.uint8)
        bits[self.order] = answers
        bits = np.where(self.docs > self.first[self.group], np.uint8(255), bits[self.group])
        starts = [self.at[self.shared :][bits[self.shared :] > 0]]
        for before in range(self.anchors.around + 1):
            starts.append(self.at[: self.shared][bits[: self.shared] >> before & 1 > 0] - before)
        return np.intersect1d(np.concatenate(starts), self.anchors.runs)


def _anchor_questions(length: int, shards: int):
    def ask(block: dict) -> Iterator[dict]:
        anchors = _Anchors(block, length)
        docs = anchors.docs[anchors.at]
        keys, first, group = _first_docs(anchors.seeds, docs)
        notes = 2 * np.bincount(group, minlength=len(keys)).astype(np.uint32)
        notes[group[docs != first[group]]] |= 1
        yield from chunks.questions(block["chunk"], 0, keys, notes, shards)

    return ask


def _known(common: int):
    """What is known of each anchor, from its number of places per block and whether several documents of one have it."""

    def reply(notes: np.ndarray, first: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, int, int]:
        shared = (np.diff(np.append(first, len(notes))) > 1) | (np.bitwise_or.reduceat(notes, first) & 1 > 0)
        many = np.add.reduceat((notes >> 1).astype(np.int64), first) > common
        return np.where(shared, np.where(many, _TOO_COMMON, _SHARED), _ALONE).astype(np.uint8)[key], 0, 0

    return reply


def _place_questions(length: int, shards: int):
    def ask(block: dict, answers: dict[int, np.ndarray]) -> Iterator[dict]:
        places = _Anchors(block, length).places(answers[0])
        yield from chunks.questions(block["chunk"], 0, places.keys, places.notes, shards)

    return ask


def _agreeing(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Divide groups, given by number, so that members stay together only where their values agree."""
    order = np.lexsort((values, groups))
    groups, values = groups[order], values[order]
    new = np.append(False, (groups[1:] != groups[:-1]) | (values[1:] != values[:-1]))
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _extend(notes: np.ndarray, first: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Extend the places of each anchor word by word; bit i tells that a run from i words before has an earlier match."""
    docs, words = notes["doc"], notes["words"]
    around = words.shape[1] // 2
    before, after = [key], [key]
    for i in range(around):
        before.append(_agreeing(before[-1], words[:, i]))
        after.append(_agreeing(after[-1], words[:, around + i]))
    found = np.zeros(len(docs), np.uint8)
    for i in range(around + 1):
        match = _agreeing(before[i], after[around - i])
        earliest = np.full(len(docs), _LAST)
        np.minimum.at(earliest, match, docs)
        found |= (docs > earliest[match]).astype(np.uint8) << np.uint8(i)
    return found, 0, 0


def _clean(length: int):
    def use(block: dict, answers: dict[int, np.ndarray]) -> Iterator[dict]:
        runs = _Anchors(block, length)
        repeated = runs.places(answers[0]).repeated(answers[1])
        edge = np.zeros(len(runs.first) + 1, np.int64)
        np.add.at(edge, repeated, 1)
        np.add.at(edge, repeated + length, -1)
        gone = np.cumsum(edge)[:-1] > 0
        kept_bytes = np.repeat(~gone, runs.lengths + 1)
        spaced, n_bytes = single_spaced(runs.data, runs.first, runs.lengths)
        n_bytes = np.append(n_bytes, len(spaced))
        for i, doc in enumerate(block["ids"]):
            low, high = runs.bounds[i], runs.bounds[i + 1]
            out = gone[low:high]
            part = slice(n_bytes[low], n_bytes[high])
            turns = np.flatnonzero(np.diff(np.concatenate([[0], out, [0]])))
            spans = [{"first": a, "words": b - a} for a, b in turns.reshape(-1, 2).tolist()]
            yield {"id": doc, "n_words": int(high - low), "n_removed": int(out.sum()), "spans": spans, "kept": spaced[part][kept_bytes[part]].tobytes()[:-1].decode("utf-8", "replace")}

    return use


def remove_repeats(docs: DataFrame, id_column: str, text_column: str, min_words: int = 13, common: int = COMMON) -> DataFrame:
    """Take out of each text every run of ``min_words`` words that a document with a smaller id has.

    Words are runs of characters other than white space. Runs are judged on the texts as they
    came. Returns a row for each row of ``docs``: ``id``, ``n_words``, ``n_removed``,
    ``spans`` (the removed spans: first word and number of words) and ``kept`` (the remaining
    words with one space between them). A null or empty text has no words. Rows with the same
    id never remove each other's words; a row without an id comes after all others. Anchors at
    more than ``common`` places are extended to whole runs before they are compared; the result
    does not depend on it.
    """
    blocks = chunks.pack(docs.select(F.col(id_column).cast("bigint").alias("id"), F.lit(True).alias("flag"), F.col(text_column).alias("text")))
    shards = chunks.shard_count(blocks)
    anchors = materialize(chunks.answer(chunks.ask(blocks, _anchor_questions(min_words, shards)), np.uint32, _known(common)), "anchors")
    places = chunks.with_answers(blocks, anchors, {0: np.uint8}, _place_questions(min_words, shards), chunks.QUESTION)
    matches = chunks.answer(places, _place(_around(min_words)), _extend).withColumn("kind", F.lit(1))
    return chunks.with_answers(blocks, anchors.unionByName(matches), {0: np.uint8, 1: np.uint8}, _clean(min_words), CLEANED)
