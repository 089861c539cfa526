"""Conversations as training texts: windows of whole turns within a budget of tokens.

Running totals of the turns' tokens choose the turns of each window. A window starts with the
conversation's system turn, if it has one, and with the last turns before its own, as far as
these fit a small budget. Such repeated turns give context only: the loss covers the text of
an assistant turn in the one window where that turn is new.

A conversation may have any length. One that has more tokens than a stretch is put in order
over the whole cluster and cut into stretches, which are formatted apart.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.chunks import arrow_schema, rows_out
from vigil.operators.joins import checked_broadcast
from vigil.session import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# What chat models read as marks, without the first character.
_AFTER_ANGLE = r"\\*(?:\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>)"
_AFTER_BRACKET = r"\\*/?INST\]"
_MARK_STARTS = rf"<(?={_AFTER_ANGLE})|\[(?={_AFTER_BRACKET})"
_ESCAPES = re.compile(rf"(?<=<)\\(?={_AFTER_ANGLE})|(?<=\[)\\(?={_AFTER_BRACKET})")
_TURNS = re.compile(re.escape(OPEN) + r"(.*?)\n(.*?)" + re.escape(CLOSE), re.DOTALL)

WINDOW = "stretch bigint, window int, text string, repeated_chars bigint, loss array<struct<start: bigint, length: bigint>>, n_tokens bigint"
DIGESTS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_NEW, _HISTORY, _SYSTEM = 0, 1, 2


def _escaped(text: Column) -> Column:
    """``text`` with a backslash in each mark, behind its first character; a mark with backslashes gets one more."""
    return F.regexp_replace(text, _MARK_STARTS, r"$0\\")


def _rendered(role: Column, text: Column) -> Column:
    """A turn with its marks. The role's backslashes and line breaks are escaped too, as a line break ends it."""
    line = F.replace(F.replace(_escaped(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.lit(OPEN), line, F.lit("\n"), _escaped(text), F.lit(CLOSE))


def read_turns(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Role and text of each turn of a window, as they were, and where the text stands in the window."""
    for turn in _TURNS.finditer(text):
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], turn[1])
        yield _ESCAPES.sub("", role), _ESCAPES.sub("", turn[2]), turn.start(2), turn.end(2) - turn.start(2)


@lru_cache(1)
def _tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _count_tokens(tokenizer: str):
    """A function of text columns: the number of tokens, at least one."""
    content = Path(tokenizer).read_text()

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([max(1, len(e)) for e in _tokenizer(content).encode_batch_fast(texts.tolist(), add_special_tokens=False)], dtype="int64")

    return count


def _with_stretches(turns: DataFrame, order: list[Column], size: int, history: int) -> DataFrame:
    """``turns`` with their ``stretch`` and ``part`` in it; those that a later stretch repeats occur there too."""
    long = turns.groupBy(F.col("id").alias("_id")).agg(F.sum("n_tokens").alias("total")).filter(F.col("total") > size)
    long = materialize(long, "long-conversations")
    n_long = long.count()
    if not n_long:
        return turns.select("*", F.lit(0).cast("bigint").alias("stretch"), F.lit(_NEW).alias("part"))
    long = checked_broadcast(long, n_long)
    keys = [F.col("id"), *order]
    cut = turns.join(long, F.col("id") == F.col("_id")).drop("_id").repartitionByRange(*keys).withColumn("task", F.spark_partition_id())
    cut = materialize(cut, "long-conversations-in-order")
    tasks = cut.groupBy(F.col("id").alias("_id"), F.col("task").alias("_task")).agg(F.sum("n_tokens").alias("in_task"))
    earlier = Window.partitionBy("_id").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("_id", "_task", F.coalesce(F.sum("in_task").over(earlier), F.lit(0)).alias("before_task"))
    in_task = Window.partitionBy("id", "task").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.withColumn("before", F.coalesce(F.sum("n_tokens").over(in_task), F.lit(0))).join(tasks, (F.col("id") == F.col("_id")) & (F.col("task") == F.col("_task")))
    before = F.col("before_task") + F.col("before")
    place = lambda stretch, part: F.struct(stretch.cast("bigint").alias("stretch"), F.lit(part).alias("part"))
    own, last = F.floor(before / size), F.floor((F.col("total") - 1) / size)
    system = (before == 0) & (F.col("role") == "system") & (last > 0)
    places = F.concat(
        F.array(place(own, _NEW)),
        F.when(~system & (before >= (own + 1) * size - history), F.array(place(own + 1, _HISTORY))).otherwise(F.array()),
        F.when(system, F.transform(F.sequence(F.lit(1).cast("bigint"), F.greatest(last, F.lit(1))), lambda s: place(s, _SYSTEM))).otherwise(F.array()),
    )
    cut = cut.select(*turns.columns, F.explode(places).alias("place")).select(*turns.columns, "place.*")
    short = turns.join(long, F.col("id") == F.col("_id"), "left_anti")
    return short.select("*", F.lit(0).cast("bigint").alias("stretch"), F.lit(_NEW).alias("part")).unionByName(cut)


def _windows(turns: list[dict], budget: int, history: int) -> Iterator[dict]:
    """The windows of one stretch, given its turns in order and those that it repeats."""
    system = turns[:1] if turns[0]["part"] == _SYSTEM or turns[0]["stretch"] == 0 and turns[0]["role"] == "system" else []
    total = np.cumsum([0, *(t["n_tokens"] for t in turns)])
    at = next((i for i, t in enumerate(turns) if t["part"] == _NEW), len(turns))
    number = 0
    while at < len(turns):
        kept = system if at else []
        room = budget - sum(t["n_tokens"] for t in kept)
        # The oldest turn to repeat: within the history's budget, and leaving room for a new turn.
        first = int(np.searchsorted(total, max(total[at] - history, total[at + 1] - room)))
        first = min(max(first, len(kept)), at)
        end = max(int(np.searchsorted(total, total[first] + room, "right")) - 1, at + 1)
        repeated = "".join(t["turn"] for t in [*kept, *turns[first:at]])
        text, loss = repeated, []
        new = "".join(t["turn"] for t in turns[at:end])
        start = len(repeated)
        for t in turns[at:end]:
            if t["role"] == "assistant":
                head = t["turn"].index("\n") + 1
                loss.append({"start": start + head, "length": len(t["turn"]) - head - len(CLOSE)})
            start += len(t["turn"])
        yield {"id": turns[0]["id"], "stretch": turns[0]["stretch"], "window": number, "text": text + new, "repeated_chars": len(repeated), "loss": loss, "n_tokens": int(total[end] - total[first]) + budget - room}
        at, number = end, number + 1


def _grouped(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[list[dict]]:
    """Runs of rows that agree in ``keys``, from batches sorted by them."""
    rows = (row for batch in batches for part in range(0, batch.num_rows, 256) for row in batch.slice(part, 256).to_pylist())
    return (group for _, group in groupby(rows, lambda row: [row[k] for k in keys]))


def format_conversations(turns: DataFrame, conversation: str, turn: str, role: str, text: str, tokenizer: str, budget: int = 4096, history: int = 512, stretch: int | None = None) -> DataFrame:
    """Windows of at most ``budget`` tokens that together have every turn as a new one once.

    ``tokenizer`` is the path of a tokenizer file of the ``tokenizers`` library. Turns go by
    ``turn`` (null last), then role and text; a null role or text counts as empty, and repeated
    rows are turns of their own. Only a turn that is too long by itself, or with the system
    turn, makes a window larger than ``budget``. The system turn is the first of a conversation
    if it has that role. Up to ``history`` tokens of turns are repeated. ``stretch`` is the
    number of tokens that are formatted in one go.

    Returns the conversation as ``id`` with, for each window in the order of ``stretch`` and
    ``window``, its ``text``, how many characters at its start repeat earlier turns, the places
    of the text to learn (``loss``) and its tokens. An empty table gives no windows.
    """
    stretch = stretch or 64 * budget
    known = F.coalesce(F.col(role).cast("string"), F.lit(""))
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("number"), known.alias("role"), _rendered(known, F.coalesce(text, F.lit(""))).alias("turn"))
    rows = materialize(rows.select("*", _count_tokens(tokenizer)("turn").alias("n_tokens"), F.monotonically_increasing_id().alias("tie")), "turns")
    order = [F.col("number").asc_nulls_last(), F.col("role"), F.col("turn"), F.col("tie")]
    placed = _with_stretches(rows, order, stretch, history)
    placed = placed.repartition("id", "stretch").sortWithinPartitions("id", "stretch", F.col("part").desc(), *order)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {WINDOW}"
    arrow = arrow_schema(schema, turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_out((w for group in _grouped(batches, "id", "stretch") for w in _windows(list(group), budget, history)), arrow)

    return placed.select("id", "stretch", "part", "role", "turn", "n_tokens").mapInArrow(run, schema)


def read_back(windows: DataFrame) -> DataFrame:
    """What each conversation's windows say, to compare with what went in: (id, ...).

    ``n_turns`` and ``turns_sha256`` are those of its turns, each as role, line break, text and
    line break; ``loss_chars`` and ``loss_sha256`` those of all text under the loss;
    ``formatted_chars`` counts the windows' characters. A conversation's windows pass one after
    the other, so its length is no matter of memory.
    """
    schema = f"id {windows.schema['id'].dataType.simpleString()}, {DIGESTS}"
    arrow = arrow_schema(schema, windows.sparkSession)

    def digests(group: Iterator[dict]) -> dict:
        turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for window in group:
            learned = {(span["start"], span["length"]) for span in window["loss"]}
            for role, text, start, length in read_turns(window["text"]):
                if start >= window["repeated_chars"]:
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
                if (start, length) in learned:
                    loss_chars += len(text)
                    loss.update(text.encode())
            chars += len(window["text"])
        return {"id": window["id"], "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_out((digests(group) for group in _grouped(batches, "id")), arrow, 1024)

    return windows.repartition("id").sortWithinPartitions("id", "stretch", "window").mapInArrow(run, schema)
