"""Questions to the whole corpus from blocks of documents, with packed arrays as messages.

Counting or comparing every n-gram of a corpus with one row per n-gram spends most of its
time on rows. Here documents are packed into blocks of bounded size. A block sends its
distinct keys, sorted, to the shards that own their ranges; a shard sees all blocks' keys of
its range and answers each key in order; the answers meet the block again. Each key crosses
the shuffle once per block, however often it occurs, so a very common key is no hot spot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import joined, pieces
from vigil.session import materialize

#: Text bytes of one block, and of the text whose keys one shard holds.
BLOCK_BYTES = 6 << 20
SHARD_BYTES = 8 << 20

BLOCK = "chunk string, ids array<bigint>, flags array<boolean>, starts array<bigint>, size bigint, text binary"
QUESTION = "kind int, shard int, chunk string, keys binary, notes binary"
ANSWER = "chunk string, kind int, shard int, answer binary, total bigint, distinct bigint"


def arrow_schema(ddl: str, session) -> pa.Schema:
    """The Arrow schema of a column list written as DDL."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(session.createDataFrame([], ddl).schema)


def pack(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write ``docs`` (id bigint, flag boolean, text string) as compressed blocks, one per row."""
    schema = arrow_schema(BLOCK, docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, block_bytes):
                data, starts = joined(part.column("text"))
                row = [uuid.uuid4().hex], [part.column("id").to_pylist()], [part.column("flag").to_pylist()], [starts], [len(data)], [pa.compress(data, "zstd", asbytes=True)]
                yield pa.record_batch([pa.array(v, t.type) for v, t in zip(row, schema)], schema=schema)

    return materialize(docs.select("id", "flag", "text").mapInArrow(run, BLOCK), "blocks")


def block_text(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a block's texts and where each starts."""
    size = block["size"]
    data = np.frombuffer(pa.decompress(block["text"], size, "zstd"), np.uint8) if size else np.zeros(0, np.uint8)
    return data, np.asarray(block["starts"], np.int64)


def shard_count(blocks: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    return int(blocks.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1


def to_bytes(values: np.ndarray) -> bytes:
    """Values with their first bytes together, then their second bytes, ...: sorted or small ones compress well so."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def shard_cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range starts among sorted keys."""
    firsts = np.array([(s << 64) // shards for s in range(shards)], np.uint64)
    return np.append(np.searchsorted(keys, firsts), len(keys))


def questions(chunk: str, kind: int, keys: np.ndarray, notes: np.ndarray, shards: int) -> Iterator[dict]:
    """One question per shard for a block's sorted distinct ``keys`` and a note on each."""
    cuts = shard_cuts(keys, shards)
    for shard in np.flatnonzero(np.diff(cuts)):
        low, high = cuts[shard], cuts[shard + 1]
        yield {"kind": kind, "shard": int(shard), "chunk": chunk, "keys": to_bytes(keys[low:high]), "notes": to_bytes(notes[low:high])}


def rows_out(rows: Iterator[dict], schema: pa.Schema, batch: int = 64) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``batch`` rows."""
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == batch:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def ask(blocks: DataFrame, question_rows: Callable[[dict], Iterator[dict]]) -> DataFrame:
    """The questions of all blocks; ``question_rows`` makes those of one block."""
    schema = arrow_schema(QUESTION, blocks.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from rows_out(question_rows(batch.slice(i, 1).to_pylist()[0]), schema)

    return blocks.mapInArrow(run, QUESTION)


def answer(asked: DataFrame, note_type: type, reply: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, int, int]]) -> DataFrame:
    """Let each shard answer the questions on its key range.

    ``reply(notes, first, key)`` gets all notes of the shard sorted by key, where each
    distinct key starts, and the number of each note's key; it returns a value for each note
    and two totals of the shard.
    """
    schema = arrow_schema(ANSWER, asked.sparkSession)

    def run(table: pa.Table) -> pa.Table:
        rows = table.select(["kind", "shard", "chunk", "keys", "notes"]).to_pylist()
        parts = [from_bytes(r["keys"], np.uint64) for r in rows]
        keys, notes = np.concatenate(parts), np.concatenate([from_bytes(r["notes"], note_type) for r in rows])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        values, total, distinct = reply(notes[order], np.flatnonzero(new), np.cumsum(new) - 1)
        back = np.empty_like(values)
        back[order] = values
        ends = np.cumsum([len(p) for p in parts])
        out = [{"chunk": r["chunk"], "kind": r["kind"], "shard": r["shard"], "answer": to_bytes(back[end - len(p) : end]), "total": total if not i else 0, "distinct": distinct if not i else 0} for i, (r, p, end) in enumerate(zip(rows, parts, ends))]
        return pa.Table.from_pylist(out, schema)

    return asked.groupBy("kind", "shard").applyInArrow(run, ANSWER)


def with_answers(blocks: DataFrame, answers: DataFrame, kinds: dict[int, type], use: Callable[[dict, dict[int, np.ndarray]], Iterator[dict]], schema: str) -> DataFrame:
    """Bring each block together with its answers.

    ``use(block, values)`` gets for each kind one value per key, in key order.
    """
    arrow = arrow_schema(schema, blocks.sparkSession)

    def run(block: pa.Table, told: pa.Table) -> pa.Table:
        got = sorted(told.select(["kind", "shard", "answer"]).to_pylist(), key=lambda r: (r["kind"], r["shard"]))
        values = {k: np.concatenate([np.zeros(0, t), *(from_bytes(r["answer"], t) for r in got if r["kind"] == k)]) for k, t in kinds.items()}
        batches = [b for row in block.to_pylist() for b in rows_out(use(row, values), arrow, 4096)]
        return pa.Table.from_batches(batches, arrow)

    return blocks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)
