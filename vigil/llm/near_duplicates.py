"""Groups of near-duplicate documents, by 64-bit SimHash fingerprints of word shingles.

Two fingerprints that differ in at most ``radius`` bits agree wholly on one of ``radius`` + 1
parts of the bits. Fingerprints that share a part form a tile; a tile that is still large is
divided again by the bits left over, so no task holds more than a bounded number. Within a
tile, bit planes are stored vertically: one machine word holds one bit of 64 fingerprints, and
carry-save counters add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.values import quoted
from vigil.llm.components import connected, merge_labels
from vigil.llm.words import LOWER, find_words, joined, pieces, single_spaced
from vigil.operators.joins import checked_broadcast
from vigil.session import materialize

#: Most fingerprints of one tile.
TILE = 4096
_ALL = 0xFFFFFFFFFFFFFFFF


def _bit_sums(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each bit is set among the hashes of each text."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    filled = np.flatnonzero(np.diff(bounds))
    sums = np.zeros((len(bounds) - 1, 64), np.int64)
    if len(filled):
        sums[filled] = np.add.reduceat(bits, bounds[filled], axis=0, dtype=np.int32)
    return sums


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The SimHash of each text: a bit is set if over half of the shingles' hashes have it.

    Shingles are ``shingle`` words in a row, A-Z in lower case, one space between words; a
    shorter text is one shingle, and one without words has fingerprint zero.
    """
    data, offsets = joined(texts)
    data = LOWER[data]
    starts, lengths, bounds = find_words(data, offsets)
    spaced, starts = single_spaced(data, starts, lengths)
    ends, text = starts + lengths, spaced.tobytes()
    counts = np.diff(bounds)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    begins = np.append(0, np.cumsum(shingles))
    at = np.arange(begins[-1]) + np.repeat(bounds[:-1] - begins[:-1], shingles)
    last = np.minimum(at + shingle, np.repeat(bounds[1:], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(starts[at].tolist(), ends[last].tolist())), np.uint64, len(at))
    return np.packbits(2 * _bit_sums(hashes, begins) > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """Id and fingerprint of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 2 << 20):
                prints = text_fingerprints(part.column("text"), shingle)
                yield pa.record_batch([part.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "id bigint, fingerprint bigint")


def _too_far(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits of the lanes whose counter is above ``radius``; the last counter is the overflow."""
    above, equal = counters[-1].copy(), ~counters[-1]
    for k in range(len(counters) - 2, -1, -1):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            above |= equal & counters[k]
            equal &= ~counters[k]
    return above


def near_pairs(prints: np.ndarray, radius: int, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints that differ in at most ``radius`` bits, for some rows at a time."""
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    lanes = -(-n // 64)
    planes = np.ascontiguousarray(np.packbits(np.pad(bits, ((0, lanes * 64 - n), (0, 0))).T, axis=1, bitorder="little")).view("<u8")
    inside = np.packbits(np.arange(lanes * 64) < n, bitorder="little").view("<u8")
    flip = bits.astype(np.uint64) * np.uint64(_ALL)
    for low in range(0, n, rows):
        row, lane = (x.ravel() for x in np.meshgrid(np.arange(low, min(low + rows, n)), np.arange(lanes), indexing="ij"))
        counters = [np.zeros(len(row), np.uint64) for _ in range(radius.bit_length() + 1)]
        for plane in range(64):
            differ = planes[plane][lane] ^ flip[row, plane]
            for k in range(len(counters) - 1):
                carry = counters[k] & differ
                counters[k] ^= differ
                differ = carry
            counters[-1] |= differ
            if plane % 8 == 7:
                near = ~_too_far(counters, radius) & inside[lane]
                alive = np.flatnonzero(near)
                row, lane, near = row[alive], lane[alive], near[alive]
                counters = [c[alive] for c in counters]
        which, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield row[which], lane[which] * 64 + bit


def _tile_links(radius: int):
    """For tiles of (fingerprint, first) lists: a link from each fingerprint's id to the first id of its group."""

    def links(prints: list[np.ndarray], firsts: list[np.ndarray]) -> pa.RecordBatch:
        distinct, where = np.unique(np.concatenate(prints), return_index=True)
        order = np.argsort(np.concatenate(firsts)[where], kind="stable")
        firsts, label = np.concatenate(firsts)[where][order], np.arange(len(order))
        for a, b in near_pairs(distinct[order].view(np.uint64), radius):
            label = merge_labels(label, a, b)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.record_batch([pa.array(firsts[linked]), pa.array(firsts[label[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints: list[np.ndarray] = []
        firsts: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for p, f in zip(batch.column("prints"), batch.column("firsts")):
                prints.append(np.asarray(p.values))
                firsts.append(np.asarray(f.values))
                held += len(prints[-1])
                if held >= TILE:
                    yield links(prints, firsts)
                    prints, firsts, held = [], [], 0
        if held:
            yield links(prints, firsts)

    return run


def _parts(same: int, parts: int) -> list[int]:
    """``same`` with one more part of the other bits, for each of ``parts`` parts."""
    free = [b for b in range(64) if not same >> b & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return sorted({same | sum(1 << b for b in free[low:high]) for low, high in zip(cuts, cuts[1:]) if high > low})


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect the ``first`` ids of fingerprints within ``radius`` bits of each other.

    ``distinct`` has each fingerprint once, with the first id that has it.
    """
    found = None
    rows, masks = distinct.select("fingerprint", "first", F.lit(0).cast("bigint").alias("same")), [0]
    while True:
        finer = {m: _parts(m, radius + 1) for m in masks}
        options = [F.when(F.col("same") == _signed(m), F.array(*[F.lit(_signed(x)).cast("bigint") for x in finer[m]])) for m in masks]
        rows = rows.withColumn("same", F.explode(F.coalesce(*options))).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("same")))
        masks = sorted({x for part in finer.values() for x in part})
        large = materialize(rows.groupBy("same", "key").count().filter(F.col("count") > tile).select("same", "key"), "large-tiles")
        more = not large.isEmpty()
        fitting = rows.join(large, ["same", "key"], "left_anti") if more else rows
        tiles = fitting.groupBy("same", "key").agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("first").alias("firsts")).filter(F.size("prints") > 1)
        links = tiles.select("prints", "firsts").mapInArrow(_tile_links(radius), "a bigint, b bigint")
        found = links if found is None else found.unionByName(links)
        if not more:
            return found
        rows = materialize(rows.join(large, ["same", "key"], "left_semi").select("fingerprint", "first", "same"), "large-tile-rows")


def _links_of_repeated_ids(prints: DataFrame, distinct: DataFrame) -> DataFrame:
    """Links that hold an id with several fingerprints together."""
    repeated = prints.groupBy("id").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).filter("low < high").select("id")
    own = prints.join(repeated, "id").distinct().join(distinct, "fingerprint")
    return own.select(F.col("id").alias("a"), F.col("first").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_column: str, text_column: str, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The near-duplicate group of every row: (id, fingerprint, component).

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and a
    group is all that links reach; ``component`` is its smallest id. A null text counts as
    empty; all texts without words share fingerprint zero. Rows that repeat an id count as one
    document. A row without an id belongs to a group but never names or connects one.
    """
    prints = materialize(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = fingerprint_links(distinct.filter(F.col("first").isNotNull()), radius)
    groups = connected(links.unionByName(_links_of_repeated_ids(prints, distinct)))
    named = materialize(distinct.join(groups, distinct["first"] == groups["node"], "left").select("fingerprint", F.coalesce("component", "first").alias("component")), "groups")
    return prints.join(named, "fingerprint", "left").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, id_column: str, text_column: str, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document, that of the smallest id, from each group of near-duplicate texts.

    Texts alone decide: rows with one id and different texts all stay, of those with near texts
    one stays. Rows without an id can't be named and all stay. ``docs`` is read more than once.
    """
    prints = materialize(fingerprints(docs.filter(F.col(id_column).isNotNull()), id_column, text_column, shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected(fingerprint_links(distinct.select("fingerprint", F.col("fingerprint").alias("first")), radius))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    # The fingerprint whose rows stay, and the id of these rows.
    kept = materialize(named.groupBy("group").agg(F.min(F.struct("first", "fingerprint")).alias("kept")).select("kept.*"), "kept")
    times = materialize(prints.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.first("fingerprint").alias("fingerprint")), "ids")
    once = times.filter(F.col("rows") == 1).join(kept.select(F.col("first").alias("id"), "fingerprint"), ["id", "fingerprint"], "left_anti").select("id")
    repeated = materialize(times.filter(F.col("rows") > 1).select("id"), "repeated-ids")
    gone = materialize(once, "dropped-ids").unionByName(repeated)
    gone = checked_broadcast(gone, gone.count())
    key = F.col(id_column).cast("bigint")
    out = docs.join(gone, key == gone["id"], "left_anti").select(*map(quoted, docs.columns))
    if repeated.isEmpty():
        return out
    # Only rows that repeat an id are told apart by their texts.
    rows = docs.join(checked_broadcast(repeated, repeated.count()), key == repeated["id"], "left_semi")
    rows = materialize(rows.select(F.struct(*map(quoted, docs.columns)).alias("row"), key.alias("first"), F.col(text_column).alias("text"), F.monotonically_increasing_id().alias("n")), "rows-of-repeated-ids")
    own = fingerprints(rows, "n", "text", shingle).withColumnRenamed("id", "n").join(rows.select("n", "first", F.xxhash64(F.to_json("row")).alias("content")), "n")
    chosen = own.join(kept, ["first", "fingerprint"], "left_semi").groupBy("first", "fingerprint").agg(F.min(F.struct("content", "n")).alias("best")).select("best.n")
    return out.unionByName(rows.join(chosen, "n", "left_semi").select("row.*"))
