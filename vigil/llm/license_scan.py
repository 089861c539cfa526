"""Licence statements in texts, found by diagonals of matching word pairs.

Every pair of neighbouring words of a text is joined to the places of the same pair in a small
table of statements. Matches of one statement at one place share the difference of their
positions, the diagonal. The places found are gathered for each diagonal. A span may pass from
one diagonal to another near it, so that some added or missing words do no harm, and counts if
enough different places of its statement follow each other in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import LOWER, PLAIN_WORD_BYTES, find_words, hash_runs, hash_text, hash_words, joined, pieces

# Label and phrase; a phrase counts only where all its words stand in a row.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
# Label and statement of further licences; wordings that differ a little count too. Short names
# must be complete, as one missing word is more than the difference allowed.
STATEMENTS = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "apache license"),
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software"),
    ("bsd", "BSD license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("cc", "Creative Commons"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("epl", "Eclipse Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("mpl", "Mozilla Public License"),
    ("mpl", "If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("public-domain", "dedicated to the public domain"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
)
#: Takes the place of a pair after a text's last word; its position is the number of words.
_END = np.uint64(0xD1B54A32D192ED03)
#: Places of a statement that one number holds, a bit for each.
_BITS = 60


def _templates(spark: SparkSession, phrases: tuple, statements: tuple) -> tuple[DataFrame, list[tuple[str, int, bool]]]:
    """Where each word pair stands in which statement, and label, number of pairs and exactness of each."""
    rows, about = [(int(_END.view(np.int64)), -1, 0)], []
    for exact, (label, text) in [*((True, p) for p in phrases), *((False, s) for s in statements)]:
        pairs = hash_runs(hash_text(text, PLAIN_WORD_BYTES), 2).view(np.int64).tolist()
        rows += [(pair, len(about), at) for at, pair in enumerate(pairs)]
        about.append((label, len(pairs), exact))
    return spark.createDataFrame(rows, "pair bigint, statement int, at int"), about


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word pairs of each text in order, then a zero for the last word, then the end mark."""
    for batch in batches:
        for part in pieces(batch, 4 << 20):
            data, offsets = joined(part.column("text"))
            data = LOWER[data]
            starts, lengths, bounds = find_words(data, offsets, PLAIN_WORD_BYTES)
            bounds32 = (bounds + np.arange(len(bounds))).astype(np.int32)
            out = np.zeros(bounds32[-1], np.uint64)
            word = np.ones(len(out), bool)
            word[bounds32[1:] - 1] = False
            hashes = np.append(hash_runs(hash_words(data, starts, lengths), 2), np.zeros(1, np.uint64))[: len(starts)]
            hashes[bounds[1:][np.diff(bounds) > 0] - 1] = 0
            out[word] = hashes
            out[~word] = _END
            yield pa.record_batch([part.column("id"), part.column("copy"), pa.ListArray.from_arrays(pa.array(bounds32), pa.array(out.view(np.int64)))], ["id", "copy", "pairs"])


def _most_in_order(hits: list[tuple[int, int]], pairs: int, slack: int) -> int:
    """The most places of a statement that follow each other in order, with at most ``slack`` words added or missing between two.

    ``hits`` has the position in the text and the place in the statement of each match, sorted.
    """
    chains: list[int] = []
    for i, (word, at) in enumerate(hits):
        longest, j = 0, i - 1
        while j >= 0 and word - hits[j][0] <= pairs + slack:
            ahead, on = word - hits[j][0], at - hits[j][1]
            if ahead > 0 and on > 0 and abs(ahead - on) <= slack:
                longest = max(longest, chains[j])
            j -= 1
        chains.append(longest + 1)
    return max(chains, default=0)


def _spans(found: list, about: list[tuple[str, int, bool]], least: float, slack: int) -> dict:
    """Places of exact phrases, and labels with the best share of a statement found."""
    places, labels, base, best = [], set(), set(), 0.0
    seen: dict[int, dict[int, int]] = {}
    for f in found:
        blocks = seen.setdefault(f["statement"], {})
        blocks[f["block"]] = blocks.get(f["block"], 0) | f["places"]
    enough = {s for s, blocks in seen.items() if sum(b.bit_count() for b in blocks.values()) >= least * about[s][1]}
    diagonals: dict[int, dict[int, list[int]]] = {}
    for f in found:
        if f["statement"] not in enough:
            continue
        ats = [f["block"] * _BITS + bit for bit in range(_BITS) if f["places"] >> bit & 1]
        diagonals.setdefault(f["statement"], {}).setdefault(f["diagonal"], []).extend(ats)
    for statement, matches in diagonals.items():
        label, pairs, exact = about[statement]
        if exact:
            whole = [diagonal for diagonal, ats in matches.items() if len(ats) == pairs]
            share = float(bool(whole))
            places += whole
            base.update([label] * bool(whole))
        else:
            hits = sorted((diagonal + at, at) for diagonal, ats in matches.items() for at in ats)
            share = _most_in_order(hits, pairs, min(slack, max(2, pairs))) / pairs
        if share >= (1 if exact else least):
            labels.add(label)
            best = max(best, share)
    return {"n_places": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None), "phrase_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": best}


def scan_licenses(docs: DataFrame, id_column: str, text_column: str, phrases: tuple = PHRASES, statements: tuple = STATEMENTS, least: float = 0.8, slack: int = 12) -> DataFrame:
    """Licence labels of every text.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. ``phrases``
    must occur word for word; of ``statements``, a share of ``least`` of the word pairs in their
    order is enough, with at most ``slack`` words added or missing at one place, and fewer in short
    statements. Returns for each row of ``docs``: ``id``,
    ``n_words``, ``n_places`` (all places of phrases), ``first_word`` and ``last_word`` (start
    of the first and the last place, null if there is none), ``phrase_labels``, ``labels`` (both
    sorted and comma-joined) and ``score`` (the largest share found, 0 if there is no label).
    A null text counts as empty. Rows that agree in id and text are counted together and
    returned as often as they came.
    """
    table, about = _templates(docs.sparkSession, phrases, statements)
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(text_column).alias("copy"), F.col(text_column).alias("text"))
    pairs = rows.mapInArrow(_pairs, "id bigint, copy bigint, pairs array<bigint>").select("id", "copy", F.posexplode("pairs").alias("word", "pair"))
    hits = pairs.join(F.broadcast(table), "pair").select("id", "copy", "statement", (F.col("word") - F.col("at")).alias("diagonal"), F.floor(F.col("at") / _BITS).cast("int").alias("block"), F.expr(f"shiftleft(1L, at % {_BITS})").alias("place"))
    votes = hits.groupBy("id", "copy", "statement", "diagonal", "block").agg(F.count(F.lit(1)).alias("votes"), F.bit_or("place").alias("places"))
    end = F.col("statement") < 0
    texts = votes.groupBy("id", "copy").agg(
        F.max(F.when(end, F.col("diagonal"))).cast("bigint").alias("n_words"),
        F.max(F.when(end, F.col("votes"))).alias("copies"),
        F.collect_list(F.when(~end, F.struct("statement", "diagonal", "block", "places"))).alias("found"),
    )

    @F.pandas_udf("n_places bigint, first_word bigint, last_word bigint, phrase_labels string, labels string, score double")
    def verify(found: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([_spans(list(f), about, least, slack) for f in found])
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    checked = texts.withColumn("spans", verify("found")).withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return checked.select("id", "n_words", "spans.*")
