"""Words of a whole Arrow column at once, as byte positions and 64-bit hashes.

Texts are joined into one byte array in which each text ends with a line break, so a word
never spans two texts and no Python loop runs per text or per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words between white space.
WORD_BYTES = ~SPACES

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_M1, _M2, _M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
#: Words longer than this many bytes are hashed one by one.
_LONG = 256


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line break, and where each text starts.

    A null text counts as empty. The second array has one entry more than there are texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    lines = pc.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()), null_handling="replace", null_replacement="")
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a ``text`` column into runs of rows of about ``most_bytes`` text each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0), np.int64)
    group = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every word, and the number of words before each text."""
    inside = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts = edges[0::2]
    return starts, edges[1::2] - starts, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    h = (h ^ (h >> np.uint64(30))) * _M2
    h = (h ^ (h >> np.uint64(27))) * _M3
    return h ^ (h >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * _M1
    todo, at = np.arange(len(starts)), 0
    short = lengths <= _LONG
    if not short.all():
        for i in np.flatnonzero(~short):
            hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]])
        todo = todo[short]
    while len(todo):
        left = np.minimum(lengths[todo] - at, 8).astype(np.uint64)
        part = eights[starts[todo] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - left) * np.uint64(8)))
        hashes[todo] = mix(hashes[todo] + part + _M1)
        at += 8
        todo = todo[lengths[todo] > at]
    return hashes


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes, by doubling."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    out, covered, power, span = None, 0, hashes, 1
    while True:
        if length & span:
            part = power[covered : covered + len(hashes) - length + 1]
            out = part if out is None else mix(out * _M1 + part)
            covered += span
        span *= 2
        if span > length:
            return out
        half = span // 2
        power = mix(power[:-half] * _M1 + power[half:])


def whole_runs(bounds: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` words of the joined texts, whether it lies within one text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(text) < length:
        return np.zeros(0, bool)
    return text[length - 1 :] == text[: len(text) - length + 1]


def single_spaced(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes with one space after each, and where each word starts there."""
    ends = starts + lengths
    keep = np.zeros(len(data) + 1, np.int8)
    keep[starts] = 1
    keep[ends + 1] -= 1
    spaced = data.copy()
    spaced[ends] = 0x20
    return spaced[np.cumsum(keep[:-1], dtype=np.int8).view(bool)], np.cumsum(lengths + 1) - lengths - 1


#: Bytes of words of letters and digits, once A-Z are in lower case: all but ASCII punctuation, spaces and controls.
PLAIN_WORD_BYTES = np.zeros(256, bool)
PLAIN_WORD_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def hash_text(text: str, word_bytes: np.ndarray) -> np.ndarray:
    """Word hashes of one text, A-Z in lower case."""
    data, offsets = joined(pa.array([text]))
    data = LOWER[data]
    starts, lengths, _ = find_words(data, offsets, word_bytes)
    return hash_words(data, starts, lengths)
