"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a maximal run of characters other than space and \\t \\n \\v \\f \\r,
with A-Z lower-cased. The functions work on the bytes of a whole Arrow string
column, so no Python object is made per word. Texts of one column are handled
in slices of about a megabyte; a long text is read in pieces cut at white
space, so memory follows the longest single text only through its hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_IS_LETTER = _IS_WORD.copy()
_IS_LETTER[[i for i in range(128) if not chr(i).isalnum()]] = False
_rng = np.random.Generator(np.random.PCG64(20240607))
# One random code per byte; upper-case A-Z share the code of their lower case.
_CODE = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
_CODE[65:91] = _CODE[97:123]
_SHINGLE = _rng.integers(0, 1 << 64, 4096, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@F.arrow_udf(T.LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Number of words of a text column; null has none."""
    counts = [np.diff(bounds) for _, _, bounds in hashed_words(text)]
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(n: int, known: list = [np.ones(1, dtype=np.uint64)]) -> np.ndarray:
    """At least n powers of the hash base; kept and doubled as longer words come."""
    while len(known[0]) < n:
        step = np.uint64(pow(_BASE, len(known[0]), 1 << 64))
        known[0] = np.concatenate([known[0], known[0] * step])
    return known[0]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def _hash(data: np.ndarray, offsets: np.ndarray, opening: int) -> tuple[np.ndarray, ...]:
    """Word hashes of the texts data[offsets[i]:offsets[i+1]], and where each text's words begin."""
    inside = (_IS_LETTER if opening else _IS_WORD)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    bounds = np.searchsorted(np.flatnonzero(first), offsets)
    at = np.flatnonzero(inside)
    starts = np.flatnonzero(first[at])
    if not len(starts):
        return (np.empty(0, dtype=np.uint64),) * (2 if opening else 1) + (bounds,)
    lengths = np.diff(starts, append=len(at))
    place = np.arange(len(at)) - np.repeat(starts, lengths)
    terms = _CODE[data[at]] * _powers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(terms, starts))
    if not opening:
        return hashes, bounds
    terms[place >= opening] = 0
    return hashes, mix(np.add.reduceat(terms, starts) + np.uint64(1)), bounds


def _long(data: np.ndarray, opening: int) -> list[np.ndarray]:
    """Word hashes of one long text, read in pieces cut at white space."""
    out, at = [], 0
    while at < len(data):
        end = at + SLICE_BYTES
        while end < len(data) and _IS_WORD[data[end]]:
            gap = np.flatnonzero(~_IS_WORD[data[end : end + SLICE_BYTES]])
            end += int(gap[0]) if len(gap) else SLICE_BYTES
        piece = data[at:end]
        out.append(_hash(piece, np.array([0, len(piece)]), opening)[:-1])
        at = end
    return [np.concatenate(x) for x in zip(*out)]


def hashed_words(column: pa.Array, opening: int = 0) -> Iterator[tuple]:
    """Slices of a string column: (first row, word hashes, bounds).

    bounds has one more entry than the slice has rows; row i of the slice owns
    hashes[bounds[i]:bounds[i+1]]. A null text has no words.

    With opening > 0, ASCII punctuation ends words, too, and a second array of
    hashes, before bounds, stands for each word's first `opening` bytes.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(column))
        part = data[offsets[row] : offsets[end]]
        if end == row + 1 and len(part) > SLICE_BYTES:
            hashes = _long(part, opening)
            yield row, *hashes, np.array([0, len(hashes[0])])
        else:
            yield row, *_hash(part, offsets[row : end + 1] - offsets[row], opening)
        row = end
    if len(data) > SLICE_BYTES:  # a worker would keep its largest batch's memory, which the executor needs, too
        del column, raw, data, part
        pa.default_memory_pool().release_unused()


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words per text, and their bounds.

    A text with fewer words than width, but at least one, has its whole word
    sequence as its only shingle; a text without words has none.
    """
    words = np.diff(bounds)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    total = int(out_bounds[-1])
    start = np.arange(total) + np.repeat(bounds[:-1] - out_bounds[:-1], counts)
    short = np.repeat(words < width, counts)
    sums = np.zeros(total, dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, dtype=np.uint64)])
    for j in range(width):
        sums += padded[start + j] * _SHINGLE[j]
    for i in np.flatnonzero(short):  # one shingle each, so at most one per text
        own = hashes[start[i] : start[i] + int(words[np.searchsorted(out_bounds, i, side="right") - 1])]
        sums[i] = (own * _SHINGLE[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(sums), out_bounds
