"""Token ids of pieces of text, encoded once per worker and looked up afterwards.

Natural text repeats its words, so a tokenizer only has to see each distinct
piece. The table is emptied when it has `limit` pieces, which bounds a worker's
memory and changes no result.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable

import numpy as np

from orderlens.llm.words import ragged


class _Slots(dict):
    """Numbers pieces in the order in which they are first asked for, and lists the new ones."""

    def __init__(self):
        self.new: list = []

    def __missing__(self, piece):
        self[piece] = slot = len(self)
        self.new.append(piece)
        return slot


class PieceTable:
    """Looks up the token ids of pieces.

    `encode` takes the pieces not yet seen and gives their ids one after the
    other, and each piece's number of ids.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 1_200_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.slots = _Slots()
        self.ids = np.empty(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 16, dtype=np.int64)

    def _add_new(self) -> None:
        pieces, self.slots.new = self.slots.new, []
        found, lengths = self.encode(pieces)
        n = len(self.slots) - len(pieces)
        used = int(self.ends[n])
        ends = used + np.cumsum(lengths)
        while len(self.ends) < n + len(pieces) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ends[n + 1 : n + 1 + len(pieces)] = ends
        self.ids[used : ends[-1]] = found

    def lookup(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts, each given as its pieces: (all ids, bounds per text)."""
        if len(self.slots) > self.limit:
            self.clear()
        bounds = np.concatenate([[0], np.cumsum([len(pieces) for pieces in texts], dtype=np.int64)])
        flat = itertools.chain.from_iterable(texts)
        slots = np.fromiter(map(self.slots.__getitem__, flat), dtype=np.int64, count=int(bounds[-1]))
        if self.slots.new:
            self._add_new()
        starts, lengths = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        per_piece = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ragged(starts, lengths)], per_piece[bounds]


def slices(texts: list[str], characters: int = 1 << 20) -> Iterable[tuple[int, int]]:
    """Ranges of texts of about so many characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
