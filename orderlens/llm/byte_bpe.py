"""Byte-level BPE encoding and decoding of whole texts with given merge ranks.

Text is split by a pattern, and every match is encoded by itself: its bytes
are the first tokens, and the adjacent pair whose joined bytes have the lowest
rank merges, the leftmost first, until no pair is in the vocabulary. Pieces of
similar length lie padded in one matrix, in which every row makes one merge per
round; rows that are done leave it. So a round costs a few array operations for
thousands of pieces. Pieces of over LONG bytes, where a merge per round would
take quadratic time, keep their candidates in a heap, with the same result.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orderlens.llm.pieces import PieceTable, slices
from orderlens.llm.words import ragged

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 512
PIECES_KEPT = 250_000  # about 50 MB in each worker
NONE = np.int32(2**31 - 1)
# Unicode white space. A space before a word belongs to it, so text can be cut
# into these runs first and the split pattern only has to see each distinct run.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


class ByteBpe:
    """Encoder and decoder of one vocabulary, given as the bytes of a .tiktoken rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        self.split = regex.compile(pattern)
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._hash_pairs()
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_ends = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.table = PieceTable(self._encode_runs, limit=PIECES_KEPT)

    def _hash_pairs(self) -> None:
        """Open hash table from (left id, right id) to the rank of the joined bytes."""
        get = self.ranks.get
        found = [
            (get(token[:i], -1), get(token[i:], -1), rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
        ]
        left, right, rank = np.array([x for x in found if x[0] >= 0 and x[1] >= 0], dtype=np.int64).reshape(-1, 3).T
        self.bits = max(4, int(len(rank) * 8).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NONE, dtype=np.int32)
        keys = left << 32 | right
        for key, slot, value in zip(keys.tolist(), self._slot(keys).tolist(), rank.tolist()):
            while self.keys[slot] >= 0:
                slot = (slot + 1) & (len(self.keys) - 1)
            self.keys[slot], self.values[slot] = key, value

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, NONE where it is no token; negative ids stand for padding."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slot(keys)
        ranks = np.where(self.keys[slots] == keys, self.values[slots], NONE)
        rest = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0) & (keys >= 0))
        at = slots[rest]
        while len(rest):
            at = (at + 1) & (len(self.keys) - 1)
            hit = self.keys[at] == keys[rest]
            ranks[rest[hit]] = self.values[at[hit]]
            on = ~hit & (self.keys[at] >= 0)
            rest, at = rest[on], at[on]
        return ranks

    def _merge_matrix(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of similar length: their places in the order in which they are done, number of ids, all ids."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = np.full((len(pieces), width), -1, dtype=np.int32)
        ids[np.arange(width) < lengths[:, None]] = self.first[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), width - 1)
        order, counts, flat = [], [], []
        rows = np.arange(len(pieces))
        while len(rows):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
            rank = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NONE)
            done = rank == NONE
            if done.any():
                finished = ids[done]
                order.append(rows[done])
                counts.append((finished >= 0).sum(axis=1))
                flat.append(finished[finished >= 0])
                rows, ids, ranks, best, rank = rows[~done], ids[~done], ranks[~done], best[~done], rank[~done]
            if not len(rows):
                break
            each = np.arange(len(rows))
            ids[each, best] = rank
            # Everything right of the merged pair moves one place to the left.
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > best[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= best[:, None]), axis=1)
            if ranks.shape[1]:
                right = best < ranks.shape[1]
                ranks[each[right], best[right]] = self.pair_ranks(ids[each[right], best[right]], ids[each[right], best[right] + 1])
                left = best > 0
                ranks[each[left], best[left] - 1] = self.pair_ranks(ids[each[left], best[left] - 1], ids[each[left], best[left]])
        return np.concatenate(order), np.concatenate(counts), np.concatenate(flat)

    def _merge_heap(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece, with its pairs in a heap by (rank, place)."""
        n = len(piece)
        start, end = list(range(n)), list(range(1, n + 1))  # token at i covers piece[i:end[i]]; start[e - 1]: its i
        get = self.ranks.get
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, stop = heapq.heappop(heap)
            if end[i] < 0 or end[i] >= n or end[end[i]] != stop:
                continue  # one of its two tokens has merged since
            end[end[i]] = -1
            end[i] = stop
            start[stop - 1] = i
            if stop < n and (r := get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := get(piece[start[i - 1] : stop])) is not None:
                heapq.heappush(heap, (r, start[i - 1], stop))
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return np.array(out, dtype=np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after the other, and each piece's number of ids.

        A piece that is a token as a whole is that token.
        """
        ranks = np.fromiter((self.ranks.get(p, -1) for p in pieces), dtype=np.int64, count=len(pieces))
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        whole = np.flatnonzero(ranks >= 0)
        done = [(whole, np.ones(len(whole), dtype=np.int64), ranks[whole])]
        for i in np.flatnonzero((ranks < 0) & (lengths > LONG)):
            ids = self._merge_heap(pieces[i])
            done.append((np.array([i]), np.array([len(ids)]), ids))
        rest = np.flatnonzero((ranks < 0) & (lengths <= LONG))
        rest = rest[np.argsort(lengths[rest], kind="stable")]
        edges = [0, 6, 9, 12, 16, 24, 32, 64, 128, 256, LONG]
        for low, high in zip(edges, edges[1:]):
            bucket = rest[np.searchsorted(lengths[rest], low, "right") : np.searchsorted(lengths[rest], high, "right")]
            for at in range(0, len(bucket), 8192):
                part = bucket[at : at + 8192]
                order, counts, ids = self._merge_matrix([pieces[i] for i in part])
                done.append((part[order], counts, ids))
        places, counts, ids = (np.concatenate(x) for x in zip(*done))
        back = np.argsort(places)
        starts = np.cumsum(counts) - counts
        return ids[ragged(starts[back], counts[back])], counts[back]

    def _encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A run of letters, with or without a space before it, is one piece in any case.
        pieces = [[run] if run.removeprefix(" ").isalpha() else self.split.findall(run) for run in runs]
        ids, counts = self.encode_pieces([p.encode() for run in pieces for p in run])
        first = np.cumsum([0, *map(len, pieces[:-1])])
        return ids, np.add.reduceat(counts, first)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and their bounds: text i has ids[bounds[i]:bounds[i + 1]]."""
        return self.table.lookup([_RUNS.findall(text) for text in texts])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts and their bounds."""
        starts = self.token_ends[ids]
        lengths = self.token_ends[ids.astype(np.int64) + 1] - starts
        return self.token_bytes[ragged(starts, lengths)], np.concatenate([[0], np.cumsum(lengths)])[bounds]


@functools.lru_cache(maxsize=2)
def _coder(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def token_digests(docs: DataFrame, rank_file: bytes, keep_ids: bool = False) -> DataFrame:
    """docs with n_tokens, ids_sha256 and decoded_sha256 of every whole text.

    ids_sha256 is over the ids as little-endian unsigned 32-bit integers,
    decoded_sha256 over the bytes decoded from these ids. A null text counts
    as empty. Returns doc_id and these three, with keep_ids also the ids as an
    array; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            for start, end in slices(texts):
                ids, bounds = coder.encode(texts[start:end])
                data, ends = coder.decode(ids, bounds)
                ids = ids.astype("<u4", copy=False)
                columns = {
                    "doc_id": batch.column("doc_id").slice(start, end - start),
                    "n_tokens": np.diff(bounds),
                    "ids_sha256": [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])],
                    "decoded_sha256": [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])],
                }
                if keep_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)
        coder.table.clear()  # the worker lives on, and the next task may need the memory
        pa.default_memory_pool().release_unused()

    layout = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digests, layout + ", ids array<int>" * keep_ids)
