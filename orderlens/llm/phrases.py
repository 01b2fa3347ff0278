"""Phrases whose words stand together more often than chance, per language.

Phrases are counted length by length. A phrase can only be frequent if the
phrases without its last and without its first word are, so each pass over the
texts counts just those whose two parts passed before. The parts are looked up
in a bit map of fixed size. It may let a rare phrase through, which the count
then drops, but never stops a frequent one.

The counts are kept as streams of one row per phrase. Sorted by what precedes
the last word, a stream runs in step with the shorter phrases in prefix order;
sorted by what follows the first word, with those in suffix order. Merging them
gives the counts of all left and right parts of a phrase, and those of its
extensions by one word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.bitmap import bit_map, held
from orderlens.llm.store import stored
from orderlens.llm.words import mix, ragged

SLICE_BYTES = 1 << 21

# Bytes within words, white space between the words of a piece, and the marks and line ends between pieces.
_WORD, _GAP, _BREAK = 0, 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = _GAP
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACE = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 64, 8, dtype=np.uint64) | np.uint64(1)
_BYTE = np.random.Generator(np.random.PCG64(12)).integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, lengths, hashes and piece numbers of the words of texts data[offsets[i]:offsets[i+1]]."""
    inside = _KIND[data] == _WORD
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    last = np.append(~inside[1:] | first[1:], True) & inside
    lengths = np.flatnonzero(last) + 1 - starts
    breaks = np.flatnonzero(_KIND[data] == _BREAK)
    pieces = np.searchsorted(breaks, starts) + np.searchsorted(offsets, starts, side="right")
    if not len(starts):
        return starts, lengths, np.empty(0, dtype=np.uint64), pieces
    at = np.flatnonzero(inside)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = np.add.reduceat(_BYTE[data[at]] * powers[place], np.cumsum(lengths) - lengths)
    return starts, lengths, mix(hashes), pieces


def _joined(words: list[np.ndarray], language: np.ndarray | np.uint64) -> np.ndarray:
    """Hashes of phrases from those of their first words, second words and so on."""
    return mix(language + sum(w * _PLACE[j] for j, w in enumerate(words)))


def _hashes(words: np.ndarray, length: int, language: np.uint64) -> np.ndarray:
    """Hashes of all runs of `length` words."""
    runs = max(0, len(words) - length + 1)
    return _joined([words[j : j + runs] for j in range(length)], language)


def _written(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray, length: int) -> pa.Array:
    """The phrases that begin at these words, in lower case and with one space between words."""
    word = ragged(first, np.full(len(first), length))
    opens = np.arange(len(word)) % length == 0
    begin = starts[word] - ~opens  # every word but the first brings the byte before it, which becomes a space
    size = lengths[word] + ~opens
    text = _LOWER[data[ragged(begin, size)]]
    ends = np.cumsum(size)
    text[(ends - size)[~opens]] = 0x20
    bounds = np.concatenate([[0], ends[length - 1 :: length]]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(text)]).cast(pa.string())


def _word_end(text: np.ndarray, at: int) -> int:
    """The first place from `at` on that is not within a word."""
    while at < len(text):
        gap = np.flatnonzero(_KIND[text[at : at + SLICE_BYTES]] != _WORD)
        if len(gap):
            return at + int(gap[0])
        at += SLICE_BYTES
    return len(text)


def _parts(text: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """A long text in parts that share length - 1 words, so that each phrase lies whole in exactly one."""
    at = 0
    while at < len(text):
        end, starts = at, ()
        while end < len(text) and len(starts) < length:
            end = _word_end(text, end + SLICE_BYTES)
            starts = _words(text[at:end], np.array([0, end - at]))[0]
        yield text[at:end]
        at = end if end == len(text) or length == 1 else at + int(starts[1 - length])


def _slices(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of about SLICE_BYTES of text at a time."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        part = data[offsets[row] : offsets[end]]
        if end == row + 1 and len(part) > SLICE_BYTES:
            yield from ((piece, np.array([0, len(piece)])) for piece in _parts(part, length))
        else:
            yield part, offsets[row : end + 1] - offsets[row]
        row = end


def _language_hash(language: str) -> np.uint64:
    return np.uint64(int.from_bytes(language.encode(), "little") * 0x9E3779B97F4A7C15 % (1 << 61) + 1)


def _counted(texts: DataFrame, length: int, shorter: np.ndarray | None) -> DataFrame:
    """lang, phrase and its count, partly summed; only phrases whose two parts are in the bit map."""
    shared = texts.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                own, salt = batch.filter(pc.equal(langs, lang)).column("text"), _language_hash(lang)
                for data, offsets in _slices(own, length):
                    starts, lengths, words, pieces = _words(data, offsets)
                    whole = pieces[: max(0, len(words) - length + 1)] == pieces[length - 1 :]
                    if bits is not None:
                        known = held(bits, _hashes(words, length - 1, salt))
                        whole &= known[: len(whole)] & known[1 : len(whole) + 1]
                    at = np.flatnonzero(whole)
                    _, first, n = np.unique(_hashes(words, length, salt)[at], return_index=True, return_counts=True)
                    if len(n):
                        phrase = _written(data, starts, lengths, at[first], length)
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), phrase, pa.array(n)], ["lang", "phrase", "a"])

    return texts.mapInArrow(count, "lang string, phrase string, a long")


def _phrase_map(phrases: DataFrame, length: int) -> np.ndarray:
    """The bit map of phrases of `length` words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array([_language_hash(lang) for lang in batch.column("lang").to_pylist()], dtype=np.uint64)
            words = np.concatenate([np.empty(0, dtype=np.uint64), *(_words(*part)[2] for part in _slices(batch.column("phrase"), 1))])
            yield pa.RecordBatch.from_arrays([pa.array(_joined([words[j::length] for j in range(length)], languages).view(np.int64))], ["hash"])

    return bit_map(phrases.select("lang", "phrase").mapInArrow(hashed, "hash long"), "hash")


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """All phrases of up to `longest` words that occur at least `least` times in a language.

    Returns lang, phrase, a (occurrences, overlapping ones included), n (words
    of the language), lefts and rights (occurrences of the first 1, 2, ... words
    and of the words after them) and extended (occurrences of the most frequent
    phrase of one word more, up to `longest`, that holds this one; else null).
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text").isNotNull())
    words = stored(_counted(texts, 1, None).groupBy("lang", "phrase").agg(F.sum("a").alias("a")), "words")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    none = F.array().cast("array<bigint>")
    levels = [stored(words.where(F.col("a") >= least).select("*", none.alias("lefts"), none.alias("rights")), "phrases-1")]
    for length in range(2, longest + 1):
        shorter = levels[-1]
        counted = (
            _counted(texts, length, _phrase_map(shorter, length - 1)).groupBy("lang", "phrase")
            .agg(F.sum("a").alias("a")).where(F.col("a") >= least)
        )
        in_prefix_order = shorter.select("lang", F.col("phrase").alias("head"), F.array_append("lefts", F.col("a")).alias("lefts"))
        in_suffix_order = shorter.select("lang", F.col("phrase").alias("tail"), F.array_prepend("rights", F.col("a")).alias("rights"))
        merged = (
            counted.withColumn("head", F.substring_index("phrase", " ", length - 1))
            .withColumn("tail", F.substring_index("phrase", " ", 1 - length))
            .join(in_prefix_order.hint("merge"), ["lang", "head"])
            .join(in_suffix_order.hint("merge"), ["lang", "tail"])
        )
        levels.append(stored(merged.select("lang", "phrase", "a", "lefts", "rights", "head", "tail"), f"phrases-{length}"))
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level, allowMissingColumns=True)
    extended = (
        every.where(F.col("head").isNotNull()).select("lang", "a", F.explode(F.array("head", "tail")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("extended"))
    )
    return (
        every.join(extended.hint("merge"), ["lang", "phrase"], "left").join(sizes, "lang")
        .select("lang", "phrase", "a", "n", "lefts", "rights", "extended")
    )


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, first: int = 2000) -> DataFrame:
    """The `first` phrases of every language whose parts are most surprising together.

    A phrase with a occurrences, cut into parts with l and r, scores
    floor(1000 a n / (l r)) in a language of n words; its lowest-scoring cut
    counts. A phrase that only ever occurs within a longer one is left out.

    Returns lang, rank, phrase, a, l, r, n, score. A null language is `und`; null
    texts have no words; other columns are ignored. Ties go to the more frequent
    phrase, then to the first in byte order.
    """
    counts = phrase_counts(docs, least, longest).where(F.size("lefts") > 0)
    exact = "decimal(19,0)"  # products of two counts may pass 64 bits

    def cut(left, k):
        right = F.get("rights", k)
        score = F.call_function("div", F.lit(1000) * F.col("a") * F.col("n").cast(exact), left.cast(exact) * right.cast(exact))
        return F.struct(score.alias("score"), (k + 1).alias("words"), left.alias("l"), right.alias("r"))

    best = counts.where(F.coalesce(F.col("extended") < F.col("a"), F.lit(True))).withColumn("best", F.array_min(F.transform("lefts", cut)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= first).select(
        "lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score"
    )
