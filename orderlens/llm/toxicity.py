"""Toxic passages as maximum-scoring segments of word log-odds.

Words, and the openings of words for those never seen, are weighed by how much
more often labelled toxic documents hold them than clean ones, under a
Dirichlet prior. Every other word costs a little. A passage is a run of words
whose sum cannot be raised by moving its ends; one linear scan finds all of
them. By extreme-value theory the best passage of n ordinary words exceeds s
with a probability of about n * exp(-s), as the weights are log-likelihood
ratios. So s - ln(n) tells how surprising a passage is in a text of that
length. A document's surprise is the sum over its surprising passages, and a
logistic curve turns it into the probability of the toxic label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import hashed_words

LABELLED_ROWS = 20_000
PRIOR = 50.0
NO_PASSAGE = -10.0
SURE = 2.0
LEAN = 3.0
OPENING = 4


@dataclass(frozen=True)
class ToxicModel:
    """Weights of words and word openings by hash, the cost of any other word, and the final curve."""

    words: np.ndarray
    weights: np.ndarray
    cost: float
    slope: float = 0.0
    level: float = 0.0

    def score(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * surprise + self.level)))


def _weigh(model: ToxicModel, words: np.ndarray, openings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights of the words that the model knows, by themselves or by their opening."""
    if not len(model.words) or not len(words):
        return np.empty(0, dtype=np.int64), np.empty(0)
    # Few words are in the lexicon; a small table of low hash bits drops most of the others.
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[model.words & np.uint64((1 << 20) - 1)] = True
    weights = np.zeros(len(words))
    for hashes in (openings, words):  # a word's own weight goes before its opening's
        near = np.flatnonzero(maybe[hashes & np.uint64((1 << 20) - 1)])
        at = np.minimum(np.searchsorted(model.words, hashes[near]), len(model.words) - 1)
        hit = model.words[at] == hashes[near]
        weights[near[hit]] = model.weights[at[hit]]
    places = np.flatnonzero(weights)
    return places, weights[places]


def segments(places: np.ndarray, weights: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, sum), in one scan.

    Words that are not among places cost `cost` each. The stack keeps, for
    every open segment, the running sum before it and at its end. A new
    segment joins back to the nearest one that starts lower, if that one also
    ends lower.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum at end
    total, at = 0.0, -1
    for place, weight in zip(places.tolist(), weights.tolist()):
        total -= cost * (place - at - 1)
        before, total, at = total, total + weight, place
        if weight <= 0:
            continue
        first = place
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k -= 1
            if k < 0 or found[k][3] >= total:
                found.append((first, place, before, total))
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
    return [(a, b, end - start) for a, b, start, end in found]


def surprises(model: ToxicModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Surprise of every text, and the first and last word of its strongest passage (-1: none).

    A text without any passage, long or short, is less surprising than any other.
    """
    out = np.full(len(column), NO_PASSAGE)
    spans = np.full((2, len(column)), -1, dtype=np.int64)
    for row, words, openings, bounds in hashed_words(column, opening=OPENING):
        places, weights = _weigh(model, words, openings)
        cuts = np.searchsorted(places, bounds)
        for i in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[i], cuts[i + 1])
            found = segments(places[own] - bounds[i], weights[own], model.cost)
            if not found:
                continue
            usual = np.log(bounds[i + 1] - bounds[i])
            gains = np.array([s for _, _, s in found]) - usual
            best = int(gains.argmax())
            out[row + i] = gains[gains > 0].sum() if gains[best] > 0 else gains[best]
            spans[:, row + i] = found[best][:2]
    return out, spans[0], spans[1]


def _word_counts(labelled: DataFrame) -> DataFrame:
    """Per word or opening: toxic and clean documents that hold it. Rows without a word hash carry the totals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for row, words, openings, bounds in hashed_words(batch.column("text"), opening=OPENING):
                n = len(bounds) - 1
                owner = np.repeat(np.arange(n), np.diff(bounds))
                pairs = np.unique(np.stack([np.tile(owner, 2).astype(np.uint64), np.concatenate([words, openings])]), axis=1)
                label = toxic[row : row + n][pairs[0].astype(np.int64)]
                keys, at = np.unique(pairs[1], return_inverse=True)
                bad = np.bincount(at, weights=label, minlength=len(keys))
                every = np.bincount(at, minlength=len(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(bad.astype(np.int64)), pa.array((every - bad).astype(np.int64))],
                    ["word", "toxic", "clean"],
                )

    counted = labelled.select("text", "toxic").mapInArrow(count, "word long, toxic long, clean long")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicModel:
    """Learn from at most `rows` labelled documents, chosen by a hash of their id.

    labels has doc_id and toxic (0 or 1; null rows are left out, and of
    repeated ids the larger label counts). Kept are the words, of these
    documents only, that lean towards toxic ones surely and by far: weaker leanings are mostly those
    of a language or a topic, which add up over long clean texts. Without toxic or without clean
    documents there is nothing to learn, and every text scores the share of
    toxic labels, or 0 without labels.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    try:
        sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
        bad, good = sizes.get(1, 0), sizes.get(0, 0)
        nothing = ToxicModel(np.empty(0, dtype=np.uint64), np.empty(0), 0.0)
        if not bad or not good:
            return ToxicModel(nothing.words, nothing.weights, 0.0, 0.0, 30.0 if bad else -30.0)
        toxic, clean = F.col("toxic"), F.col("clean")
        prior = (toxic + clean) * (PRIOR / (bad + good))
        odds = F.log((toxic + prior) / (bad + PRIOR - toxic - prior)) - F.log((clean + prior) / (good + PRIOR - clean - prior))
        sureness = odds / F.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
        telling = (toxic >= 2) & (toxic + clean < bad + good)  # a word of every text tells nothing
        leaning = _word_counts(labelled).where(telling).select("word", odds.alias("odds"), sureness.alias("sure"), "toxic", "clean")
        lexicon = leaning.where((F.col("sure") > SURE) & (F.col("odds") > LEAN)).toPandas()
        words = lexicon["word"].to_numpy(dtype=np.int64).view(np.uint64)
        order = np.argsort(words)
        model = ToxicModel(words[order], lexicon["odds"].to_numpy(dtype=float)[order], cost=0.02)
        seen = with_surprise(labelled, model, keep=["toxic"]).toPandas()
        slope, level = _curve(seen["surprise"].to_numpy(), seen["toxic"].to_numpy(dtype=float))
        return ToxicModel(model.words, model.weights, model.cost, slope, level)
    finally:
        labelled.unpersist()


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve, by Newton steps with a light pull towards zero."""
    x = np.stack([np.minimum(x, 30.0), np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + 0.1 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def with_surprise(docs: DataFrame, model: ToxicModel, keep: list[str]) -> DataFrame:
    """The kept columns of docs, with surprise, score and the strongest passage's first and last word.

    Words count from 0; a text without any known word has -1 for both. A null
    or empty text scores like an empty one. Only the text goes to Python, so the
    kept columns may be as large as they like.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["surprise", "score", "first_word", "last_word"]

    @F.arrow_udf("surprise double, score double, first_word long, last_word long")
    def scores(text: pa.Array) -> pa.Array:
        surprise, first, last = surprises(shared.value, text)
        return pa.StructArray.from_arrays([pa.array(x) for x in (surprise, shared.value.score(np.minimum(surprise, 30.0)), first, last)], names)

    found = docs.select(*keep, scores("text").alias("_found"))
    return found.select(*keep, *(F.col(f"_found.{name}").alias(name) for name in names))
