"""Scoring of texts by a probabilistic suffix tree over words.

A state of the tree is a context: the last words before the next one. It holds
how often which words followed. Contexts of every length are tried, shortest
first. One is retained if its distribution of next words diverges enough from
that of its longest retained suffix. A text's words are scored by the longest
retained suffix of what precedes them. A state takes DISCOUNT off its counts and
passes the share this frees on to its suffix, down to the root, the distribution
of single words. So all probabilities add up to one.

The tree grows with the corpus, and no machine holds it. It is cut in two:

- The crown has the contexts of frequent words only. It keeps next words whose
  run with the context makes up RUN_SHARE of all words or more. So it has at most
  1 / RUN_SHARE entries per length, and every task gets a copy.
- Every other context goes back to the nearest word that is not frequent. All
  places behind it, with all longer contexts that end in it, go to one task. No such
  branch can hold more than FREQUENT_SHARE of all places.

Words rarer than RUN_SHARE share one class as next words. Within it, they keep the
proportions that they have at the root. As parts of contexts they stay apart.

Nothing depends on how Spark splits the input, so a pass may read other splits
than the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bitmap import bit_map, held
from orderlens.llm.store import stored
from orderlens.llm.words import hashed_words, mix

FREQUENT_SHARE = 1e-5
RUN_SHARE = 1e-6
CROWN_DEPTH = 2
LEAST_SEEN = 4
DISCOUNT = 0.5
LEAST_GAIN = 4.0
PLACES_PER_TASK = 1_000_000
END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x2545F4914F6CDD1D)


class Words(NamedTuple):
    """Words with a share of RUN_SHARE or more: sorted hashes, counts in taught texts, root probabilities."""

    hashes: np.ndarray
    counts: np.ndarray
    root: np.ndarray
    frequent: np.ndarray
    rare: float  # root probability of all other words together


class Length(NamedTuple):
    """Crown contexts of one length. A run is a context with its next word.

    runs are sorted numbers (context << 32 | word); a run's place among them is its
    number as a context of the next length. chance holds the probability of each
    run's last word, left what each context passes on for all other words.
    """

    runs: np.ndarray
    counts: np.ndarray
    suffix: np.ndarray
    chance: np.ndarray
    left: np.ndarray


def _find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the wanted numbers among sorted values, -1 where they are missing."""
    if not len(values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Slices of whole texts: word hashes with an END after each text, places in the text, the texts' rows, and the rows."""
    for batch in batches:
        for row, words, bounds in hashed_words(batch.column("text")):
            sizes = np.diff(bounds) + 1
            starts = np.cumsum(sizes) - sizes
            tokens = np.insert(words.astype(np.uint64), bounds[1:], END)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            yield tokens, np.arange(len(tokens)) - starts[owner], owner, batch.slice(row, len(sizes))


def _before(values: np.ndarray, place: np.ndarray, opening: int) -> np.ndarray:
    """What stands one place earlier; `opening` before a text's first word."""
    earlier = np.roll(values, 1)
    earlier[place == 0] = opening
    return earlier


def _runs(tokens: np.ndarray, place: np.ndarray, words: Words, crown: list[Length]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Each token's number as a word; then, per length from one word on, the crown run that ends there and the one before."""
    word = _find(words.hashes, tokens)
    usual = np.where((word >= 0) & words.frequent[word], word, -1) if len(words.hashes) else word
    end = int(_find(words.hashes, np.array([END]))[0])
    opening = end if end >= 0 and words.frequent[end] else -1
    ending, before = [usual], [_before(usual, place, opening)]
    for length in crown:
        run = _find(length.runs, before[-1] << 32 | np.maximum(usual, 0))
        run[(before[-1] < 0) | (usual < 0)] = -1
        ending.append(run)
        before.append(_before(run, place, -1))
    return word, ending, before


def _counted_words(rows: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _, owner, texts in _texts(batches):
            distinct, at = np.unique(tokens, return_inverse=True)
            taught = texts.column("taught").to_numpy(zero_copy_only=False)[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(np.bincount(at)), pa.array(np.bincount(at, taught).astype(np.int64))],
                ["word", "n", "taught"],
            )

    counts = rows.select("text", "taught").mapInArrow(count, "word long, n long, taught long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("taught").alias("taught"))


def _crown(rows: DataFrame, words: Words, total: int) -> list[Length]:
    """The crown, one context length after the other. A run can only be common if both its parts are."""
    spark, crown = rows.sparkSession, []
    counts, chance, suffix = words.counts, words.root, None
    for _ in range(CROWN_DEPTH):
        model = spark.sparkContext.broadcast((words, crown))

        def count(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            for tokens, place, _, _ in _texts(batches):
                _, ending, before = _runs(tokens, place, *model.value)
                possible = (before[-1] >= 0) & (ending[-1] >= 0)
                runs, n = np.unique(before[-1][possible] << 32 | ending[0][possible], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(n)], ["run", "n"])

        found = rows.where("taught").select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
        found = found.where(F.col("n") >= max(LEAST_SEEN, RUN_SHARE * total)).toArrow().sort_by("run")
        runs, n = found.column("run").to_numpy(), found.column("n").to_numpy()
        context, word = runs >> 32, runs & 0xFFFFFFFF
        shorter = word if suffix is None else _find(crown[-1].runs, suffix[context] << 32 | word)
        prior = chance[shorter]
        own = (n - DISCOUNT) / counts[context]
        left = 1 - np.bincount(context, own, len(counts))
        gain = np.bincount(context, n * np.log(own / prior + left[context]), len(counts))
        gain = gain + (counts - np.bincount(context, n, len(counts))) * np.log(left)
        kept = gain >= LEAST_GAIN
        chance = np.where(kept[context], own + left[context] * prior, prior)
        crown = [*crown, Length(runs, n, shorter, chance, np.where(kept, left, 1.0))]
        counts, suffix = n, shorter
    return crown


def _crown_chance(word: np.ndarray, ending: list, before: list, words: Words, crown: list[Length]) -> tuple[np.ndarray, np.ndarray]:
    """Every token's probability at the root and under its longest retained crown context."""
    root = np.append(words.root, words.rare)[word]
    chance = root.copy()
    for length, run, context in zip(crown, ending[1:], before):
        known = run >= 0
        other = (context >= 0) & ~known
        chance[known] = length.chance[run[known]]
        chance[other] *= length.left[context[other]]
    return root, chance


def _branches(tokens: np.ndarray, place: np.ndarray, usual: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places with a context outside the crown: their positions, that context, and the one a word longer.

    The context ends at the nearest word that is not frequent, CROWN_DEPTH + 1 words
    back at most. Words that were hardly seen can't be part of a state.
    """
    at = np.arange(len(tokens))
    context, branch, longer = (np.zeros(len(tokens), dtype=np.uint64) for _ in range(3))
    open_, found = np.ones(len(tokens), dtype=bool), np.zeros(len(tokens), dtype=bool)
    for back in range(1, CROWN_DEPTH + 3):
        earlier = np.maximum(at - back, 0)
        word = np.where(place >= back, tokens[earlier], np.where(place == back - 1, END, np.uint64(0)))
        context = mix(context * _STEP + word)
        just = found & (longer == 0)
        longer[just] = context[just]
        inside = place >= back
        hit = open_ & inside & (usual[earlier] < 0) & (back <= CROWN_DEPTH + 1)
        branch[hit] = context[hit]
        found |= hit & seen[earlier]
        open_ &= inside & ~hit
    chosen = np.flatnonzero(found)
    return chosen, branch[chosen], longer[chosen]


def _under_states(context: np.ndarray, word: np.ndarray, taught: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Probabilities of the words under their contexts where those are retained, else as before.

    What a context learnt from a place is left out when it is tested there, so what
    followed it only once counts against it.
    """
    _, context = np.unique(context, return_inverse=True)
    runs, run = np.unique(context.astype(np.int64) << 32 | (word + 1), return_inverse=True)
    n = np.bincount(run, taught)
    total = np.bincount(context, taught)
    kinds = np.bincount(runs >> 32, n > 0)
    left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)[context]
    others = np.maximum(n[run] - 1 - DISCOUNT, 0) / np.maximum(total[context] - 1, 1)
    gain = np.bincount(context, taught * np.log(others / prior + left))
    retained = (gain >= LEAST_GAIN) & (total >= LEAST_SEEN)
    own = np.maximum(n[run] - DISCOUNT, 0) / np.maximum(total[context], 1)
    return np.where(retained[context], own + left * prior, prior)


def _branch_gains(places: pa.Table) -> pa.Table:
    """How much the contexts outside the crown add to each text's score."""
    word, taught, prior = (places.column(c).to_numpy() for c in ("word", "taught", "prior"))
    chance = _under_states(places.column("branch").to_numpy(), word, taught, prior)
    chance = _under_states(places.column("longer").to_numpy(), word, taught, chance)
    gains = pa.table({"doc_id": places.column("doc_id"), "taught": taught > 0, "gain": np.log10(chance / prior)})
    return gains.group_by(["doc_id", "taught"]).aggregate([("gain", "sum")]).rename_columns(["doc_id", "taught", "score"])


def suffix_tree_scores(docs: DataFrame, taught: Column) -> DataFrame:
    """Log10 probability of every whole text under a tree learnt from the taught rows.

    Returns doc_id, taught, n_tokens (words and one end), n_known (tokens that
    taught texts hold), train_tokens, base_score (single words with add-one
    smoothing) and score. A null text counts as empty and consists of its end only.
    Rows that share their doc_id are scored as one, with the sums of their texts.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(taught, F.lit(False)).alias("taught"))
    counts = stored(_counted_words(rows), "word-counts")
    everything, total, known = (int(x or 0) for x in counts.agg(F.sum("n"), F.sum("taught"), F.count_if(F.col("taught") > 0)).first())
    denominator = total + known + 1
    common = F.col("n") >= max(2, RUN_SHARE * everything)
    found = counts.where(common).toArrow()
    hashes = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    n, seen = (found.column(c).to_numpy()[order] for c in ("n", "taught"))
    root = (seen + 1) / denominator
    words = Words(hashes[order], seen, root, n >= FREQUENT_SHARE * everything, max(1 - root.sum(), 1 / denominator))
    crown = _crown(rows, words, total)
    model = spark.sparkContext.broadcast((words, crown))
    heard = spark.sparkContext.broadcast(bit_map(counts.where(F.col("taught") >= LEAST_SEEN), "word"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, crown = model.value
        for tokens, place, owner, texts in _texts(batches):
            word, ending, before = _runs(tokens, place, words, crown)
            root, chance = _crown_chance(word, ending, before, words, crown)
            base = np.where(word >= 0, np.log10(root), 0)
            seen = np.append(words.counts, 0)[word] > 0
            sums = [np.bincount(owner, x, texts.num_rows) for x in (seen, base, np.log10(chance / root))]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": texts.column("doc_id"), "taught": texts.column("taught"), "n_tokens": np.bincount(owner),
                    "n_known": sums[0].astype(np.int64), "base_score": sums[1], "score": sums[2],
                }
            )

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _, owner, texts in _texts(batches):
            at = np.flatnonzero(_find(model.value[0].hashes, tokens) < 0)
            own = texts.select(["doc_id", "taught"]).take(pa.array(owner[at]))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(tokens[at].view(np.int64))], ["doc_id", "taught", "word"])

    def outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, crown = model.value
        for tokens, place, owner, texts in _texts(batches):
            word, ending, before = _runs(tokens, place, words, crown)
            _, chance = _crown_chance(word, ending, before, words, crown)
            at, branch, longer = _branches(tokens, place, ending[0], held(heard.value, tokens))
            own = texts.column("doc_id").take(pa.array(owner[at]))
            learnt = texts.column("taught").cast(pa.int8()).take(pa.array(owner[at]))
            yield pa.RecordBatch.from_arrays(
                [own, learnt, pa.array(branch.view(np.int64)), pa.array(longer.view(np.int64)), pa.array(word[at].astype(np.int32)), pa.array(chance[at])],
                ["doc_id", "taught", "branch", "longer", "word", "prior"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = rows.mapInArrow(score, f"doc_id {kind}, taught boolean, n_tokens long, n_known long, base_score double, score double")
    others = (
        rows.mapInArrow(rare, f"doc_id {kind}, taught boolean, word long")
        .join(counts.where(~common).select("word", F.col("taught").alias("times")), "word")
        .groupBy("doc_id", "taught")
        .agg(F.count_if(F.col("times") > 0).alias("n_known"), F.sum(F.log10((F.col("times") + 1) / denominator)).alias("base_score"))
    )
    tasks = everything // PLACES_PER_TASK + 1
    gains = (
        rows.mapInArrow(outside, f"doc_id {kind}, taught tinyint, branch long, longer long, word int, prior double")
        .groupBy(F.pmod("branch", F.lit(tasks)))
        .applyInArrow(_branch_gains, f"doc_id {kind}, taught boolean, score double")
    )
    parts = scores.unionByName(others, allowMissingColumns=True).unionByName(gains, allowMissingColumns=True)
    return parts.groupBy("doc_id", "taught").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        (F.sum("base_score") + F.coalesce(F.sum("score"), F.lit(0.0))).alias("score"),
    )
