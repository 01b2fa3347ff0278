"""The distributed suffix tree against one built from plain dictionaries."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm import suffix_tree
from tests.llm.helpers import ODD, documents

DISCOUNT, LEAST_GAIN, LEAST_SEEN = suffix_tree.DISCOUNT, suffix_tree.LEAST_GAIN, suffix_tree.LEAST_SEEN


def linked_words(seed, length, kinds=40):
    """Made-up text in which a word usually follows from the two before it."""
    rng, found = random.Random(seed), [0, 1]
    while len(found) < length:
        usual = (found[-1] * 3 + found[-2]) % kinds
        found.append(usual if rng.random() < 0.7 else min(int(rng.expovariate(0.15)), kinds - 1))
    return " ".join(f"w{i}" for i in found)


def plain_scores(texts, taught, share):
    """Scores by the same definition; contexts are tuples of words, None is the end and the beginning of a text."""
    rows = [[None, *(t or "").encode().lower().split(), None] for t in texts]
    times = Counter(w for row in rows for w in row[1:])
    seen = Counter(w for row, learn in zip(rows, taught) if learn for w in row[1:])
    denominator = sum(seen.values()) + len(seen) + 1
    root = {w: (seen[w] + 1) / denominator for w in times if times[w] >= 2}
    rare = max(1 - sum(root.values()), 1 / denominator)
    usual = {w for w in root if times[w] >= share * sum(times.values())}

    counts, states = {(w,): seen[w] for w in usual}, {}

    def chance(context, word):
        if not context:
            return root.get(word, rare)
        shorter = chance(context[1:], word)
        own, left = states.get(context, ({}, 1))
        return own.get(word, 0) + left * shorter

    for length in (1, 2):
        runs = Counter(
            tuple(row[i - length : i + 1]) for row, learn in zip(rows, taught) if learn for i in range(length, len(row))
        )
        runs = {r: n for r, n in runs.items() if n >= LEAST_SEEN and usual.issuperset(r)}
        following = defaultdict(dict)
        for run, n in runs.items():
            following[run[:-1]][run[-1]] = n
        for context, after in following.items():
            total = counts[context]
            own = {w: (n - DISCOUNT) / total for w, n in after.items()}
            left = 1 - sum(own.values())
            gain = sum(n * math.log(own[w] / chance(context[1:], w) + left) for w, n in after.items())
            if gain + (total - sum(after.values())) * math.log(left) >= LEAST_GAIN:
                states[context] = own, left
        counts = runs

    places = []
    for number, row in enumerate(rows):
        for i in range(1, len(row)):
            back = next((b for b in range(1, min(3, i - 1) + 1) if row[i - b] not in usual), None)
            now = chance(tuple(row[max(0, i - 2) : i]), row[i])
            contexts = [tuple(row[i - back : i]), tuple(row[i - back - 1 : i])] if back and seen[row[i - back]] >= LEAST_SEEN else [None] * 2
            word = row[i] if row[i] in root else "rare"
            places.append([number, row[i], word, now, contexts])
    grown = 0
    for longer in (0, 1):
        groups = defaultdict(list)
        for place in places:
            if place[4][longer]:
                groups[place[4][longer]].append(place)
        for group in groups.values():
            after = Counter(p[2] for p in group if taught[p[0]])
            total = sum(after.values())
            if total < LEAST_SEEN:
                continue
            left = DISCOUNT * len(after) / total
            gain = sum(
                math.log(max(after[p[2]] - 1 - DISCOUNT, 0) / (total - 1) / p[3] + left) for p in group if taught[p[0]]
            )
            if gain >= LEAST_GAIN:
                grown += 1
                for p in group:
                    p[3] = max(after[p[2]] - DISCOUNT, 0) / total + left * p[3]
    scores = [0.0] * len(texts)
    for number, word, _, now, _ in places:
        within = 1 if word in root else (seen[word] + 1) / denominator / rare
        scores[number] += math.log10(now * within)
    return scores, len(states), grown


@pytest.mark.parametrize("share", [0.0, 0.03])
def test_scores_equal_those_of_a_plain_tree(spark, monkeypatch, share):
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", share)
    texts = ODD + [linked_words(i, 80) for i in range(60)] + ["once w1 w2 w3", "w1"]
    taught = [i % 7 != 2 for i in range(len(texts))]
    expected, crown, grown = plain_scores(texts, taught, share)
    assert crown > 5 and (grown > 10) == (share > 0)
    found = suffix_tree.suffix_tree_scores(documents(spark, texts).repartition(3), F.col("doc_id") % 7 != 2).collect()
    assert len(found) == len(texts)
    for row in found:
        assert math.isclose(row["score"], expected[row["doc_id"]], rel_tol=1e-9)


def test_splits_of_the_input_do_not_matter(spark):
    docs = documents(spark, [linked_words(i, 50) for i in range(40)])
    one, many = (
        {r["doc_id"]: r["score"] for r in suffix_tree.suffix_tree_scores(d, F.col("doc_id") > 5).collect()}
        for d in (docs.coalesce(1), docs.repartition(7))
    )
    assert one == pytest.approx(many, rel=1e-9)
