"""Repeated lines, phrases and row proofs against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import manifest, phrases, repeated_lines
from tests.llm.helpers import ODD, documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("common", [100_000, 3])
def test_lines_stay_in_their_first_document_only(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_lines, "COMMON_LINES", common)
    rng = random.Random(4)
    pool = [prose(i, 4) for i in range(30)] + ["short", "exactly 10", " \t", "", "Ünïcode Zeile", "ÜNÏCODE Zeile"]
    texts = ["\n".join(rng.choice(("", " ", "\t\r")) + rng.choice((str, str.upper))(rng.choice(pool)) for _ in range(rng.randint(1, 12))) for _ in range(80)]
    texts += [*ODD, "all of it\nall of it", "all of it\nALL OF IT ", "a line\n" * 3, "\n\n"]

    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = by_id(repeated_lines.without_repeated_lines(documents(spark, texts)))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def expected_phrases(texts, langs, least, first):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs):
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = re.findall("[^ \t]+", piece.translate(LOWER))
            n[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1): (p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:first])}
    return out


def test_parts_of_a_long_text_hold_each_phrase_once(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 40)
    rng = random.Random(3)
    text = " ".join("x" * rng.choice((1, 2, 5, 9, 130)) + str(i) for i in range(300))
    for length in (1, 2, 5):
        found = []
        for part, offsets in phrases._slices(pa.array([text, "a b c", ""]), length):
            for a, b in zip(offsets, offsets[1:]):
                w = part[a:b].tobytes().decode().split()
                found += [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
        w = text.split()
        assert Counter(found) == Counter([tuple(x[i : i + length]) for x in (w, ["a", "b", "c"]) for i in range(len(x) - length + 1)])


def test_phrases_equal_brute_force(spark):
    rng = random.Random(8)
    pool = ["of", "The", "New", "york", "é", "漢字", "city", "a"]
    texts = [rng.choice(" \t").join(rng.choice((pool[0], *pool)) + rng.choice((".", "", "", "", "  ", "\n")) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += ["grand central station now " * 9, *[t and t[:9000] for t in ODD]]
    langs = [rng.choice(("en", "de", None)) for _ in texts]
    rows = spark.createDataFrame([(i, t, lang, 1, "x") for i, (t, lang) in enumerate(zip(texts, langs))], "doc_id long, text string, lang string, a int, phrase string")
    found = phrases.collocations(rows.repartition(3), least=5, first=40).collect()
    assert {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in found} == expected_phrases(texts, langs, 5, 40)


def H(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def expected_proofs(rows):
    """The trees written out level by level; rows: (doc_id, source, leaf)."""

    def climb(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([H(levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
        return levels

    def path(levels, at):
        out = []
        for level in levels[:-1]:
            run = at - at % 3
            out += [level[j] for j in range(run, min(run + 3, len(level))) if j != at]
            at //= 3
        return out

    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf for _, x, leaf in sorted(rows, key=lambda r: r[0]) if x == s]) for s in sources}
    top = climb([trees[s][-1][0] for s in sources])
    seen, out = Counter(), {}
    for doc, s, leaf in sorted(rows, key=lambda r: r[0]):
        proof = path(trees[s], seen[s]) + path(top, sources.index(s))
        seen[s] += 1
        out[doc] = (leaf, trees[s][-1][0], top[-1][0], H(proof))
    return out


@pytest.mark.parametrize("block_height", [7, 1, 2])
def test_every_row_is_proved_and_changed_rows_are_found(spark, monkeypatch, block_height):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", block_height)
    monkeypatch.setattr(manifest, "BLOCK", 3**block_height)
    sources = [None if i % 9 == 0 else "hot" if i % 3 else f"s{i % 14}" for i in range(150)] + ["", "é", "z", "lone"]
    rows = [(i * 7 % 1000, s, H([str(i)]), H([str(i), "changed" * (i % 4 == 0)])) for i, s in enumerate(sources)]
    df = spark.createDataFrame(rows, "doc_id long, source string, leaf string, claimed string").repartition(5)
    found = by_id(manifest.prove_rows(df))
    expected = expected_proofs([r[:3] for r in rows])
    assert {d: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for d, r in found.items()} == expected
    for doc, _, leaf, claimed in rows:
        assert found[doc]["verified"] == (leaf == claimed) == (found[doc]["folded_root"] == found[doc]["root"])


def test_row_digest_tells_null_from_text(spark):
    docs = documents(spark, [None, "-", "é"]).select(manifest.row_digest(F.col("doc_id"), F.col("text")).alias("d"))
    assert [r["d"] for r in docs.collect()] == [H(["1:0", "-"]), H(["1:1", "1:-"]), H(["1:2", "2:é"])]


def test_a_single_row_is_its_own_root_and_equal_ids_are_told_apart(spark):
    one = spark.createDataFrame([(5, None, H("a"), H("a"))], "doc_id long, source string, leaf string, claimed string")
    (row,) = manifest.prove_rows(one).collect()
    assert row["root"] == row["subroot"] == row["leaf"] == row["folded_root"] and row["verified"] and row["proof_sha256"] == H([])
    copies = manifest.prove_rows(one.unionByName(one).unionByName(one.withColumn("doc_id", F.lit(None).cast("long")))).collect()
    assert len(copies) == 3 and all(r["verified"] for r in copies)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    assert repeated_lines.without_repeated_lines(none).count() == 0
    assert phrases.collocations(none).count() == 0
    assert manifest.prove_rows(none.select("doc_id", "source", F.lit("a").alias("leaf"), F.lit("a").alias("claimed"))).count() == 0
