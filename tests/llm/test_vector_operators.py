"""Vector operators against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm.vector_copies import vector_copies
from orderlens.llm.vector_search import nearest

LAYOUT = "vec_id long, embedding array<float>, label int, score double, cell long"


def table(spark, seed=0, groups=12, width=16):
    """Groups of close vectors, equal vectors, and some that take no part."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        center = rng.normal(size=width)
        for k in range(25):
            rows.append((center + rng.normal(size=width) * 0.02 * k).astype(np.float32).tolist())
    rows += [rows[0]] * 30
    odd = [None, [0.0] * width, [math.nan] + [1.0] * (width - 1), [math.inf] + [1.0] * (width - 1), [None] + [1.0] * (width - 1)]
    data = [(i, v, None if i == 5 else i % 25 % 2, 0.0, 1) for i, v in enumerate(rows + odd)]
    return spark.createDataFrame(data, LAYOUT), np.array(rows, dtype=np.float32).astype(float), [r[2] for r in data]


def test_copies_equal_all_pairs(spark):
    df, x, labels = table(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    same = np.array([[a is not None and a == b for b in labels[: len(x)]] for a in labels[: len(x)]])
    links = (unit @ unit.T >= 0.98) & same
    np.fill_diagonal(links, False)
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(links, root[None, :], len(x)).min(axis=1))
    found = {r["vec_id"]: r for r in vector_copies(df, 0.98).collect()}
    assert [found[i]["n_links"] for i in range(len(x))] == links.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(len(x))] == root.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(len(x), len(labels)))
    assert vector_copies(df.where("vec_id < 0"), 0.98).count() == 0


def test_search_finds_nearly_all_neighbours(spark):
    df, x, _ = table(spark, groups=40)
    rows = nearest(df, F.col("vec_id") % 20 == 0, neighbours=10).collect()
    hits = 0
    queries = range(0, len(x), 20)
    for q in queries:
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        own = sorted((r for r in rows if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(math.isclose(r["score"], distance[r["vec_id"]], abs_tol=1e-12) for r in own)
        assert [(r["score"], r["vec_id"]) for r in own] == sorted((r["score"], r["vec_id"]) for r in own)
        distance[q] = np.inf
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(len(x)), distance))[:10].tolist()))
    assert len({r["query_id"] for r in rows}) == len(queries) and hits >= 0.9 * 10 * len(queries)
    few = nearest(df.where("vec_id < 4"), F.col("vec_id") == 0, neighbours=10).collect()
    assert len(few) == 3 and nearest(df.where("vec_id < 0"), F.lit(True), 10).count() == 0
