"""Near-duplicate vectors, found by hashing to points of the E8 lattice.

Each of TABLES random projections takes a vector to eight dimensions, where the
nearest point of the E8 lattice is its home cell. It also probes the PROBES
next nearest cells. Two vectors meet if one of them is at home in a cell that
the other one visits, and what meets is compared by exact cosine. Pairs right
at a cosine of 0.98 meet with a probability of over 0.99999, closer ones
practically always.

Equal vectors are one entry with a weight, so a large group of exact copies
costs nothing, and crowded cells are compared in blocks of bounded size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from orderlens.llm.components import components
from orderlens.llm.store import stored
from orderlens.llm.vectors import matrix, usable
from orderlens.llm.words import mix

TABLES = 7
PROBES = 2
SCALE = 0.8
BLOCK = 1_000
ROWS_PER_GROUP = 20_000
SEED = 11


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a lattice point to its neighbours."""
    pairs = [
        [(s if k == i else t if k == j else 0) for k in range(8)]
        for i, j in itertools.combinations(range(8), 2)
        for s, t in itertools.product((1, -1), repeat=2)
    ]
    halves = [x for x in itertools.product((0.5, -0.5), repeat=8) if sum(v < 0 for v in x) % 2 == 0]
    return np.array(pairs + halves, dtype=float)


STEPS = _shortest()


def _even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    point = np.round(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1).astype(np.int64) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of every row: integers of even sum, or such shifted by a half."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Cell numbers per vector: for every table the home cell, then the probed ones."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    random = np.random.default_rng(SEED)
    out = []
    for table in range(TABLES):
        x = unit @ (random.normal(size=(vectors.shape[1], 8)) * SCALE)
        home = nearest_point(x)
        near = np.argsort(-((x - home) @ STEPS.T), axis=1, kind="stable")[:, :PROBES]
        for point in (home, *(home + STEPS[near[:, p]] for p in range(PROBES))):
            key = mix(labels.astype(np.int64).view(np.uint64) * np.uint64(TABLES) + np.uint64(table))
            for value in (point * 2).astype(np.int64).view(np.uint64).T:
                key = mix(key + value)
            out.append(key.view(np.int64))
    return np.stack(out, axis=1)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each entry's component under the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def vector_copies(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """One row per row of vectors(vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors of the same label are linked when their cosine is least_cosine or
    more. n_links counts the other rows linked directly, component_id is the
    smallest vec_id reachable by links, kept marks the row with that id. Null,
    zero and non-finite vectors and those without a label link with nothing;
    so do vectors of different lengths. Extra columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    sound = F.col("label").isNotNull() & usable("embedding")
    groups = rows.where(sound).groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("first_id"))
    groups = groups.withColumn("entry", F.xxhash64("label", "embedding"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array([len(v) for v in batch.column("embedding")])
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                found = cells(matrix(own.column("embedding")), own.column("label").to_numpy() * 1_000_003 + width)
                visited = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*own.columns, visited], [*own.schema.names, "cells"])

    layout = StructType(list(groups.schema)).add("cells", ArrayType(LongType()))
    entries = stored(groups.mapInArrow(place, layout), "lattice")
    visits = entries.select("entry", F.posexplode("cells").alias("k", "cell"))
    crowd = visits.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max((F.col("k") % (1 + PROBES) == 0).cast("int")).alias("home"))
    crowd = crowd.where((F.col("n") > 1) & (F.col("home") == 1)).select("cell", "n", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    crowd = stored(crowd, "crowded-cells")
    total = crowd.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("left", "ascending"), ("right", "ascending")])
        key = np.stack([table.column(c).to_numpy() for c in ("cell", "left", "right")])
        block, weight, entry = (table.column(c).to_numpy() for c in ("block", "weight", "entry"))
        visited = table.column("cells").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        home = np.zeros(visited.shape[1], dtype=bool)
        home[:: 1 + PROBES] = True
        edges = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0), [True]]))
        out = []
        for start, end in zip(edges, edges[1:]):
            if end - start < 2:
                continue
            own = slice(start, end)
            x = matrix(table.column("embedding").slice(start, end - start))
            norms = np.linalg.norm(x, axis=1)
            a, b = np.nonzero(np.triu(x @ x.T >= least_cosine * np.outer(norms, norms), 1))
            if key[1, start] != key[2, start]:
                apart = block[own][a] != block[own][b]
                a, b = a[apart], b[apart]
            # A pair that meets in several cells counts in the smallest of them.
            first = np.empty(len(a), dtype=bool)
            for at in range(0, len(a), 20_000):
                p, q = visited[own][a[at : at + 20_000]], visited[own][b[at : at + 20_000]]
                meet = (p[:, :, None] == q[:, None, :]) & (home[:, None] | home[None, :])
                lowest = np.where(meet.any(axis=2), p, np.iinfo(np.int64).max).min(axis=1)
                first[at : at + 20_000] = lowest == key[0, start]
            a, b = a[first], b[first]
            links = np.bincount(a, weight[own][b], end - start) + np.bincount(b, weight[own][a], end - start)
            root = _roots(end - start, a, b)
            some = np.flatnonzero(links)
            out.append((entry[own][some], links[some].astype(np.int64), entry[own][root[some]]))
        found = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("entry", "links", "root"), map(pa.array, found))))

    block = F.pmod(F.xxhash64("entry"), "blocks")
    met = visits.select("entry", "cell").distinct().join(crowd, "cell").withColumn("block", block)
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("entry", "cell", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    met = met.join(entries.select("entry", "embedding", "weight", "cells"), "entry")
    group = F.pmod(F.xxhash64("cell", "left", "right"), F.lit(math.ceil(total / ROWS_PER_GROUP) + 1)).alias("group")
    links = stored(met.groupBy(group).applyInArrow(link, "entry long, links long, root long"), "vector-links")

    joined = components(links.select(F.col("entry").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "entry")
    named = entries.select("entry", "first_id", "weight").join(joined, "entry", "left").withColumn("component", F.coalesce("component", "entry"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counted = named.join(names, "component").join(links.groupBy("entry").agg(F.sum("links").alias("links")), "entry", "left")
    counted = counted.select("entry", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    own = rows.select("vec_id", F.when(sound, F.xxhash64("label", "embedding")).alias("entry"))
    component = F.coalesce("component_id", "vec_id")
    return own.join(counted, "entry", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )
