"""Nearest neighbours by an inverted multi-index.

The two halves of a vector are quantised separately, each to one of CENTROIDS
centroids, so a few centroids give CENTROIDS * CENTROIDS cells. A query visits
cells in the order of the summed distance of their two centroids, taken from a
heap, until they hold enough vectors. All vectors of these cells are reranked
by exact distance.

Centroids are learnt from at most SAMPLE vectors. The same sample tells which
share of all vectors a query has to see to find the share RECALL of its true
neighbours: little where vectors form clusters, much where they do not.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.store import stored
from orderlens.llm.vectors import matrix, usable

SAMPLE = 20_000
CENTROIDS = 32
RECALL = 0.96
TEST_QUERIES = 256
CHUNK = 20_000
ROWS_PER_GROUP = 10_000
SEED = 5


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, and the share of all vectors that a query visits."""

    halves: tuple[np.ndarray, np.ndarray]
    share: float = 1.0

    def distances(self, x: np.ndarray) -> list[np.ndarray]:
        """Squared distances of both halves of every row to their centroids."""
        cut = x.shape[1] // 2
        return [squared(part, c) for part, c in zip((x[:, :cut], x[:, cut:]), self.halves)]

    def cell(self, x: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(axis=1) for d in self.distances(x))
        return first * len(self.halves[1]) + second

    def visit(self, first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> list[int]:
        """Cells by rising summed distance until they hold `wanted` vectors.

        The heap has, for every centroid of the first half reached so far, the
        nearest second half not yet taken with it.
        """
        a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        heap, cells, seen = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(a[i]) * len(b) + int(b[j])
            if counts[cell]:
                cells.append(cell)
                seen += int(counts[cell])
            if j + 1 < len(b):
                heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
        return cells


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of x and y, up to rounding."""
    return (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T


def _centroids(x: np.ndarray, random: np.random.Generator) -> np.ndarray:
    centers = x[random.choice(len(x), min(CENTROIDS, len(x)), replace=False)].copy()
    for _ in range(15):
        nearest = squared(x, centers).argmin(axis=1)
        for k in np.unique(nearest):
            centers[k] = x[nearest == k].mean(axis=0)
    return centers


def fit(sample: np.ndarray, neighbours: int) -> MultiIndex:
    """Centroids and the needed share, from a sample of vectors."""
    random = np.random.default_rng(SEED)
    cut = sample.shape[1] // 2
    index = MultiIndex((_centroids(sample[:, :cut], random), _centroids(sample[:, cut:], random)))
    tests = random.choice(len(sample), min(TEST_QUERIES, len(sample)), replace=False)
    distance = squared(sample[tests], sample)
    distance[np.arange(len(tests)), tests] = np.inf
    true = np.argsort(distance, axis=1)[:, : min(neighbours, len(sample) - 1)]
    cells = index.cell(sample)
    counts = np.bincount(cells, minlength=len(index.halves[0]) * len(index.halves[1]))
    needed = []
    for first, second, near in zip(*index.distances(sample[tests]), true):
        order = index.visit(first, second, counts, len(sample))
        seen = np.zeros(len(counts))
        seen[order] = np.cumsum(counts[order])
        needed.append(seen[cells[near]] / len(sample))
    needed = np.concatenate(needed)
    return MultiIndex(index.halves, float(np.quantile(needed, RECALL)) if len(needed) else 1.0)


def nearest(vectors: DataFrame, is_query: Column, neighbours: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (Euclidean distance) of each query's neighbours found.

    vectors has vec_id and embedding; is_query tells the rows to search for.
    A query's own row is no neighbour of itself, and equal distances rank by
    vec_id. Null, zero and non-finite vectors take no part. Of rows with equal
    vec_id the smallest vector counts. All vectors must have one length.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = stored(rows, "vectors")
    spark, result = rows.sparkSession, "query_id long, rank int, vec_id long, score double"
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], result)
    index = spark.sparkContext.broadcast(fit(matrix(sample.column(0)), neighbours))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = index.value.cell(matrix(batch.column("embedding")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    indexed = stored(rows.mapInArrow(place, StructType(list(rows.schema)).add("cell", "long")), "indexed")
    counts = np.zeros(CENTROIDS * CENTROIDS, dtype=np.int64)
    for cell, n in indexed.groupBy("cell").count().collect():  # one row per cell, however many vectors there are
        counts[cell] = n
    total = int(counts.sum())
    chunks = np.maximum(1, -(-counts // CHUNK))
    groups = math.ceil(total / ROWS_PER_GROUP)
    wanted = max(math.ceil(index.value.share * total), neighbours + 1)

    def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, (first, second) in enumerate(zip(*index.value.distances(matrix(batch.column("embedding"))))):
                cells = index.value.visit(first, second, counts, wanted)
                to: dict[int, list[int]] = {}
                for cell in cells:
                    for group in {(cell + chunk * 7919) % groups for chunk in range(chunks[cell])}:
                        to.setdefault(group, []).append(cell)
                out += [(i, group, own) for group, own in to.items()]
            at, group, cells = zip(*out) if out else ((), (), ())
            own = batch.select(["vec_id", "embedding"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(group, pa.int64()), pa.array(cells, pa.list_(pa.int64()))], ["query_id", "query", "group", "cells"])

    query_layout = f"query_id long, query {rows.schema['embedding'].dataType.simpleString()}, group long, cells array<long>"
    queries = indexed.where(is_query).select("vec_id", "embedding").mapInArrow(travel, query_layout)
    chunk_count = F.element_at(F.array(*[F.lit(int(c)) for c in chunks]), F.col("cell").cast("int") + 1)
    group = (F.col("cell") + F.pmod(F.xxhash64("vec_id"), chunk_count) * 7919) % groups

    def rerank(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            x, ids, cell = matrix(held.column("embedding")), held.column("vec_id").to_numpy(), held.column("cell").to_numpy()
            queries, own = matrix(asked.column("query")), asked.column("query_id").to_numpy()
            rough = squared(queries, x)
            for i, cells in enumerate(asked.column("cells").to_pylist()):
                near = np.flatnonzero(np.isin(cell, cells) & (ids != own[i]))
                if len(near) > neighbours:  # rounding apart, nothing farther than the last one can be among them
                    limit = np.partition(rough[i, near], neighbours - 1)[neighbours - 1]
                    near = near[rough[i, near] <= limit + 1e-9 * (1 + (queries[i] ** 2).sum() + abs(limit))]
                exact = np.sqrt(((x[near] - queries[i]) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:neighbours]
                found.append((np.full(len(best), own[i]), ids[near][best], exact[best]))
        a, b, c = (np.concatenate(v) for v in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table({"query_id": a, "vec_id": b, "score": c})

    held = indexed.withColumn("group", group).groupBy("group")
    found = queries.groupBy("group").cogroup(held).applyInArrow(rerank, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
