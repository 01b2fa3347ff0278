"""Connected components of a large set of links."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import stored

LINKS_PER_TASK = 500_000


def _stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links u-v, as links from every node to its component's smallest one."""
    nodes, place = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = place[: len(u)], place[len(u) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    held = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[held], nodes[root[held]]


def _contracted(links: DataFrame, tasks: int, links_per_task: int) -> DataFrame:
    """links(u, v) with those that one task holds replaced by stars, which are never more."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= 2 * links_per_task:
                yield stars(held)
                held, size = [], 0
        if held:
            yield stars(held)

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in _stars(table["u"].to_numpy(), table["v"].to_numpy())], ["u", "v"])

    return links.coalesce(tasks).mapInArrow(contract, "u long, v long")


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
    ends = ends.union(edges.select("v", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return ends.where((F.col("smaller") > 1) | ((F.col("smaller") > 0) & (F.col("larger") > 0))).isEmpty()


def components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """(node, component) for every node of links(a, b); the component is its smallest node.

    Every task first joins up the links that it holds. Then two steps alternate
    until all components are stars: every node hands the smallest node it knows
    to its larger neighbours, then to its smaller ones. Links never grow in
    number, and a chain of n nodes is done in about log n rounds. Every round
    is written to the shared folder, so only one flag reaches the driver and a
    lost executor repeats one round at most.
    """
    ordered = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = stored(ordered.distinct(), "links")
    tasks = math.ceil(edges.count() / links_per_task) or 1
    edges = stored(_contracted(edges, tasks, links_per_task), "links")
    while not _settled(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(_contracted(small.union(least.select("u", "m")).distinct(), tasks, links_per_task), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
