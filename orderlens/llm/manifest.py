"""A Merkle tree over the rows of a dataset: one digest for all, and a proof for each row.

Every source has a tree of its own, and the sources' roots are the leaves of a
last tree. Three neighbouring nodes become one node above them.

A tree is written as a log in postorder: a node follows as soon as the last
node below it stands. So a node's place in the log follows from its height and
number alone, and a proof is read straight from the places of its siblings.
Builders work side by side on aligned blocks of leaves, each with a log of its
own; the tops of all blocks are the leaves of the next level's blocks. No task
sees more than one block at a time, however large a source is.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.store import stored

ARITY = 3
BLOCK_HEIGHT = 7
BLOCK = ARITY**BLOCK_HEIGHT
HEX = 64

_ROW_BITS = 33  # bits that monotonically_increasing_id() leaves for the row within a partition


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row as hex text: every value as its length in bytes, ':' and its text; '-' if null."""

    def framed(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def digest(nodes: bytes) -> bytes:
    return hashlib.sha256(nodes).hexdigest().encode()


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    h = 0
    while ARITY**h < leaves:
        h += 1
    return h


def leaf_places(leaves: int) -> np.ndarray:
    """Place of every leaf in the log: the leaves before it and the subtrees that ended before it."""
    at = np.arange(leaves)
    return at + sum(at // ARITY**h for h in range(1, height(leaves) + 1))


def write_log(leaves: list[bytes], top: int) -> bytes:
    """All nodes up to height `top` in the order in which they are complete."""
    log, open_runs = [], [[] for _ in range(top + 1)]

    def close(h: int) -> None:
        node = digest(b"".join(open_runs[h]))
        open_runs[h].clear()
        open_runs[h + 1].append(node)
        log.append(node)

    for leaf in leaves:
        log.append(leaf)
        open_runs[0].append(leaf)
        h = 0
        while h < top and len(open_runs[h]) == ARITY:
            close(h)
            h += 1
    for h in range(top):  # what the last leaf leaves unfinished
        if open_runs[h]:
            close(h)
    return b"".join(log)


def siblings(log: bytes, places: np.ndarray, at: int, top: int) -> tuple[str, bytes]:
    """A leaf's proof up to height `top`: siblings to the left and right of each height, and their digests.

    Node j of height h ends with its last leaf, and its place is h after that leaf's.
    """
    shape, found, leaves, width = [], [], len(places), 1
    for h in range(top):
        own = at // width
        first = own - own % ARITY
        last = min(first + ARITY, -(-leaves // width))
        for j in range(first, last):
            if j != own:
                place = HEX * (int(places[min((j + 1) * width, leaves) - 1]) + h)
                found.append(log[place : place + HEX])
        shape.append(f"{own - first}{last - own - 1}")
        width *= ARITY
    return "".join(shape), b"".join(found)


def fold(leaf: bytes, shape: str, proof: bytes) -> bytes:
    """The root that follows from a leaf and its proof."""
    at = 0
    for k in range(0, len(shape), 2):
        left, right = HEX * int(shape[k]), HEX * int(shape[k + 1])
        leaf = digest(proof[at : at + left] + leaf + proof[at + left : at + left + right])
        at += left + right
    return leaf


def _numbered(rows: DataFrame, order: list[str], label: str) -> DataFrame:
    """rows with `at`, their number within their tree in the given order, and `leaves`, the tree's number of rows.

    Rows are dealt out by ranges and counted per range, so a tree of any size is numbered by many tasks.
    """
    order = ["tree", *order]
    place = F.monotonically_increasing_id()
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place), label)
    rows = rows.withColumn("part", F.shiftright("place", _ROW_BITS))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part", "tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "part", "tree", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("leaves"),
    )
    return rows.join(parts, ["part", "tree"]).withColumn("at", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block of a level: its log, its top node and the number of blocks in its tree."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        leaves = rows.column("leaves")[0].as_py()
        own = [d.encode() for d in rows.sort_by("at").column("digest").to_pylist()]
        log = write_log(own, min(BLOCK_HEIGHT, height(leaves))).decode()
        row = {"tree": key[0].as_py(), "at": key[1].as_py(), "leaves": -(-leaves // BLOCK), "below": leaves, "log": log, "digest": log[-HEX:]}
        return pa.Table.from_pylist([row])

    block = F.floor(F.col("at") / BLOCK).cast("long").alias("block")
    nodes = nodes.select("tree", "at", "leaves", "digest", block)
    return nodes.groupBy("tree", "block").applyInArrow(build, "tree string, at long, leaves long, below long, log string, digest string")


def _levels(nodes: DataFrame, label: str) -> list[DataFrame]:
    """The blocks of every level, from the leaves up to the level in which each tree is one block."""
    levels = [stored(_blocks(nodes), f"{label}-log")]
    while not (above := levels[-1].where(F.col("leaves") > 1)).isEmpty():
        levels.append(stored(_blocks(above), f"{label}-log"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    tops = levels[0].where(F.col("leaves") == 1)
    for level in levels[1:]:
        tops = tops.unionByName(level.where(F.col("leaves") == 1))
    return tops.select("tree", "digest")


PROOF = "tree string, at long, subroot string, shape string, proof string"


def _proofs_below(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of all leaves of these blocks, given the blocks' own proofs."""

    def extend(batches):
        for batch in batches:
            for row in batch.to_pylist():
                first = row["at"] * BLOCK
                places = leaf_places(min(BLOCK, row["below"] - first))
                top, log = min(BLOCK_HEIGHT, height(row["below"])), row["log"].encode()
                found = []
                for i in range(len(places)):
                    shape, proof = siblings(log, places, i, top)
                    subroot = row["subroot"] or log[HEX * int(places[i]) :][:HEX].decode()
                    found.append({"tree": row["tree"], "at": first + i, "subroot": subroot, "shape": shape + row["shape"], "proof": proof.decode() + row["proof"]})
                yield from pa.Table.from_pylist(found).to_batches()

    return blocks.drop("leaves", "digest").join(above, ["tree", "at"]).mapInArrow(extend, PROOF)


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the trees over rows and prove every row.

    rows: doc_id, source, leaf (the row's digest) and claimed (the digest to be
    checked, such as that of a copy of the row). Leaves stand in order of doc_id
    within their source, sources in byte order; a null comes first, and rows
    with equal ids are ordered by their digests.

    Returns doc_id, leaf, subroot (of the source), root (of all), proof_sha256
    (digest of the siblings from the leaf up to the root), folded_root (from
    claimed and the siblings) and verified (whether it equals root).
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # sorts like source, null first
    leaves = _numbered(rows.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "claimed"), ["doc_id", "digest", "claimed"], "leaves")
    levels = _levels(leaves, "source")
    sources = _numbered(_tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), ["source"], "sources")
    sources = stored(sources, "numbered-sources")
    upper = _levels(sources, "root")
    top = _tops(upper).first()
    root = top["digest"] if top else ""

    spark = rows.sparkSession
    proofs = spark.createDataFrame([("", 0, "", "", "")], PROOF)
    for level in reversed(upper):
        proofs = _proofs_below(level, proofs.withColumn("subroot", F.lit("")))
    named = sources.select("at", "source").join(proofs.drop("tree"), "at")
    of_sources = stored(named.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "subroot", "shape", "proof"), "source-proofs")

    above = of_sources.limit(0)
    for i, level in reversed(list(enumerate(levels))):
        single = level.where(F.col("leaves") == 1).select("tree")
        above = above.unionByName(of_sources.join(single, "tree", "left_semi"))
        if i:
            above = stored(_proofs_below(level, above), "block-proofs")

    def check(key: tuple, own: pa.Table, block: pa.Table) -> pa.Table:
        (row,) = block.to_pylist()
        places = leaf_places(own.num_rows)
        end, log = min(BLOCK_HEIGHT, height(row["below"])), row["log"].encode()
        proof_above = row["proof"].encode()
        own = own.sort_by("at")
        hashes, folded = [], []
        for i, claimed in enumerate(own.column("claimed").to_pylist()):
            shape, proof = siblings(log, places, i, end)
            proof += proof_above
            hashes.append(digest(proof).decode())
            folded.append(fold((claimed or "").encode(), shape + row["shape"], proof).decode())
        return pa.table({
            "doc_id": own.column("doc_id"), "leaf": own.column("digest"), "subroot": [row["subroot"]] * len(folded),
            "proof_sha256": hashes, "folded_root": folded,
        })

    block = F.floor(F.col("at") / BLOCK).cast("long")
    logs = levels[0].select("tree", "at", "below", "log").join(above, ["tree", "at"]).withColumnRenamed("at", "block")
    checked = (
        leaves.withColumn("block", block).groupBy("tree", "block")
        .cogroup(logs.groupBy("tree", "block"))
        .applyInArrow(check, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    )
    return checked.select(
        "doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
