"""Near-duplicate documents, found by an inverted join over MinHash coordinates.

1. Every document gets its set of word shingles, a class that equal sets share,
   and a MinHash signature. All further work is on one document per class.
2. The first POSTED coordinates are posted as (coordinate, value). Two similar
   documents agree on at least t of them, so they meet in the lists of their
   POSTED - t + 1 rarest values: only those are kept, and a document is skipped
   altogether when too many of its values occur nowhere else.
3. In every list, all members are compared with one of them, the one whose
   values are the most common and thus nearest to what the group has in common.
   That joins a group of n copies by n comparisons, not n * n.
4. Lists that still hold several components compare their members across
   components by whole signatures, in blocks of bounded size. So no link that
   could join two components is left out. Signatures are long, so that few
   pairs below the threshold pass for similar.

Every link is confirmed on the full shingle sets. Signatures can miss a pair
right at the threshold with a probability of MISS.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.store import matching, stored
from orderlens.llm.words import hashed_words, mix, shingles

SHINGLE_WORDS = 5
COORDINATES = 512
POSTED = 32
MISS = 1e-5
BLOCK = 2_000
ROWS_PER_GROUP = 20_000

_factors = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, (COORDINATES, 2), dtype=np.uint64) | np.uint64(1)


def least_agreement(coordinates: int, similarity: float, miss: float = MISS) -> int:
    """Largest t such that sets this similar agree on fewer than t coordinates with a probability below miss."""
    below = 0.0
    for t in range(coordinates + 1):
        below += math.comb(coordinates, t) * similarity**t * (1 - similarity) ** (coordinates - t)
        if below >= miss:
            return t
    return coordinates


def _distinct_shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, sorted distinct shingles of every text, bounds."""
    for row, words, bounds in hashed_words(column):
        values, ends = shingles(words, bounds, SHINGLE_WORDS)
        for a, b in zip(ends, ends[1:]):
            values[a:b].sort()
        fresh = np.ones(len(values), dtype=bool)
        fresh[1:] = values[1:] != values[:-1]
        fresh[ends[:-1][np.diff(ends) > 0]] = True
        yield row, values[fresh], np.concatenate([[0], np.cumsum(fresh)])[ends]


def _classes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set: equal for equal sets, 0 for an empty one."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(mix(values + np.uint64(1)), out=sums[1:])
    return np.where(np.diff(bounds) > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64) | 1, 0)


def signatures(docs: DataFrame, coordinates: int) -> DataFrame:
    """doc_id, n_shingles, class and MinHash signature (32-bit values, null for an empty set) per row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values, bounds in _distinct_shingles(batch.column("text")):
                sizes = np.diff(bounds)
                full = sizes > 0
                signed = np.empty((int(full.sum()), coordinates), dtype=np.uint32)
                if len(signed):
                    for k, (factor, shift) in enumerate(_factors[:coordinates]):
                        lows = np.minimum.reduceat(values * factor + shift, bounds[:-1][full])
                        signed[:, k] = (lows >> np.uint64(32)).astype(np.uint32)
                signed = iter(signed)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(sizes)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(_classes(values, bounds)),
                        pa.array([next(signed).tobytes() if f else None for f in full], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "class", "signature"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, class long, signature binary")


def _posts(classes: DataFrame, similarity: float) -> DataFrame:
    """class, n_shingles, weight and the posts (coordinate values) in whose lists it has to appear."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(POSTED, dtype=np.int64) << 32
        for batch in batches:
            signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint32).reshape(-1, POSTED)
            posts = signed.astype(np.int64) | place
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("class").to_numpy(), POSTED)), pa.array(posts.ravel())], ["class", "post"]
            )

    posts = classes.select("class", "signature").mapInArrow(unpack, "class long, post long")
    shared = posts.groupBy("post").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    needed = least_agreement(POSTED, similarity)
    met = posts.join(shared, "post").groupBy("class").agg(F.sort_array(F.collect_list(F.struct("n", "post"))).alias("met"))
    kept = F.slice("met", 1, F.size("met") - needed + 1)
    return met.where(F.size("met") >= needed).select(
        "class", F.aggregate("met", F.lit(0).cast("long"), lambda s, x: s + x["n"]).alias("weight"), kept["post"].alias("posts")
    )


def _again(docs: DataFrame, classes: DataFrame, wanted: DataFrame, measure) -> DataFrame:
    """One row of measure(texts) for each wanted class, from the text of its first document.

    An id may come with several texts, so the class decides which one is meant.
    """
    sources = stored(classes.join(wanted, "class").select("class", "doc_id"), "wanted-classes")
    texts = matching(docs.select("doc_id", "text"), sources.select("doc_id").distinct(), "doc_id")
    return stored(matching(measure(texts), sources.select("class"), "class").dropDuplicates(["class"]), "measured-classes")


def _compared(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes with `common`, the size of their full sets' intersection.

    linked tells whether 100 * intersection >= percent * union.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, bounds in _distinct_shingles(batch.column("text")):
                own = [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(_classes(values, bounds)), pa.array(own, pa.binary())], ["class", "set"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, linked = [], []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                common.append(int((both[1:] == both[:-1]).sum()))
                linked.append(100 * common[-1] >= percent * (len(both) - common[-1]))
            columns = [batch.column("a"), batch.column("b"), pa.array(common, pa.int64()), pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "common", "linked"])

    wanted = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    found = _again(docs, classes, wanted, lambda texts: texts.mapInArrow(sets, "class long, set binary"))
    left = found.select(F.col("class").alias("a"), F.col("set").alias("set_a"))
    right = found.select(F.col("class").alias("b"), F.col("set").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(
        compare, "a long, b long, common long, linked boolean"
    )


def _unpacked(signatures: pa.ChunkedArray) -> np.ndarray:
    """The whole signatures of a column without nulls, one per row."""
    found = [np.empty(0, dtype=np.uint32)]
    for chunk in signatures.chunks:
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, dtype=np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
        if len(chunk):
            found.append(np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]].view(np.uint32))
    return (found[1] if len(found) == 2 else np.concatenate(found)).reshape(-1, COORDINATES)


def _across(lists: DataFrame, similarity: float, sign) -> DataFrame:
    """Pairs (a, b) of different components within a list that may be similar.

    lists has post, class, component, n_shingles, listed, hub (the class that it
    has been compared with) and common (shingles that it shares with it).
    sign(classes) gives their signatures. Two sets compared with the same hub have at most the smaller
    share inside it and the smaller rest outside it in common, which rules out
    most pairs for certain. The others must agree in enough of their whole
    signatures. A pair that meets in several lists is taken from the first.
    """
    needed = least_agreement(COORDINATES, similarity)

    def pairs(table: pa.Table) -> pa.Table:
        # Signatures are most of a group's bytes: they stay where they are, and every list reads its own.
        signatures = _unpacked(table.column("signature"))
        table = table.drop_columns("signature").append_column("row", pa.array(np.arange(len(signatures))))
        table = table.sort_by([("post", "ascending"), ("left", "ascending"), ("right", "ascending")])
        columns = {c: table.column(c).to_numpy() for c in ("post", "left", "right", "block", "class", "component", "n_shingles", "hub", "common", "listed", "row")}
        listed = (columns["listed"][:, None] >> np.arange(POSTED)) & 1 == 1
        key = np.stack([columns["post"], columns["left"], columns["right"]])
        edges = np.concatenate([[0], np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1, [len(signatures)]])
        found_a, found_b = [], []
        for start, end in zip(edges, edges[1:]):
            own = slice(start, end)
            component, size, block, hub, inside = (columns[c][own] for c in ("component", "n_shingles", "block", "hub", "common"))
            signed = signatures[columns["row"][own]]
            names, counts = np.unique(component, return_counts=True)
            apart = columns["left"][start] != columns["right"][start]
            place = int(columns["post"][start] >> 32)
            # Members of the largest component are only compared with others, never among themselves.
            for i in np.flatnonzero(component != names[counts.argmax()]):
                other = (component != component[i]) & (np.minimum(size, size[i]) >= similarity * np.maximum(size, size[i]))
                if apart:
                    other &= block != block[i]
                most = np.minimum(inside, inside[i]) + np.minimum(size - inside, size[i] - inside[i])
                other &= (hub != hub[i]) | (most >= similarity * (size + size[i] - most) - 1e-6)
                j = np.flatnonzero(other)
                # Both are also in the list of an earlier coordinate on which they agree: the pair belongs there.
                met = (signed[j, :place] == signed[i, :place]) & listed[own][j, :place] & listed[start + i, :place]
                j = j[~met.any(axis=1)]
                j = j[(signed[j] == signed[i]).sum(axis=1) >= needed]
                found_a.append(np.full(len(j), columns["class"][start + i]))
                found_b.append(columns["class"][own][j])
        found_a, found_b = (np.concatenate([np.empty(0, dtype=np.int64), *x]) for x in (found_a, found_b))
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    spans = lists.groupBy("post").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    spans = stored(spans.where(F.col("low") < F.col("high")).select("post", "n", F.ceil(F.col("n") / BLOCK).alias("blocks")), "open-lists")
    groups = math.ceil((spans.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) / ROWS_PER_GROUP) + 1
    block = F.pmod(F.xxhash64("class"), "blocks")
    rows = stored(lists.join(spans.drop("n"), "post").withColumn("block", block), "open-members")
    rows = rows.join(sign(rows.select("class").distinct()), "class")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
    group = F.pmod(F.xxhash64("post", "left", "right"), F.lit(groups)).alias("group")
    return rows.drop("blocks", "other").groupBy(group).applyInArrow(pairs, "a long, b long").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def near_copies(docs: DataFrame, percent: int) -> DataFrame:
    """One row per row of docs: doc_id, n_shingles, component_id and kept.

    Documents are linked when 100 * |intersection| >= percent * |union| of
    their sets of five-word shingles (a shorter text is one shingle).
    component_id is the smallest doc_id reachable by links, and kept marks the
    document with that id. A null or empty text has no shingles and links with
    nothing. Rows with equal ids count as one document. Extra columns are
    ignored.
    """
    similarity = percent / 100
    rows = stored(signatures(docs, POSTED), "signatures")
    first = F.min("doc_id").alias("doc_id")
    classes = rows.where(F.col("class") != 0).groupBy("class", "n_shingles").agg(first, F.first("signature").alias("signature"))
    classes = stored(classes, "classes")
    members = stored(_posts(classes, similarity).join(classes.select("class", "n_shingles"), "class"), "posts")
    lists = members.select("class", "n_shingles", "weight", F.explode("posts").alias("post"))
    hubs = lists.groupBy("post").agg(F.max(F.struct("weight", "class", "n_shingles")).alias("hub"))
    close = F.least("n_shingles", "hub.n_shingles") * 100 >= F.greatest("n_shingles", "hub.n_shingles") * percent
    stars = lists.join(hubs, "post").where(close & (F.col("class") != F.col("hub.class")))
    stars = stored(stars.select(F.col("class").alias("a"), F.col("hub.class").alias("b")).distinct(), "stars")
    compared = stored(_compared(stars, classes, docs, percent), "compared-pairs")
    links = compared.where("linked").select("a", "b")

    joined = components(links).withColumnRenamed("node", "class")
    hub = compared.groupBy(F.col("a").alias("class")).agg(F.max(F.struct("common", "b")).alias("hub"))
    # One bit for each coordinate under which a class is listed.
    listed = F.aggregate("posts", F.lit(0).cast("long"), lambda bits, p: bits.bitwiseOR(F.pow(F.lit(2.0), F.shiftright(p, 32)).cast("long")))
    open_lists = (
        members.join(joined, "class", "left")
        .join(hub, "class", "left")
        .select(
            "class", "n_shingles", listed.alias("listed"), F.coalesce("component", "class").alias("component"),
            F.coalesce("hub.b", "class").alias("hub"), F.coalesce("hub.common", "n_shingles").alias("common"),
            F.explode("posts").alias("post"),
        )
    )

    def sign(wanted: DataFrame) -> DataFrame:
        return _again(docs, classes, wanted, lambda texts: signatures(texts, COORDINATES).select("class", "signature"))

    rest = stored(_across(open_lists, similarity, sign).join(stars, ["a", "b"], "left_anti"), "across")
    links = links.union(_compared(rest, classes, docs, percent).where("linked").select("a", "b"))

    # A document with several texts joins their classes.
    several = rows.where(F.col("class") != 0).groupBy("doc_id").agg(F.min("class").alias("a"), F.max("class").alias("b"))
    links = links.union(several.where(F.col("a") != F.col("b")).select("a", "b"))
    groups = components(links).withColumnRenamed("node", "class")
    named = classes.select("class", "doc_id").join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "component").select("class", "component_id")
    result = rows.select("doc_id", "n_shingles", "class").join(named, "class", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def without_copies(docs: DataFrame, percent: int) -> DataFrame:
    """docs with one document of every group of near copies, the one with the smallest id.

    Of rows with equal ids one stays. Rows without an id cannot be told apart
    by it and all stay.
    """
    groups = stored(near_copies(docs, percent), "near-copies")
    repeated = groups.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    gone = groups.where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    left = matching(docs, gone, "doc_id", "left_anti")
    single = matching(left, repeated, "doc_id", "left_anti")
    return single.unionByName(matching(left, repeated, "doc_id").dropDuplicates(["doc_id"])).select(docs.columns)
