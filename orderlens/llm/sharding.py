"""Assignment of documents to training shards by jump consistent hashing.

A key walks through ever larger shard counts: standing in shard b, it next
moves when the count reaches floor((b + 1) / r) + 1, where r is a number in
(0, 1] hashed from the key and the step. Its shard is the last stop below the
shard count. So the key and the count alone decide, no table of shards is kept,
and one more shard takes rows only into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.store import stored

ROWS_PER_BLOCK = 200_000


def jump_shard(key: Column, shards: int) -> Column:
    """Shard from 0 to shards - 1 of a key column; a null key has a shard of its own, too.

    A key makes about ln(shards) moves. The first steps cover nearly all keys;
    only a key that is still on its way takes the remaining ones, of which
    there can never be more than there are shards.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def move(at: Column, step: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(1 << 53))
        following = F.floor((at["next"] + 1) / r)
        moved = F.struct(
            at["next"].alias("shard"),
            F.least(following, F.lit(shards)).cast("long").alias("next"),
        )
        return F.when(at["next"] < shards, moved).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    usual = min(shards, 8 + 4 * math.ceil(math.log2(shards + 1)))
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(usual)), start, move)
    if usual < shards:
        rest = F.sequence(F.lit(usual + 1), F.lit(shards))
        walk = F.aggregate(F.array(walk), start, lambda _, w: F.when(w["next"] < shards, F.aggregate(rest, w, move)).otherwise(w))
    return walk["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document with its shard and its place in it.

    Returns doc_id, size (UTF-8 bytes of the text plus 8 for the id),
    text_crc32, law ('key'), shard, slot (from 0 without gaps within a shard)
    and grown_shard (the shard if there were one more). A null text counts as
    empty, rows with equal ids share a shard, and extra columns are ignored.

    Slots are numbered in blocks of bounded size: a block's rows are ranked by
    one task, and blocks are offset by the row counts of those before them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
            jump_shard(F.col("doc_id"), shards).alias("shard"),
            jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        ),
        "shards",
    )
    blocks = max(1, math.ceil(rows.count() / ROWS_PER_BLOCK))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(inside))
        .join(offsets, ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard",
        )
    )
