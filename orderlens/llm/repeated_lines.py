"""Lines that recur across documents: kept in the first document, dropped from the others.

Lines travel as two 64-bit hashes of their normalised text, never as text. A
document's own text is read again only to put the lines that stay back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import stored

WHITE_SPACE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Lines held by the most documents are looked up from memory: fewer than this many, 24 bytes each.
COMMON_LINES = 100_000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _mask(gone: Column) -> Column:
    """For ascending line numbers: an array that is true at these places, false between them."""
    before = F.concat(F.array(F.lit(-1)), F.slice(gone, 1, F.size(gone) - 1))
    return F.flatten(
        F.zip_with(before, gone, lambda a, b: F.concat(F.array_repeat(F.lit(False), b - a - 1), F.array(F.lit(True))))
    )


def without_repeated_lines(docs: DataFrame, least_documents: int = 2, shortest: int = 10) -> DataFrame:
    """Every document without the lines that an earlier document holds, too.

    Two lines are equal if they are after white space is stripped from both ends
    and A-Z is lower-cased. A line of at least `shortest` characters that stands
    in at least `least_documents` documents stays only in the one of smallest
    doc_id, there as often as it occurs.

    Returns doc_id, text (the lines that stay, joined by \\n), n_lines and
    n_dropped. A null text counts as one empty line, rows with equal ids count
    as one document, rows without id as one that comes last, and other columns
    are ignored.
    """
    own = docs.select(
        "doc_id", "text",
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64("text").alias("version"),
    )
    key = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), UPPER, LOWER)
    lines = (
        own.select("doc", "version", F.posexplode(_lines(F.col("text"))).alias("line_no", "line"))
        .select("doc", "version", "line_no", key.alias("key"))
        .where(F.char_length("key") >= shortest)
        .select("doc", "version", "line_no", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    lines = stored(lines, "lines")
    repeated = stored(
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("doc").alias("documents"), F.min("doc").alias("first"))
        .where(F.col("documents") >= least_documents),
        "repeated-lines",
    )
    holders = repeated.agg(F.sum("documents")).first()[0] or 0
    common = F.col("documents") > holders / COMMON_LINES
    looked_up = lines.join(F.broadcast(repeated.where(common).select("h1", "h2", "first")), ["h1", "h2"], "left")
    others = looked_up.where(F.col("first").isNull()).drop("first").join(repeated.where(~common).select("h1", "h2", "first"), ["h1", "h2"])
    gone = (
        looked_up.unionByName(others).where(F.col("doc") != F.col("first"))
        .groupBy("doc", "version").agg(F.sort_array(F.collect_set("line_no")).alias("gone"))
        .select("doc", "version", F.size("gone").alias("n_dropped"), _mask(F.col("gone")).alias("mask"))
    )
    split = _lines(F.col("text"))
    kept = F.filter(split, lambda line, i: ~F.coalesce(F.get("mask", i), F.lit(False)))
    return own.join(gone, ["doc", "version"], "left").select(
        "doc_id", F.array_join(kept, "\n").alias("text"), F.size(split).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
