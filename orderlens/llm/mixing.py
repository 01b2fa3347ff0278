"""Mixing sources to target weights by repeating and thinning documents.

Every source gets a target number of words; target / own words is its
repetition rate. A document is taken floor(rate) times, plus one more time
with a probability equal to the rate's fraction. The draw is a hash of the
document, so reruns take the same copies on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.store import stored
from orderlens.llm.words import word_count

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEED = 8_191
BUCKETS = 4_096
BROADCAST_SOURCES = 100_000


def draw(seed: int = SEED) -> Column:
    """A number from 0 to below 1 hashed from a document's id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))


def measured(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, source, size (words; a null text has none) and draw of every document, stored."""
    return stored(docs.select("doc_id", "source", word_count("text").alias("size"), draw(seed).alias("draw")), "mix")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size (words), target.

    Sources in code point order, null last, take the weights in turn. Together
    the targets equal all words. A target stops at max_repeats times the
    source's words; what is above goes to the others by weight, until none is
    above. With sources ordered by how soon they fill up, the level that every
    unfilled source reaches per weight is the largest of the levels seen
    before each source, which needs two running sums and no loop. Only this
    table, one row per source, is ordered in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    caps = weighted.withColumn("cap", F.col("source_size") * float(max_repeats))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    levels = caps.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def source_plan(sizes: DataFrame) -> DataFrame:
    """source_targets with `whole` (copies of every document) and `cut` (draws below it add one).

    The rate's fraction is a share of the source's words. With a few long
    documents, cutting the draws exactly at the fraction can miss that share
    by far. So the words are summed along the draws, in BUCKETS steps per
    source, and the cut is the step at which the sum comes nearest the share.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes).withColumn("whole", F.floor(rate).cast("int"))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    steps = sizes.groupBy("source", F.floor(F.col("draw") * BUCKETS).alias("step")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    ends = steps.select(F.col("source").alias("_s"), "step", "words", upto.alias("upto")).join(
        targets, F.col("_s").eqNullSafe(F.col("source"))
    )
    choices = F.array(
        F.struct(F.abs(F.col("upto") - F.col("words") - wanted).alias("off"), (F.col("step") / BUCKETS).alias("cut")),
        F.struct(F.abs(F.col("upto") - wanted).alias("off"), ((F.col("step") + 1) / BUCKETS).alias("cut")),
    )
    return ends.groupBy("source", "source_size", "target", "whole").agg(F.min(F.array_min(choices))["cut"].alias("cut"))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """rows (with source and draw) with source_size, target and copies.

    The plan is broadcast after a count shows that it is small.
    """
    plan = stored(plan, "source-plan").withColumnRenamed("source", "_planned")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    copies = F.col("whole") + (F.col("draw") < F.col("cut")).cast("int")
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("_planned")))
        .withColumn("copies", copies)
        .drop("_planned", "whole", "cut", "draw")
    )


def taken_words(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, size, source_size, target, taken (words the mix takes) and copies per document.

    Rows that are equal in id and text draw alike; extra columns are ignored.
    """
    sizes = measured(docs, seed)
    return with_copies(sizes, source_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mixed(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixture itself: every document as often as it is taken, with the columns of docs."""
    plan = source_plan(measured(docs, seed))
    own = docs.select("doc_id", "source", F.struct(*docs.columns).alias("_row"), draw(seed).alias("draw"))
    taken = with_copies(own, plan).where(F.col("copies") > 0)
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
