"""Approximate and sampled reports: sketches instead of exact distinct counts.

All of these are mergeable aggregates (an HLL sketch for distinct counts, a
quantile summary for percentiles), so Spark combines them per task before
the shuffle and the memory per group stays bounded whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import month_start
from orderlens.operators.reports import first_rows_per_group
from orderlens.session import materialize

# Size of the HLL sketches behind the distinct counts: 2^14 registers, a
# relative standard error of about 0.8% once a group is large, about 16 KB
# per group. A small group is kept as a list of 26-bit hash coupons, so its
# count is exact in practice; Spark's approx_count_distinct hashes straight
# into registers and loses one of a customer's few orders to a collision
# often enough to miss a 5% bound.
HLL_LG_K = 14

# Accuracy of percentile_approx: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(lines: DataFrame, group: str, counted: str, alias: str) -> DataFrame:
    """Estimated distinct non-null `counted` values per `group` (rows with a null group dropped).

    `counted` must be an integer, text or binary column (the types the sketch
    hashes).
    """
    sketch = F.hll_sketch_agg(counted, HLL_LG_K)
    return (
        lines.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))
    )


def approx_monthly_active_customers(lines: DataFrame) -> DataFrame:
    with_month = lines.where(F.col("order_date").isNotNull()).withColumn(
        "month", month_start("order_date")
    )
    return approx_distinct_by(with_month, "month", "customer_id", "active_estimate")


def approx_revenue_quantiles(revenue: DataFrame, ps=(0.5, 0.9, 0.99)) -> DataFrame:
    """One row per p: an approximate p-quantile of total_revenue."""
    q = revenue.agg(
        F.percentile_approx("total_revenue", list(ps), QUANTILE_ACCURACY).alias("qs")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("qs").alias("v"))
    return q.select(F.explode(pairs).alias("pq")).select(
        F.col("pq.p").alias("p"), F.col("pq.v").cast("double").alias("revenue")
    )


def heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least `share` of all valid lines, with their line counts.

    Counting lines per product is a plain aggregate that Spark reduces to one
    row per product on every task, so the counts are exact at the cost of a
    sketch. The counts are stored once; the total is their sum.
    """
    counts = materialize(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "product_id", F.col("n").cast("double").alias("lines_estimate")
    )


def stratified_order_sample(orders: DataFrame, m: int = 50, seed: int = 42) -> DataFrame:
    """Up to m distinct order_id per status as stored (null its own stratum).

    Each (status, order_id) gets a seeded pseudo-random key from a hash, so the
    draw is uniform without replacement, repeatable for a seed and stable under
    task retries. Keeping the m smallest keys per status is a top-k per group,
    limited on every task before the shuffle.
    """
    pairs = orders.select("status", "order_id").distinct()
    keyed = pairs.withColumn("_key", F.xxhash64(F.lit(seed), F.col("order_id"), F.col("status")))
    drawn = first_rows_per_group(keyed, "status", [F.col("_key"), F.col("order_id")], m, "_rank")
    return drawn.select("status", "order_id")
