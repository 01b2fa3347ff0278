"""Three-sigma revenue outliers.

A value is an outlier when it is strictly greater than mean + k x sample
standard deviation of all values (upper side only). With fewer than two
values the deviation is undefined and nothing is flagged.

The statistics are one global row: an ordinary aggregate whose single result
row (never the data) reaches the driver. The values it summarises are first
stored in the shared checkpoint folder, so the statistic and the flagged
rows read the same stored copy instead of computing the lines twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.session import materialize


def revenue_stats(totals: DataFrame, k: float = 3.0, value: str = "total_revenue") -> DataFrame:
    """One row: customers, mean_revenue, stddev_revenue (n - 1), threshold.

    The mean is taken from exact decimals: the float mean of equal values can
    fall just below them, which would flag them all.
    """
    stats = totals.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col(value).cast("decimal(30,6)")).cast("double").alias("mean_revenue"),
        F.stddev_samp(value).alias("stddev_revenue"),
    )
    return stats.withColumn(
        "threshold", F.col("mean_revenue") + F.lit(float(k)) * F.col("stddev_revenue")
    )


def outlier_threshold(totals: DataFrame, k: float = 3.0, value: str = "total_revenue") -> float | None:
    """mean + k x sample stddev of the values (None under two values)."""
    return revenue_stats(totals, k, value).first()["threshold"]


def flag_outliers(
    totals: DataFrame, params: JobParams = JobParams(), value: str = "total_revenue"
) -> DataFrame:
    """totals plus is_outlier: value > mean + k x sample stddev, never null."""
    base = materialize(totals)
    threshold = outlier_threshold(base, params.outlier_k, value)
    if threshold is None:
        return base.withColumn("is_outlier", F.lit(False))
    return base.withColumn(
        "is_outlier", F.coalesce(F.col(value) > F.lit(float(threshold)), F.lit(False))
    )


def outlier_rows(flagged: DataFrame) -> DataFrame:
    """customer_id and total_revenue of every flagged row."""
    return flagged.where("is_outlier").select("customer_id", "total_revenue")


def iterative_outlier_trim(
    revenue: DataFrame, params: JobParams = JobParams()
) -> DataFrame:
    """Repeat the outlier test on the customers not yet flagged until none is new.

    Customers still unflagged after round r are exactly those at or below
    every threshold so far, so each round is one aggregate over
    `total_revenue <= cap` returning one row to the driver. The input is
    checkpointed once (to the session's checkpoint folder) so the rounds
    re-read a stored table instead of recomputing the lines. The result
    assigns the round with one CASE expression over the thresholds.
    """
    base = materialize(revenue.select("customer_id", "total_revenue"))
    thresholds: list[float] = []
    row = revenue_stats(base, params.outlier_k).first()
    while row["customers"] >= 2 and row["threshold"] is not None:
        t = float(row["threshold"])
        cap = t if not thresholds else min(thresholds[-1], t)
        remaining = revenue_stats(
            base.where(F.col("total_revenue") <= F.lit(cap)), params.outlier_k
        ).first()
        if remaining["customers"] == row["customers"]:
            break  # this round flagged nobody
        thresholds.append(cap)
        row = remaining
    # The first threshold a value exceeds is the round that flags it.
    expr = F.lit(None).cast("int")
    for r, t in reversed(list(enumerate(thresholds, start=1))):
        expr = F.when(F.col("total_revenue") > F.lit(t), F.lit(r)).otherwise(expr)
    return base.select("customer_id", "total_revenue", expr.alias("flagged_round"))
