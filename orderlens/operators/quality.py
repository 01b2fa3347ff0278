"""Quality checks on a summary, load gates and the JSON quality report.

All checks count violations in one aggregate pass, so an empty summary
passes every check, a null or NaN revenue fails the revenue check and a null
id counts as a value for uniqueness (the key is wrapped in a struct, which is
never null itself).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import count_true

# Check names of the full-refresh gate, in evaluation order.
NO_NULLS = "No Nulls"
REVENUE_POSITIVE = "Revenue > 0"
UNIQUE_IDS = "Unique IDs"
ORDERS_POSITIVE = "Orders > 0"


class CheckFailed(ValueError):
    """A summary check failed; nothing may be written."""


def _positive_violation(col: str) -> F.Column:
    value = F.col(col)
    if col == "total_revenue":
        value = F.nanvl(value.cast("double"), F.lit(0.0))
    return ~F.coalesce(value > 0, F.lit(False))


def violation_counts(
    summary: DataFrame,
    key: str = "customer_id",
    name: str = "customer_name",
    revenue: str = "total_revenue",
    orders: str | None = "total_orders",
) -> DataFrame:
    """One row of violation counts: no_nulls, revenue_positive, unique_ids, orders_positive."""
    aggs = [
        count_true(F.col(key).isNull() | F.col(name).isNull()).alias("no_nulls"),
        count_true(_positive_violation(revenue)).alias("revenue_positive"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(key)))).alias("unique_ids"),
    ]
    if orders is not None:
        aggs.append(count_true(_positive_violation(orders)).alias("orders_positive"))
    return summary.agg(*aggs)


def check_rows(summary: DataFrame, which: str) -> DataFrame:
    """One check as a row: check_name, violations, passed."""
    names = {
        "no_nulls": NO_NULLS,
        "revenue_positive": REVENUE_POSITIVE,
        "unique_ids": UNIQUE_IDS,
        "orders_positive": ORDERS_POSITIVE,
    }
    counts = violation_counts(summary)
    return counts.select(
        F.lit(names[which]).alias("check_name"),
        F.col(which).cast("long").alias("violations"),
        (F.col(which) == 0).alias("passed"),
    )


def fail_fast_verdict(summary: DataFrame) -> DataFrame:
    """The four checks in order and the first failing one's name (null if none)."""
    counts = violation_counts(summary)
    order = [
        ("no_nulls", NO_NULLS),
        ("revenue_positive", REVENUE_POSITIVE),
        ("unique_ids", UNIQUE_IDS),
        ("orders_positive", ORDERS_POSITIVE),
    ]
    first = F.lit(None).cast("string")
    for col, label in reversed(order):
        first = F.when(F.col(col) > 0, F.lit(label)).otherwise(first)
    return counts.select(
        *[(F.col(c) == 0).alias(c) for c, _ in order], first.alias("first_failure")
    )


def all_checks_verdict(summary: DataFrame) -> DataFrame:
    """no_nulls, revenue_positive, unique_ids and load_allowed (all three true)."""
    counts = violation_counts(summary, orders=None)
    return counts.select(
        (F.col("no_nulls") == 0).alias("no_nulls"),
        (F.col("revenue_positive") == 0).alias("revenue_positive"),
        (F.col("unique_ids") == 0).alias("unique_ids"),
    ).withColumn(
        "load_allowed", F.col("no_nulls") & F.col("revenue_positive") & F.col("unique_ids")
    )


def gate_fail_fast(summary: DataFrame) -> dict:
    """Evaluate the four checks; raise CheckFailed('Check failed: <name>') on the first failure."""
    row = fail_fast_verdict(summary).first()
    if row["first_failure"] is not None:
        raise CheckFailed(f"Check failed: {row['first_failure']}")
    return {
        NO_NULLS: row["no_nulls"],
        REVENUE_POSITIVE: row["revenue_positive"],
        UNIQUE_IDS: row["unique_ids"],
        ORDERS_POSITIVE: row["orders_positive"],
    }


# Layouts of the quality report, one per kind of run. Their names and keys are what readers of the files expect.
CONFIGURED, FULL_REFRESH, INCREMENTAL = "configured", "full_refresh", "incremental"


def _checks(names: tuple[str, str, str]) -> F.Column:
    return F.struct(*[(F.col(c) == 0).alias(name) for c, name in zip(("nulls", "non_positive", "repeats"), names)])


def quality_report(flagged: DataFrame, timestamp: str, layout: str = CONFIGURED) -> DataFrame:
    """The quality report of an outlier-flagged summary as one row.

    timestamp is ISO-8601 text of the run time. Layouts:

    - configured: timestamp, total_records, checks (No_Nulls, Revenue_Positive,
      Unique_IDs), outliers_found, flagged_outliers;
    - full_refresh: etl_timestamp, total_records_checked, validation_results,
      outlier_summary (count, details);
    - incremental: timestamp, total_records, checks, flagged_outliers.

    The last two name the checks No Nulls, Revenue > 0 and Unique IDs. The
    outlier list holds customer_id and total_revenue of every flagged row,
    ascending by customer_id, as the report promises; the same rows are also
    available as a distributed table through outlier_rows.
    """
    outlier = F.struct(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
    )
    agg = flagged.agg(
        F.count(F.lit(1)).alias("total_records"),
        count_true(F.col("customer_id").isNull() | F.col("customer_name").isNull()).alias("nulls"),
        count_true(_positive_violation("total_revenue")).alias("non_positive"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col("customer_id")))).alias("repeats"),
        count_true(F.col("is_outlier")).alias("outliers_found"),
        F.sort_array(F.collect_list(F.when(F.col("is_outlier"), outlier))).alias("flagged_outliers"),
    )
    spelled = _checks((NO_NULLS, REVENUE_POSITIVE, UNIQUE_IDS))
    columns = {
        CONFIGURED: [
            F.lit(timestamp).alias("timestamp"), F.col("total_records").cast("long"),
            _checks(("No_Nulls", "Revenue_Positive", "Unique_IDs")).alias("checks"),
            F.col("outliers_found").cast("long"), F.col("flagged_outliers"),
        ],
        FULL_REFRESH: [
            F.lit(timestamp).alias("etl_timestamp"), F.col("total_records").cast("long").alias("total_records_checked"),
            spelled.alias("validation_results"),
            F.struct(F.col("outliers_found").cast("long").alias("count"), F.col("flagged_outliers").alias("details")).alias("outlier_summary"),
        ],
        INCREMENTAL: [
            F.lit(timestamp).alias("timestamp"), F.col("total_records").cast("long"), spelled.alias("checks"), F.col("flagged_outliers"),
        ],
    }
    return agg.select(*columns[layout])
