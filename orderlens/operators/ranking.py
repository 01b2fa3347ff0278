"""Rankings: top-k reports and equal-sized revenue bands.

Top-k per group relies on Spark's partial group limit (see
reports.first_rows_per_group); the global top-k uses an ordered limit, which
keeps k rows per task before merging. Bands need every row's global rank,
computed without moving all rows to one task: rows are range-partitioned by
the ranking key, each partition numbers its own rows, and the per-partition
row counts (one number per partition) give each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.reports import first_rows_per_group
from orderlens.session import materialize


def top_rows(df: DataFrame, order: list, k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first k rows in the given (total) order, numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list, partitions: int | None = None) -> tuple[DataFrame, int]:
    """df plus `row_rank`, its 1-based position in the given total order, and the row count.

    Rows are range-partitioned by the order and numbered within their
    partition; that numbering is stored in the shared checkpoint folder, so
    the per-partition counts (one small row per partition, read on the
    driver) and the final offsets refer to exactly the same rows. The order
    must be total (end with a unique key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # After a range shuffle and a sort within each partition, the generated id
    # holds the partition number in its upper bits and the row's position in
    # the lower 33 bits.
    ids = F.monotonically_increasing_id()
    local = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", ids)
        .withColumn("_pid", F.shiftright(F.col("_id"), 33).cast("int"))
        .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
        .drop("_id")
    )
    sizes = sorted(
        (r["_pid"], r["_n"])
        for r in local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = {}, 0
    for pid, size in sizes:
        offsets[pid] = running
        running += size
    if not offsets:
        return local.withColumn("row_rank", F.col("_local")).drop("_pid", "_local"), 0
    offset_map = F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv])
    ranked = local.withColumn(
        "row_rank", F.element_at(offset_map, F.col("_pid")) + F.col("_local")
    ).drop("_pid", "_local")
    return ranked, running


def ntile_of_rank(rank: str, total: int, bands: int) -> F.Column:
    """Band 1..bands of a 1-based rank, sizes differing by at most one, larger first."""
    q, rem = divmod(total, bands)
    big = rem * (q + 1)
    r = F.col(rank)
    first_bands = F.floor((r - 1) / F.lit(q + 1)) + 1
    if q == 0:
        return first_bands.cast("int")
    return (
        F.when(r <= F.lit(big), first_bands)
        .otherwise(F.lit(rem) + F.floor((r - F.lit(big) - 1) / F.lit(q)) + 1)
        .cast("int")
    )


def revenue_bands(revenue: DataFrame, bands: int = 10) -> DataFrame:
    """customer_id, total_revenue and decile: band 1 holds the highest revenues."""
    order = [F.col("total_revenue").desc(), F.col("customer_id").asc()]
    ranked, total = global_rank(revenue.select("customer_id", "total_revenue"), order)
    return ranked.select(
        "customer_id", "total_revenue", ntile_of_rank("row_rank", total, bands).alias("decile")
    )


def top_customers(revenue: DataFrame, k: int = 100) -> DataFrame:
    """rank_no, customer_id, total_revenue of the k highest-revenue customers."""
    ranked = top_rows(revenue, [F.col("total_revenue").desc(), F.col("customer_id").asc()], k)
    return ranked.select("rank_no", "customer_id", "total_revenue")


def top_products_per_category(
    product_rev: DataFrame, catalogue: DataFrame, k: int = 5
) -> DataFrame:
    """The k products with the highest revenue within each non-null category."""
    named = product_rev.join(
        catalogue.select("product_id", "product_name", "category"), "product_id"
    ).where(F.col("category").isNotNull())
    top = first_rows_per_group(
        named, "category", [F.col("total_revenue").desc(), F.col("product_id").asc()], k
    )
    return top.select(
        "category",
        F.col("rank_no").cast("int"),
        "product_id",
        "product_name",
        F.col("total_revenue").alias("revenue"),
        "units",
    )


def product_top_buyers(per_pair: DataFrame, k: int = 3) -> DataFrame:
    """For each product, its k customers with the highest revenue (ties to lower id)."""
    top = first_rows_per_group(
        per_pair, "product_id", [F.col("revenue").desc(), F.col("customer_id").asc()], k
    )
    return top.select(
        "product_id", F.col("rank_no").cast("int"), "customer_id", "revenue", "units"
    )
