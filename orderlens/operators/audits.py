"""Audits of the raw tables against the source schema's constraints.

Files enforce nothing, so every constraint the source database declared
(primary and unique keys, NOT NULL, foreign keys, positive values, allowed
statuses, text lengths and price precision) is counted here. Audits report
violation counts; a job decides whether to block on them.

Key-based audits aggregate first (one row per key value with its row count)
and only then compare or join, so a key holding a large share of the rows is
reduced on every task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.config import ALLOWED_STATUSES, VARCHAR_BOUNDS, JobParams
from orderlens.functions.columns import count_true
from orderlens.operators.joins import lookup_join
from orderlens.sources.tables import ShopTables

# Columns that must be unique: (table, column).
UNIQUE_COLUMNS = (
    ("shop_customers", "customer_id"),
    ("shop_customers", "email"),
    ("shop_products", "product_id"),
    ("shop_orders", "order_id"),
    ("shop_order_items", "item_id"),
)

# Columns declared NOT NULL: (table, column). city is optional.
REQUIRED_COLUMNS = (
    ("shop_customers", "customer_id"),
    ("shop_customers", "customer_name"),
    ("shop_customers", "email"),
    ("shop_customers", "registration_date"),
    ("shop_products", "product_id"),
    ("shop_products", "product_name"),
    ("shop_products", "category"),
    ("shop_products", "unit_price"),
    ("shop_orders", "order_id"),
    ("shop_orders", "customer_id"),
    ("shop_orders", "order_date"),
    ("shop_orders", "status"),
    ("shop_order_items", "item_id"),
    ("shop_order_items", "order_id"),
    ("shop_order_items", "product_id"),
    ("shop_order_items", "quantity"),
)

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
)

# Columns declared greater than zero.
POSITIVE_COLUMNS = (("shop_products", "unit_price"), ("shop_order_items", "quantity"))

PRICE_BOUND = "decimal(10,2)"


def _by_name(tables: ShopTables) -> dict[str, DataFrame]:
    return {
        "shop_customers": tables.customers,
        "shop_products": tables.products,
        "shop_orders": tables.orders,
        "shop_order_items": tables.items,
    }


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_unique_keys(tables: ShopTables) -> DataFrame:
    """Per audited column: distinct values held by several rows, and surplus rows.

    All five columns go through one aggregation: values become text tagged
    with their table and column (ids print exactly, e-mails are compared as
    stored), counted per value, then summed per column.
    """
    frames = _by_name(tables)
    values = _union_all(
        [
            frames[t]
            .where(F.col(c).isNotNull())
            .select(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
            )
            for t, c in UNIQUE_COLUMNS
        ]
    )
    per_value = values.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_column = per_value.groupBy("table_name", "column_name").agg(
        count_true(F.col("n") > 1).alias("duplicated_values"),
        (F.sum("n") - F.count(F.lit(1))).alias("surplus_rows"),
    )
    return _every_row(tables, UNIQUE_COLUMNS, per_column, ["duplicated_values", "surplus_rows"])


def _every_row(tables: ShopTables, keys, found: DataFrame, counts: list[str]) -> DataFrame:
    """One row per audited column even when it had nothing to report (zero counts)."""
    spark: SparkSession = tables.items.sparkSession
    names = spark.createDataFrame(list(keys), "table_name string, column_name string")
    return names.join(found, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def _stack(row_df: DataFrame, table: str, columns: list[str], value_name: str) -> DataFrame:
    """Turn a one-row frame of per-column counts into (table_name, column_name, value) rows."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return row_df.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(columns)}, {pairs}) AS (column_name, {value_name})",
    )


def audit_required(tables: ShopTables, required=REQUIRED_COLUMNS) -> DataFrame:
    """Null rows per required column, one aggregate pass per table."""
    frames = _by_name(tables)
    parts = []
    for table in frames:
        cols = [c for t, c in required if t == table]
        if not cols:
            continue
        counts = frames[table].agg(*[count_true(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(_stack(counts, table, cols, "null_rows"))
    out = _union_all(parts)
    return out.select("table_name", "column_name", F.col("null_rows").cast("long"))


def audit_foreign_keys(tables: ShopTables) -> DataFrame:
    """Child rows (and distinct keys) whose non-null reference matches no parent."""
    frames = _by_name(tables)
    parts = []
    # Child keys are reduced to one row per value first, so a hot key (a big
    # customer's orders) is counted on each task before the anti join.
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        child_keys = (
            frames[child]
            .where(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).alias("k"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parent_keys = (
            frames[parent].select(F.col(pcol).alias("k")).where(F.col("k").isNotNull()).distinct()
        )
        orphans = child_keys.join(parent_keys, "k", "left_anti")
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_values"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(ccol).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "orphan_values",
            )
        )
    return _union_all(parts)


def audit_positive(tables: ShopTables) -> DataFrame:
    """Rows whose price or quantity is zero or negative (nulls not counted)."""
    frames = _by_name(tables)
    parts = [
        frames[t]
        .agg(count_true(F.col(c) <= 0).cast("long").alias("violations"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "violations")
        for t, c in POSITIVE_COLUMNS
    ]
    return _union_all(parts)


def audit_allowed_values(orders: DataFrame) -> DataFrame:
    """Each non-null status outside the allowed four, with its row count."""
    return (
        orders.where(F.col("status").isNotNull() & ~F.col("status").isin(*ALLOWED_STATUSES))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _price_out_of_bounds(c: str) -> F.Column:
    fitted = F.col(c).try_cast(T.DecimalType(10, 2))
    return F.col(c).isNotNull() & (fitted.isNull() | (fitted != F.col(c)))


def audit_type_bounds(tables: ShopTables, raw_products: DataFrame | None = None) -> DataFrame:
    """Text longer than its declared length and prices outside DECIMAL(10,2).

    raw_products, when given, is the product file as read before conforming,
    so a price stored with a wider type is judged on its stored value.
    """
    frames = _by_name(tables)
    if raw_products is not None:
        frames["shop_products"] = raw_products
    parts = []
    for table in ("shop_customers", "shop_products", "shop_orders"):
        bounds = [(c, n) for t, c, n in VARCHAR_BOUNDS if t == table]
        aggs = [count_true(F.length(F.col(c)) > n).alias(c) for c, n in bounds]
        labels = [(c, f"varchar({n})") for c, n in bounds]
        if table == "shop_products":
            aggs.append(count_true(_price_out_of_bounds("unit_price")).alias("unit_price"))
            labels.append(("unit_price", PRICE_BOUND))
        counts = frames[table].agg(*aggs)
        pairs = ", ".join(f"'{c}', '{b}', `{c}`" for c, b in labels)
        parts.append(
            counts.selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(labels)}, {pairs}) AS (column_name, bound, violations)",
            )
        )
    return _union_all(parts).select(
        "table_name", "column_name", "bound", F.col("violations").cast("long")
    )


# Every column of the four tables but the optional city and the landing times.
NOT_NULL_RULE_COLUMNS = tuple(REQUIRED_COLUMNS)


def input_audit_report(tables: ShopTables) -> DataFrame:
    """All source-constraint violations as (table_name, column_name, rule, violations, blocking).

    Row-level rules (not_null, positive, allowed_values, max_length) are
    counted in a single aggregate pass per table; the key rules (unique,
    foreign_key) reuse their audits.
    """
    frames = _by_name(tables)
    parts = []
    for table, df in frames.items():
        rules = [(c, "not_null", F.col(c).isNull()) for t, c in NOT_NULL_RULE_COLUMNS if t == table]
        rules += [(c, "positive", F.col(c) <= 0) for t, c in POSITIVE_COLUMNS if t == table]
        if table == "shop_orders":
            rules.append(
                ("status", "allowed_values",
                 F.col("status").isNotNull() & ~F.col("status").isin(*ALLOWED_STATUSES))
            )
        rules += [(c, "max_length", F.length(F.col(c)) > n) for t, c, n in VARCHAR_BOUNDS if t == table]
        counts = df.agg(*[count_true(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        pairs = ", ".join(f"'{c}', '{rule}', `r{i}`" for i, (c, rule, _) in enumerate(rules))
        parts.append(
            counts.selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(rules)}, {pairs}) AS (column_name, rule, violations)",
            )
        )
    unique = audit_unique_keys(tables).select(
        "table_name", "column_name", F.lit("unique").alias("rule"),
        F.col("surplus_rows").alias("violations"),
    )
    fks = audit_foreign_keys(tables).select(
        F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"),
        F.lit("foreign_key").alias("rule"), F.col("orphan_rows").alias("violations"),
    )
    report = _union_all([unique, fks] + parts).withColumn(
        "violations", F.col("violations").cast("long")
    )
    return report.withColumn("blocking", F.col("violations") > 0)


def first_reason(checks: list[tuple[F.Column, str]]) -> F.Column:
    """Label of the first condition that holds; null if none does."""
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(reason)
    return reason


# A group of identical rows is re-emitted by several tasks, this many rows each.
COPIES_PER_TASK = 100_000


def _mark_copies(df: DataFrame, per_task: int = COPIES_PER_TASK) -> DataFrame:
    """df with `_copy` = True on k - 1 of every k identical rows.

    Identical rows are counted with an aggregate (a hot row is reduced on
    every task) and expanded back, so the output holds exactly the input's
    rows. A group larger than per_task is first cut into chunks that are
    spread over tasks before expanding, so no task re-emits a huge group.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    small = counted.where(F.col("_n") <= per_task).select(
        *cols, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_k")
    )
    chunks = counted.where(F.col("_n") > per_task).select(
        *cols,
        "_n",
        F.explode(F.sequence(F.lit(0), ((F.col("_n") - 1) / per_task).cast("int"))).alias("_c"),
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_c")))
    in_chunk = F.least(F.lit(per_task), F.col("_n") - F.col("_c") * per_task).cast("int")
    large = spread.select(
        *cols, "_c", F.explode(F.sequence(F.lit(1), in_chunk)).alias("_pos")
    ).select(*cols, (F.col("_c") * per_task + F.col("_pos")).alias("_k"))
    both = small.unionByName(large)
    return both.select(*cols, (F.col("_k") > 1).alias("_copy"))


def quarantine_lines(
    tables: ShopTables, params: JobParams = JobParams()
) -> DataFrame:
    """Every raw order line with the first reason it fails, null when clean.

    Reasons, in order: duplicate, unknown_order, missing_product,
    unknown_product, missing_quantity, non_positive_quantity, over_cap.
    """
    lines = _mark_copies(tables.items.select("item_id", "order_id", "product_id", "quantity"))
    known_orders = (
        tables.orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
        .withColumn("_known_order", F.lit(True))
    )
    known_products = (
        tables.products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        .withColumn("_known_product", F.lit(True))
    )
    looked = lookup_join(
        lines, known_orders, "order_id", tables.row_count("orders"), params,
        salt_columns=["item_id", "product_id", "quantity"], how="left",
        hot_keys=lambda: tables.hot_keys("items", "order_id", params.hot_key_share),
    )
    looked = lookup_join(
        looked, known_products, "product_id", tables.row_count("products"), params,
        salt_columns=["item_id", "order_id", "quantity"], how="left",
        hot_keys=lambda: tables.hot_keys("items", "product_id", params.hot_key_share),
    )
    reason = first_reason(
        [
            (F.col("_copy"), "duplicate"),
            (F.col("_known_order").isNull(), "unknown_order"),
            (F.col("product_id").isNull(), "missing_product"),
            (F.col("_known_product").isNull(), "unknown_product"),
            (F.col("quantity").isNull(), "missing_quantity"),
            (F.col("quantity") <= 0, "non_positive_quantity"),
            (F.col("quantity") > params.quantity_max, "over_cap"),
        ]
    )
    return looked.select("item_id", "order_id", "product_id", "quantity", reason.alias("reason"))


def quarantine_orders(tables: ShopTables, params: JobParams = JobParams()) -> DataFrame:
    """Every raw order row with the first reason it fails, null when clean.

    Reasons, in order: duplicate, missing_customer, unknown_customer,
    missing_date, missing_status, unknown_status. A later row of the same
    order with another status is not a duplicate.
    """
    rows = _mark_copies(tables.orders)
    known = (
        tables.customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        .withColumn("_known_customer", F.lit(True))
    )
    looked = lookup_join(
        rows, known, "customer_id", tables.row_count("customers"), params,
        salt_columns=["order_id", "ingested_at"], how="left",
        hot_keys=lambda: tables.hot_keys("orders", "customer_id", params.hot_key_share),
    )
    reason = first_reason(
        [
            (F.col("_copy"), "duplicate"),
            (F.col("customer_id").isNull(), "missing_customer"),
            (F.col("_known_customer").isNull(), "unknown_customer"),
            (F.col("order_date").isNull(), "missing_date"),
            (F.col("status").isNull(), "missing_status"),
            (~F.col("status").isin(*ALLOWED_STATUSES), "unknown_status"),
        ]
    )
    return looked.select(
        "order_id", "customer_id", "order_date", "status", "ingested_at", reason.alias("reason")
    )
