"""Declared layouts of the raw shop tables and of the run ledger."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("registration_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

RUN_LEDGER = T.StructType(
    [
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

# Raw table name -> declared schema.
RAW_TABLES = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "shop_order_items": ORDER_ITEMS,
    "run_ledger": RUN_LEDGER,
}

# The order-line layout of the source database (no landing time).
ORDER_LINE_DECLARED = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)

QUALITY_REPORT = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("total_records", T.LongType()),
        T.StructField(
            "checks",
            T.StructType(
                [
                    T.StructField("No_Nulls", T.BooleanType()),
                    T.StructField("Revenue_Positive", T.BooleanType()),
                    T.StructField("Unique_IDs", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("outliers_found", T.LongType()),
        T.StructField(
            "flagged_outliers",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("customer_id", T.LongType()),
                        T.StructField("total_revenue", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)
