"""Accounts that belong to one person, and the figures restated per person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.functions.columns import money, revenue_sum
from orderlens.operators.joins import lookup_join
from orderlens.sources.tables import ShopTables


def person_map(customers: DataFrame) -> DataFrame:
    """customer_id and person_id: the smallest customer_id with the same e-mail address.

    Addresses are compared in lower case and without spaces at their ends. An
    account without an address is a person of its own.
    """
    email = F.lower(F.trim("email"))
    accounts = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min(email).alias("email"))
    shared = (
        accounts.where(F.length("email") > 0).groupBy("email")
        .agg(F.min("customer_id").alias("person_id"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    )
    return accounts.join(shared, "email", "left").select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))


def person_totals(persons: DataFrame, lines: DataFrame, tables: ShopTables, params: JobParams = JobParams()) -> DataFrame:
    """Per person: accounts, distinct orders and revenue, with or without purchases."""
    per_order = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id").agg(revenue_sum().alias("revenue"))
    known = lookup_join(
        per_order, persons, "customer_id", tables.row_count("customers"), params, salt_columns=["order_id"],
        hot_keys=lambda: tables.hot_keys("orders", "customer_id", params.hot_key_share),
    )
    bought = known.groupBy("person_id").agg(F.count_distinct("order_id").alias("total_orders"), revenue_sum("revenue").alias("revenue"))
    accounts = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return accounts.join(bought, "person_id", "left").select(
        "person_id", "accounts", F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        money(F.coalesce("revenue", F.lit(0))).alias("total_revenue"),
    )
