"""Adds the sales that every incremental run has missed to the summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.operators.order_state import missed_sales
from orderlens.plans.incremental import BATCH_KEY
from orderlens.sources import ledger as ledger_io
from orderlens.sources.sinks import append_batch, read_target
from orderlens.sources.tables import ShopTables

BACKFILL = "backfill"


def backfill_missed_orders(
    spark: SparkSession, tables: ShopTables, ledger_path: str, target, params: JobParams = JobParams()
) -> DataFrame:
    """Write the missed sales as a batch of their own and return them.

    The batch has a fixed partition of the summary table, so a repeated backfill
    replaces it and adds no second copy. The ledger gets no row: the bookmark of
    the incremental runs stays where it is.
    """
    missed = missed_sales(tables, ledger_io.read_ledger(spark, ledger_path), params)
    append_batch(missed.withColumn(BATCH_KEY, F.lit(BACKFILL)), target, BATCH_KEY)
    return read_target(spark, target).where(F.col(BATCH_KEY) == BACKFILL).select(*missed.columns)
