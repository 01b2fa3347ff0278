"""The run ledger of incremental jobs: one row per run (start, end, rows, status).

The ledger is an append-only Parquet table. A run's bookmark (watermark) is
the start time of the latest run recorded exactly as 'success'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT_WATERMARK
from orderlens.functions.columns import ntz_literal
from orderlens.sources import schemas
from orderlens.sources.sinks import append_by_name
from orderlens.sources.tables import read_or_empty

SUCCESS = "success"
FAILED = "failed"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger table, or an empty ledger when it does not exist yet."""
    return read_or_empty(spark, path, schemas.RUN_LEDGER)


def watermark_frame(ledger: DataFrame, default: dt.datetime = DEFAULT_WATERMARK) -> DataFrame:
    """One row: watermark = latest start_time of 'success' runs, else the default."""
    return ledger.where(F.col("status") == SUCCESS).agg(
        F.coalesce(F.max("start_time"), ntz_literal(default)).alias("watermark")
    )


def last_success_watermark(
    spark: SparkSession, path: str, default: dt.datetime = DEFAULT_WATERMARK
) -> dt.datetime:
    """The watermark as a Python datetime (one value returns to the driver)."""
    return watermark_frame(read_ledger(spark, path), default).first()["watermark"]


def append_run(
    spark: SparkSession,
    path: str,
    start: dt.datetime,
    end: dt.datetime | None,
    rows: int | None,
    status: str | None,
) -> None:
    """Append one run to the ledger, creating the ledger on first write."""
    row = spark.createDataFrame([(start, end, rows, status)], schemas.RUN_LEDGER)
    append_by_name(row, path)


def seed_ledger(spark: SparkSession, source: str, target: str) -> None:
    """Start a writable ledger at `target` from an exported history at `source`."""
    read_ledger(spark, source).write.mode("overwrite").parquet(target)


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Runs, loaded rows and unfinished runs per recorded status (null its own group)."""
    duration = F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))
    return ledger.groupBy("status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.coalesce(F.sum("rows_processed"), F.lit(0)).cast("long").alias("rows_processed"),
        F.count_if(F.col("end_time").isNull()).alias("unfinished"),
        F.max(duration).cast("long").alias("max_duration_seconds"),
    )
