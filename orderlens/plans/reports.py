"""The quality reports of both kinds of run, each in its published layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.operators.quality import (
    FULL_REFRESH,
    INCREMENTAL,
    NO_NULLS,
    REVENUE_POSITIVE,
    UNIQUE_IDS,
    quality_report,
)
from orderlens.plans.incremental import incremental_batch
from orderlens.plans.jobs import iso_timestamp, outlier_summary
from orderlens.session import materialize
from orderlens.sources.sinks import write_json_document
from orderlens.sources.tables import ShopTables


def write_quality_reports(
    spark: SparkSession, tables: ShopTables, ledger_path: str, folder: str, run_at: dt.datetime, params: JobParams = JobParams()
) -> DataFrame:
    """Write the reports of a full refresh and of the next incremental run, one JSON document each.

    They are written whether or not the checks pass. An incremental run without
    new sales has no report. Returns one row per report, as read back: report,
    total_records, no_nulls, revenue_positive, unique_ids, outliers_found.
    """

    def written(summary: DataFrame, layout: str) -> DataFrame:
        path = f"{folder}/{layout}.json"
        write_json_document(quality_report(summary, iso_timestamp(run_at), layout), path)
        return spark.read.json(path)

    def row(layout: str, document: DataFrame, total: str, checks: str, outliers: F.Column) -> DataFrame:
        passed = F.col(checks)
        return document.select(
            F.lit(layout).alias("report"), F.col(total).alias("total_records"), passed[NO_NULLS].alias("no_nulls"),
            passed[REVENUE_POSITIVE].alias("revenue_positive"), passed[UNIQUE_IDS].alias("unique_ids"), outliers.cast("long").alias("outliers_found"),
        )

    full = written(materialize(outlier_summary(tables, params)), FULL_REFRESH)
    rows = row(FULL_REFRESH, full, "total_records_checked", "validation_results", F.col("outlier_summary.count"))
    batch = materialize(incremental_batch(spark, tables, ledger_path, params)[1])
    if not batch.isEmpty():
        document = written(batch, INCREMENTAL)
        rows = rows.unionByName(row(INCREMENTAL, document, "total_records", "checks", F.size("flagged_outliers")))
    return rows
