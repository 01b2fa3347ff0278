"""End-to-end jobs: build a summary, check it, then load it.

Each job computes its summary once and keeps it (persisted, or stored in the
shared checkpoint folder) for the gate and the writers. Gates run before any
write; a failed gate leaves every target untouched.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.operators.audits import input_audit_report
from orderlens.operators.lines import valid_lines
from orderlens.operators.outliers import flag_outliers
from orderlens.operators.quality import (
    CONFIGURED,
    FULL_REFRESH,
    CheckFailed,
    all_checks_verdict,
    gate_fail_fast,
    quality_report,
)
from orderlens.operators.summaries import (
    attach_customers,
    customer_summary,
    customer_totals,
    order_category_revenue,
    top_category,
)
from orderlens.session import materialize
from orderlens.sources.jdbc import DatabaseTable
from orderlens.sources.sinks import read_target, replace_table, write_csv, write_json_document
from orderlens.sources.schemas import RAW_TABLES
from orderlens.sources.tables import ORDER_MONTH, ShopTables, read_raw


@dataclass(frozen=True)
class Targets:
    """Where a job loads its result: a table (folder or DatabaseTable), a CSV export, a report."""

    table: str | DatabaseTable
    csv: str
    report: str | None = None


OUTLIER_SUMMARY_COLUMNS = [
    "customer_id",
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "is_outlier",
    "top_category",
    "customer_name",
]

BATCH_SUMMARY_COLUMNS = [
    "customer_id",
    "total_orders",
    "total_revenue",
    "is_outlier",
    "customer_name",
]


def outlier_summary(tables: ShopTables, params: JobParams = JobParams()) -> DataFrame:
    """Customer summary with the outlier flag and the top category (seven columns).

    The flag is computed over all customers with a valid line, before the
    category and customer joins drop any of them.
    """
    lines = valid_lines(tables, params)
    reduced = order_category_revenue(lines)
    flagged = flag_outliers(customer_totals(lines, reduced), params)
    top = top_category(lines, reduced).select("customer_id", "top_category")
    joined = attach_customers(flagged.join(top, "customer_id"), tables, params)
    return joined.select(*OUTLIER_SUMMARY_COLUMNS)


def batch_summary(tables: ShopTables, params: JobParams = JobParams()) -> DataFrame:
    """Five-column summary used by the incremental and configured jobs."""
    lines = valid_lines(tables, params)
    totals = customer_totals(lines).select("customer_id", "total_orders", "total_revenue")
    flagged = flag_outliers(totals, params)
    return attach_customers(flagged, tables, params).select(*BATCH_SUMMARY_COLUMNS)


def run_customer_analytics(
    tables: ShopTables, targets: Targets, params: JobParams = JobParams()
) -> DataFrame:
    """Full refresh: summary, fail-fast gate, then table replace and CSV export.

    Raises CheckFailed('Check failed: <name>') before any write when a check
    fails. Returns the target table as read back after the load.
    """
    rows, failure = customer_analytics_result(tables, targets, params)
    if failure:
        raise CheckFailed(failure)
    return rows


def customer_analytics_result(
    tables: ShopTables, targets: Targets, params: JobParams = JobParams()
) -> tuple[DataFrame, str | None]:
    """Run the full refresh and return its rows with the gate's failure, if any.

    The summary is computed once and stored in the shared checkpoint folder;
    the gate, the table and the CSV all read that copy. When the gate passes,
    the rows are the loaded table read back; when it fails, nothing was
    written to the targets and the rows are the checked summary.
    """
    lines = valid_lines(tables, params)
    summary = materialize(customer_summary(lines, tables, params))
    try:
        load_checked(summary, targets)
    except CheckFailed as failure:
        return summary, str(failure)
    return read_target(tables.items.sparkSession, targets.table), None


def load_checked(summary: DataFrame, targets: Targets) -> None:
    """Replace the table and the CSV if the summary passes all four checks; raise CheckFailed otherwise."""
    gate_fail_fast(summary)
    replace_table(summary, targets.table)
    write_csv(summary, targets.csv, ["customer_id"])


def iso_timestamp(at: dt.datetime) -> str:
    return at.isoformat()


def run_outlier_job(
    tables: ShopTables,
    targets: Targets,
    run_at: dt.datetime,
    params: JobParams = JobParams(),
    summary: DataFrame | None = None,
    layout: str = FULL_REFRESH,
) -> dict:
    """Summary with outliers: write the report (also on failure), load only if all checks pass.

    Returns {'load_allowed', 'summary_rows', 'outliers', 'rows_loaded'}.
    """
    summary = (summary if summary is not None else outlier_summary(tables, params)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        row = (
            all_checks_verdict(summary)
            .select(
                "load_allowed",
                summary.agg(F.count(F.lit(1))).scalar().alias("rows"),
                summary.agg(F.count_if(F.col("is_outlier"))).scalar().alias("outliers"),
            )
            .first()
        )
        allowed = bool(row["load_allowed"])
        if targets.report:
            write_json_document(quality_report(summary, iso_timestamp(run_at), layout), targets.report)
        if allowed:
            replace_table(summary, targets.table)
            write_csv(summary, targets.csv, ["customer_id"])
        return {
            "load_allowed": allowed,
            "summary_rows": int(row["rows"]),
            "outliers": int(row["outliers"]),
            "rows_loaded": int(row["rows"]) if allowed else 0,
        }
    finally:
        summary.unpersist()


def extracted_counts(tables: ShopTables) -> DataFrame:
    """Rows per raw table, repeats included, as one row of scalar subqueries."""
    spark: SparkSession = tables.items.sparkSession

    def rows(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    return spark.range(1).select(
        rows(tables.customers).alias("customers_extracted"),
        rows(tables.products).alias("products_extracted"),
        rows(tables.orders).alias("orders_extracted"),
        rows(tables.items).alias("order_items_extracted"),
    )


def write_split(marked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write rows with a null `reason` to the clean table (without the column)
    and the others, with their reason, to the quarantine table."""
    marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_table(marked.where(F.col("reason").isNull()).drop("reason"), clean_path)
        replace_table(marked.where(F.col("reason").isNotNull()), quarantine_path)
    finally:
        marked.unpersist()


def read_split(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    """Both tables of write_split as one, with a null `reason` on the clean rows."""
    clean, quarantined = spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)
    return clean.unionByName(quarantined, allowMissingColumns=True)


def write_orders_by_month(orders: DataFrame, target: str, records_per_file: int = 5_000_000) -> None:
    """Replace a stored order copy, partitioned by the month of order_date.

    No shuffle: every task writes the months it holds (landed orders arrive
    roughly in date order, so a task touches few months), and files are cut
    at records_per_file rows, so a busy month is written by many tasks and
    files never grow without bound. Readers that filter on order_month (see
    tables.orders_since) skip whole months.
    """
    (
        orders.withColumn(ORDER_MONTH, F.trunc("order_date", "month"))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", records_per_file)
        .partitionBy(ORDER_MONTH)
        .parquet(target)
    )


def ingest_raw_tables(
    spark: SparkSession, base_dir: str, out_dir: str, records_per_file: int = 5_000_000
) -> DataFrame:
    """Read each raw table with its declared layout, write a conformed copy, audit.

    No row is dropped, changed or de-duplicated. The order copy is partitioned
    by order month (see write_orders_by_month), so later incremental runs
    over the copies read only the months after their bookmark. The input
    audits are written to `<out_dir>/input_audit`. Returns table_name,
    rows_read, rows_written.
    """
    counts = []
    conformed = {}
    for name in RAW_TABLES:
        df = read_raw(spark, base_dir, name)
        target = f"{out_dir}/{name}.parquet"
        if name == "shop_orders":
            write_orders_by_month(df, target, records_per_file)
        else:
            replace_table(df, target)
        conformed[name] = read_raw(spark, out_dir, name)
        read_rows = df.agg(F.count(F.lit(1))).scalar()
        written = conformed[name].agg(F.count(F.lit(1))).scalar()
        counts.append((name, read_rows, written))
    copies = ShopTables(
        conformed["shop_customers"],
        conformed["shop_products"],
        conformed["shop_orders"],
        conformed["shop_order_items"],
    )
    replace_table(input_audit_report(copies), f"{out_dir}/input_audit")
    rows = [
        spark.range(1).select(
            F.lit(n).alias("table_name"), r.cast("long").alias("rows_read"), w.cast("long").alias("rows_written")
        )
        for n, r, w in counts
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


@dataclass(frozen=True)
class JobSettings:
    """Settings of the configured full refresh: where the table, report and CSV go."""

    output_dir: str
    target_table: str = "customer_analytics"
    csv_filename: str = "customer_analytics.csv"
    report_name: str = "quality_report.json"

    @classmethod
    def from_dict(cls, settings: dict) -> "JobSettings":
        return cls(
            output_dir=settings["output_dir"],
            target_table=settings.get("target_table", cls.target_table),
            csv_filename=settings.get("csv_filename", cls.csv_filename),
        )

    def targets(self) -> Targets:
        base = self.output_dir.rstrip("/")
        return Targets(
            table=f"{base}/{self.target_table}",
            csv=f"{base}/{self.csv_filename}",
            report=f"{base}/{self.report_name}",
        )


def run_configured(
    tables: ShopTables, settings: JobSettings, run_at: dt.datetime, params: JobParams = JobParams()
) -> DataFrame:
    """Five-column full refresh driven by settings; returns the checked summary.

    An empty summary writes nothing. Otherwise the report is written, and the
    table and CSV are replaced only when all three checks pass.
    """
    summary = materialize(batch_summary(tables, params))
    if not summary.isEmpty():
        run_outlier_job(tables, settings.targets(), run_at, params, summary=summary, layout=CONFIGURED)
    return summary


class AuditBlocked(RuntimeError):
    """The input audit found violations and blocking was requested."""


def run_input_audit(tables: ShopTables, target: str, block: bool = False) -> DataFrame:
    """Write the input audit table; with block=True, raise when any rule is violated.

    Runs before any load: a raised AuditBlocked means nothing downstream may
    be written. Returns the written table read back.
    """
    replace_table(input_audit_report(tables), target)
    written = tables.items.sparkSession.read.parquet(target)
    if block:
        failing = written.where(F.col("blocking"))
        if count := failing.count():
            first = failing.orderBy("table_name", "column_name", "rule").first()
            name = f"{first['table_name']}.{first['column_name']} {first['rule']}"
            raise AuditBlocked(f"input audit found {count} violated rules, the first is {name}; all are in {target}")
    return written
