"""Run one report from the command line and write its rows.

    python -m orderlens REPORT DATA_FOLDER OUTPUT_FOLDER [--format parquet|csv|json]

On a cluster, ship the package and submit this file:

    zip -r orderlens.zip orderlens
    spark-submit --py-files orderlens.zip orderlens/__main__.py REPORT DATA_FOLDER OUTPUT_FOLDER

REPORT is any function name of orderlens.catalog or orderlens.streaming.catalog
(for example customer_analytics, customer_totals, input_audit_report).
DATA_FOLDER holds the raw tables as <table>.parquet. The session comes from
the environment (spark-submit settings or a local default); jobs that write
need spark.checkpoint.dir set to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from orderlens import catalog
from orderlens.sources.sinks import CSV_OPTIONS
from orderlens.streaming import catalog as stream_catalog


def report_function(name: str):
    for module in (catalog, stream_catalog):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description="Run one orderlens report.")
    parser.add_argument("report")
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    parser.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    args = parser.parse_args(argv)
    fn = report_function(args.report)
    spark = SparkSession.builder.appName(f"orderlens-{args.report}").getOrCreate()
    rows = fn(spark, args.data_folder)
    writer = rows.write.mode("overwrite")
    if args.format == "csv":
        writer.options(**CSV_OPTIONS).csv(args.output_folder)
    elif args.format == "json":
        writer.json(args.output_folder)
    else:
        writer.parquet(args.output_folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
