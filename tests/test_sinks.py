"""Writers: exact CSV text, append by name, table replace, JSON report round trip."""

from __future__ import annotations

import glob
import os

from orderlens.sources import schemas
from orderlens.sources.sinks import (
    append_by_name,
    read_csv,
    read_json_document,
    replace_table,
    write_csv,
    write_json_document,
)

SUMMARY_SCHEMA = (
    "customer_id bigint, customer_name string, total_orders bigint, total_revenue double, "
    "avg_order_value double, top_category string"
)

# Names made up for the test: spaces, quotes, commas, line breaks, other scripts.
ODD_ROWS = [
    (3, '  padded "quoted", name  ', 1, 12345678.5, 12345678.5, "Books"),
    (1, "line\nbreak", 2, 0.1, 0.05, None),
    (2, "", 1, 3.0, 3.0, "Home & Kitchen"),
    (4, None, 1, 1.0, 1.0, "Toys, Games"),
    (5, "Łukasz Żółć 名前", 1, 2.0, 2.0, "Garden"),
]


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, SUMMARY_SCHEMA)
    path = f"{scratch}/summary.csv"
    write_csv(df, path, ["customer_id"])
    write_csv(df, path, ["customer_id"])
    parts = glob.glob(os.path.join(path, "*.csv"))
    assert len(parts) == 1
    back = read_csv(spark, path, df.schema).collect()
    assert [tuple(r) for r in back] == sorted(ODD_ROWS, key=lambda r: r[0])
    with open(parts[0], encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(df.columns)


def test_append_by_name_fills_missing_columns_with_null(spark, scratch):
    path = f"{scratch}/target"
    seven = spark.createDataFrame(
        [(1, 2, 10.0, 5.0, False, "Books", "A")],
        "customer_id bigint, total_orders bigint, total_revenue double, avg_order_value double, "
        "is_outlier boolean, top_category string, customer_name string",
    )
    five = spark.createDataFrame(
        [("B", False, 7.0, 1, 2)],
        "customer_name string, is_outlier boolean, total_revenue double, total_orders bigint, customer_id bigint",
    )
    append_by_name(five, f"{scratch}/fresh")
    assert spark.read.parquet(f"{scratch}/fresh").count() == 1
    replace_table(seven, path)
    append_by_name(five, path)
    got = {r["customer_id"]: r.asDict() for r in spark.read.parquet(path).collect()}
    assert got[1]["top_category"] == "Books"
    assert got[2]["avg_order_value"] is None and got[2]["top_category"] is None
    assert got[2]["customer_name"] == "B" and got[2]["total_revenue"] == 7.0


def test_replace_table_replaces_schema_and_rows(spark, scratch):
    path = f"{scratch}/t"
    replace_table(spark.range(5).withColumnRenamed("id", "other"), path)
    df = spark.createDataFrame([(1, 1)], "customer_id bigint, total_orders bigint")
    replace_table(df, path)
    replace_table(df, path)
    back = spark.read.parquet(path)
    assert back.columns == ["customer_id", "total_orders"] and back.count() == 1


def test_json_report_round_trip(spark, scratch):
    report = spark.createDataFrame(
        [("2026-01-01T02:00:00", 3, (True, False, True), 2, [(1, 9.5), (4, 10.0)])],
        schemas.QUALITY_REPORT,
    )
    path = f"{scratch}/report.json"
    write_json_document(report, path)
    write_json_document(report, path)
    assert len(glob.glob(os.path.join(path, "*.json"))) == 1
    back = read_json_document(spark, path, schemas.QUALITY_REPORT).collect()
    assert back == report.collect()
    with open(glob.glob(os.path.join(path, "*.json"))[0]) as f:
        text = f.read()
    assert text.index('"timestamp"') < text.index('"total_records"') < text.index('"checks"')


def test_single_csv_keeps_order_of_many_parts(spark, scratch):
    df = spark.range(0, 5000, 1, 7).selectExpr("(id * 7919) % 5000 AS k", "CAST(id AS STRING) AS v")
    write_csv(df, f"{scratch}/big.csv", ["k"])
    parts = glob.glob(os.path.join(f"{scratch}/big.csv", "*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as f:
        keys = [int(line.split(",")[0]) for line in f.read().splitlines()[1:]]
    assert keys == sorted(keys) and len(keys) == 5000
