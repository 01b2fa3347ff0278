"""Outlier thresholds, check verdicts and gates on hand-built rows."""

from __future__ import annotations

import math

import pytest

from orderlens.config import JobParams
from orderlens.operators import outliers, quality
from orderlens.operators.quality import CheckFailed

from .fixtures import revenue_frame


@pytest.mark.parametrize(
    "revenues, flagged",
    [
        ([100] * 10 + [1000], {11}),
        ([100] * 9 + [1000], set()),
        ([1000] * 10 + [100], set()),
        ([100] * 9 + [200, 1000], set()),
        ([100] * 11, set()),
        ([500], set()),
    ],
)
def test_three_sigma_flag(spark, revenues, flagged):
    out = outliers.flag_outliers(revenue_frame(spark, revenues), JobParams())
    got = {r["customer_id"] for r in out.collect() if r["is_outlier"]}
    assert got == flagged
    assert all(r["is_outlier"] is not None for r in out.collect())


def test_revenue_stats_on_one_and_zero_customers(spark):
    one = outliers.revenue_stats(revenue_frame(spark, [5.0])).first()
    assert one["customers"] == 1 and one["stddev_revenue"] is None and one["threshold"] is None
    none = outliers.revenue_stats(revenue_frame(spark, [5.0]).limit(0)).first()
    assert none["customers"] == 0 and none["mean_revenue"] is None


def brute_force_trim(revenues, k=3.0):
    rounds = {}
    remaining = dict(enumerate(revenues, start=1))
    r = 0
    while len(remaining) >= 2:
        r += 1
        vals = list(remaining.values())
        mean = sum(vals) / len(vals)
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
        new = [c for c, v in remaining.items() if v > mean + k * sd]
        if not new:
            break
        for c in new:
            rounds[c] = r
            del remaining[c]
    return rounds


def test_iterative_trim_matches_brute_force(spark):
    revenues = [100.0 + (i % 7) for i in range(60)] + [400.0, 900.0, 5000.0, 30000.0]
    got = outliers.iterative_outlier_trim(revenue_frame(spark, revenues), JobParams())
    rounds = {r["customer_id"]: r["flagged_round"] for r in got.collect() if r["flagged_round"]}
    assert rounds == brute_force_trim(revenues)
    assert min(rounds.values()) == 1


def summary_frame(spark, rows):
    schema = "customer_id bigint, customer_name string, total_orders bigint, total_revenue double"
    return spark.createDataFrame(rows, schema)


VALID_ROWS = [(1, "A", 1, 10.0), (2, "", 2, 20.0)]


@pytest.mark.parametrize(
    "change, first",
    [
        ([], None),
        ([(3, None, 1, 5.0)], "No Nulls"),
        ([(None, "X", 1, 5.0)], "No Nulls"),
        ([(3, "C", 1, 0.0)], "Revenue > 0"),
        ([(3, "C", 1, -1.0)], "Revenue > 0"),
        ([(3, "C", 1, None)], "Revenue > 0"),
        ([(3, "C", 1, float("nan"))], "Revenue > 0"),
        ([(1, "A", 1, 10.0)], "Unique IDs"),
        ([(3, "C", 0, 5.0)], "Orders > 0"),
        ([(3, None, 1, 0.0)], "No Nulls"),
    ],
)
def test_fail_fast_gate(spark, change, first):
    summary = summary_frame(spark, VALID_ROWS + change)
    verdict = quality.fail_fast_verdict(summary).first()
    assert verdict["first_failure"] == first
    if first is None:
        assert quality.gate_fail_fast(summary)[quality.NO_NULLS]
    else:
        with pytest.raises(CheckFailed, match=f"Check failed: {first}"):
            quality.gate_fail_fast(summary)


def test_checks_pass_on_empty_summary(spark):
    empty = summary_frame(spark, [])
    verdict = quality.fail_fast_verdict(empty).first()
    assert verdict["first_failure"] is None and verdict["unique_ids"]


def test_one_null_id_is_unique_two_are_not(spark):
    one = summary_frame(spark, VALID_ROWS + [(None, "X", 1, 1.0)])
    two = summary_frame(spark, VALID_ROWS + [(None, "X", 1, 1.0), (None, "Y", 1, 1.0)])
    assert quality.check_rows(one, "unique_ids").first()["violations"] == 0
    assert quality.check_rows(two, "unique_ids").first()["violations"] == 1


def test_quality_report_lists_outliers_in_id_order(spark):
    rows = [(3, "C", 1, 9.0, True), (1, "A", 1, 5.0, False), (2, "B", 1, 7.0, True)]
    flagged = spark.createDataFrame(
        rows, "customer_id bigint, customer_name string, total_orders bigint, total_revenue double, is_outlier boolean"
    )
    r = quality.quality_report(flagged, "2026-01-01T02:00:00").first()
    assert r["total_records"] == 3 and r["outliers_found"] == 2
    assert [o["customer_id"] for o in r["flagged_outliers"]] == [2, 3]
    assert r["checks"]["No_Nulls"] and r["checks"]["Unique_IDs"]
