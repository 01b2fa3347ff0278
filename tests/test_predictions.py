"""Predictions judged on a quarter that no model has seen."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators.lines import valid_lines
from orderlens.operators.order_state import current_orders, sold_lines
from orderlens.operators.predictions import product_demand, repurchase_scores
from orderlens.sources.tables import load_tables

DAY = dt.date(2025, 10, 1)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return load_tables(spark, small_dir)


def chance_of_right_order(rows):
    """Share of (buyer, other) pairs in which the buyer scores higher, ties counting half."""
    yes = [r["probability"] for r in rows if r["bought"]]
    no = [r["probability"] for r in rows if not r["bought"]]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_buyers_score_higher_and_probabilities_are_calibrated(spark, tables):
    rows = repurchase_scores(valid_lines(tables), DAY).collect()
    assert len(rows) == len({r["customer_id"] for r in rows}) and all(0 <= r["probability"] <= 1 for r in rows)
    assert chance_of_right_order(rows) >= 0.6
    assert abs(sum(r["probability"] for r in rows) - sum(r["bought"] for r in rows)) <= 0.1 * len(rows)


def test_scores_do_not_depend_on_what_comes_later(spark, tables):
    lines = valid_lines(tables)
    full = {r["customer_id"]: r["probability"] for r in repurchase_scores(lines, DAY).collect()}
    past = {r["customer_id"]: r["probability"] for r in repurchase_scores(lines.where(F.col("order_date") < F.lit(DAY)), DAY).collect()}
    assert past == pytest.approx(full, rel=1e-6)


def test_without_an_earlier_quarter_every_chance_is_even(spark):
    lines = spark.createDataFrame([(1, 1, dt.date(2025, 9, 1)), (1, 2, dt.date(2025, 11, 1)), (2, 3, dt.date(2025, 11, 1))], "customer_id long, order_id long, order_date date")
    assert [tuple(r) for r in repurchase_scores(lines, DAY).collect()] == [(1, 0.5, True)]


@pytest.mark.parametrize("months", [[(2025, 7), (2025, 10), (2026, 1)], [(2025, 4), (2025, 7), (2025, 10)]])
def test_demand_is_forecast_better_than_by_repeating_the_last_quarter(spark, tables, months):
    before, day, end = (dt.date(*m, 1) for m in months)
    found = {r["product_id"]: r for r in product_demand(tables, day).collect()}
    orders = current_orders(tables.orders).where("order_date IS NOT NULL AND NOT status <=> 'cancelled'")
    lines = sold_lines(tables, orders.select("order_id", "order_date"))

    def units(first, end):
        inside = (F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(end))
        return {r[0]: r[1] for r in lines.where(inside).groupBy("product_id").agg(F.sum("quantity")).collect()}

    last, actual = units(before, day), units(day, end)
    assert all(r["actual_units"] == actual.get(p, 0) and r["expected_units"] >= 0 for p, r in found.items())
    ours = sum(abs(r["expected_units"] - r["actual_units"]) for r in found.values())
    assert ours <= 0.9 * sum(abs(last.get(p, 0) - r["actual_units"]) for p, r in found.items())
