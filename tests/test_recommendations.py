"""Recommended products against a plain ranking of all products per customer."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.config import JobParams
from orderlens.operators import recommendations
from orderlens.operators.lines import valid_lines
from orderlens.sources.tables import load_tables

DAY, END = dt.date(2025, 10, 1), dt.date(2026, 1, 1)
COLUMNS = "customer_id long, product_id long, order_date date, category string"


def by_customer(df):
    found = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r["customer_id"], r["rank"])):
        found[r["customer_id"]].append((r["rank"], r["product_id"], r["bought"]))
    return dict(found)


def plain_lists(rows, length, score):
    """Every product that somebody bought, ranked for every past customer."""
    first, category = {}, {}
    for customer, product, day, kind in rows:
        if customer is not None and day is not None:
            first[customer, product] = min(day, first.get((customer, product), day))
            category[product] = kind or ""
    past = [pair for pair, day in first.items() if day < DAY]
    buyers, own = Counter(p for _, p in past), Counter((c, category[p]) for c, p in past)
    sizes = Counter(category[p] for _, p in past)
    lists = {}
    for customer in {c for c, _ in past}:
        new = [p for p in buyers if first.get((customer, p), DAY) >= DAY]
        new.sort(key=lambda p: (-score(buyers[p], own[customer, category[p]], len(past), sizes[category[p]]), p))
        kept = [(i, p, DAY <= first.get((customer, p), END) < END) for i, p in enumerate(new[:length], start=1)]
        if kept:
            lists[customer] = kept
    return lists


@pytest.mark.parametrize("prior", [1, 100])
def test_lists_equal_a_full_ranking(spark, small_dir, monkeypatch, prior):
    monkeypatch.setattr(recommendations, "PRIORS", [prior])
    lines = valid_lines(load_tables(spark, small_dir)).where("customer_id % 5 = 0").select("customer_id", "product_id", "order_date", "category")
    expected = plain_lists(lines.collect(), 10, lambda n, own, everyone, size: n * (1 + own * float(everyone) / size / float(prior)))
    assert by_customer(recommendations.recommended_products(lines, DAY)) == expected


def test_odd_rows(spark):
    """Made-up purchases: no customer, no date, no category, copies, and a customer who has everything."""
    old, new = dt.date(2025, 1, 5), dt.date(2025, 11, 5)
    rows = [(1, 1, old, "a"), (1, 1, old, "a"), (1, 2, old, None), (2, 1, old, "a"), (2, 2, new, None), (None, 3, old, "a"),
            (3, 3, None, "a"), (4, 4, new, "b"), (4, 1, new, "a")]
    found = by_customer(recommendations.recommended_products(spark.createDataFrame(rows, COLUMNS), DAY))
    assert found == {2: [(1, 2, True)]}
    assert recommendations.recommended_products(spark.createDataFrame([], COLUMNS), DAY).count() == 0


def test_candidates_do_not_grow_with_a_customers_purchases(spark):
    """Made-up purchases: one customer has the 60 products that nobody else buys, another the 80 popular ones."""
    day = dt.date(2025, 1, 5)
    rows = [(1, p, day, "a") for p in range(60)] + [(c, p, day, "ab"[p % 2]) for c in (2, 3) for p in range(100, 180)]
    first_bought = spark.createDataFrame(rows, COLUMNS).withColumnRenamed("order_date", "first_day")
    found = recommendations._candidates(first_bought, DAY, 10, JobParams()).groupBy("customer_id").count()
    # Customer 1 knows category a only: its best ten new products and the catalogue's, of which five are in b.
    assert {r["customer_id"]: r["count"] for r in found.collect()} == {1: 15, 2: 10, 3: 10}


def test_lists_meet_as_many_purchases_as_the_most_popular_products(spark, small_dir):
    lines = valid_lines(load_tables(spark, small_dir))
    rows = lines.select("customer_id", "product_id", "order_date", "category").collect()
    popular = sum(b for found in plain_lists(rows, 10, lambda n, *_: n).values() for _, _, b in found)
    lists = recommendations.recommended_products(lines, DAY)
    assert lists.where(F.col("bought")).count() >= 0.9 * popular
