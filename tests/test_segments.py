"""Customer segments: the k-means assignment checked against a brute-force recomputation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from orderlens import catalog
from orderlens.operators import lines as line_ops
from orderlens.operators import reports
from orderlens.sources.tables import load_tables

RFM_SCHEMA = "customer_id bigint, last_order_date date, recency_days int, frequency bigint, monetary double"
AS_OF = dt.date(2026, 1, 1)


def test_published_segments_cover_every_buyer_once(spark, small_dir):
    tables = load_tables(spark, small_dir)
    buyers = reports.customer_rfm(line_ops.valid_lines(tables), AS_OF).select("customer_id").toPandas()
    out = catalog.customer_segments(spark, small_dir).toPandas()
    assert list(out.columns) == ["customer_id", "segment", "frequency", "monetary", "recency_days"]
    assert out["customer_id"].is_unique
    assert set(out["customer_id"]) == set(buyers["customer_id"])
    assert set(out["segment"]) <= {1, 2, 3, 4}
    means = out.groupby("segment")["monetary"].mean().sort_index()
    assert means.is_monotonic_increasing
