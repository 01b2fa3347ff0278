"""Every report with reference SQL returns exactly what the SQL returns, on
the sf0.01 tables and on the small tables with nulls, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from orderlens import catalog
from orderlens.operators.sql import available, reference_sql
from orderlens.streaming import catalog as stream_catalog

from .compare import duck, rows_of, sql_rows


def report(name):
    return getattr(catalog, name, None) or getattr(stream_catalog, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path, duck(path)


@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, folder, name):
    path, con = folder
    df = report(name)(spark, path)
    expected = sql_rows(con, reference_sql(name))
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
