"""The command-line runner writes a report's rows."""

from __future__ import annotations

import pytest

from orderlens.__main__ import main


def test_cli_writes_report(spark, tiny_dir, scratch):
    assert main(["customer_totals", tiny_dir, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_cli_rejects_unknown_report(tiny_dir, scratch):
    with pytest.raises(SystemExit):
        main(["no_such_report", tiny_dir, f"{scratch}/out"])
