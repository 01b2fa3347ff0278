"""Reference SQL for the reports: plain SQL over the raw tables (named
shop_customers, shop_products, shop_orders, shop_order_items, run_ledger)
stating what each report returns. The test suite runs them in DuckDB and
compares the Spark results with them."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL file `<name>.sql`."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
