"""Sources and sinks: raw table reads, schema conforming, ledger, writers."""

from orderlens.sources.tables import ShopTables, conform, load_tables, read_raw

__all__ = ["ShopTables", "conform", "load_tables", "read_raw"]
