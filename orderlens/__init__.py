"""orderlens: order analytics on Spark.

Builds customer and product summaries from an online shop's raw order tables
(customers, products, order headers, order lines), flags revenue outliers,
audits the raw data against the source schema, gates every load on quality
checks and writes tables, CSV exports and JSON quality reports, as full
refreshes, incremental runs with a run ledger, or Structured Streaming jobs.

Every operator is a function from DataFrames to a DataFrame; only sinks, gates
and jobs trigger Spark actions.
"""

from orderlens.config import JobParams

__all__ = ["JobParams"]
