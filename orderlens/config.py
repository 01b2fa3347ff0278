"""Job parameters and the fixed business constants of the order model."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The four order statuses the source schema allows, compared exactly.
ALLOWED_STATUSES = ("completed", "shipped", "processing", "cancelled")

# The eight catalogue categories as the shop spells them, with the output
# column name each one gets in the per-customer category pivot.
CATALOGUE_CATEGORIES = (
    ("Electronics", "electronics"),
    ("Home & Kitchen", "home_kitchen"),
    ("Books", "books"),
    ("Toys & Games", "toys_games"),
    ("Beauty", "beauty"),
    ("Sports", "sports"),
    ("Groceries", "groceries"),
    ("Garden", "garden"),
)

# Declared text lengths of the source schema: (table, column, max characters).
VARCHAR_BOUNDS = (
    ("shop_customers", "customer_name", 100),
    ("shop_customers", "email", 150),
    ("shop_customers", "city", 50),
    ("shop_products", "product_name", 150),
    ("shop_products", "category", 50),
    ("shop_orders", "status", 20),
)

# Bookmark used when the run ledger holds no successful run.
DEFAULT_WATERMARK = dt.datetime(2000, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class JobParams:
    """Parameters shared by the summary jobs.

    excluded_status: an order row with exactly this status does not count
        toward revenue (case-sensitive; a null status is kept).
    quantity_max: lines with a larger (or null) quantity are dropped.
    outlier_k: a value is an outlier above mean + k sample deviations.
    broadcast_max_rows: a lookup table is broadcast only when its row count
        is at most this bound; above it the join shuffles and splits hot keys.
    hot_key_share: on the shuffled path a join key holding at least this share
        of the fact rows is salted over several tasks.
    """

    excluded_status: str = "cancelled"
    quantity_max: int = 100
    outlier_k: float = 3.0
    broadcast_max_rows: int = 1_000_000
    hot_key_share: float = 0.01
    rows_per_salt: int = 2_000_000
    default_watermark: dt.datetime = field(default=DEFAULT_WATERMARK)
