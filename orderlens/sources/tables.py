"""Reading the raw shop tables.

`load_tables` returns a `ShopTables` bundle of lazy DataFrames, one per raw
table. Nothing is read until an action runs, so Catalyst prunes each scan to
the columns a query uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.joins import find_hot_keys
from orderlens.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of one raw table under a data folder (one Parquet file or folder each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Month partition column of stored order copies (first day of order_date's month).
ORDER_MONTH = "order_month"


def _unchanged(name: str, stored: T.DataType, declared: T.DataType) -> Column:
    """The column in its declared type, null where the cast would change the value."""
    column, cast = F.col(name), F.col(name).try_cast(declared)
    if isinstance(stored, T.StringType):
        if not isinstance(declared, T.NumericType):
            return cast
        return F.when(cast.try_cast("double") == column.try_cast("double"), cast)
    return F.when(cast.try_cast(stored) == column, cast)


def conform(df: DataFrame, schema: T.StructType, keep: tuple = ()) -> DataFrame:
    """Select the declared columns in declared order with declared types.

    Extra columns are dropped (except those named in keep that exist) and
    order does not matter; a missing declared column raises. A value that its
    declared type cannot hold unchanged (3.7 as an integer, 9.999 as a price)
    becomes null instead of failing the job or being rounded. Columns already of the declared type are passed through
    untouched, so filters still reach the scan.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing declared column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if present[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(_unchanged(f.name, present[f.name], f.dataType).alias(f.name))
    cols += [F.col(c) for c in keep if c in present]
    return df.select(*cols)


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table, conformed to its declared schema."""
    keep = (ORDER_MONTH,) if name == "shop_orders" else ()
    return conform(spark.read.parquet(table_path(base_dir, name)), schemas.RAW_TABLES[name], keep)


@dataclass
class ShopTables:
    """The four raw shop tables as lazy DataFrames.

    Row counts of the lookup tables are measured once per bundle, on first
    use, to decide whether a join may broadcast them.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame
    _row_counts: dict = field(default_factory=dict, repr=False)
    _hot_keys: dict = field(default_factory=dict, repr=False)

    def row_count(self, name: str) -> int:
        """Rows of one table; the lookup tables are counted together in one job."""
        if name not in self._row_counts:
            wanted = [n for n in (name, "products", "orders", "customers") if n not in self._row_counts]
            wanted = list(dict.fromkeys(wanted))
            parts = [
                getattr(self, n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("t"), "n")
                for n in wanted
            ]
            union = parts[0]
            for part in parts[1:]:
                union = union.unionByName(part)
            for row in union.collect():
                self._row_counts[row["t"]] = row["n"]
        return self._row_counts[name]

    def hot_keys(self, name: str, column: str, share: float) -> dict:
        """Values of `column` holding at least `share` of the rows of table `name`.

        Estimated once per bundle from a seeded sample (see joins.find_hot_keys).
        The estimate only steers salting, never a result.
        """
        key = (name, column, share)
        if key not in self._hot_keys:
            self._hot_keys[key] = find_hot_keys(getattr(self, name), column, share)
        return self._hot_keys[key]

    def with_orders(self, orders: DataFrame, subset: bool = False) -> "ShopTables":
        """The same bundle with another order table (an increment, a batch).

        subset=True says the new table holds only rows of the current one (a
        filter), so the current row count stays valid as an upper bound for
        the broadcast decision.
        """
        kept = {k: v for k, v in self._row_counts.items() if subset or k != "orders"}
        hot = {k: v for k, v in self._hot_keys.items() if k[0] != "orders"}
        return ShopTables(self.customers, self.products, orders, self.items, kept, hot)

    def as_views(self) -> dict[str, DataFrame]:
        """Tables under the names a job spec's SQL sources use."""
        return {
            "customers": self.customers,
            "products": self.products,
            "orders": self.orders,
            "order_items": self.items,
        }


def load_tables(spark: SparkSession, base_dir: str) -> ShopTables:
    """Lazy bundle of shop_customers, shop_products, shop_orders, shop_order_items."""
    return ShopTables(
        customers=read_raw(spark, base_dir, "shop_customers"),
        products=read_raw(spark, base_dir, "shop_products"),
        orders=read_raw(spark, base_dir, "shop_orders"),
        items=read_raw(spark, base_dir, "shop_order_items"),
    )


def scan_query(spark: SparkSession, tables: ShopTables, query: str) -> DataFrame:
    """A named source defined by SQL over the raw tables.

    The tables are registered as temporary views named customers, products,
    orders and order_items, the names the job spec's queries use.
    """
    for name, df in tables.as_views().items():
        df.drop(ORDER_MONTH).createOrReplaceTempView(name)
    return spark.sql(query)


def orders_since(orders: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Order rows dated after the watermark; a date counts as midnight of its day.

    The comparison is rewritten as a plain date predicate so it reaches the
    Parquet reader: midnight of date d is after W exactly when d is later
    than W's own day, so date > W  <=>  date >= W's day + 1. Null dates
    never qualify.
    """
    first_day = watermark.date() + dt.timedelta(days=1)
    since = orders.where(F.col("order_date") >= F.lit(first_day))
    if ORDER_MONTH in orders.columns:
        # Stored copies are partitioned by month: prune whole months too.
        since = since.where(F.col(ORDER_MONTH) >= F.lit(first_day.replace(day=1)))
    return since


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or an empty one with the schema when it does not exist."""
    try:
        return conform(spark.read.parquet(path), schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return spark.createDataFrame([], schema)
        raise
