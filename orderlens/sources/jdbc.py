"""Database tables as sources and targets, through Spark's JDBC data source.

Reads are split into parallel range queries on a numeric key column when the
caller gives its bounds, so a large table is read by many tasks instead of
one connection. Loads go to a staging table first and reach the target in one
transaction, so a reader never sees half a load and a retry adds no copy. The
connection details always come from the caller.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources import schemas
from orderlens.sources.tables import ShopTables, conform


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of a numeric key, asked of the database (one row)."""
    quoted = f'"{column}"'
    query = f'(SELECT MIN({quoted}) AS "lo", MAX({quoted}) AS "hi" FROM {table}) bounds'
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int = 1,
    bounds: tuple[int, int] | None = None,
    push_down: bool = True,
) -> DataFrame:
    """A whole database table; split into num_partitions range reads on partition_column.

    push_down=False keeps filters in Spark, for databases that cannot compare
    the text types Spark created (large-object columns).
    """
    properties = dict(properties or {})
    if not push_down:
        properties["pushDownPredicate"] = "false"
    if partition_column and num_partitions > 1:
        lo, hi = bounds or key_bounds(spark, url, table, partition_column, properties)
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
            numPartitions=num_partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)


def _lower_names(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])


def _since(names: dict, watermark: dt.datetime) -> dict:
    """Subqueries for the orders dated after the watermark and for their lines, run by the database."""
    new = f"order_date >= DATE '{watermark.date() + dt.timedelta(days=1)}'"
    orders, items = names["shop_orders"], names["shop_order_items"]
    return names | {
        "shop_orders": f"(SELECT * FROM {orders} WHERE {new}) new_orders",
        "shop_order_items": f"(SELECT * FROM {items} WHERE order_id IN (SELECT order_id FROM {orders} WHERE {new})) new_lines",
    }


def load_database_tables(
    spark: SparkSession,
    url: str,
    properties: dict | None = None,
    names: dict | None = None,
    num_partitions: int = 1,
    push_down: bool = True,
    since: dt.datetime | None = None,
) -> ShopTables:
    """The four shop tables from a database, conformed to their declared layouts.

    names maps shop_customers, shop_products, shop_orders and shop_order_items
    to database table names (same names by default). The large tables are read
    in num_partitions ranges of their id. With since, the database hands out
    only the orders dated after that bookmark and the lines of these orders.
    A source database records no landing time: ingested_at is then null.
    """
    names = {name: name for name in schemas.RAW_TABLES} | (names or {})
    if since is not None:
        names = _since(names, since)

    def read(name: str, key: str, split: bool) -> DataFrame:
        df = _lower_names(read_table(
            spark, url, names[name], properties,
            partition_column=key if split else None,
            num_partitions=num_partitions if split else 1,
            push_down=push_down,
        ))
        if split and "ingested_at" not in df.columns:
            df = df.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
        return conform(df, schemas.RAW_TABLES[name])

    return ShopTables(
        customers=read("shop_customers", "customer_id", False),
        products=read("shop_products", "product_id", False),
        orders=read("shop_orders", "order_id", True),
        items=read("shop_order_items", "item_id", True),
    )


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: dict | None = None,
    column_types: str | None = None,
) -> None:
    """Replace (mode='overwrite') or append to a database table.

    column_types overrides the database column types of a created table, e.g.
    "customer_name VARCHAR(100), city VARCHAR(50)".
    """
    writer = df.write.mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


@dataclass
class DatabaseTable:
    """A database table that jobs can load like a table folder (see sinks.replace_table).

    Spark writes the rows to a staging table over many connections. One
    transaction then changes the target, so either all rows are visible or
    none. A load that breaks off leaves the target as it was; the staging table
    of each load has a name of its own and is dropped by the load that made it.
    """

    url: str
    name: str
    properties: dict = field(default_factory=dict)
    column_types: str | None = None

    def replace(self, df: DataFrame) -> None:
        """The table holds exactly df's rows afterwards."""
        self._load(df, f"DELETE FROM {self.name}")

    def append_batch(self, df: DataFrame, key: str) -> None:
        """Add a batch whose rows all have the same text in column `key`, in place of an earlier load of it."""
        batch = df.select(key).first()
        if batch is not None:
            value = batch[0].replace("'", "''")
            self._load(df, f"DELETE FROM {self.name} WHERE {key} = '{value}'")

    def read(self, spark: SparkSession) -> DataFrame:
        return _lower_names(read_table(spark, self.url, self.name, self.properties))

    def _load(self, df: DataFrame, clear: str) -> None:
        staging, columns = f"{self.name}_{uuid.uuid4().hex[:12]}", ", ".join(df.columns)
        try:
            write_table(df, self.url, staging, properties=self.properties, column_types=self.column_types)
            self._transaction(df.sparkSession, [
                f"CREATE TABLE IF NOT EXISTS {self.name} AS SELECT * FROM {staging} WHERE 1 = 0",
                clear,
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}",
            ])
        finally:
            self._transaction(df.sparkSession, [f"DROP TABLE IF EXISTS {staging}"])

    def _transaction(self, spark: SparkSession, statements: list[str]) -> None:
        """Run statements on one connection of Spark's driver process; all or none take effect."""
        jvm = spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()
        finally:
            connection.close()
