"""Writers for target tables, CSV exports, JSON reports and the run ledger.

Target tables are Parquet folders addressed by path, or tables of a database
(jdbc.DatabaseTable). Every writer runs on the executors; nothing is gathered on
the driver.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import materialize

# CSV options that keep text exactly: quotes are doubled inside quoted fields
# (not backslash-escaped), surrounding spaces are kept, and fields may hold
# line breaks.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def replace_table(df: DataFrame, table) -> None:
    """Replace a table, given by path or as a DatabaseTable, with df's rows."""
    if isinstance(table, str):
        df.write.mode("overwrite").parquet(table)
    else:
        table.replace(df)


def append_batch(df: DataFrame, table, key: str) -> None:
    """Add a batch, whose rows agree in column `key`, to a table; an earlier load of the same batch is replaced."""
    if isinstance(table, str):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(key)
            .parquet(table)
        )
    else:
        table.append_batch(df, key)


def read_target(spark: SparkSession, table) -> DataFrame:
    return spark.read.parquet(table) if isinstance(table, str) else table.read(spark)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def append_by_name(df: DataFrame, path: str) -> None:
    """Append df to the table at `path` by column name, creating it if absent.

    Columns the target has and df lacks are written as null; a column df has
    and the target lacks is an error (the target's layout never changes).
    """
    spark = df.sparkSession
    if not table_exists(spark, path):
        df.write.mode("append").parquet(path)
        return
    target = spark.read.parquet(path)
    extra = [c for c in df.columns if c not in target.columns]
    if extra:
        raise ValueError(f"columns not in the target table: {', '.join(extra)}")
    aligned = target.limit(0).unionByName(df, allowMissingColumns=True)
    aligned.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str, sort_by: list[str], single_file: bool = True) -> None:
    """Overwrite a CSV export with a header, rows sorted by `sort_by`.

    single_file=True writes exactly one part file. The rows are range-sorted
    in parallel and stored in the shared checkpoint folder, so the one writing
    task only streams the already ordered partitions, one after another,
    without sorting anything itself. single_file=False keeps the sorted parts
    in parallel (part order is row order), for exports too large for one
    writer.
    """
    ordered = df.orderBy(*sort_by)
    if single_file:
        ordered = materialize(ordered).coalesce(1)
    ordered.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Reading back: an unquoted empty field is null and a quoted "" is an empty
# string. No text value is read as null (the null marker is a NUL character).
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV export back with the given schema, nulls and empty strings kept apart."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_json_document(df: DataFrame, path: str) -> None:
    """Overwrite a one-row report as one JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_json_document(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)
