"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import run_folder

BROADCAST_IDS = 2_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df once to the session's shared checkpoint folder and read it back.

    Later steps start from the written files, so neither an expensive plan nor
    a lost executor makes Spark compute them again. The files' size also tells
    Spark whether a join may broadcast them.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def matching(rows: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """The rows whose `column` occurs in ids (with how="left_anti": does not). ids has distinct values.

    Up to BROADCAST_IDS of them (16 bytes each) go to every executor, so that
    long texts are not shuffled for a few matches. More are joined by shuffle.
    """
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, column, how)
