"""Keying and keep-first deduplication of landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is present.

    Pass the source cell rather than a derived key where the key is NULL
    exactly when the cell is missing: the test then costs nothing, and the
    optimizer has no derived expression to push into the scan.
    """
    return df.where(F.col(f"`{key}`").isNotNull())


def keep_first(df: DataFrame, key: str, order: str = "id", hot: bool = True) -> DataFrame:
    """The earliest loaded row per key, even when a later copy is more complete.

    `row_number() == 1` lets Spark plan a partial per-group limit before the
    shuffle (WindowGroupLimit), so a key repeated many times costs one row per
    map task on the wire.  `dropDuplicates` is not used: its survivor is
    arbitrary.

    That limit sorts all rows of a map task, which spills where tasks are large.
    Where no key is `hot`, it would hardly drop a row, so rows are dealt by key
    first and only sorted in the parts.
    """
    if not hot:
        df = df.repartition(key)
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col(order).asc()))
    return df.withColumn("_first", rank).where(F.col("_first") == 1).drop("_first")
