"""Reading landed (bronze) tables that are already stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import BRONZE_COLUMNS

# File name prefix of stored landed tables: `stg_<table>.parquet`.
LANDED_PREFIX = "stg_"


def landed_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{LANDED_PREFIX}{table}.parquet"


def read_landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One landed table: `id`, its data columns as text, `loaded_at`."""
    return spark.read.parquet(landed_path(root, table))


def read_all_landed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_landed(spark, root, t) for t in BRONZE_COLUMNS}
