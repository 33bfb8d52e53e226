"""Where jobs keep intermediate and stored tables.

The cluster names one shared folder in `spark.checkpoint.dir`; jobs read it
from the session and never invent a machine-local folder.  Stored layer
tables go under `salesmart.warehouse.dir` when the session sets it, else
under the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "salesmart.warehouse.dir"
COMPRESSION = "zstd"  # of stored tables; UUID keys as text shrink to about half, which the default codec leaves as they are


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by `spark.checkpoint.dir`.

    A session that names none falls back to a folder under its SQL
    warehouse (`spark.sql.warehouse.dir`), the other location a cluster
    configures for shared tables.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/salesmart-shared"
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the stored bronze, silver, gold and report tables."""
    path = spark.conf.get(WAREHOUSE_CONF, None)
    return path.rstrip("/") if path else f"{shared_dir(spark)}/salesmart-warehouse"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/salesmart-scratch/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of `df` by writing it as a Parquet table in the shared folder and reading it back.

    Use it where later steps read the same rows twice and need them to be
    identical (such as positions derived from partition ids), or where a
    small input must stop the optimizer from pushing work into its scan.
    The table is written once, columnar and compressed, and survives the
    loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "materialized")
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
