"""Refresh jobs: land, build, check and store the warehouse layers.

A layer is written to a folder of this run, checked there, and published as
one unit, so a failing check or a stop leaves the stored layer (and every later
one) as it was.  Reruns replace; nothing appends.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import quality, reports
from .warehouse import StoredGold, Warehouse
from ..functions import packed_keys
from ..schemas import BRONZE_COLUMNS, GOLD_SCHEMAS, SILVER_SCHEMAS, bronze_schema
from ..sources.csv import is_directory, land_table, path_exists, run_timestamp
from ..sources.store import LayerStore

log = logging.getLogger(__name__)

class CheckFailed(RuntimeError):
    """A layer check found violations; the layer was not stored."""

    def __init__(self, layer: str, check: str, sample: list):
        super().__init__(f"{layer} layer failed {check}: {sample}")
        self.layer, self.check, self.sample = layer, check, sample


def _fail_on_rows(layer: str, check: str, rows: DataFrame) -> None:
    sample = rows.limit(20).collect()
    if sample:
        raise CheckFailed(layer, check, [r.asDict() for r in sample])


def _store_layer(store: LayerStore, layer: str, tables: dict[str, DataFrame], schemas: dict, checks) -> dict[str, int]:
    """Writes the tables to a folder of this run, checks them there and publishes them together."""
    run = f"run-{uuid.uuid4().hex}"
    folder = LayerStore(store.spark, f"{store.root}/{layer}")
    try:
        for name, df in tables.items():
            folder.overwrite(run, name, df)
        stored = {name: folder.scan(run, name, schemas.get(name, df.schema)) for name, df in tables.items()}
        for check, rows in checks(stored):
            _fail_on_rows(layer, check, rows)
        counts = {name: stored[name].count() for name in schemas}
        store.publish(layer, run)
        return counts
    except BaseException:
        store.remove_own(f"{store.root}/{layer}/{run}")
        raise


def ingest_csv_directory(
    spark: SparkSession, csv_dir: str, store: LayerStore, loaded_at: datetime | None = None, multi_line: bool = True
) -> dict[str, int]:
    """Land `<table>.csv` for each of the five tables into bronze; returns stored row counts.

    A missing file is skipped with a warning and leaves its table empty; a
    missing directory is an error.  Text wider than its column fails the
    layer before anything is stored.  Files without line breaks in cells can
    be read in parallel with `multi_line=False`.
    """
    if not is_directory(spark, csv_dir):
        raise FileNotFoundError(f"{csv_dir} is not a folder of CSV files")
    loaded_at = loaded_at or run_timestamp()
    tables = {}
    for table, columns in BRONZE_COLUMNS.items():
        path = f"{csv_dir.rstrip('/')}/{table}.csv"
        if path_exists(spark, path):
            tables[table] = land_table(spark, path, columns, loaded_at, multi_line)
        else:
            log.warning("no %s.csv in %s: bronze %s stays empty", table, csv_dir, table)
            tables[table] = spark.createDataFrame([], bronze_schema(table))
    schemas = {t: bronze_schema(t) for t in BRONZE_COLUMNS}

    def checks(staged):
        yield "check_value_bounds", quality.check_value_bounds(staged).where(F.col("problem") == "too_long")

    return _store_layer(store, "bronze", tables, schemas, checks)


def ingest_table(spark: SparkSession, path: str, table: str, store: LayerStore, loaded_at: datetime | None = None) -> DataFrame:
    """Land one table from a CSV file or a folder of part files and return it as stored; other bronze tables stay as they are."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    landed = land_table(spark, path, BRONZE_COLUMNS[table], loaded_at or run_timestamp())
    store.replace("bronze", table, landed)
    return store.scan("bronze", table, bronze_schema(table))


def read_bronze(store: LayerStore) -> dict[str, DataFrame]:
    return {t: store.scan("bronze", t, bronze_schema(t)) for t in BRONZE_COLUMNS}


def read_silver(store: LayerStore) -> dict[str, DataFrame]:
    return {t: store.scan("silver", t, s) for t, s in SILVER_SCHEMAS.items()}


def read_gold(store: LayerStore) -> dict[str, DataFrame]:
    return {t: store.scan("gold", t, s) for t, s in GOLD_SCHEMAS.items()}


def refresh_silver(bronze: dict[str, DataFrame], store: LayerStore) -> dict[str, int]:
    """Build, check (keys, references, NOT NULL, value bounds) and store the five silver tables, and the rows they leave out as `rejects`, as one unit."""
    wh = Warehouse(bronze)
    tables = wh.silver() | {"rejects": quality.silver_rejects(bronze)}

    def checks(staged):
        staged = {name: packed_keys(staged[name]) for name in SILVER_SCHEMAS}
        yield "check_unique_keys", quality.check_unique_keys(staged, None)
        yield "check_foreign_keys", quality.check_foreign_keys(staged, None)
        yield "check_not_null", quality.check_not_null(staged, None)
        yield "check_value_bounds", quality.check_value_bounds(bronze)

    return _store_layer(store, "silver", tables, SILVER_SCHEMAS, checks)


def refresh_gold(silver: dict[str, DataFrame], store: LayerStore) -> dict[str, int]:
    """Build, check (keys, references, NOT NULL, value bounds) and store the four dimensions and the fact as one unit."""
    wh = Warehouse(silver=silver)
    tables = wh.gold()

    def checks(staged):
        staged = {name: packed_keys(df) for name, df in staged.items()}
        yield "check_unique_keys", quality.check_unique_keys(None, staged)
        yield "check_foreign_keys", quality.check_foreign_keys(None, staged)
        yield "check_not_null", quality.check_not_null(None, staged)
        yield "check_value_bounds", quality.check_measures(staged)

    return _store_layer(store, "gold", tables, GOLD_SCHEMAS, checks)


def report_tables(gold: StoredGold) -> dict[str, DataFrame]:
    return {
        "regional_top_products": reports.regional_top_products(gold.fact_sales, gold.dim_product, gold.dim_store),
        "customer_segments": reports.customer_segments(gold.fact_sales, gold.dim_customer),
        "product_affinity": reports.product_affinity(gold.fact_sales, gold.dim_product),
        "retention_rate": reports.retention_rate(gold.fact_sales, gold.dim_date),
    }


def refresh_reports(store: LayerStore) -> dict[str, int]:
    """Compute the four dashboard reports from stored gold and store them for the dashboard."""
    gold = StoredGold({name: packed_keys(df) for name, df in read_gold(store).items()})
    counts = {}
    for name, df in report_tables(gold).items():
        store.overwrite("reports", name, df)
        counts[name] = store.spark.read.parquet(store.path("reports", name)).count()
    return counts


def full_refresh(spark: SparkSession, csv_dir: str, store: LayerStore) -> list[tuple[str, str, int]]:
    """Rebuild bronze, silver and gold from a CSV directory; a failing layer keeps earlier ones."""
    out = [("bronze", t, n) for t, n in ingest_csv_directory(spark, csv_dir, store).items()]
    out += [("silver", t, n) for t, n in refresh_silver(read_bronze(store), store).items()]
    out += [("gold", t, n) for t, n in refresh_gold(read_silver(store), store).items()]
    return out
