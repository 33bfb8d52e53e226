"""Continuous landing and refinement of order lines with Structured Streaming.

Every query keeps its progress in a durable checkpoint, so a stop and
restart resumes exactly after the last committed micro-batch:

1. `land_order_lines` appends landed line files to the bronze table (file
   sink: exactly once).
2. `refine_order_lines` types and keys arriving lines and keeps, per line
   key, its first arrival.  That rule is Spark's own streaming aggregation,
   held in the state store with one row per line key: the earliest loaded
   row (`min` of a struct led by the load order) and the first and last
   micro-batch time in which the key was seen.  A key is new in a batch
   exactly when both times are that batch's, so each line key is emitted
   once, and a later copy never replaces it.  New lines are resolved to
   silver products and written to a folder of that batch id, which a
   replayed batch (same id, same logged batch time) overwrites.
3. With revenue options, the same batch also advances a snapshot of revenue
   per store region and product title: snapshot n is snapshot n-1 plus the
   batch's new lines, written to a folder of batch n.
4. With fact options, the batch's new lines are joined to static orders and
   products, and its sales facts are written to a folder of batch n.

Static tables are read in every batch, so pass stored ones, best with packed keys.
The state store keeps line keys on disk (RocksDB) with a bounded memory, unless the
session names another provider.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import match_key, na_to_null, packed_keys, text_keys, with_money, with_quantity, with_surrogate_key
from ..operators.lookup import balanced_join
from ..plans.gold import fact_sales
from ..schemas import BRONZE_COLUMNS, GOLD_SCHEMAS, SILVER_SCHEMAS
from ..sources.csv import _hadoop_path, path_exists
from ..workspace import COMPRESSION

LINE_COLUMNS = BRONZE_COLUMNS["order_items"]
BATCH = "batch_id"


def read_line_files(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Landed line files (Parquet, with the load order `id`) as a stream, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk; the session's settings are put back at the end."""
    if spark.conf.get(STATE_PROVIDER, ""):
        yield
        return
    before = {name: spark.conf.get(name, "") for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)


def _run(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    with state_on_disk(spark):
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def land_order_lines(
    lines: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append arriving lines to the bronze table, text kept, empty cells and NA tokens NULL."""
    landed = lines.select(F.col("id").cast("bigint").alias("id"), *[na_to_null(c).alias(c) for c in LINE_COLUMNS])
    writer = landed.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", bronze_path)
    return _run(lines.sparkSession, writer.outputMode("append"), available_now)


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Per line key: its earliest loaded row so far and the first and last batch times it was seen.

    All of it is state, so keys are packed and what follows from the product text is left out.
    """
    present = lines.select("id", *[na_to_null(c).alias(c) for c in LINE_COLUMNS]).where(F.col("item").isNotNull())
    keyed = with_surrogate_key(with_surrogate_key(present, "item", "item_id", packed=True), "order", "order_id", packed=True)
    typed = with_money(with_quantity(keyed, "qty", "quantity"), "price", "unit_price")
    # In a stream, current_timestamp() is the micro-batch time, logged with the batch for replays.
    stamped = typed.withColumn("_batch_time", F.current_timestamp())
    row = F.struct(
        F.col("id").cast("bigint").alias("id"), "order_id", F.col("product").alias("product_title"), "quantity", "unit_price",
    )
    return stamped.groupBy("item_id").agg(
        F.min(row).alias("r"), F.min("_batch_time").alias("_first_seen"), F.max("_batch_time").alias("_last_seen")
    ).select("item_id", "r.*", "_first_seen", "_last_seen")


def resolve_products(first: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with every silver product whose title matches its product text (k matches, k rows)."""
    titles = products.select(match_key("title").alias("match_key"), "product_id")
    probe = first.withColumn("match_key", match_key("product_title"))
    resolved = balanced_join(probe, titles, ["match_key"], "left", spread_by=["item_id"])
    return resolved.select("id", "item_id", "order_id", "product_id", "product_title", "quantity", "unit_price")


REVENUE_SCHEMA = T.StructType([
    T.StructField("store_region", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("total_revenue", T.DecimalType(25, 2)),
])


def revenue_delta(refined: DataFrame, orders: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Exact revenue per (store region, product title) of refined lines with a resolved product and store."""
    revenue = (F.col("quantity") * F.col("unit_price")).try_cast("decimal(15,2)")
    lines = refined.where(F.col("product_id").isNotNull()).select("order_id", "product_id", revenue.alias("revenue"))
    return (
        lines.join(orders.select("order_id", "store_id").where(F.col("store_id").isNotNull()), "order_id")
        .join(stores.select("store_id", F.col("region").alias("store_region")), "store_id")
        .join(products.select("product_id", F.col("title").alias("product_name")), "product_id")
        .groupBy("store_region", "product_name")
        .agg(F.sum("revenue").cast("decimal(25,2)").alias("total_revenue"))
    )


def _batches(spark: SparkSession, path: str) -> list[int]:
    if not path_exists(spark, path):
        return []
    p, fs = _hadoop_path(spark, path)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH}="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _snapshot_before(spark: SparkSession, path: str, batch_id: int) -> str | None:
    earlier = [b for b in _batches(spark, path) if b < batch_id]
    return f"{path}/{BATCH}={earlier[-1]}" if earlier else None


def revenue_options(orders: DataFrame, stores: DataFrame, path: str) -> dict:
    """Static orders and stores, and the folder of revenue snapshots, for `refine_order_lines`."""
    return {"path": path, "orders": orders, "stores": stores}


def fact_options(orders: DataFrame, path: str) -> dict:
    """Static silver orders, and the folder of sales facts, for `refine_order_lines`."""
    return {"path": path, "orders": orders}


def refine_order_lines(
    lines: DataFrame,
    products: DataFrame,
    silver_path: str,
    checkpoint: str,
    available_now: bool = True,
    revenue: dict | None = None,
    facts: dict | None = None,
) -> StreamingQuery:
    """Emit each line key's first arrival once, resolved to products, into a folder per batch id."""
    spark, products = lines.sparkSession, packed_keys(products)
    tables = lambda options: {name: packed_keys(table) for name, table in options.items() if name != "path"}

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        new = changed.where(F.col("_first_seen") == F.col("_last_seen")).drop("_first_seen", "_last_seen")
        batch_path = f"{silver_path}/{BATCH}={batch_id}"
        text_keys(resolve_products(new, products)).write.mode("overwrite").parquet(batch_path, compression=COMPRESSION)
        refined = packed_keys(spark.read.schema(REFINED_SCHEMA).parquet(batch_path))
        if facts:
            sales = text_keys(fact_sales(refined, products=products, **tables(facts)))
            sales.write.mode("overwrite").parquet(f"{facts['path']}/{BATCH}={batch_id}", compression=COMPRESSION)
        if revenue:
            delta = revenue_delta(refined, products=products, **tables(revenue))
            previous = _snapshot_before(spark, revenue["path"], batch_id)
            if previous is not None:
                delta = spark.read.schema(REVENUE_SCHEMA).parquet(previous).unionByName(delta)
            totals = delta.groupBy("store_region", "product_name").agg(
                F.sum("total_revenue").cast("decimal(25,2)").alias("total_revenue")
            )
            totals.write.mode("overwrite").parquet(f"{revenue['path']}/{BATCH}={batch_id}")

    writer = (
        first_arrivals(lines).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    )
    return _run(spark, writer, available_now)


REFINED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)] + list(SILVER_SCHEMAS["order_items"].fields)
)


def read_refined(spark: SparkSession, silver_path: str) -> DataFrame:
    """The refined lines written so far (one emission per line key)."""
    rows = spark.read.schema(REFINED_SCHEMA).parquet(silver_path)
    return rows.select(*[f.name for f in SILVER_SCHEMAS["order_items"].fields])


def read_regional_revenue(spark: SparkSession, revenue_path: str) -> DataFrame:
    """The latest regional revenue snapshot (empty before the first batch)."""
    batches = _batches(spark, revenue_path)
    if not batches:
        return spark.createDataFrame([], REVENUE_SCHEMA)
    return spark.read.schema(REVENUE_SCHEMA).parquet(f"{revenue_path}/{BATCH}={batches[-1]}")


def read_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    """The sales facts written so far."""
    schema = GOLD_SCHEMAS["fact_sales"]
    if not _batches(spark, facts_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(facts_path).select(schema.names)
