"""Streaming order lines: first arrival per line key, across batches and a restart.

All lines are made up for the test.
"""

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import types as T

from salesmart.streaming import order_lines

NS = uuid.UUID("550e8400-e29b-41d4-a716-446655440000")

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("item", T.StringType()), T.StructField("order", T.StringType()),
    T.StructField("product", T.StringType()), T.StructField("qty", T.StringType()), T.StructField("price", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

AT = dt.datetime(2025, 1, 6, 2, 0, 0)

# Arrival batches in load order: line 1 twice in one batch, a later correction of line 2,
# a line without an id, a line with an NA quantity and an unknown product.
BATCHES = [
    [(1, "1", "100", "Desk Lamp", "2", "10", AT), (2, "1.0", "100", "Desk Lamp", "9", "99", AT),
     (3, "2", "100", "lamp desk", "1", "$5", AT)],
    [(4, " 2 ", "100", "Desk Lamp", "7", "7", AT), (5, None, "100", "Desk Lamp", "1", "1", AT),
     (6, "3", "101", "Mystery", "NA", "3", AT)],
    [(7, "4", "101", "DESK  LAMP", "-1", "2.5", AT), (8, "3", "101", "Desk Lamp", "5", "5", AT)],
]


def test_first_arrivals_once_across_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "silver"), str(tmp_path / "ckpt")
    products = spark.createDataFrame(
        [(str(uuid.uuid5(NS, "p1")), "Desk Lamp", "Home", Decimal("1.00"))],
        "product_id string, title string, category string, cost decimal(10,2)",
    )
    stores = spark.createDataFrame([(str(uuid.uuid5(NS, "s1")), "Lamp Shop North", "Town", "North")],
                                   "store_id string, title string, city string, region string")
    orders = spark.createDataFrame(
        [(str(uuid.uuid5(NS, o)), None, None, str(uuid.uuid5(NS, "s1")), None, "completed") for o in ("100", "101")],
        "order_id string, customer_id string, customer_name string, store_id string, order_date date, status string",
    )
    revenue = order_lines.revenue_options(orders, stores, str(tmp_path / "revenue"))
    for run in ([0, 1], [2]):
        for b in run:
            spark.createDataFrame(BATCHES[b], SCHEMA).coalesce(1).write.mode("append").parquet(src)
        order_lines.refine_order_lines(
            order_lines.read_line_files(spark, src, SCHEMA), products, out, ckpt, revenue=revenue
        )

    got = {r.item_id: (r.quantity, r.unit_price, r.product_id) for r in order_lines.read_refined(spark, out).collect()}
    lamp = str(uuid.uuid5(NS, "p1"))
    assert got == {
        str(uuid.uuid5(NS, "1")): (2, Decimal("10.00"), lamp),
        str(uuid.uuid5(NS, "2")): (1, Decimal("5.00"), lamp),
        str(uuid.uuid5(NS, "3")): (1, Decimal("3.00"), None),
        str(uuid.uuid5(NS, "4")): (-1, Decimal("2.50"), lamp),
    }
    totals = [tuple(r) for r in order_lines.read_regional_revenue(spark, str(tmp_path / "revenue")).collect()]
    assert totals == [("North", "Desk Lamp", Decimal("22.50"))]


def test_line_keys_are_kept_on_disk(spark, tmp_path):
    """The state of a query is stored with RocksDB, and the session keeps its own settings."""
    lines, ckpt = str(tmp_path / "in"), tmp_path / "ckpt"
    spark.createDataFrame(BATCHES[0], SCHEMA).coalesce(1).write.parquet(lines)
    products = spark.createDataFrame([], "product_id string, title string, category string, cost decimal(10,2)")
    order_lines.refine_order_lines(order_lines.read_line_files(spark, lines, SCHEMA), products, str(tmp_path / "out"), str(ckpt))
    assert "RocksDBStateStoreProvider" in (ckpt / "offsets" / "0").read_text()
    assert not spark.conf.get(order_lines.STATE_PROVIDER, "")
