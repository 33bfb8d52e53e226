"""Master data and orders over time: versions, corrections, and sales as they were at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import packed_keys, strip, text_keys
from ..operators.asof import version_as_of
from ..workspace import materialize
from .silver import typed_customers, typed_order_items, with_key

CUSTOMER_VALUES = ("name", "city", "registration_date", "customer_type")
STRETCH = 100_000


def changes(rows: DataFrame, key: str, values: tuple[str, ...], order: str = "id") -> DataFrame:
    """Rows whose values differ from those of the key's row before; the first row of a key counts as a change.

    Rows that repeat their neighbour are dropped within stretches of load order
    first, so that a key loaded very often does not meet in one task as a whole.
    """
    state = F.struct(*values)

    def thinned(df: DataFrame, *group: str | Column) -> DataFrame:
        before = F.lag(state).over(Window.partitionBy(*group).orderBy(order))
        return df.withColumn("_same", state.eqNullSafe(before)).where(~F.col("_same")).drop("_same")

    return thinned(thinned(rows, key, F.floor(F.col(order) / STRETCH)), key)


def customer_history(stg_customers: DataFrame) -> DataFrame:
    """Every version of each customer's master data with the time in which it was the latest one loaded."""
    versions = changes(typed_customers(stg_customers, ("id", "loaded_at")), "customer_id", CUSTOMER_VALUES)
    in_order = Window.partitionBy("customer_id").orderBy("id")
    numbered = versions.select(
        "customer_id", F.row_number().over(in_order).alias("version"), *CUSTOMER_VALUES,
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to"),
        F.lead("id").over(in_order).isNull().alias("is_current"),
    )
    return numbered


def order_arrivals(stg_orders: DataFrame, packed: bool = False) -> DataFrame:
    """When the first row of each order was loaded."""
    keyed = with_key(stg_orders, "orders", "order_id", ("id", "loaded_at"), packed)
    return keyed.groupBy("order_id").agg(F.min_by("loaded_at", "id").alias("arrived"))


def sales_by_customer_version(history: DataFrame, fact: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Orders, units and revenue of each customer version: the latest one loaded when the order arrived, else the first.

    Dated orders are stored, as finding their versions reads them twice.
    """
    history, fact = packed_keys(history), packed_keys(fact)
    orders = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    arrived = materialize(orders.join(order_arrivals(stg_orders, packed=True), "order_id", "left").drop("order_id"))
    dated = version_as_of(arrived, history, "customer_id", "arrived", "valid_from", "version")
    sales = dated.groupBy("customer_id", F.coalesce("version", F.lit(1)).alias("version")).agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(25,2)").alias("revenue")
    )
    named = sales.join(history.select("customer_id", "version", "city", "customer_type"), ["customer_id", "version"])
    return text_keys(named.select("customer_id", "version", "city", "customer_type", "orders", "units", "revenue"))


def late_corrections(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """How orders moved from their first loaded status to the latest, and what their lines were worth before and after.

    One aggregate finds the first and the latest row of every key; lines are
    summed up for each order before they meet their orders.
    """
    row = F.struct("id", F.lower(strip("status")).alias("status"))
    orders = with_key(stg_orders, "orders", "order_id").groupBy("order_id").agg(F.min(row).alias("first"), F.max(row).alias("last"))

    amount = F.struct("id", "order_id", (F.col("quantity") * F.col("unit_price")).cast("decimal(25,2)").alias("revenue"))
    lines = typed_order_items(stg_order_items).groupBy("item_id").agg(F.min(amount).alias("first"), F.max(amount).alias("last"))
    states = F.array(*[F.struct(F.lit(name).alias("state"), F.col(f"{name}.order_id"), F.col(f"{name}.revenue")) for name in ("first", "last")])
    worth = lines.select(F.inline(states)).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        *[F.sum(F.when(F.col("state") == state, F.col("revenue"))).alias(name) for state, name in (("first", "reported"), ("last", "restated"))]
    )
    return orders.join(worth, "order_id", "left").groupBy(
        F.col("first.status").alias("reported_status"), F.col("last.status").alias("latest_status")
    ).agg(
        F.count("*").alias("orders"),
        F.sum("reported").cast("decimal(25,2)").alias("reported_revenue"),
        F.sum("restated").cast("decimal(25,2)").alias("restated_revenue"),
    )
