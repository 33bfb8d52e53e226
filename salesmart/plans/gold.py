"""Gold layer: the sales star schema.

Four dimensions (date, customer, product, store) and one fact with a row per
silver order line, its dimension keys and its revenue, cost and margin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import calendar_columns, date_key
from ..operators.lookup import balanced_join


def calendar_spine(orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Every day from the earliest to the latest non-NULL date, inclusive; no rows when there is none.

    The global min/max is a partial aggregate down to one row; the spine is
    bounded by the calendar range, not by the data volume.
    """
    bounds = orders.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).where(F.col("lo").isNotNull())
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))


def with_calendar(dates: DataFrame, date_col: str = "full_date") -> DataFrame:
    cols = calendar_columns(date_col)
    return dates.select(F.col(date_col), *[c.alias(n) for n, c in cols.items()])


def dim_date(orders: DataFrame) -> DataFrame:
    spine = calendar_spine(orders)
    cal = with_calendar(spine)
    return cal.select(date_key("full_date").alias("date_key"), *cal.columns)


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "name", "city", "customer_type", "registration_date")


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("product_id", "title", "category", F.col("cost").cast("decimal(12,2)").alias("cost"))


def dim_store(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "title", "city", "region")


def items_with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line with order date, customer and store of its order (left join on order_id).

    A line of an unknown order keeps NULLs; an order id repeated by fan-out
    repeats the line.  Lines without an order id are spread, not sent to the
    partition of the NULL hash; by their measures, as reports seldom need the line id.  Orders are small baskets, so no order id is
    looked for that would need salting; adaptive skew splitting covers a freak.
    """
    parents = orders.select("order_id", "order_date", "customer_id", "store_id")
    return balanced_join(items, parents, ["order_id"], "left", spread_by=["product_id", "quantity", "unit_price"])


def items_with_cost(items: DataFrame, products: DataFrame, hot_products: DataFrame | None = None) -> DataFrame:
    """Each line with its product's unit cost and category (left join on product_id).

    Lines whose title lookup has just brought both along are complete.
    """
    if {"unit_cost", "category"} <= set(items.columns):
        return items
    costs = products.select("product_id", F.col("cost").alias("unit_cost"), "category")
    return balanced_join(items, costs, ["product_id"], "left", spread_by=["item_id"], hot=hot_products)


def line_measures(quantity: str, unit_price: str, unit_cost: str) -> dict[str, F.Column]:
    """revenue = quantity x unit price, cost = quantity x unit cost, margin = revenue - cost, as decimal(15,2)."""
    revenue = (F.col(quantity) * F.col(unit_price)).try_cast("decimal(15,2)")
    cost = (F.col(quantity) * F.col(unit_cost)).try_cast("decimal(15,2)")
    return {"revenue": revenue, "cost": cost, "margin": (revenue - cost).try_cast("decimal(15,2)")}


def fact_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, hot_products: DataFrame | None = None
) -> DataFrame:
    lines = items_with_cost(items_with_orders(items, orders), products, hot_products)
    m = line_measures("quantity", "unit_price", "unit_cost")
    return lines.select(
        "item_id",
        "order_id",
        date_key("order_date").alias("date_key"),
        "customer_id",
        "store_id",
        "product_id",
        "quantity",
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        m["revenue"].alias("revenue"),
        m["cost"].alias("cost"),
        m["margin"].alias("margin"),
    )
