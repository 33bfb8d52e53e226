"""Sales analytics over the star schema: days, orders, stores, categories, cohorts.

Like the dashboard reports, each one aggregates the fact on dimension keys
first and joins dimensions to the reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTAL = "decimal(25,2)"


def _sum(c: str, alias: str | None = None) -> F.Column:
    return F.sum(c).cast(TOTAL).alias(alias or c)


def _lines() -> F.Column:
    return F.count(F.lit(1)).alias("lines")


def daily_sales(fact: DataFrame) -> DataFrame:
    """Orders, lines, units, revenue, cost and margin per sales day (dated lines only)."""
    return (
        fact.where(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            _lines(),
            F.sum("quantity").cast("bigint").alias("units"),
            _sum("revenue"), _sum("cost"), _sum("margin"),
        )
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """Lines, units, revenue and unpriced lines of every order that has lines; lines without order id form one."""
    return (
        fact.groupBy("order_id")
        .agg(
            _lines(),
            F.sum("quantity").cast("bigint").alias("units"),
            _sum("revenue"),
            F.count_if(F.col("revenue").isNull()).alias("unpriced_lines"),
        )
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Number of orders per line count; lines without order id count as one order, so every fact line is counted."""
    per_order = fact.groupBy("order_id").agg(_lines())
    return per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


def revenue_by_order_status(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders, fact lines and revenue per cleaned order status (NULL a group)."""
    statuses = orders.select("order_id", "status").distinct()
    per_status = statuses.groupBy("status").agg(F.count_distinct("order_id").alias("orders"))
    per_order = fact.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue")
    )
    sold = (
        per_order.join(statuses, "order_id")
        .groupBy("status")
        .agg(F.sum("n").cast("bigint").alias("lines"), _sum("revenue"))
    )
    return per_status.join(sold, per_status["status"].eqNullSafe(sold["status"]), "left").select(
        per_status["status"],
        "orders",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        "revenue",
    )


def returns_by_product(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Returned lines, units and value per product title, from lines with negative quantity."""
    per_product = (
        fact.where((F.col("quantity") < 0) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("revenue").alias("r"))
    )
    return (
        per_product.join(dim_product.select("product_id", F.col("title").alias("product_title")), "product_id")
        .groupBy("product_title")
        .agg(
            F.sum("n").cast("bigint").alias("return_lines"),
            F.sum("q").cast("bigint").alias("units"),
            F.sum("r").cast(TOTAL).alias("revenue"),
        )
    )


def margin_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines, revenue, cost and margin per cleaned product category (NULL a group)."""
    per_product = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"), F.sum("margin").alias("margin"),
        )
    )
    return (
        per_product.join(dim_product.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.sum("n").cast("bigint").alias("lines"), _sum("revenue"), _sum("cost"), _sum("margin"))
    )


def revenue_by_store(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Orders, lines and revenue of every store that sold something, with its title and region."""
    per_store = (
        fact.where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.count_distinct("order_id").alias("orders"), _lines(), _sum("revenue"))
    )
    return per_store.join(dim_store.select("store_id", "title", "region"), "store_id").select(
        "store_id", "title", "region", "orders", "lines", "revenue"
    )


def revenue_by_customer_type(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Buying customers, lines and revenue per customer type (NULL a group)."""
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"))
    )
    return (
        per_customer.join(dim_customer.select("customer_id", "customer_type"), "customer_id")
        .groupBy("customer_type")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("n").cast("bigint").alias("lines"),
            F.sum("r").cast(TOTAL).alias("revenue"),
        )
    )


def registrations_by_month(customers: DataFrame) -> DataFrame:
    """Silver customers registered per calendar month (readable dates only)."""
    d = F.col("registration_date")
    return (
        customers.where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def days_to_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from registration to the first dated order, per customer with one."""
    first = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )
    return first.join(customers.select("customer_id", "registration_date"), "customer_id").select(
        "customer_id",
        "registration_date",
        "first_order_date",
        F.datediff("first_order_date", "registration_date").cast("int").alias("days"),
    )


def _dated_by_keys(fact: DataFrame, dim_date: DataFrame, keys: list[str], aggs: list[F.Column]) -> DataFrame:
    """Fact aggregated on `keys` + date_key, then joined to the calendar's year and quarter."""
    reduced = fact.where(F.col("date_key").isNotNull()).groupBy(*keys, "date_key").agg(*aggs)
    cal = dim_date.select(
        "date_key", F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter")
    )
    return reduced.join(cal, "date_key")


def customer_quarter_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Lines and revenue per customer group and calendar quarter with sales."""
    dated = _dated_by_keys(
        fact, dim_date, ["customer_id"], [F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r")]
    )
    return dated.groupBy("customer_id", "year", "quarter").agg(
        F.sum("n").cast("bigint").alias("lines"), F.sum("r").cast(TOTAL).alias("revenue")
    )


def revenue_by_quarter_region(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Orders, lines and revenue per store region and calendar quarter.

    An order has one date and one store, so distinct orders per (store, day)
    add up exactly across days and stores of a region-quarter.
    """
    dated = _dated_by_keys(
        fact.where(F.col("store_id").isNotNull()),
        dim_date,
        ["store_id"],
        [F.count_distinct("order_id").alias("o"), F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r")],
    )
    return (
        dated.join(dim_store.select("store_id", F.col("region").alias("store_region")), "store_id")
        .groupBy("store_region", "year", "quarter")
        .agg(
            F.sum("o").cast("bigint").alias("orders"),
            F.sum("n").cast("bigint").alias("lines"),
            F.sum("r").cast(TOTAL).alias("revenue"),
        )
    )


def quarterly_cohort_retention(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Customers of each first-buying-quarter cohort active in each later quarter."""
    dated = _dated_by_keys(
        fact.where(F.col("customer_id").isNotNull()), dim_date, ["customer_id"], [F.count(F.lit(1)).alias("n")]
    )
    quarters = dated.select("customer_id", (F.col("year") * 4 + F.col("quarter") - 1).alias("q")).distinct()
    cohorts = quarters.withColumn("cohort", F.min("q").over(Window.partitionBy("customer_id")))
    return cohorts.groupBy(
        F.floor(F.col("cohort") / 4).cast("int").alias("cohort_year"),
        (F.pmod(F.col("cohort"), F.lit(4)) + 1).cast("int").alias("cohort_quarter"),
        (F.col("q") - F.col("cohort")).cast("int").alias("quarter_offset"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def customer_lifetime_value(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per customer with sales: first and last order day, orders, lines, revenue and active quarters.

    Lines without a customer are left out; undated lines count toward orders,
    lines and revenue but not toward the dates or quarters.  The fact is read
    once: an order has one date, so its distinct orders per day add up.
    """
    days = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "date_key").agg(
        F.count_distinct("order_id").alias("o"), F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r")
    )
    quarter = (F.col("year").cast("int") * 4 + F.col("quarter").cast("int")).alias("q")
    totals = days.join(dim_date.select("date_key", "full_date", quarter), "date_key", "left").groupBy("customer_id").agg(
        F.min("full_date").alias("first_order_date"),
        F.max("full_date").alias("last_order_date"),
        F.sum("o").cast("bigint").alias("orders"),
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("r").cast(TOTAL).alias("revenue"),
        F.count_distinct("q").alias("active_quarters"),
    )
    people = dim_customer.select("customer_id", "name", "customer_type", "registration_date")
    return totals.join(people, "customer_id").select(
        "customer_id", "name", "customer_type", "registration_date", "first_order_date", "last_order_date",
        "orders", "lines", "revenue", "active_quarters",
    )
