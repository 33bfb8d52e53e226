"""Ready-to-run jobs: each takes a session and the folder of landed tables.

The folder holds the five landed tables as `stg_<table>.parquet`.  Every job
builds what it needs from them (silver and gold as lazy plans) and returns a
DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .functions import packed_keys, text_keys
from .operators import baskets
from .plans import analytics, approx, columns, forecast, forgetting, gold, history, patterns, quality, refresh, reports, silver
from .plans.warehouse import Warehouse
from .schemas import SILVER_SCHEMAS
from .sources.store import LayerStore
from .workspace import materialize, scratch_dir, warehouse_dir


def _wh(spark: SparkSession, landed_dir: str) -> Warehouse:
    """The lazily built warehouse plans over `landed_dir`."""
    return Warehouse.from_landed(spark, landed_dir)


def _sales(w: Warehouse, report: Callable[..., DataFrame], *dimensions: DataFrame) -> DataFrame:
    """A report over the fact and some dimensions, computed with packed keys and returned with text ones."""
    return text_keys(report(w.packed_facts, *map(packed_keys, dimensions)))


# Dashboard reports ---------------------------------------------------------

def regional_top_products(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, reports.regional_top_products, w.dim_product, w.dim_store)


def customer_segments(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, reports.customer_segments, w.dim_customer)


def product_affinity(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return reports.product_affinity(w.packed_facts, packed_keys(w.dim_product))


def retention_rate(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, reports.retention_rate, w.dim_date)


# Report building blocks ----------------------------------------------------

def revenue_by_region_product(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, reports.revenue_by_region_product, w.dim_product, w.dim_store)


def top_n_per_group(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, reports.top_products_per_region, w.dim_product, w.dim_store)


def multi_key_sort(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, reports.ordered_region_products, w.dim_product, w.dim_store)


def spend_by_customer(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _sales(_wh(spark, landed_dir), reports.spend_by_customer)


def value_tiers(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _sales(_wh(spark, landed_dir), reports.customer_value_tiers)


def global_top_k(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _sales(_wh(spark, landed_dir), reports.top_spenders)


def pair_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return reports.pair_counts(w.packed_facts, packed_keys(w.dim_product))


def active_quarters(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, reports.active_quarters, w.dim_date)


def repeat_share(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, reports.repeat_share, w.dim_date)


# Analytics -----------------------------------------------------------------

def daily_sales(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _sales(_wh(spark, landed_dir), analytics.daily_sales)


def order_totals(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _sales(_wh(spark, landed_dir), analytics.order_totals)


def basket_size_distribution(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _sales(_wh(spark, landed_dir), analytics.basket_size_distribution)


def revenue_by_order_status(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return analytics.revenue_by_order_status(w.packed_orders, w.packed_facts)


def returns_by_product(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, analytics.returns_by_product, w.dim_product)


def margin_by_category(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, analytics.margin_by_category, w.dim_product)


def revenue_by_store(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, analytics.revenue_by_store, w.dim_store)


def revenue_by_customer_type(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, analytics.revenue_by_customer_type, w.dim_customer)


def registrations_by_month(spark: SparkSession, landed_dir: str) -> DataFrame:
    return analytics.registrations_by_month(_wh(spark, landed_dir).customers)


def days_to_first_order(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return analytics.days_to_first_order(w.customers, w.orders)


def customer_quarter_revenue(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, analytics.customer_quarter_revenue, w.dim_date)


def revenue_by_quarter_region(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, analytics.revenue_by_quarter_region, w.dim_date, w.dim_store)


def quarterly_cohort_retention(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, analytics.quarterly_cohort_retention, w.dim_date)


# Warehouse tables ----------------------------------------------------------

def silver_customers(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _wh(spark, landed_dir).customers


def silver_stores(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _wh(spark, landed_dir).stores


def silver_products(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _wh(spark, landed_dir).products


def silver_orders(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _wh(spark, landed_dir).orders


def silver_order_items(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _wh(spark, landed_dir).order_items


def dim_date(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _wh(spark, landed_dir).dim_date


def dim_customer(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _wh(spark, landed_dir).dim_customer


def dim_product(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _wh(spark, landed_dir).dim_product


def dim_store(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _wh(spark, landed_dir).dim_store


def fact_sales(spark: SparkSession, landed_dir: str) -> DataFrame:
    return _wh(spark, landed_dir).fact_sales


# Column rules ----------------------------------------------------------------

def assign_surrogate_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    return columns.surrogate_keys(_wh(spark, landed_dir).bronze)


def standardize_dates(spark: SparkSession, landed_dir: str) -> DataFrame:
    return columns.parsed_dates(_wh(spark, landed_dir).bronze)


def standardize_money(spark: SparkSession, landed_dir: str) -> DataFrame:
    return columns.parsed_money(_wh(spark, landed_dir).bronze)


def standardize_quantity(spark: SparkSession, landed_dir: str) -> DataFrame:
    return columns.parsed_quantities(_wh(spark, landed_dir).bronze["order_items"])


def standardize_text(spark: SparkSession, landed_dir: str) -> DataFrame:
    return columns.cleaned_text(_wh(spark, landed_dir).bronze)


def name_match_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    return columns.name_keys(_wh(spark, landed_dir).bronze)


def date_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    return columns.order_date_keys(_wh(spark, landed_dir).orders)


def calendar_attributes(spark: SparkSession, landed_dir: str) -> DataFrame:
    return columns.order_date_calendar(_wh(spark, landed_dir).bronze["orders"])


def calendar_spine(spark: SparkSession, landed_dir: str) -> DataFrame:
    return gold.calendar_spine(_wh(spark, landed_dir).orders)


def region_backfill(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return columns.store_regions(w.bronze["stores"], w.stores)


def drop_null_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    return columns.orders_with_keys(_wh(spark, landed_dir).bronze["orders"])


def dedup_keep_first(spark: SparkSession, landed_dir: str) -> DataFrame:
    return columns.first_order_lines(_wh(spark, landed_dir).bronze["order_items"])


# Joins -----------------------------------------------------------------------

def resolve_order_customer(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    rows = columns.keyed_raw(w.bronze["orders"].select("id", "order", "customer_name"), "orders", "order_id")
    resolved = silver.resolve_by_name(
        rows, "customer_name", w.customers, "name", "customer_id", ["order_id"], w.hot.customer_names
    )
    return resolved.select("order_id", "customer_name", "match_key", "customer_id")


def resolve_item_product(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    rows = columns.keyed_raw(w.bronze["order_items"].select("id", "item", "product"), "order_items", "item_id")
    resolved = silver.resolve_by_name(
        rows, "product", w.products, "title", "product_id", ["item_id"], w.hot.product_texts
    )
    return resolved.select("item_id", F.col("product").alias("product_text"), "match_key", "product_id")


def items_with_orders(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return gold.items_with_orders(w.order_items, w.orders).select(
        "item_id", "order_id", "order_date", "customer_id", "store_id"
    )


def items_with_cost(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return gold.items_with_cost(w.order_items, w.products, w.hot.product_ids).select(
        "item_id", "product_id", "unit_cost", "category"
    )


def line_measures(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    lines = gold.items_with_cost(w.order_items, w.products, w.hot.product_ids)
    m = gold.line_measures("quantity", "unit_price", "unit_cost")
    return lines.select("item_id", "quantity", "unit_price", "unit_cost", *[c.alias(n) for n, c in m.items()])


def star_join(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    dims = [w.dim_date, *map(packed_keys, (w.dim_customer, w.dim_store, w.dim_product))]
    return text_keys(reports.star_join(w.packed_facts, *dims, w.hot.packed()))


def basket_pairs(spark: SparkSession, landed_dir: str) -> DataFrame:
    return text_keys(baskets.basket_pairs(_wh(spark, landed_dir).packed_facts))


# Data quality ----------------------------------------------------------------

def check_unique_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir).with_stored_lines()
    return quality.check_unique_keys(w.packed_silver(), w.packed_gold())


def check_foreign_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Silver orders and lines and the fact's references are written once and then checked, as eight relationships read them."""
    w = _wh(spark, landed_dir).with_stored_lines()
    references = materialize(w.packed_facts.select("item_id", "date_key", "customer_id", "store_id", "product_id"))
    return quality.check_foreign_keys(w.packed_silver(), w.packed_gold() | {"fact_sales": references})


def check_not_null(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir).with_stored_lines()
    return quality.check_not_null(w.packed_silver(), w.packed_gold())


def check_value_bounds(spark: SparkSession, landed_dir: str) -> DataFrame:
    return quality.check_value_bounds(_wh(spark, landed_dir).bronze)


def silver_rejects(spark: SparkSession, landed_dir: str) -> DataFrame:
    return quality.silver_rejects(_wh(spark, landed_dir).bronze)


def unresolved_lookups(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return quality.unresolved_lookups(w.orders, w.order_items)


def ambiguous_lookup_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return quality.ambiguous_lookup_keys(
        w.customers, w.products, silver.keyed_orders(w.bronze["orders"]), silver.keyed_order_items(w.bronze["order_items"])
    )


def typing_failures(spark: SparkSession, landed_dir: str) -> DataFrame:
    return quality.typing_failures(_wh(spark, landed_dir).bronze)


# Refresh jobs ------------------------------------------------------------------

def warehouse_store(spark: SparkSession, landed_dir: str) -> LayerStore:
    """The stored warehouse built from `landed_dir`, under the session's warehouse folder."""
    tag = hashlib.sha1(landed_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return LayerStore(spark, f"{warehouse_dir(spark)}/{tag}")


def _counts(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    fields = [T.StructField(n, T.StringType(), False) for n in names[:-1]]
    fields.append(T.StructField(names[-1], T.LongType(), False))
    return spark.createDataFrame(rows, T.StructType(fields))


def silver_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rebuild and store the five silver tables, taking the landed tables as stored bronze."""
    store = warehouse_store(spark, landed_dir)
    counts = refresh.refresh_silver(_wh(spark, landed_dir).bronze, store)
    return _counts(spark, list(counts.items()), ["table_name", "row_count"])


def gold_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rebuild and store silver, then the star schema from the stored silver tables."""
    store = warehouse_store(spark, landed_dir)
    refresh.refresh_silver(_wh(spark, landed_dir).bronze, store)
    counts = refresh.refresh_gold(refresh.read_silver(store), store)
    return _counts(spark, list(counts.items()), ["table_name", "row_count"])


def report_refresh(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rebuild stored silver and gold, then compute and store the four dashboard reports from stored gold."""
    store = warehouse_store(spark, landed_dir)
    refresh.refresh_silver(_wh(spark, landed_dir).bronze, store)
    refresh.refresh_gold(refresh.read_silver(store), store)
    counts = refresh.refresh_reports(store)
    return _counts(spark, list(counts.items()), ["report", "row_count"])


def layer_scan(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Silver orders as stored by the silver refresh, read back with their declared schema."""
    store = warehouse_store(spark, landed_dir)
    refresh.refresh_silver(_wh(spark, landed_dir).bronze, store)
    return store.scan("silver", "orders", SILVER_SCHEMAS["orders"])


def forget_inactive_customers(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Store every table that holds customer names in a new warehouse, then forget the names not active since 2023."""
    w, store = _wh(spark, landed_dir), LayerStore(spark, scratch_dir(spark, "forgetting"))
    for table in ("customers", "orders"):
        store.overwrite("bronze", table, w.bronze[table])
    store.overwrite("silver", "customers", w.customers)
    customers = store.scan("silver", "customers", SILVER_SCHEMAS["customers"])
    store.overwrite("silver", "orders", silver.silver_orders(w.bronze["orders"], customers, w.hot.customer_names))
    store.overwrite("gold", "dim_customer", gold.dim_customer(customers))
    return forgetting.forget_inactive_customers(store, dt.date(2023, 1, 1))


# Approximate analytics ---------------------------------------------------------

def approx_distinct_buyers_by_quarter(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return approx.approx_distinct_buyers_by_quarter(w.fact_sales, w.dim_date)


def approx_order_value_quantiles(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, approx.order_value_quantiles, w.dim_store)


def approx_top_products(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return approx.approx_top_products(w.fact_sales, w.dim_product, w.hot.product_ids)


def approx_pair_counts(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return approx.approx_pair_counts(w.packed_facts, packed_keys(w.dim_product))


def customer_lifetime_value(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return _sales(w, analytics.customer_lifetime_value, w.dim_date, w.dim_customer)


def category_affinity(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return reports.category_affinity(w.packed_facts, packed_keys(w.dim_product))


# History and patterns ------------------------------------------------------------

def customer_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    return history.customer_history(_wh(spark, landed_dir).bronze["customers"])


def sales_by_customer_version(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return history.sales_by_customer_version(history.customer_history(w.bronze["customers"]), w.packed_facts, w.bronze["orders"])


def late_corrections(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return history.late_corrections(w.bronze["orders"], w.bronze["order_items"])


def association_rules(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return patterns.association_rules(w.packed_facts, packed_keys(w.dim_product))


def next_purchases(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return patterns.next_purchases(w.fact_sales, w.dim_product)


def price_outliers(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return quality.price_outliers(w.packed_items, w.bronze["order_items"])


# Forecasts -----------------------------------------------------------------------

def demand_forecast(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    return forecast.demand_forecast(materialize(w.fact_sales.select("date_key", "store_id", "quantity")), w.dim_date, w.dim_store)


def customer_order_forecast(spark: SparkSession, landed_dir: str) -> DataFrame:
    w = _wh(spark, landed_dir)
    fact = materialize(w.fact_sales.select("customer_id", "order_id", "date_key").distinct())
    return forecast.customer_order_forecast(fact, w.dim_date)
