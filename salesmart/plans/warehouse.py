"""The three warehouse layers as one lazily built set of DataFrames.

Building a `Warehouse` runs nothing: each attribute is a DataFrame plan that
Catalyst optimises together with whatever reads it, so a report that needs
only the fact and one dimension never touches the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from . import gold, silver
from .skew import HotKeys
from ..functions import packed_keys, text_keys
from ..operators.lookup import hot_rows_setting
from ..sources.landed import read_all_landed
from ..workspace import materialize


class Warehouse:
    """Silver and gold plans over landed (bronze) tables, or gold plans over stored silver tables."""

    def __init__(
        self,
        bronze: dict[str, DataFrame] | None = None,
        hot_rows: int | None = None,
        silver: dict[str, DataFrame] | None = None,
    ):
        self.bronze = bronze or {}
        self.stored_silver = silver
        spark = next(iter((bronze or silver).values())).sparkSession
        self.hot = HotKeys(self, hot_rows or hot_rows_setting(spark))

    @classmethod
    def from_landed(cls, spark: SparkSession, root: str, hot_rows: int | None = None) -> "Warehouse":
        """Layers built from the five landed tables stored under `root`."""
        return cls(read_all_landed(spark, root), hot_rows)

    # silver
    @cached_property
    def customers(self) -> DataFrame:
        if self.stored_silver:
            return self.stored_silver["customers"]
        return silver.silver_customers(self.bronze["customers"])

    @cached_property
    def stores(self) -> DataFrame:
        if self.stored_silver:
            return self.stored_silver["stores"]
        return silver.silver_stores(self.bronze["stores"])

    @cached_property
    def products(self) -> DataFrame:
        if self.stored_silver:
            return self.stored_silver["products"]
        return silver.silver_products(self.bronze["products"])

    @cached_property
    def orders(self) -> DataFrame:
        if self.stored_silver:
            return self.stored_silver["orders"]
        return text_keys(self.packed_orders)

    @cached_property
    def order_items(self) -> DataFrame:
        if self.stored_silver:
            return self.stored_silver["order_items"]
        return text_keys(self.packed_items.drop("id", "unit_cost", "category"))

    def with_stored_lines(self) -> "Warehouse":
        """The same warehouse with its silver orders and lines stored, for jobs that read them or what is built from them several times."""
        stored = Warehouse(self.bronze, self.hot.hot_rows)
        stored.packed_orders, stored.packed_items = materialize(self.packed_orders), materialize(self.packed_items)
        return stored

    def silver(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "stores": self.stores,
            "products": self.products,
            "orders": self.orders,
            "order_items": self.order_items,
        }

    # gold
    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.products)

    @cached_property
    def dim_store(self) -> DataFrame:
        return gold.dim_store(self.stores)

    @cached_property
    def packed_orders(self) -> DataFrame:
        if self.stored_silver:
            return packed_keys(self.orders)
        return silver.packed_orders(self.bronze["orders"], self.customers, self.hot.customer_names, self.hot.source_id("orders"))

    @cached_property
    def packed_items(self) -> DataFrame:
        if self.stored_silver:
            return packed_keys(self.order_items)
        hot = self.hot
        return silver.packed_order_items(self.bronze["order_items"], self.products, hot.product_texts, hot.source_id("order_items"))

    @cached_property
    def packed_facts(self) -> DataFrame:
        """The fact with packed keys, which make up most of a line, for reports that shuffle lines again."""
        if self.stored_silver:
            hot = self.hot.product_ids
            return gold.fact_sales(
                self.packed_items, self.packed_orders, packed_keys(self.products), packed_keys(hot) if hot is not None else None
            )
        return gold.fact_sales(self.packed_items, self.packed_orders, self.products)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return text_keys(self.packed_facts)

    def packed_silver(self) -> dict[str, DataFrame]:
        """The silver tables with packed keys."""
        small = {name: packed_keys(df) for name, df in (("customers", self.customers), ("stores", self.stores), ("products", self.products))}
        return small | {"orders": self.packed_orders, "order_items": self.packed_items}

    def packed_gold(self) -> dict[str, DataFrame]:
        """The gold tables with packed keys."""
        small = {name: packed_keys(getattr(self, name)) for name in ("dim_date", "dim_customer", "dim_product", "dim_store")}
        return small | {"fact_sales": self.packed_facts}

    def gold(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_store": self.dim_store,
            "fact_sales": self.fact_sales,
        }


class StoredGold:
    """Gold tables read back from storage, with the same attribute names as `Warehouse`."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.dim_date = tables["dim_date"]
        self.dim_customer = tables["dim_customer"]
        self.dim_product = tables["dim_product"]
        self.dim_store = tables["dim_store"]
        self.fact_sales = tables["fact_sales"]
