"""Silver layer: typed, keyed, deduplicated and linked tables.

Each table job takes the landed (bronze) text table, nulls missing cells,
derives the surrogate key, drops rows without one, keeps the earliest loaded
row per key and types its columns.  Orders and order lines then find their
customer and product by a name match key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    match_key,
    na_to_null,
    packed_keys,
    strip,
    text_keys,
    title_case,
    with_money,
    with_parsed_date,
    with_quantity,
    with_surrogate_key,
    words,
)
from ..operators.dedup import drop_null_keys, keep_first
from ..operators.lookup import balanced_join
from ..schemas import BRONZE_COLUMNS, SOURCE_ID


LOAD = ("id",)  # load columns that the typed tables carry


def present_cells(bronze: DataFrame, table: str, load: tuple[str, ...] = LOAD) -> DataFrame:
    """The bronze table with empty cells and NA tokens as NULL, and the given load columns."""
    cols = [na_to_null(c).alias(c) for c in BRONZE_COLUMNS[table]]
    return bronze.select(*load, *cols)


def with_key(bronze: DataFrame, table: str, key: str, load: tuple[str, ...] = LOAD, packed: bool = False) -> DataFrame:
    """Present cells plus the surrogate key of the source id; rows without a key dropped.

    A key is NULL exactly when its source cell is missing, so rows are
    dropped on the cell before the key is derived, and no filter on the
    derived key has to be evaluated.
    """
    present = drop_null_keys(present_cells(bronze, table, load), SOURCE_ID[table])
    return with_surrogate_key(present, SOURCE_ID[table], key, packed)


def keyed(bronze: DataFrame, table: str, key: str) -> DataFrame:
    """Present cells plus the surrogate key of the source id, NULL keys dropped, first load kept."""
    return keep_first(with_key(bronze, table, key), key)


# Every per-row rule is applied before the keep-first shuffle: that stage is
# as parallel as the input, and only typed columns cross the network.

def typed_customers(stg_customers: DataFrame, load: tuple[str, ...] = LOAD) -> DataFrame:
    """Every landed customer row with a key, typed as in silver."""
    c = with_parsed_date(with_key(stg_customers, "customers", "customer_id", load), "registration_date", "_registered")
    return c.select(
        *load,
        "customer_id",
        "name",
        "city",
        F.col("_registered").alias("registration_date"),
        title_case(strip("type")).alias("customer_type"),
    )


def silver_customers(stg_customers: DataFrame) -> DataFrame:
    return keep_first(typed_customers(stg_customers), "customer_id").drop("id")


def backfill_region(title: str, region: str) -> F.Column:
    """A missing region (NULL, or `None` once cleaned) becomes the last word of the cleaned title.

    A blank title gives NULL; a region of only white space stays empty.
    """
    missing = F.col(region).isNull() | (F.col(region) == F.lit("None"))
    last_word = F.try_element_at(words(title), F.lit(-1))
    return F.when(missing, last_word).otherwise(F.col(region))


def silver_stores(stg_stores: DataFrame) -> DataFrame:
    s = with_key(stg_stores, "stores", "store_id").select(
        "id",
        "store_id",
        title_case(strip("title")).alias("title"),
        "city",
        title_case(strip("region")).alias("region"),
    )
    s = s.select("id", "store_id", "title", "city", backfill_region("title", "region").alias("region"))
    return keep_first(s, "store_id").drop("id")


def silver_products(stg_products: DataFrame) -> DataFrame:
    p = with_money(with_key(stg_products, "products", "product_id"), "cost", "_cost")
    typed = p.select(
        "id",
        "product_id",
        strip("title").alias("title"),
        title_case(strip("category")).alias("category"),
        F.col("_cost").alias("cost"),
    )
    return keep_first(typed, "product_id").drop("id")


def resolve_by_name(
    rows: DataFrame,
    text_col: str,
    lookup: DataFrame,
    lookup_text: str,
    lookup_key: str,
    spread_by: list[str],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Left join of `rows` to every `lookup` record whose name match key equals the row's.

    No match gives a NULL `lookup_key`; k matching records give k rows.  The
    lookup side is not deduplicated by name.  `hot` lists match keys used by
    so many rows that they are salted (see `balanced_join`).
    """
    keys = lookup.select(match_key(lookup_text).alias("match_key"), F.col(lookup_key))
    probe = rows.withColumn("match_key", match_key(text_col))
    return balanced_join(probe, keys, ["match_key"], "left", spread_by=spread_by, hot=hot)


def keyed_orders(stg_orders: DataFrame) -> DataFrame:
    return keyed(stg_orders, "orders", "order_id")


def silver_orders(stg_orders: DataFrame, customers: DataFrame, hot_names: DataFrame | None = None) -> DataFrame:
    return text_keys(packed_orders(stg_orders, customers, hot_names))


def packed_orders(
    stg_orders: DataFrame, customers: DataFrame, hot_names: DataFrame | None = None, hot_ids: bool = True
) -> DataFrame:
    """Silver orders with packed keys, for tables that are shuffled further; `hot_ids` tells whether an order id may repeat very often."""
    o = with_key(stg_orders, "orders", "order_id", packed=True)
    o = with_parsed_date(with_surrogate_key(o, "store", "store_id", packed=True), "date", "order_date")
    typed = o.select(
        "id", "order_id", "customer_name", match_key("customer_name").alias("match_key"), "store_id", "order_date",
        F.lower(strip("status")).alias("status"),
    )
    first = keep_first(typed, "order_id", hot=hot_ids)
    names = packed_keys(customers.select(match_key("name").alias("match_key"), "customer_id"))
    o = balanced_join(first, names, ["match_key"], "left", spread_by=["order_id"], hot=hot_names)
    return o.select("order_id", "customer_id", "customer_name", "store_id", "order_date", "status")


def keyed_order_items(stg_order_items: DataFrame) -> DataFrame:
    return keyed(stg_order_items, "order_items", "item_id")


def typed_order_items(stg_order_items: DataFrame, packed: bool = False) -> DataFrame:
    """Every landed order line with a key, with its order's key, quantity and unit price typed as in silver."""
    i = with_surrogate_key(with_key(stg_order_items, "order_items", "item_id", packed=packed), "order", "order_id", packed)
    return with_money(with_quantity(i, "qty", "quantity"), "price", "unit_price")


def silver_order_items(
    stg_order_items: DataFrame, products: DataFrame, hot_titles: DataFrame | None = None
) -> DataFrame:
    return text_keys(packed_order_items(stg_order_items, products, hot_titles).drop("id", "unit_cost", "category"))


def packed_order_items(
    stg_order_items: DataFrame, products: DataFrame, hot_titles: DataFrame | None = None, hot_ids: bool = True
) -> DataFrame:
    """Silver order lines with packed keys, their load order, and the unit cost and category of the product that the lookup found.

    `hot_ids` tells whether a line id may repeat very often.
    """
    typed = typed_order_items(stg_order_items, packed=True).select(
        "id", "item_id", "order_id", F.col("product").alias("product_title"),
        match_key("product").alias("match_key"), "quantity", "unit_price",
    )
    first = keep_first(typed, "item_id", hot=hot_ids)
    details = products.select(match_key("title").alias("match_key"), "product_id", F.col("cost").alias("unit_cost"), "category")
    titles = packed_keys(details)
    i = balanced_join(first, titles, ["match_key"], "left", spread_by=["item_id"], hot=hot_titles)
    return i.select("id", "item_id", "order_id", "product_id", "product_title", "quantity", "unit_price", "unit_cost", "category")
