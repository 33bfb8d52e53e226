"""Column-rule views: each standardisation rule applied to every landed value it governs.

These let a data team see, row by row, what a rule does to the real input:
the raw text next to its key, date, amount, quantity, cleaned text or match
key.  Each view is a union of narrow per-table projections, so a scan reads
only the columns involved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    calendar_columns,
    date_key,
    match_key,
    na_to_null,
    strip,
    title_case,
    with_money,
    with_parsed_date,
    with_quantity,
    with_surrogate_key,
)
from ..operators.dedup import keep_first
from ..schemas import SOURCE_ID


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def surrogate_keys(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every source id of the five landed tables with its surrogate key."""
    parts = []
    for table, source in SOURCE_ID.items():
        rows = bronze[table].select("id", F.col(f"`{source}`").alias("source_id"))
        parts.append(with_surrogate_key(rows, "source_id", "surrogate_key").select(
            F.lit(table).alias("table_name"), "id", "source_id", "surrogate_key"
        ))
    return _union(parts)


def parsed_dates(bronze: dict[str, DataFrame]) -> DataFrame:
    """Order dates and customer registration dates with their parsed value."""
    parts = []
    for table, col in (("orders", "date"), ("customers", "registration_date")):
        rows = bronze[table].select("id", F.col(col).alias("raw_value"))
        parts.append(with_parsed_date(rows, "raw_value", "parsed").select(
            F.lit(table).alias("table_name"), "id", "raw_value", "parsed"
        ))
    return _union(parts)


def parsed_money(bronze: dict[str, DataFrame]) -> DataFrame:
    """Product costs and line prices with their two-decimal amount."""
    parts = []
    for table, col in (("products", "cost"), ("order_items", "price")):
        rows = bronze[table].select("id", F.col(col).alias("raw_value"))
        parts.append(with_money(rows, "raw_value", "amount").select(
            F.lit(table).alias("table_name"), "id", "raw_value", "amount"
        ))
    return _union(parts)


def parsed_quantities(stg_order_items: DataFrame) -> DataFrame:
    """Line quantities with their whole-number value (1 when unreadable)."""
    return with_quantity(stg_order_items.select("id", "qty"), "qty", "quantity")


# (table, column, rule) of every text column that silver cleans.
TEXT_RULES: tuple[tuple[str, str, str], ...] = (
    ("stores", "title", "title"),
    ("stores", "region", "title"),
    ("products", "title", "strip"),
    ("products", "category", "title"),
    ("customers", "type", "title"),
    ("orders", "status", "lower"),
)


def clean_text(c: str, rule: str) -> F.Column:
    stripped = strip(na_to_null(c))
    if rule == "title":
        return title_case(stripped)
    if rule == "lower":
        return F.lower(stripped)
    return stripped


def cleaned_text(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every cleaned text cell of silver next to its raw value."""
    parts = []
    for table, col, rule in TEXT_RULES:
        rows = bronze[table].select("id", F.col(col).alias("raw_value"))
        parts.append(rows.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "id", "raw_value",
            clean_text("raw_value", rule).alias("cleaned"),
        ))
    return _union(parts)


# (table, column) of every name used to match orders to customers and lines to products.
NAME_COLUMNS: tuple[tuple[str, str], ...] = (
    ("customers", "name"),
    ("orders", "customer_name"),
    ("products", "title"),
    ("order_items", "product"),
)


def name_keys(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every customer name, typed customer name, product title and typed product text with its match key."""
    parts = [
        bronze[t].select(
            F.lit(t).alias("table_name"), "id", F.col(c).alias("raw_value"), match_key(c).alias("match_key")
        )
        for t, c in NAME_COLUMNS
    ]
    return _union(parts)


def order_date_keys(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_date", date_key("order_date").alias("date_key"))


def order_date_calendar(stg_orders: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct parsed order date (all landed rows)."""
    dates = with_parsed_date(stg_orders.select("date"), "date", "full_date").select("full_date")
    dates = dates.where(F.col("full_date").isNotNull()).distinct()
    return dates.select("full_date", *[c.alias(n) for n, c in calendar_columns("full_date").items()])


def store_regions(stg_stores: DataFrame, stores: DataFrame) -> DataFrame:
    """Each silver store's raw region text next to its cleaned, backfilled region."""
    raw = keyed_raw(stg_stores.select("id", "store", "region"), "stores", "store_id")
    return raw.select("store_id", F.col("region").alias("raw_region")).join(
        stores.select("store_id", "region"), "store_id"
    )


def _with_present_key(stg: DataFrame, source: str, key: str) -> DataFrame:
    """Rows whose source id is present, with its surrogate key (NULL exactly when the cell is missing)."""
    return with_surrogate_key(stg.where(na_to_null(F.col(f"`{source}`")).isNotNull()), source, key)


def keyed_raw(stg: DataFrame, table: str, key: str) -> DataFrame:
    """Landed rows with their surrogate key, NULL keys dropped, earliest load kept; text untouched."""
    return keep_first(_with_present_key(stg, SOURCE_ID[table], key), key)


def orders_with_keys(stg_orders: DataFrame) -> DataFrame:
    """Landed orders whose key is present, every copy kept."""
    return _with_present_key(stg_orders.select("id", "order"), "order", "order_id")


def first_order_lines(stg_order_items: DataFrame) -> DataFrame:
    """The earliest loaded landed row per line key, raw text unchanged."""
    rows = keyed_raw(stg_order_items.select("id", "item", "order", "product", "qty", "price"), "order_items", "item_id")
    return rows.select("item_id", "id", "order", "product", "qty", "price")
