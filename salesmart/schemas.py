"""Declared schemas of the three warehouse layers.

Bronze tables hold the landed text of each source file plus two load columns
(`id`, the load order, and `loaded_at`).  Silver and gold tables carry typed
values.  Widths are the maximum character lengths the source columns allow.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source tables in landing order, with their data columns.
BRONZE_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "name", "city", "registration_date", "type"],
    "stores": ["store", "title", "city", "region"],
    "products": ["product", "title", "category", "cost"],
    "orders": ["order", "customer_name", "store", "date", "status"],
    "order_items": ["item", "order", "product", "qty", "price"],
}

# Column holding each source table's own id.
SOURCE_ID: dict[str, str] = {
    "customers": "customer_id",
    "stores": "store",
    "products": "product",
    "orders": "order",
    "order_items": "item",
}

# Maximum text width of every bronze data column, in characters.
BRONZE_WIDTHS: dict[str, dict[str, int]] = {
    "customers": {"customer_id": 50, "name": 100, "city": 80, "registration_date": 30, "type": 30},
    "stores": {"store": 50, "title": 100, "city": 80, "region": 50},
    "products": {"product": 50, "title": 100, "category": 50, "cost": 20},
    "orders": {"order": 50, "customer_name": 100, "store": 50, "date": 30, "status": 30},
    "order_items": {"item": 50, "order": 50, "product": 100, "qty": 20, "price": 20},
}


def bronze_schema(table: str) -> T.StructType:
    """Schema of a stored bronze table: load order, data columns as text, load time."""
    fields = [T.StructField("id", T.LongType(), False)]
    fields += [T.StructField(c, T.StringType(), True) for c in BRONZE_COLUMNS[table]]
    fields.append(T.StructField("loaded_at", T.TimestampType(), False))
    return T.StructType(fields)


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


STRING = T.StringType()
DATE = T.DateType()
SMALL = T.ShortType()

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct([
        ("customer_id", STRING), ("name", STRING), ("city", STRING),
        ("registration_date", DATE), ("customer_type", STRING),
    ]),
    "stores": _struct([("store_id", STRING), ("title", STRING), ("city", STRING), ("region", STRING)]),
    "products": _struct([
        ("product_id", STRING), ("title", STRING), ("category", STRING), ("cost", T.DecimalType(10, 2)),
    ]),
    "orders": _struct([
        ("order_id", STRING), ("customer_id", STRING), ("customer_name", STRING),
        ("store_id", STRING), ("order_date", DATE), ("status", STRING),
    ]),
    "order_items": _struct([
        ("item_id", STRING), ("order_id", STRING), ("product_id", STRING),
        ("product_title", STRING), ("quantity", T.IntegerType()), ("unit_price", T.DecimalType(10, 2)),
    ]),
}

SILVER_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "stores": "store_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _struct([
        ("date_key", T.IntegerType()), ("full_date", DATE), ("year", SMALL), ("quarter", SMALL),
        ("month", SMALL), ("week", SMALL), ("day_of_week", SMALL), ("day_of_month", SMALL),
    ]),
    "dim_customer": _struct([
        ("customer_id", STRING), ("name", STRING), ("city", STRING),
        ("customer_type", STRING), ("registration_date", DATE),
    ]),
    "dim_product": _struct([
        ("product_id", STRING), ("title", STRING), ("category", STRING), ("cost", T.DecimalType(12, 2)),
    ]),
    "dim_store": _struct([("store_id", STRING), ("title", STRING), ("city", STRING), ("region", STRING)]),
    "fact_sales": _struct([
        ("item_id", STRING), ("order_id", STRING), ("date_key", T.IntegerType()),
        ("customer_id", STRING), ("store_id", STRING), ("product_id", STRING),
        ("quantity", T.IntegerType()), ("unit_price", T.DecimalType(12, 2)),
        ("revenue", T.DecimalType(15, 2)), ("cost", T.DecimalType(15, 2)), ("margin", T.DecimalType(15, 2)),
    ]),
}

GOLD_KEYS: dict[str, str] = {
    "dim_date": "date_key",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_store": "store_id",
    "fact_sales": "item_id",
}

# Columns that the gold layer declares NOT NULL besides the primary keys.
GOLD_REQUIRED: dict[str, list[str]] = {
    "dim_date": ["date_key", "full_date", "year", "quarter", "month", "week", "day_of_week", "day_of_month"],
    "fact_sales": ["item_id", "order_id", "quantity"],
}
