"""Data-quality checks: they return the violating rows instead of aborting.

Spark's Parquet tables enforce no primary, foreign or NOT NULL keys, so the
warehouse checks them itself.  Each check is a distributed job whose output
is empty when the layer is sound; the refresh jobs refuse to store a layer
with a non-empty check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import (
    is_readable_quantity,
    match_key,
    money_overflows,
    na_to_null,
    packed_keys,
    quantity_overflows,
    text_keys,
    with_money,
    with_parsed_date,
    with_surrogate_key,
)
from ..operators.lookup import balanced_join, hot_rows_setting
from ..operators.spelling import one_error_apart
from ..schemas import BRONZE_WIDTHS, GOLD_KEYS, GOLD_REQUIRED, SILVER_KEYS, SOURCE_ID
from ..workspace import materialize
from .silver import keyed, present_cells


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def layer_tables(silver: dict[str, DataFrame] | None, gold: dict[str, DataFrame] | None) -> dict[str, tuple[DataFrame, str]]:
    """`<layer>.<table>` -> (table, primary key) for the given layers."""
    out: dict[str, tuple[DataFrame, str]] = {}
    for name, df in (silver or {}).items():
        out[f"silver.{name}"] = (df, SILVER_KEYS[name])
    for name, df in (gold or {}).items():
        out[f"gold.{name}"] = (df, GOLD_KEYS[name])
    return out


def check_unique_keys(silver: dict[str, DataFrame] | None, gold: dict[str, DataFrame] | None) -> DataFrame:
    """(table_name, key_value, copies) for every non-NULL primary key stored more than once.

    This and the next check also take tables with packed keys, which are shorter to shuffle.
    """
    parts = [
        text_keys(
            df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
        )
        .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "copies")
        for name, (df, key) in layer_tables(silver, gold).items()
    ]
    return _union(parts)


def _relationships(silver: dict[str, DataFrame] | None, gold: dict[str, DataFrame] | None):
    rels = []
    if silver:
        rels += [
            ("silver.orders.customer_id", silver["orders"], "order_id", "customer_id", silver["customers"], "customer_id"),
            ("silver.orders.store_id", silver["orders"], "order_id", "store_id", silver["stores"], "store_id"),
            ("silver.order_items.order_id", silver["order_items"], "item_id", "order_id", silver["orders"], "order_id"),
            ("silver.order_items.product_id", silver["order_items"], "item_id", "product_id", silver["products"], "product_id"),
        ]
    if gold:
        fact = gold["fact_sales"]
        rels += [
            ("gold.fact_sales.date_key", fact, "item_id", "date_key", gold["dim_date"], "date_key"),
            ("gold.fact_sales.customer_id", fact, "item_id", "customer_id", gold["dim_customer"], "customer_id"),
            ("gold.fact_sales.store_id", fact, "item_id", "store_id", gold["dim_store"], "store_id"),
            ("gold.fact_sales.product_id", fact, "item_id", "product_id", gold["dim_product"], "product_id"),
        ]
    return rels


def check_foreign_keys(silver: dict[str, DataFrame] | None, gold: dict[str, DataFrame] | None) -> DataFrame:
    """(relationship, row_key, missing_value) for every non-NULL reference without a parent row.

    Distinct reference values are found first (a map-side combined
    aggregate, so a hot product costs one row per task).  The missing values
    are stored: there are few or none, and once their size is known the child
    rows are matched to them in place instead of being shuffled.
    """
    parts = []
    for name, child, row_key, fk, parent, pk in _relationships(silver, gold):
        refs = child.where(F.col(fk).isNotNull()).select(fk).distinct()
        parents = parent.select(F.col(pk).alias(fk)).distinct()
        missing = materialize(refs.join(parents, fk, "left_anti"))
        orphans = child.select(row_key, fk).join(missing, fk, "left_semi")
        parts.append(
            text_keys(orphans).select(
                F.lit(name).alias("relationship"),
                F.col(row_key).cast("string").alias("row_key"),
                F.col(fk).cast("string").alias("missing_value"),
            )
        )
    return _union(parts)


def check_not_null(silver: dict[str, DataFrame] | None, gold: dict[str, DataFrame] | None) -> DataFrame:
    """(table_name, column_name, null_rows) for every required column holding a NULL; one pass per table."""
    parts = []
    for name, (df, key) in layer_tables(silver, gold).items():
        required = list(dict.fromkeys([key, *GOLD_REQUIRED.get(name.split(".", 1)[1] if name.startswith("gold.") else "", [])]))
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        long = counts.unpivot([], required, "column_name", "null_rows")
        parts.append(long.where(F.col("null_rows") > 0).select(F.lit(name).alias("table_name"), "column_name", "null_rows"))
    return _union(parts)


# Typed columns of the landed tables whose readable values can overflow their type.
_OVERFLOWS = {"products": {"cost": money_overflows}, "order_items": {"price": money_overflows, "qty": quantity_overflows}}


def check_value_bounds(bronze: dict[str, DataFrame]) -> DataFrame:
    """Landed cells wider than their column, and amounts or quantities that overflow their typed column.

    One scan per table: each row builds the array of its own problems, and
    only rows with problems are exploded into output rows.
    """
    parts = []
    for table, widths in BRONZE_WIDTHS.items():
        problem = T.StructType([
            T.StructField("column_name", T.StringType()), T.StructField("raw_value", T.StringType()),
            T.StructField("problem", T.StringType()),
        ])
        checks = [
            F.when(F.length(F.col(f"`{c}`")) > w, F.struct(F.lit(c), F.col(f"`{c}`"), F.lit("too_long")).cast(problem))
            for c, w in widths.items()
        ]
        checks += [
            F.when(test(c), F.struct(F.lit(c), F.col(c), F.lit("overflow")).cast(problem))
            for c, test in _OVERFLOWS.get(table, {}).items()
        ]
        found = F.filter(F.array(*checks), lambda x: x.isNotNull())
        rows = bronze[table].select("id", found.alias("_problems")).where(F.size("_problems") > 0)
        parts.append(
            rows.select("id", F.explode("_problems").alias("p")).select(
                F.lit(f"stg_{table}").alias("table_name"), "p.column_name", "id", "p.raw_value", "p.problem"
            )
        )
    return _union(parts)


def check_measures(gold: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_key) for every fact row whose revenue, cost or margin does not fit its column.

    Such a measure is stored as NULL though both of its factors are there.
    Only rows without cost are looked up in the product dimension.
    """
    fact = gold["fact_sales"]
    priced = gold["dim_product"].where(F.col("cost").isNotNull()).select("product_id")
    present = lambda *names: F.expr(" AND ".join(f"{n} IS NOT NULL" for n in names))
    overflows = {
        "revenue": fact.where(F.col("revenue").isNull() & present("quantity", "unit_price")),
        "cost": fact.where(F.col("cost").isNull() & present("quantity", "product_id")).join(priced, "product_id", "left_semi"),
        "margin": fact.where(F.col("margin").isNull() & present("revenue", "cost")),
    }
    return _union([
        text_keys(rows.select(F.lit("fact_sales").alias("table_name"), F.lit(column).alias("column_name"), F.col("item_id").alias("row_key")))
        for column, rows in overflows.items()
    ])


def silver_rejects(bronze: dict[str, DataFrame], hot_rows: int | None = None) -> DataFrame:
    """(table_name, id, reason, kept_id) for every landed row that silver leaves out.

    One map-side combined aggregate gives the smallest load order and the
    number of rows per key.  Rows are matched back only to keys that repeat,
    with hot keys salted, since a key repeated millions of times must not land
    in one task.
    """
    parts = []
    for table, source in SOURCE_ID.items():
        rows = with_surrogate_key(bronze[table].select("id", F.col(f"`{source}`").alias("_src")), "_src", "_key", packed=True)
        rows = materialize(rows.select("id", "_key"))  # read three times; deriving keys is the larger part of the work
        threshold = hot_rows or hot_rows_setting(rows.sparkSession)
        keys = rows.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
        repeated = keys.where(F.col("_n") > 1)
        hot = repeated.where(F.col("_n") >= threshold).select("_key")
        matched = balanced_join(rows, repeated.drop("_n"), ["_key"], "left", spread_by=["id"], hot=hot)
        parts.append(
            matched.where(F.col("_key").isNull() | (F.col("id") != F.col("kept_id"))).select(
                F.lit(table).alias("table_name"),
                "id",
                F.when(F.col("_key").isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("reason"),
                F.when(F.col("_key").isNotNull(), F.col("kept_id")).alias("kept_id"),
            )
        )
    return _union(parts)


def unresolved_lookups(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Silver orders whose customer name and lines whose product text matched nothing."""
    o = orders.where(F.col("customer_id").isNull()).select(
        F.lit("customer").alias("lookup"), F.col("order_id").alias("row_key"),
        F.col("customer_name").alias("raw_text"), match_key("customer_name").alias("match_key"),
    )
    i = items.where(F.col("product_id").isNull()).select(
        F.lit("product").alias("lookup"), F.col("item_id").alias("row_key"),
        F.col("product_title").alias("raw_text"), match_key("product_title").alias("match_key"),
    )
    return o.unionByName(i)


def misspelt_lookups(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Known names one typing error away from each typed name that matches nothing, and how many orders or lines have it.

    `customers` and `products` are silver tables, `orders` and `items` silver
    rows with the typed text; a row counts once, however many records it matched.
    """

    def near(lookup: str, rows: DataFrame, row_key: str, text: str, records: DataFrame, name: str) -> DataFrame:
        known = records.select(match_key(name).alias("known_key")).distinct()
        typed = rows.select(row_key, match_key(text).alias("typed_key")).distinct().groupBy("typed_key").agg(F.count("*").alias("used_by"))
        unknown = typed.join(known.withColumnRenamed("known_key", "typed_key"), "typed_key", "left_anti")
        pairs = one_error_apart(unknown, known)
        return pairs.join(unknown, "typed_key").select(F.lit(lookup).alias("lookup"), "typed_key", "known_key", "used_by")

    return near("customer", orders, "order_id", "customer_name", customers, "name").unionByName(
        near("product", items, "item_id", "product_title", products, "title")
    )


def price_outliers(items: DataFrame, stg_order_items: DataFrame, factor: int = 50) -> DataFrame:
    """Silver lines priced at least `factor` times their product's usual price, or at most that part of it.

    The usual price is the exact median of the product's line prices, the lower
    one of two.  It is found from counts per price, so a product on very many
    lines is only as large as its number of different prices.  `items` carry the
    load order of their landed row; they are stored, as prices are counted and judged.
    """
    columns = packed_keys(items.select("id", "item_id", "product_id", "quantity", "unit_price"))
    priced = materialize(columns.where(F.col("product_id").isNotNull() & (F.col("unit_price") > 0)))
    counts = priced.groupBy("product_id", "unit_price").agg(F.count("*").alias("_n"))
    rising = Window.partitionBy("product_id").orderBy("unit_price")
    ranked = counts.withColumn("_upto", F.sum("_n").over(rising)).withColumn("_all", F.sum("_n").over(Window.partitionBy("product_id")))
    usual = ranked.where(F.col("_upto") * 2 >= F.col("_all")).groupBy("product_id").agg(F.min("unit_price").alias("usual_price"))
    far = (F.col("unit_price") >= factor * F.col("usual_price")) | (factor * F.col("unit_price") <= F.col("usual_price"))
    found = priced.join(usual, "product_id").where(far)
    texts = stg_order_items.select("id", F.col("price").alias("raw_price"))
    return text_keys(found.join(texts, "id").select(
        "item_id", "product_id", "raw_price", "quantity", "unit_price", "usual_price",
        (F.col("quantity") * (F.col("unit_price") - F.col("usual_price"))).cast("decimal(25,2)").alias("excess_revenue"),
    ))


def ambiguous_lookup_keys(
    customers: DataFrame, products: DataFrame, keyed_orders: DataFrame, keyed_items: DataFrame
) -> DataFrame:
    """Match keys shared by several customers or products, with how many orders or lines use them."""

    def shared(lookup: str, records: DataFrame, text: str, users: DataFrame, user_text: str) -> DataFrame:
        candidates = (
            records.groupBy(match_key(text).alias("match_key"))
            .agg(F.count(F.lit(1)).alias("candidates"))
            .where(F.col("candidates") >= 2)
        )
        used = users.groupBy(match_key(user_text).alias("match_key")).agg(F.count(F.lit(1)).alias("used_by"))
        return candidates.join(used, "match_key", "left").select(
            F.lit(lookup).alias("lookup"), "match_key", "candidates",
            F.coalesce(F.col("used_by"), F.lit(0)).alias("used_by"),
        )

    return shared("customer", customers, "name", keyed_orders, "customer_name").unionByName(
        shared("product", products, "title", keyed_items, "product")
    )


def typing_failures(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per typed column of the rows silver keeps: present source values and those that could not be read.

    One aggregate per table, whatever the number of its typed columns.
    """

    def counts(table: str, rows: DataFrame, columns: dict[str, F.Column]) -> DataFrame:
        aggs = []
        for column, failed in columns.items():
            present = na_to_null(column).isNotNull()
            aggs += [F.count_if(present).alias(f"{column}__present"), F.count_if(present & failed).alias(f"{column}__failed")]
        totals = rows.agg(*aggs)
        return _union([
            totals.select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(f"{column}__present").alias("present"), F.col(f"{column}__failed").alias("failed"),
            )
            for column in columns
        ])

    customers = with_parsed_date(keyed(bronze["customers"], "customers", "customer_id"), "registration_date", "_d")
    orders = with_parsed_date(keyed(bronze["orders"], "orders", "order_id"), "date", "_d")
    products = with_money(keyed(bronze["products"], "products", "product_id"), "cost", "_m")
    items = with_money(keyed(bronze["order_items"], "order_items", "item_id"), "price", "_m")
    return _union([
        counts("customers", customers, {"registration_date": F.col("_d").isNull()}),
        counts("orders", orders, {"date": F.col("_d").isNull()}),
        counts("products", products, {"cost": F.col("_m").isNull()}),
        counts("order_items", items, {"price": F.col("_m").isNull(), "qty": ~is_readable_quantity("qty")}),
    ])


__all__ = [
    "check_foreign_keys", "check_measures", "check_not_null", "check_unique_keys", "check_value_bounds",
    "misspelt_lookups", "present_cells", "price_outliers", "silver_rejects", "typing_failures", "unresolved_lookups", "ambiguous_lookup_keys",
]
