"""Dashboard reports over the gold star schema.

Every report first aggregates the fact on the dimension keys it needs (a
partial, map-side combined aggregate, so a hot customer or product collapses
to one row per map task), then joins the much smaller result to the
dimensions, then regroups by the dimension attributes.  Totals are exact
decimal sums; NULL revenue is skipped and an all-NULL group gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.baskets import attribute_pair_counts, title_pair_counts
from ..operators.lookup import balanced_join
from ..operators.ranking import global_positions, global_top_k, top_n_per_group, value_tiers, with_tier
from ..workspace import materialize

TOTAL = "decimal(25,2)"


def _sum(c: str) -> F.Column:
    return F.sum(c).cast(TOTAL)


# Regional top products -----------------------------------------------------

def revenue_by_region_product(fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Exact revenue per (store region, product title); lines without product or store drop out."""
    by_keys = (
        fact.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        by_keys.join(dim_store.select("store_id", F.col("region").alias("store_region")), "store_id")
        .join(dim_product.select("product_id", F.col("title").alias("product_name")), "product_id")
        .groupBy("store_region", "product_name")
        .agg(_sum("revenue").alias("total_revenue"))
    )


def region_order() -> list[F.Column]:
    """Region ascending with NULL last, then total descending with NULL first."""
    return [F.col("store_region").asc_nulls_last(), F.col("total_revenue").desc_nulls_first()]


def top_products_per_region(
    fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame, ranks: int = 5
) -> DataFrame:
    """Rows with the `ranks` highest distinct totals per region, ties kept, with their dense rank."""
    totals = revenue_by_region_product(fact, dim_product, dim_store)
    return top_n_per_group(totals, "store_region", "total_revenue", ranks, "sales_rank")


def regional_top_products(
    fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame, ranks: int = 5
) -> DataFrame:
    """Top product titles by revenue in each store region (the flagship report)."""
    top = top_products_per_region(fact, dim_product, dim_store, ranks)
    return top.select(
        "store_region", "product_name", F.col("total_revenue").cast("double").alias("total_revenue")
    ).orderBy(*region_order(), F.col("product_name").asc_nulls_last())


def ordered_region_products(fact: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """All regional product totals with their 1-based position: region ascending (NULL last), total descending (NULL first)."""
    totals = revenue_by_region_product(fact, dim_product, dim_store)
    order = [*region_order(), F.col("product_name").asc_nulls_last()]
    return global_positions(totals, order, "position").select(
        "position", "store_region", "product_name", "total_revenue"
    )


# Customer segments ---------------------------------------------------------

def spend_by_customer(fact: DataFrame) -> DataFrame:
    """Exact revenue per customer key, with one group for lines without a customer."""
    return fact.groupBy("customer_id").agg(_sum("revenue").alias("total_spending"))


def spend_order() -> list[F.Column]:
    """Total spending descending with NULL first; ties by customer key."""
    return [F.col("total_spending").desc_nulls_first(), F.col("customer_id").asc_nulls_last()]


def customer_value_tiers(fact: DataFrame) -> DataFrame:
    """Every spending group with its equal-count value tier, highest spenders first."""
    return value_tiers(spend_by_customer(fact), "total_spending", [F.col("customer_id").asc_nulls_last()])


def top_spenders(fact: DataFrame, k: int = 15) -> DataFrame:
    return global_top_k(spend_by_customer(fact), spend_order(), k)


def customer_segments(fact: DataFrame, dim_customer: DataFrame, k: int = 15) -> DataFrame:
    """The `k` highest-spending customers with their tier among all spending groups.

    Tiers are cut over all groups, the NULL-customer group included, which
    takes a tier slot and drops out.  A tier depends only on a group's
    position and the number of groups, so the first `k` + 1 groups suffice:
    every customer of the fact is in `dim_customer`, as the foreign key check
    makes sure.  The groups are stored, as they are counted and ranked.
    """
    spending = materialize(spend_by_customer(fact))
    groups = spending.select(F.count(F.lit(1))).scalar()
    first = global_top_k(spending, spend_order(), k + 1)
    positioned = first.withColumn("_pos", F.row_number().over(Window.orderBy(*spend_order())))
    tiers = with_tier(positioned, "_pos", groups).where(F.col("customer_id").isNotNull())
    names = dim_customer.select("customer_id", F.col("name").alias("customer_full_name"))
    joined = tiers.join(names, "customer_id")
    top = global_top_k(joined, spend_order(), k)
    return top.select(
        "customer_full_name",
        F.col("total_spending").cast("double").alias("total_spending"),
        "value_segment",
    )


# Product affinity ----------------------------------------------------------

def pair_order() -> list[F.Column]:
    """Pair count descending; ties by the two titles."""
    return [
        F.col("times_purchased_together").desc(),
        F.col("primary_product").asc_nulls_last(),
        F.col("secondary_product").asc_nulls_last(),
    ]


def pair_counts(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    return title_pair_counts(fact, dim_product)


def product_affinity(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The `k` product title pairs most often bought together, counting line pairs."""
    return global_top_k(pair_counts(fact, dim_product), pair_order(), k)


# Retention -----------------------------------------------------------------

def customer_quarters(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct (customer_id, year, quarter) of dated lines; NULL customers form one group."""
    days = fact.groupBy("customer_id", "date_key").agg(F.count(F.lit(1)).alias("lines"))
    cal = dim_date.select("date_key", F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"))
    return days.join(cal, "date_key").select("customer_id", "year", "quarter").distinct()


def active_quarters(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Number of distinct calendar quarters with a dated line, per customer group."""
    return customer_quarters(fact, dim_date).groupBy("customer_id").agg(F.count(F.lit(1)).alias("q_active"))


def repeat_share(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row: groups active in more than one quarter, all groups, and the share in percent."""
    active = active_quarters(fact, dim_date)
    return active.agg(
        F.count_if(F.col("q_active") > 1).alias("retained"),
        F.count(F.lit(1)).alias("buyers"),
    ).withColumn(
        "repeat_share", F.try_divide(F.col("retained").cast("double") * F.lit(100.0), F.col("buyers").cast("double"))
    )


def retention_rate(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row: the repeat share as text with one decimal and `%`, `0.0%` when nothing is dated.

    `format_number` rounds the exact binary value half to even, so 6.25
    gives 6.2 and 0.35 gives 0.3.
    """
    share = repeat_share(fact, dim_date)
    rate = F.coalesce(F.col("repeat_share"), F.lit(0.0))
    return share.select(F.concat(F.format_number(rate, 1), F.lit("%")).alias("retention_rate"))


# Star join -----------------------------------------------------------------

def star_join(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_store: DataFrame,
    dim_product: DataFrame,
    hot=None,
) -> DataFrame:
    """Fact lines joined to all four dimensions (inner joins: unresolved lines drop out).

    The calendar and store dimensions are bounded by days and stores; the
    customer and product joins salt the hot keys (walk-in account, carrier bag).
    """
    lines = fact.select("item_id", "date_key", "customer_id", "store_id", "product_id", "quantity", "revenue")
    lines = lines.join(dim_date.select("date_key", "full_date"), "date_key")
    lines = lines.join(dim_store.select("store_id", F.col("region").alias("store_region")), "store_id")
    lines = balanced_join(
        lines, dim_customer.select("customer_id", F.col("name").alias("customer_name")), ["customer_id"], "inner",
        spread_by=["item_id"], hot=hot.customer_ids if hot is not None else None,
    )
    lines = balanced_join(
        lines, dim_product.select("product_id", F.col("title").alias("product_title")), ["product_id"], "inner",
        spread_by=["item_id"], hot=hot.product_ids if hot is not None else None,
    )
    return lines.select("item_id", "full_date", "customer_name", "store_region", "product_title", "quantity", "revenue")


def category_affinity(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Line-pair counts between the categories of products bought in the same order.

    Pairs are formed as for product affinity (the first product has the
    smaller id), then counted per (primary category, secondary category);
    a NULL category is a value of its own.
    """
    return attribute_pair_counts(fact, dim_product, "category", ("primary_category", "secondary_category"))
