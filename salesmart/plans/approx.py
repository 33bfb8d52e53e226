"""Approximate analytics with stated error bounds, for very large fact tables.

- Distinct buyers per quarter: HyperLogLog sketches per day, unioned into
  quarters (mergeable, so a day's sketch is built once and reused).
- Order value quantiles per region: Greenwald-Khanna summaries
  (`percentile_approx`), which return actual order totals.
- Top products by lines: Spark's frequent-items sketch, in bounded memory.
- Frequent product pairs: exact counts for the only pairs that can reach
  the reporting threshold, found with an a-priori bound, so the long tail
  of rare pairs is never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.baskets import order_product_lines
from ..operators.lookup import balanced_join
from ..workspace import materialize

TOTAL = "decimal(25,2)"


def approx_distinct_buyers_by_quarter(fact: DataFrame, dim_date: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per calendar quarter (about 0.8% standard error at lg_config_k=14)."""
    daily = fact.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch")
    )
    cal = dim_date.select("date_key", F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"))
    return (
        daily.join(cal, "date_key")
        .groupBy("year", "quarter")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select("year", "quarter", F.hll_sketch_estimate("sketch").cast("double").alias("buyers_estimate"))
    )


def order_value_quantiles(
    fact: DataFrame, dim_store: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per store region: order count, and approximate median and 90th percentile order value.

    The rank error is at most n / accuracy (0.01% by default), and each
    estimate is an actual order total of the region.
    """
    totals = (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("revenue").alias("revenue"), F.max("store_id").alias("store_id"))
        .where(F.col("revenue").isNotNull() & F.col("store_id").isNotNull())
    )
    regions = dim_store.select("store_id", F.col("region").alias("store_region"))
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return (
        totals.join(regions, "store_id")
        .groupBy("store_region")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "store_region", "orders",
            F.col("q")[0].cast(TOTAL).alias("p50"), F.col("q")[1].cast(TOTAL).alias("p90"),
        )
    )


def approx_top_products(
    fact: DataFrame, dim_product: DataFrame, hot_products: DataFrame | None = None,
    tracked: int = 10_000, report_share: float = 0.009,
) -> DataFrame:
    """Titles on the most order lines with estimated line counts, from one bounded-memory pass.

    At most 1 / `report_share` titles can hold `report_share` (0.9%) of the
    lines each, so Spark's frequent-items sketch is asked for more than that.
    With `tracked` items its estimates are within 0.03% of all lines: every
    title above 1% is listed and none below 0.85%.
    """
    lines = fact.where(F.col("product_id").isNotNull()).select("item_id", "product_id")
    titled = balanced_join(
        lines, dim_product.select("product_id", F.col("title").alias("product_title")), ["product_id"], "inner",
        spread_by=["item_id"], hot=hot_products,
    )
    most = int(2 / report_share)
    sketch = titled.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(product_title, {most}, {tracked})").alias("top"))
    return (
        sketch.select("n", F.explode("top").alias("top"))
        .where(F.col("top.count") >= F.lit(report_share) * F.col("n"))
        .select(F.col("top.item").alias("product_title"), F.col("top.count").alias("lines_estimate"))
    )


def approx_pair_counts(fact: DataFrame, dim_product: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Title pairs on at least `min_share` of all line pairs, with their pair counts.

    With L the resolved lines of an order and n the lines of each product in
    it, the order holds (L^2 - sum n^2)/2 line pairs, and product p takes part
    in n_p (L - n_p) of them.  A title pair can only reach `min_share` of all
    pairs P if each of its titles takes part in that many pairs, so only the
    products of such titles are paired, and their counts are exact.
    """
    reduced = materialize(order_product_lines(fact))
    per_order = reduced.groupBy("order_id").agg(
        F.sum("n").alias("L"), F.sum(F.col("n") * F.col("n")).alias("sq")
    )
    total_pairs = per_order.select(F.sum((F.col("L") * F.col("L") - F.col("sq")) / 2)).scalar()
    titles = dim_product.select("product_id", F.col("title").alias("title"))
    weights = (
        reduced.join(per_order.select("order_id", "L"), "order_id")
        .groupBy("product_id")
        .agg(F.sum(F.col("n") * (F.col("L") - F.col("n"))).alias("w"))
        .join(titles, "product_id")
    )
    heavy_titles = weights.groupBy("title").agg(F.sum("w").alias("w")).where(F.col("w") >= F.lit(min_share) * total_pairs)
    heavy = heavy_titles.select(F.col("title").alias("heavy_title"))
    # NULL is a title like any other here, so the match is null-safe.
    candidates = titles.join(heavy, titles["title"].eqNullSafe(heavy["heavy_title"]), "left_semi").select("product_id")
    # At most 2 / min_share titles qualify, so the candidate product list is small.
    kept = reduced.join(F.broadcast(candidates), "product_id", "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = (
        a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id")))
        .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
        .agg(F.sum(F.col("a.n") * F.col("b.n")).alias("pairs"))
    )
    ta = titles.select(F.col("product_id").alias("product_a"), F.col("title").alias("primary_product"))
    tb = titles.select(F.col("product_id").alias("product_b"), F.col("title").alias("secondary_product"))
    return (
        pairs.join(ta, "product_a").join(tb, "product_b")
        .groupBy("primary_product", "secondary_product")
        .agg(F.sum("pairs").cast("bigint").alias("pairs_estimate"))
        .where(F.col("pairs_estimate") >= F.lit(min_share) * total_pairs)
    )
