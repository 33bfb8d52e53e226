"""Buying patterns: products that are bought together, and one after another."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import materialize

LEAST_COUNT = 10


def support(rows: int, share: float, least: int = LEAST_COUNT) -> float:
    """The share of `rows` that stands for at least `least` of them and at least `share` of all; half a row less, to be safe from rounding."""
    return (max(least, ceil(round(share * rows, 6))) - 0.5) / rows


def baskets(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The distinct product titles of every order that has any."""
    titles = dim_product.where(F.col("title").isNotNull()).select("product_id", "title")
    lines = fact.where(F.col("order_id").isNotNull()).select("order_id", "product_id").join(titles, "product_id")
    return lines.groupBy("order_id").agg(F.collect_set("title").alias("items"))


def frequent_sets(orders: DataFrame, share: float) -> tuple[DataFrame, int]:
    """(items, orders) for every set of titles in enough orders, and the number of all orders."""
    stored = materialize(orders.select("items"))
    total = stored.count()
    if not total or support(total, share) > 1:
        return stored.limit(0).withColumn("orders", F.lit(0).cast("bigint")), total
    found = FPGrowth(itemsCol="items", minSupport=support(total, share), minConfidence=0.0).fit(stored).freqItemsets
    return materialize(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"))), total


def association_rules(fact: DataFrame, dim_product: DataFrame, share: float = 0.001) -> DataFrame:
    """Each title of every frequent set as the consequent of the others, with confidence and lift.

    A set is frequent in at least ten orders and `share` of all.  Every part of
    a frequent set is frequent too, so its count is at hand.
    """
    sets, total = frequent_sets(baskets(fact, dim_product), share)
    rules = sets.where(F.size("items") > 1).select("items", "orders", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    before = sets.select(F.col("items").alias("antecedent"), F.col("orders").alias("_before"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("_alone"))
    confidence = F.col("orders") / F.col("_before")
    return rules.join(before, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "orders", confidence.alias("confidence"), (confidence / (F.col("_alone") / F.lit(float(max(total, 1))))).alias("lift")
    )


def buying_days(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each customer's buying days in order, each a set of distinct titles; orders that match several customers are left out."""
    known = fact.where("order_id IS NOT NULL AND date_key IS NOT NULL AND customer_id IS NOT NULL")
    lines = known.groupBy("order_id", "product_id").agg(F.min("customer_id").alias("customer_id"), F.max("customer_id").alias("_other"), F.min("date_key").alias("date_key"))
    titles = dim_product.where(F.col("title").isNotNull()).select("product_id", "title")
    bought = lines.where("customer_id = _other").join(titles, "product_id")
    days = bought.groupBy("customer_id", "date_key").agg(F.sort_array(F.collect_set("title")).alias("titles"))
    return days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("date_key", "titles"))).alias("days")).select("customer_id", F.col("days.titles").alias("sequence"))


def next_purchases(fact: DataFrame, dim_product: DataFrame, share: float = 0.01) -> DataFrame:
    """Lists of two or more title sets that enough customers bought on ever later days."""
    stored = materialize(buying_days(fact, dim_product))
    total = stored.count()
    if not total or support(total, share) > 1:
        return stored.select(F.col("sequence").alias("pattern"), F.lit(0).cast("bigint").alias("customers")).limit(0)
    mining = PrefixSpan(minSupport=support(total, share), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = mining.findFrequentSequentialPatterns(stored)
    return found.where(F.size("sequence") > 1).select(F.transform("sequence", lambda titles: F.array_sort(titles)).alias("pattern"), F.col("freq").alias("customers"))
