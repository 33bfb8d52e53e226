"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.workspace import materialize


def _closer(links: DataFrame, larger: bool) -> DataFrame:
    """Links every node's neighbours, larger ones or those up to itself, with the smallest node among it and its neighbours."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select(F.col("b").alias("u"), F.col("a").alias("v"))) if larger else links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(least, "u")
    if larger:
        return linked.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    return linked.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has links, as rows (node, component); `links` has columns a and b.

    Alternating star contraction: the number of rounds grows with the logarithm
    of the number of links.  Each round is written to the shared folder, and
    only a count and a checksum reach the driver.
    """
    links, seen = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links, seen = materialize(_closer(_closer(links, larger=True), larger=False)), state
