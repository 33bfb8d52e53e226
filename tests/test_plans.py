"""Physical plans: no Cartesian products or nested loops, no row-at-a-time Python, partial per-group limits."""

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.spelling import one_error_apart
from salesmart.plans import analytics
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.landed import read_all_landed

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

QUERIES = [
    "regional_top_products", "customer_segments", "product_affinity", "retention_rate", "pair_counts",
    "basket_pairs", "star_join", "fact_sales", "silver_order_items", "silver_orders", "check_foreign_keys",
    "silver_rejects", "quarterly_cohort_retention", "revenue_by_quarter_region", "approx_pair_counts",
    "category_affinity", "customer_lifetime_value", "check_value_bounds", "typing_failures",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_or_python_rows(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert not [k for k in FORBIDDEN if k in text]


def test_keep_first_and_top_n_limit_before_the_shuffle(spark, small_dir):
    for name in ("silver_order_items", "regional_top_products"):
        text = plan(getattr(jobs, name)(spark, small_dir))
        assert "WindowGroupLimit" in text and "Partial" in text


def test_large_tables_are_dealt_by_key_before_they_are_sorted(spark, small_dir):
    """Only an id that repeats very often needs the limit before the shuffle, which sorts whole scan tasks."""
    bronze = read_all_landed(spark, small_dir)
    one_id = F.when(F.col("id") % 100 == 0, F.col("item")).otherwise("0")  # made up for the test: most lines have the same id
    repeated = bronze["order_items"].withColumn("item", one_id)
    for lines, dealt_first in ((bronze["order_items"], True), (repeated, False)):
        items = Warehouse(bronze | {"order_items": lines}, hot_rows=1000).packed_items
        below = plan(items).split("Exchange hashpartitioning(item_id")[1].split("Scan parquet")[0].split("FileScan")[0]
        assert ("Sort [" not in below) == dealt_first
        expected = Warehouse(bronze | {"order_items": lines}, hot_rows=1 << 40).packed_items
        assert items.exceptAll(expected).isEmpty() and expected.exceptAll(items).isEmpty()


def test_reports_aggregate_before_joining_dimensions(spark, small_dir):
    text = plan(jobs.revenue_by_region_product(spark, small_dir))
    assert "partial_sum" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan(jobs.registrations_by_month(spark, small_dir))
    assert "loaded_at" not in text.split("ReadSchema")[-1].split("\n")[0]


def test_lines_find_their_product_once(spark, small_dir):
    """Title lookup, order and the order's customer: the cost comes with the title lookup."""
    optimized = jobs.spend_by_customer(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Join LeftOuter") == 3


def test_pair_counting_deals_lines_by_order_once(spark, small_dir):
    """Lines and orders meet by order on both sides of the pairs, and stay there to be paired."""
    assert plan(jobs.pair_counts(spark, small_dir)).count("Exchange hashpartitioning(order_id") == 4


def line_scans(df) -> int:
    """How often a plan reads the landed order lines."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return sum("Relation [" in line and "item#" in line for line in lines)


def test_lifetime_value_reads_the_lines_once(spark, small_dir):
    assert line_scans(jobs.customer_lifetime_value(spark, small_dir)) == 1


def test_segments_rank_stored_spending(spark, small_dir):
    assert line_scans(jobs.customer_segments(spark, small_dir)) == 0


def test_customer_versions_are_found_for_stored_orders(spark, small_dir):
    assert line_scans(jobs.sales_by_customer_version(spark, small_dir)) == 0


def test_price_outliers_judge_stored_lines(spark, small_dir):
    """The landed lines are read once more, for their price texts."""
    assert line_scans(jobs.price_outliers(spark, small_dir)) == 1


def test_store_revenue_is_summed_over_packed_keys(spark, small_dir, monkeypatch):
    seen = []
    report = analytics.revenue_by_store
    monkeypatch.setattr(analytics, "revenue_by_store", lambda fact, stores: seen.append(dict(fact.dtypes)) or report(fact, stores))
    assert dict(jobs.revenue_by_store(spark, small_dir).dtypes)["store_id"] == "string"
    assert seen[0]["order_id"] == seen[0]["store_id"] == "binary"


def test_spelling_variants_are_not_broadcast(spark):
    typed, known = spark.createDataFrame([("blu lamp",)], "typed_key string"), spark.createDataFrame([("blue lamp",)], "known_key string")
    assert "Broadcast" not in plan(one_error_apart(typed, known))


@pytest.mark.parametrize("name", ["check_unique_keys", "check_not_null", "check_foreign_keys"])
def test_checks_read_stored_lines(spark, small_dir, name):
    """The checks cover several tables built from the order lines, which are built once."""
    assert line_scans(getattr(jobs, name)(spark, small_dir)) == 0
