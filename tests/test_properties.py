"""Properties of the warehouse and reports over the landed tables, checked against brute force."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from salesmart.operators.lookup import balanced_join, hot_keys
from salesmart.plans import analytics, approx, columns, quality, reports
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import BRONZE_COLUMNS
from salesmart.sources import csv as csvsrc


@pytest.fixture(scope="module", params=["small", "odd"])
def wh(request, spark, small_dir, odd_dir):
    return Warehouse.from_landed(spark, small_dir if request.param == "small" else odd_dir)


def test_fact_has_a_row_per_silver_line_and_order_copy(wh):
    copies = wh.orders.groupBy("order_id").count()
    expected = (
        wh.order_items.join(copies, "order_id", "left")
        .select(F.sum(F.coalesce(F.col("count"), F.lit(1)))).first()[0]
    )
    assert wh.fact_sales.count() == expected
    if quality.check_unique_keys(wh.silver(), None).count() == 0:
        assert wh.fact_sales.count() == wh.order_items.count()


def test_calendar_has_no_gaps(wh):
    dates = [r.full_date for r in wh.dim_date.orderBy("full_date").collect()]
    lo_hi = wh.orders.agg(F.min("order_date"), F.max("order_date")).first()
    assert dates[0] == lo_hi[0] and dates[-1] == lo_hi[1]
    assert len(dates) == (lo_hi[1] - lo_hi[0]).days + 1 == len(set(dates))


def test_rejects_account_for_every_landed_row(wh):
    rejects = Counter(r.table_name for r in quality.silver_rejects(wh.bronze).collect())
    for table, df in wh.silver().items():
        assert wh.bronze[table].count() == df.select(df.columns[0]).distinct().count() + rejects[table]


def test_value_tiers_equal_ntile(wh):
    tiers = reports.customer_value_tiers(wh.fact_sales).toPandas()
    n = len(tiers)
    tiers = tiers.sort_values(["tier"], kind="stable")
    sizes = Counter(tiers["tier"])
    q, m = divmod(n, 3)
    assert [sizes.get(t, 0) for t in (1, 2, 3)] == [q + (1 if t <= m else 0) for t in (1, 2, 3)]
    totals = tiers["total_spending"].map(lambda x: -math.inf if x is None else float(x))
    best = {t: tiers[tiers.tier == t] for t in (1, 2, 3)}
    for hi, lo in ((1, 2), (2, 3)):
        if len(best[hi]) and len(best[lo]):
            hi_min = min(float("inf") if x is None else float(x) for x in best[hi]["total_spending"])
            lo_max = max(float("inf") if x is None else float(x) for x in best[lo]["total_spending"])
            assert hi_min >= lo_max
    assert len(totals) == n


def test_global_positions_follow_the_order(spark, wh):
    rows = reports.ordered_region_products(wh.fact_sales, wh.dim_product, wh.dim_store).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [((r.store_region is None, r.store_region or ""), (r.total_revenue is not None, -(r.total_revenue or 0))) for r in rows]
    assert keys == sorted(keys)


def test_approx_pair_counts_within_bounds(wh):
    exact = {(r[0], r[1]): r[2] for r in reports.pair_counts(wh.fact_sales, wh.dim_product).collect()}
    total = wh.fact_sales.where("product_id is not null and order_id is not null").groupBy("order_id", "product_id").count()
    per_order = total.groupBy("order_id").agg(F.sum("count").alias("L"), F.sum(F.col("count") * F.col("count")).alias("sq"))
    p = per_order.select(F.sum((F.col("L") * F.col("L") - F.col("sq")) / 2)).first()[0]
    got = {(r[0], r[1]): r[2] for r in approx.approx_pair_counts(wh.fact_sales, wh.dim_product).collect()}
    for pair, c in exact.items():
        if c > 0.005 * p:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= 0.0025 * p
        assert abs(est - exact[pair]) <= 0.0005 * p


def test_approx_top_products_within_bounds(wh):
    titled = wh.fact_sales.where("product_id is not null").join(wh.dim_product, "product_id")
    exact = {r[0]: r[1] for r in titled.groupBy("title").count().collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in approx.approx_top_products(wh.fact_sales, wh.dim_product).collect()}
    for title, c in exact.items():
        if c > 0.01 * n:
            assert title in got
    for title, est in got.items():
        assert exact[title] >= 0.005 * n
        assert abs(est - exact[title]) <= 0.001 * n
    assert "Reusable Carrier Bag" in got


def test_approx_distinct_buyers_within_five_percent(wh):
    dated = wh.fact_sales.join(wh.dim_date, "date_key")
    exact = {(r[0], r[1]): r[2] for r in dated.groupBy("year", "quarter").agg(F.count_distinct("customer_id")).collect()}
    got = {(r[0], r[1]): r[2] for r in approx.approx_distinct_buyers_by_quarter(wh.fact_sales, wh.dim_date).collect()}
    assert set(got) == set(exact)
    for k, c in exact.items():
        assert abs(got[k] - c) <= 0.05 * c


def test_order_value_quantiles_are_close_in_rank(wh):
    totals = analytics.order_totals(wh.fact_sales).where("revenue is not null")
    stores = wh.fact_sales.select("order_id", "store_id").where("store_id is not null").distinct()
    regioned = totals.join(stores, "order_id").join(wh.dim_store.select("store_id", "region"), "store_id").toPandas()
    got = approx.order_value_quantiles(wh.fact_sales, wh.dim_store).collect()
    for r in got:
        values = sorted(regioned[regioned.region.isna()]["revenue"] if r.store_region is None else regioned[regioned.region == r.store_region]["revenue"])
        n = len(values)
        assert r.orders == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


def test_salted_join_equals_plain_join(wh):
    items = wh.order_items.select("item_id", "product_id")
    products = wh.products.select("product_id", "title")
    hot = hot_keys(items.select("product_id"), 50)
    assert hot.count() >= 1
    salted = balanced_join(items, products, ["product_id"], "left", spread_by=["item_id"], hot=hot, salts=8)
    plain = items.join(products, "product_id", "left")
    assert sorted(map(tuple, salted.select("item_id", "title").collect()), key=str) == sorted(
        map(tuple, plain.select("item_id", "title").collect()), key=str
    )


def test_low_threshold_warehouse_matches(spark, small_dir):
    hot = Warehouse.from_landed(spark, small_dir, hot_rows=20)
    plain = Warehouse.from_landed(spark, small_dir)
    cols = ["item_id", "product_id", "customer_id", "revenue"]
    assert sorted(map(tuple, hot.fact_sales.select(cols).collect()), key=str) == sorted(
        map(tuple, plain.fact_sales.select(cols).collect()), key=str
    )


def test_csv_round_trip_keeps_text_and_order(spark, odd_dir, tmp_path):
    stg = spark.read.parquet(f"{odd_dir}/stg_order_items.parquet")
    cols = BRONZE_COLUMNS["order_items"]
    path = str(tmp_path / "order_items.csv")
    (
        stg.orderBy("id").select(*[F.col(f"`{c}`") for c in cols]).write.option("header", True)
        .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    scanned = csvsrc.scan_csv(spark, path, cols).orderBy("file_row").collect()
    expected = stg.orderBy("id").select(*[columns.na_to_null(c).alias(c) for c in cols]).collect()
    assert [r.file_row for r in scanned] == list(range(1, len(expected) + 1))
    assert [tuple(r)[1:] for r in scanned] == [tuple(r) for r in expected]


def test_csv_extra_field_fails(spark, tmp_path):
    path = tmp_path / "order_items.csv"
    # Made-up lines; the second has one field too many.
    path.write_text("item,order,product,qty,price\n1,2,Lamp,1,5\n2,2,Lamp,1,5,oops\n", encoding="utf-8")
    with pytest.raises(Exception):
        csvsrc.scan_csv(spark, str(path), BRONZE_COLUMNS["order_items"]).collect()


def test_salted_rejects_equal_plain_rejects(spark, small_dir):
    bronze = Warehouse.from_landed(spark, small_dir).bronze
    salted = quality.silver_rejects(bronze, hot_rows=2)
    plain = quality.silver_rejects(bronze, hot_rows=1 << 40)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_csv_header_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "order_items.csv"
    # Made-up lines behind a UTF-8 byte order mark; a quoted cell holds a comma, a quote and a line break.
    path.write_text('\ufeffItem,Order,Product,Qty,Price\n1,2,"Lamp, ""big""\nnew",1,5\n3,4,NA,,x\n', encoding="utf-8")
    rows = [tuple(r) for r in csvsrc.scan_csv(spark, str(path), BRONZE_COLUMNS["order_items"]).orderBy("file_row").collect()]
    assert rows == [(1, "1", "2", 'Lamp, "big"\nnew', "1", "5"), (2, "3", "4", None, None, "x")]
