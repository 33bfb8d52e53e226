"""The warehouse and its queries restated in DuckDB SQL, as an independent check of the Spark jobs.

Each constant is one SQL statement over the five landed tables registered as
views `stg_customers`, `stg_stores`, `stg_products`, `stg_orders` and
`stg_order_items`.  The statements share one chain of common table
expressions that rebuilds silver and gold with DuckDB's own functions
(RE2 patterns without look-around, `sha1`, `try_strptime`, list functions),
so an agreement with the Spark result is evidence for both.
"""

from __future__ import annotations

from ..functions.text import NA_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in ("", *NA_TOKENS))
_WS = r"[\t\n\x0b\f\r\x1c-\x20\x{85}\p{Z}]"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_NS = "550e8400e29b41d4a716446655440000"


def na(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(x: str) -> str:
    ch = "substr(s, i, 1)"
    prev = "substr(s, i - 1, 1)"
    body = (
        f"CASE WHEN regexp_full_match({ch}, '\\p{{L}}') AND (i = 1 OR NOT regexp_full_match({prev}, '\\p{{L}}')) "
        f"THEN upper({ch}) ELSE lower({ch}) END"
    )
    return f"(SELECT array_to_string(list_transform(range(1, length(s) + 1), lambda i: {body}), '') FROM (SELECT {x} AS s))"


def match_key(x: str) -> str:
    words = f"regexp_split_to_array(lower(coalesce({na(x)}, '')), '{_WS}+')"
    return f"array_to_string(list_sort(list_filter({words}, lambda w: w <> '')), ' ')"


def key_text(x: str) -> str:
    return f"regexp_replace({strip(na(x))}, '\\.0$', '')"


def key_from_text(t: str) -> str:
    bare = f"replace(regexp_replace(replace(replace({t}, 'urn:', ''), 'uuid:', ''), '^[{{}}]+|[{{}}]+$', '', 'g'), '-', '')"
    h = f"sha1(unhex('{_NS}') || encode({t}))"
    v5 = (
        f"substr({h}, 1, 12) || '5' || substr({h}, 14, 3) || "
        f"translate(substr({h}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr({h}, 18, 15)"
    )
    hex32 = f"(CASE WHEN regexp_full_match({bare}, '[0-9a-fA-F]{{32}}') THEN lower({bare}) ELSE {v5} END)"
    dashed = (
        f"substr({hex32}, 1, 8) || '-' || substr({hex32}, 9, 4) || '-' || substr({hex32}, 13, 4) || '-' || "
        f"substr({hex32}, 17, 4) || '-' || substr({hex32}, 21, 12)"
    )
    return f"(CASE WHEN {t} IS NULL THEN NULL ELSE {dashed} END)"


def surrogate(x: str) -> str:
    return key_from_text(key_text(x))


def parse_date(x: str) -> str:
    s = strip(na(x))
    return (
        f"(CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') AND substr({s}, 1, 4) <> '0000' "
        f"THEN try_strptime({s}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({s}, '\\d{{1,2}}[./]\\d{{1,2}}[./]\\d{{4}}') AND right({s}, 4) <> '0000' "
        f"THEN coalesce(try_strptime({s}, '%d.%m.%Y'), try_strptime({s}, '%d/%m/%Y')) END)::DATE"
    )


def parse_money(x: str) -> str:
    t = strip(f"replace(replace({strip(na(x))}, '$', ''), ',', '')")
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DECIMAL(10,2)) END)"


def money_overflow(x: str) -> str:
    t = strip(f"replace(replace({strip(na(x))}, '$', ''), ',', '')")
    return f"(regexp_full_match({t}, '{_NUMBER}') AND TRY_CAST({t} AS DECIMAL(10,2)) IS NULL)"


def qty_readable(x: str) -> str:
    return f"coalesce(regexp_full_match({strip(na(x))}, '{_NUMBER}'), false)"


def parse_qty(x: str) -> str:
    t = strip(na(x))
    return f"(CASE WHEN {qty_readable(x)} THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) ELSE 1 END)"


def qty_overflow(x: str) -> str:
    t = strip(na(x))
    return f"({qty_readable(x)} AND TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) IS NULL)"


def _keep_first(source: str, key_expr: str, key: str) -> str:
    return (
        f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY id) AS rn "
        f"FROM (SELECT *, {key_expr} AS {key} FROM {source}) WHERE {key} IS NOT NULL) WHERE rn = 1)"
    )


WAREHOUSE_CTES = f"""
WITH
k_customers AS {_keep_first("stg_customers", surrogate("customer_id"), "customer_id_key")},
silver_customers AS (
  SELECT customer_id_key AS customer_id, {na("name")} AS name, {na("city")} AS city,
         {parse_date("registration_date")} AS registration_date, {title(strip(na("type")))} AS customer_type
  FROM k_customers),
k_stores AS {_keep_first("stg_stores", surrogate("store"), "store_key")},
cleaned_stores AS (
  SELECT store_key AS store_id, {title(strip(na("title")))} AS title, {na("city")} AS city,
         {title(strip(na("region")))} AS region0, region AS raw_region
  FROM k_stores),
silver_stores AS (
  SELECT store_id, title, city,
         CASE WHEN region0 IS NULL OR region0 = 'None'
              THEN list_filter(regexp_split_to_array(title, '{_WS}+'), lambda w: w <> '')[-1]
              ELSE region0 END AS region,
         raw_region
  FROM cleaned_stores),
k_products AS {_keep_first("stg_products", surrogate("product"), "product_key")},
silver_products AS (
  SELECT product_key AS product_id, {strip(na("title"))} AS title, {title(strip(na("category")))} AS category,
         {parse_money("cost")} AS cost
  FROM k_products),
k_orders AS {_keep_first("stg_orders", surrogate('"order"'), "order_key")},
customer_keys AS (SELECT {match_key("name")} AS match_key, customer_id FROM silver_customers),
silver_orders AS (
  SELECT o.order_key AS order_id, c.customer_id, {na("o.customer_name")} AS customer_name,
         {surrogate("o.store")} AS store_id, {parse_date("o.date")} AS order_date,
         lower({strip(na("o.status"))}) AS status
  FROM k_orders o LEFT JOIN customer_keys c ON {match_key("o.customer_name")} = c.match_key),
k_items AS {_keep_first("stg_order_items", surrogate("item"), "item_key")},
product_keys AS (SELECT {match_key("title")} AS match_key, product_id FROM silver_products),
silver_order_items AS (
  SELECT i.item_key AS item_id, {surrogate('i."order"')} AS order_id, p.product_id,
         {na("i.product")} AS product_title, {parse_qty("i.qty")} AS quantity, {parse_money("i.price")} AS unit_price
  FROM k_items i LEFT JOIN product_keys p ON {match_key("i.product")} = p.match_key),
dim_date AS (
  SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_key, d::DATE AS full_date,
         year(d)::SMALLINT AS year, quarter(d)::SMALLINT AS quarter, month(d)::SMALLINT AS month,
         weekofyear(d)::SMALLINT AS week, isodow(d)::SMALLINT AS day_of_week, day(d)::SMALLINT AS day_of_month
  FROM (SELECT unnest(generate_series(min(order_date)::TIMESTAMP, max(order_date)::TIMESTAMP, INTERVAL 1 DAY)) AS d
        FROM silver_orders HAVING min(order_date) IS NOT NULL)),
dim_customer AS (SELECT customer_id, name, city, customer_type, registration_date FROM silver_customers),
dim_product AS (SELECT product_id, title, category, cost::DECIMAL(12,2) AS cost FROM silver_products),
dim_store AS (SELECT store_id, title, city, region FROM silver_stores),
fact_sales AS (
  SELECT i.item_id, i.order_id,
         (year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date))::INTEGER AS date_key,
         o.customer_id, o.store_id, i.product_id, i.quantity, i.unit_price::DECIMAL(12,2) AS unit_price,
         (i.quantity * i.unit_price)::DECIMAL(15,2) AS revenue,
         (i.quantity * p.cost)::DECIMAL(15,2) AS cost,
         ((i.quantity * i.unit_price)::DECIMAL(15,2) - (i.quantity * p.cost)::DECIMAL(15,2))::DECIMAL(15,2) AS margin
  FROM silver_order_items i
  LEFT JOIN silver_orders o ON i.order_id = o.order_id
  LEFT JOIN silver_products p ON i.product_id = p.product_id),
region_product AS (
  SELECT s.region AS store_region, p.title AS product_name, sum(f.revenue)::DECIMAL(25,2) AS total_revenue
  FROM fact_sales f JOIN dim_store s ON f.store_id = s.store_id JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY ALL),
spend AS (SELECT customer_id, sum(revenue)::DECIMAL(25,2) AS total_spending FROM fact_sales GROUP BY customer_id),
line_pairs AS (
  SELECT a.order_id, a.item_id AS item_id_a, b.item_id AS item_id_b, a.product_id AS product_id_a, b.product_id AS product_id_b
  FROM fact_sales a JOIN fact_sales b ON a.order_id = b.order_id AND a.product_id < b.product_id),
title_pairs AS (
  SELECT pa.title AS primary_product, pb.title AS secondary_product, count(*) AS times_purchased_together
  FROM line_pairs l JOIN dim_product pa ON l.product_id_a = pa.product_id JOIN dim_product pb ON l.product_id_b = pb.product_id
  GROUP BY ALL),
active AS (
  SELECT f.customer_id, count(DISTINCT (d.year, d.quarter)) AS q_active
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY f.customer_id)
"""


def _q(body: str) -> str:
    return WAREHOUSE_CTES + body


SILVER_CUSTOMERS_SQL = _q("SELECT * FROM silver_customers")
SILVER_STORES_SQL = _q("SELECT store_id, title, city, region FROM silver_stores")
SILVER_PRODUCTS_SQL = _q("SELECT * FROM silver_products")
SILVER_ORDERS_SQL = _q("SELECT * FROM silver_orders")
SILVER_ORDER_ITEMS_SQL = _q("SELECT * FROM silver_order_items")
DIM_DATE_SQL = _q("SELECT * FROM dim_date")
DIM_CUSTOMER_SQL = _q("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _q("SELECT * FROM dim_product")
DIM_STORE_SQL = _q("SELECT * FROM dim_store")
FACT_SALES_SQL = _q("SELECT * FROM fact_sales")

REGIONAL_TOP_PRODUCTS_SQL = _q("""
SELECT store_region, product_name, total_revenue::DOUBLE AS total_revenue FROM (
  SELECT *, dense_rank() OVER (PARTITION BY store_region ORDER BY total_revenue DESC NULLS FIRST) AS r FROM region_product)
WHERE r <= 5 ORDER BY store_region ASC NULLS LAST, total_revenue DESC NULLS FIRST""")

CUSTOMER_SEGMENTS_SQL = _q("""
SELECT c.name AS customer_full_name, t.total_spending::DOUBLE AS total_spending,
       CASE t.tier WHEN 1 THEN 'High Value' WHEN 2 THEN 'Mid Value' ELSE 'Low Value' END AS value_segment
FROM (SELECT *, ntile(3) OVER (ORDER BY total_spending DESC NULLS FIRST, customer_id ASC NULLS LAST) AS tier FROM spend) t
JOIN dim_customer c ON t.customer_id = c.customer_id
ORDER BY t.total_spending DESC NULLS FIRST, t.customer_id LIMIT 15""")

PRODUCT_AFFINITY_SQL = _q("""
SELECT * FROM title_pairs
ORDER BY times_purchased_together DESC, primary_product ASC NULLS LAST, secondary_product ASC NULLS LAST LIMIT 10""")

RETENTION_RATE_SQL = _q("""
SELECT printf('%.1f', coalesce(count(*) FILTER (WHERE q_active > 1) * 100.0 / nullif(count(*), 0), 0)::DOUBLE) || '%' AS retention_rate
FROM active""")

REVENUE_BY_REGION_PRODUCT_SQL = _q("SELECT * FROM region_product")

TOP_N_PER_GROUP_SQL = _q("""
SELECT * FROM (SELECT *, dense_rank() OVER (PARTITION BY store_region ORDER BY total_revenue DESC NULLS FIRST)::INTEGER AS sales_rank
               FROM region_product) WHERE sales_rank <= 5""")

SPEND_BY_CUSTOMER_SQL = _q("SELECT * FROM spend")

GLOBAL_TOP_K_SQL = _q("SELECT * FROM spend ORDER BY total_spending DESC NULLS FIRST, customer_id ASC NULLS LAST LIMIT 15")

PAIR_COUNTS_SQL = _q("SELECT * FROM title_pairs")

ACTIVE_QUARTERS_SQL = _q("SELECT * FROM active")

REPEAT_SHARE_SQL = _q("""
SELECT count(*) FILTER (WHERE q_active > 1) AS retained, count(*) AS buyers,
       (count(*) FILTER (WHERE q_active > 1) * 100.0 / nullif(count(*), 0))::DOUBLE AS repeat_share FROM active""")

BASKET_PAIRS_SQL = _q("SELECT * FROM line_pairs")

STAR_JOIN_SQL = _q("""
SELECT f.item_id, d.full_date, c.name AS customer_name, s.region AS store_region, p.title AS product_title, f.quantity, f.revenue
FROM fact_sales f JOIN dim_date d USING (date_key) JOIN dim_customer c USING (customer_id)
JOIN dim_store s USING (store_id) JOIN dim_product p USING (product_id)""")

DAILY_SALES_SQL = _q("""
SELECT date_key, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(quantity)::BIGINT AS units,
       sum(revenue)::DECIMAL(25,2) AS revenue, sum(cost)::DECIMAL(25,2) AS cost, sum(margin)::DECIMAL(25,2) AS margin
FROM fact_sales WHERE date_key IS NOT NULL GROUP BY date_key""")

ORDER_TOTALS_SQL = _q("""
SELECT order_id, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(25,2) AS revenue,
       count(*) FILTER (WHERE revenue IS NULL) AS unpriced_lines
FROM fact_sales GROUP BY order_id""")

BASKET_SIZE_DISTRIBUTION_SQL = _q("""
SELECT lines, count(*) AS orders FROM (SELECT order_id, count(*) AS lines FROM fact_sales GROUP BY order_id)
GROUP BY lines""")

REVENUE_BY_ORDER_STATUS_SQL = _q("""
SELECT st.status, count(DISTINCT st.order_id) AS orders, count(f.item_id) AS lines, sum(f.revenue)::DECIMAL(25,2) AS revenue
FROM (SELECT DISTINCT order_id, status FROM silver_orders) st LEFT JOIN fact_sales f ON f.order_id = st.order_id
GROUP BY st.status""")

RETURNS_BY_PRODUCT_SQL = _q("""
SELECT p.title AS product_title, count(*) AS return_lines, sum(f.quantity)::BIGINT AS units, sum(f.revenue)::DECIMAL(25,2) AS revenue
FROM fact_sales f JOIN dim_product p USING (product_id) WHERE f.quantity < 0 GROUP BY p.title""")

MARGIN_BY_CATEGORY_SQL = _q("""
SELECT p.category, count(*) AS lines, sum(f.revenue)::DECIMAL(25,2) AS revenue, sum(f.cost)::DECIMAL(25,2) AS cost,
       sum(f.margin)::DECIMAL(25,2) AS margin
FROM fact_sales f JOIN dim_product p USING (product_id) GROUP BY p.category""")

REVENUE_BY_STORE_SQL = _q("""
SELECT s.store_id, s.title, s.region, count(DISTINCT f.order_id) AS orders, count(*) AS lines, sum(f.revenue)::DECIMAL(25,2) AS revenue
FROM fact_sales f JOIN dim_store s USING (store_id) GROUP BY ALL""")

REVENUE_BY_CUSTOMER_TYPE_SQL = _q("""
SELECT c.customer_type, count(DISTINCT f.customer_id) AS customers, count(*) AS lines, sum(f.revenue)::DECIMAL(25,2) AS revenue
FROM fact_sales f JOIN dim_customer c USING (customer_id) GROUP BY c.customer_type""")

REGISTRATIONS_BY_MONTH_SQL = _q("""
SELECT year(registration_date)::INTEGER AS year, month(registration_date)::INTEGER AS month, count(*) AS customers
FROM silver_customers WHERE registration_date IS NOT NULL GROUP BY ALL""")

DAYS_TO_FIRST_ORDER_SQL = _q("""
SELECT c.customer_id, c.registration_date, o.first_order_date, (o.first_order_date - c.registration_date)::INTEGER AS days
FROM (SELECT customer_id, min(order_date) AS first_order_date FROM silver_orders
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id) o
JOIN silver_customers c USING (customer_id)""")

CUSTOMER_QUARTER_REVENUE_SQL = _q("""
SELECT f.customer_id, d.year::INTEGER AS year, d.quarter::INTEGER AS quarter, count(*) AS lines, sum(f.revenue)::DECIMAL(25,2) AS revenue
FROM fact_sales f JOIN dim_date d USING (date_key) GROUP BY ALL""")

REVENUE_BY_QUARTER_REGION_SQL = _q("""
SELECT s.region AS store_region, d.year::INTEGER AS year, d.quarter::INTEGER AS quarter, count(DISTINCT f.order_id) AS orders,
       count(*) AS lines, sum(f.revenue)::DECIMAL(25,2) AS revenue
FROM fact_sales f JOIN dim_date d USING (date_key) JOIN dim_store s USING (store_id) GROUP BY ALL""")

QUARTERLY_COHORT_RETENTION_SQL = _q("""
SELECT (cohort // 4)::INTEGER AS cohort_year, (cohort % 4 + 1)::INTEGER AS cohort_quarter,
       (qi - cohort)::INTEGER AS quarter_offset, count(*) AS customers
FROM (SELECT customer_id, qi, min(qi) OVER (PARTITION BY customer_id) AS cohort
      FROM (SELECT DISTINCT f.customer_id, d.year * 4 + d.quarter - 1 AS qi
            FROM fact_sales f JOIN dim_date d USING (date_key) WHERE f.customer_id IS NOT NULL))
GROUP BY ALL""")

CUSTOMER_LIFETIME_VALUE_SQL = _q("""
SELECT c.customer_id, c.name, c.customer_type, c.registration_date, d.first_order_date, d.last_order_date,
       t.orders, t.lines, t.revenue, coalesce(d.active_quarters, 0) AS active_quarters
FROM (SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(revenue)::DECIMAL(25,2) AS revenue
      FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id) t
LEFT JOIN (SELECT f.customer_id, min(dd.full_date) AS first_order_date, max(dd.full_date) AS last_order_date,
                  count(DISTINCT (dd.year, dd.quarter)) AS active_quarters
           FROM fact_sales f JOIN dim_date dd USING (date_key) WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id) d
  USING (customer_id)
JOIN dim_customer c USING (customer_id)""")

DATE_KEYS_SQL = _q("""
SELECT order_id, order_date, (year(order_date) * 10000 + month(order_date) * 100 + day(order_date))::INTEGER AS date_key
FROM silver_orders""")

CALENDAR_SPINE_SQL = _q("SELECT full_date FROM dim_date")

CALENDAR_ATTRIBUTES_SQL = _q(f"""
SELECT d AS full_date, year(d)::SMALLINT AS year, quarter(d)::SMALLINT AS quarter, month(d)::SMALLINT AS month,
       weekofyear(d)::SMALLINT AS week, isodow(d)::SMALLINT AS day_of_week, day(d)::SMALLINT AS day_of_month
FROM (SELECT DISTINCT {parse_date("date")} AS d FROM stg_orders) WHERE d IS NOT NULL""")

REGION_BACKFILL_SQL = _q("SELECT store_id, raw_region, region FROM silver_stores")

DROP_NULL_KEYS_SQL = _q(f"""
SELECT id, "order", order_id FROM (SELECT id, "order", {surrogate('"order"')} AS order_id FROM stg_orders) WHERE order_id IS NOT NULL""")

DEDUP_KEEP_FIRST_SQL = _q('SELECT item_key AS item_id, id, "order", product, qty, price FROM k_items')

ASSIGN_SURROGATE_KEYS_SQL = _q(f"""
SELECT 'customers' AS table_name, id, customer_id AS source_id, {surrogate("customer_id")} AS surrogate_key FROM stg_customers
UNION ALL SELECT 'stores', id, store, {surrogate("store")} FROM stg_stores
UNION ALL SELECT 'products', id, product, {surrogate("product")} FROM stg_products
UNION ALL SELECT 'orders', id, "order", {surrogate('"order"')} FROM stg_orders
UNION ALL SELECT 'order_items', id, item, {surrogate("item")} FROM stg_order_items""")

STANDARDIZE_DATES_SQL = _q(f"""
SELECT 'orders' AS table_name, id, date AS raw_value, {parse_date("date")} AS parsed FROM stg_orders
UNION ALL SELECT 'customers', id, registration_date, {parse_date("registration_date")} FROM stg_customers""")

STANDARDIZE_MONEY_SQL = _q(f"""
SELECT 'products' AS table_name, id, cost AS raw_value, {parse_money("cost")} AS amount FROM stg_products
UNION ALL SELECT 'order_items', id, price, {parse_money("price")} FROM stg_order_items""")

STANDARDIZE_QUANTITY_SQL = _q(f"SELECT id, qty, {parse_qty('qty')} AS quantity FROM stg_order_items")

STANDARDIZE_TEXT_SQL = _q(f"""
SELECT 'stores' AS table_name, 'title' AS column_name, id, title AS raw_value, {title(strip(na("title")))} AS cleaned FROM stg_stores
UNION ALL SELECT 'stores', 'region', id, region, {title(strip(na("region")))} FROM stg_stores
UNION ALL SELECT 'products', 'title', id, title, {strip(na("title"))} FROM stg_products
UNION ALL SELECT 'products', 'category', id, category, {title(strip(na("category")))} FROM stg_products
UNION ALL SELECT 'customers', 'type', id, type, {title(strip(na("type")))} FROM stg_customers
UNION ALL SELECT 'orders', 'status', id, status, lower({strip(na("status"))}) FROM stg_orders""")

NAME_MATCH_KEYS_SQL = _q(f"""
SELECT 'customers' AS table_name, id, name AS raw_value, {match_key("name")} AS match_key FROM stg_customers
UNION ALL SELECT 'orders', id, customer_name, {match_key("customer_name")} FROM stg_orders
UNION ALL SELECT 'products', id, title, {match_key("title")} FROM stg_products
UNION ALL SELECT 'order_items', id, product, {match_key("product")} FROM stg_order_items""")

RESOLVE_ORDER_CUSTOMER_SQL = _q(f"""
SELECT o.order_key AS order_id, o.customer_name, {match_key("o.customer_name")} AS match_key, c.customer_id
FROM k_orders o LEFT JOIN customer_keys c ON {match_key("o.customer_name")} = c.match_key""")

RESOLVE_ITEM_PRODUCT_SQL = _q(f"""
SELECT i.item_key AS item_id, i.product AS product_text, {match_key("i.product")} AS match_key, p.product_id
FROM k_items i LEFT JOIN product_keys p ON {match_key("i.product")} = p.match_key""")

ITEMS_WITH_ORDERS_SQL = _q("""
SELECT i.item_id, i.order_id, o.order_date, o.customer_id, o.store_id
FROM silver_order_items i LEFT JOIN silver_orders o USING (order_id)""")

ITEMS_WITH_COST_SQL = _q("""
SELECT i.item_id, i.product_id, p.cost AS unit_cost, p.category FROM silver_order_items i LEFT JOIN silver_products p USING (product_id)""")

LINE_MEASURES_SQL = _q("""
SELECT i.item_id, i.quantity, i.unit_price, p.cost AS unit_cost,
       (i.quantity * i.unit_price)::DECIMAL(15,2) AS revenue, (i.quantity * p.cost)::DECIMAL(15,2) AS cost,
       ((i.quantity * i.unit_price)::DECIMAL(15,2) - (i.quantity * p.cost)::DECIMAL(15,2))::DECIMAL(15,2) AS margin
FROM silver_order_items i LEFT JOIN silver_products p USING (product_id)""")

UNRESOLVED_LOOKUPS_SQL = _q(f"""
SELECT 'customer' AS lookup, order_id AS row_key, customer_name AS raw_text, {match_key("customer_name")} AS match_key
FROM silver_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'product', item_id, product_title, {match_key("product_title")} FROM silver_order_items WHERE product_id IS NULL""")

AMBIGUOUS_LOOKUP_KEYS_SQL = _q(f"""
SELECT 'customer' AS lookup, c.match_key, c.candidates, coalesce(u.used_by, 0) AS used_by
FROM (SELECT match_key, count(*) AS candidates FROM customer_keys GROUP BY match_key HAVING count(*) >= 2) c
LEFT JOIN (SELECT {match_key("customer_name")} AS match_key, count(*) AS used_by FROM k_orders GROUP BY 1) u USING (match_key)
UNION ALL
SELECT 'product', c.match_key, c.candidates, coalesce(u.used_by, 0)
FROM (SELECT match_key, count(*) AS candidates FROM product_keys GROUP BY match_key HAVING count(*) >= 2) c
LEFT JOIN (SELECT {match_key("product")} AS match_key, count(*) AS used_by FROM k_items GROUP BY 1) u USING (match_key)""")

TYPING_FAILURES_SQL = _q(f"""
SELECT 'customers' AS table_name, 'registration_date' AS column_name,
       count({na("registration_date")}) AS present,
       count(*) FILTER (WHERE {na("registration_date")} IS NOT NULL AND {parse_date("registration_date")} IS NULL) AS failed
FROM k_customers
UNION ALL SELECT 'orders', 'date', count({na("date")}),
       count(*) FILTER (WHERE {na("date")} IS NOT NULL AND {parse_date("date")} IS NULL) FROM k_orders
UNION ALL SELECT 'products', 'cost', count({na("cost")}),
       count(*) FILTER (WHERE {na("cost")} IS NOT NULL AND {parse_money("cost")} IS NULL) FROM k_products
UNION ALL SELECT 'order_items', 'price', count({na("price")}),
       count(*) FILTER (WHERE {na("price")} IS NOT NULL AND {parse_money("price")} IS NULL) FROM k_items
UNION ALL SELECT 'order_items', 'qty', count({na("qty")}),
       count(*) FILTER (WHERE {na("qty")} IS NOT NULL AND NOT {qty_readable("qty")}) FROM k_items""")


def _rejects(table: str, source: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, id, CASE WHEN k IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason, "
        f"CASE WHEN k IS NULL THEN NULL ELSE kept END AS kept_id "
        f"FROM (SELECT id, k, min(id) OVER (PARTITION BY k) AS kept FROM (SELECT id, {surrogate(source)} AS k FROM stg_{table})) "
        f"WHERE k IS NULL OR id <> kept"
    )


SILVER_REJECTS_SQL = _q("\nUNION ALL\n".join([
    _rejects("customers", "customer_id"), _rejects("stores", "store"), _rejects("products", "product"),
    _rejects("orders", '"order"'), _rejects("order_items", "item"),
]))


def _unique(name: str, table: str, key: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS copies FROM {table} "
        f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
    )


CHECK_UNIQUE_KEYS_SQL = _q("\nUNION ALL\n".join([
    _unique("silver.customers", "silver_customers", "customer_id"),
    _unique("silver.stores", "silver_stores", "store_id"),
    _unique("silver.products", "silver_products", "product_id"),
    _unique("silver.orders", "silver_orders", "order_id"),
    _unique("silver.order_items", "silver_order_items", "item_id"),
    _unique("gold.dim_date", "dim_date", "date_key"),
    _unique("gold.dim_customer", "dim_customer", "customer_id"),
    _unique("gold.dim_product", "dim_product", "product_id"),
    _unique("gold.dim_store", "dim_store", "store_id"),
    _unique("gold.fact_sales", "fact_sales", "item_id"),
]))


def _fk(name: str, child: str, row_key: str, fk: str, parent: str, pk: str) -> str:
    return (
        f"SELECT '{name}' AS relationship, {row_key}::VARCHAR AS row_key, {fk}::VARCHAR AS missing_value FROM {child} "
        f"WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"
    )


CHECK_FOREIGN_KEYS_SQL = _q("\nUNION ALL\n".join([
    _fk("silver.orders.customer_id", "silver_orders", "order_id", "customer_id", "silver_customers", "customer_id"),
    _fk("silver.orders.store_id", "silver_orders", "order_id", "store_id", "silver_stores", "store_id"),
    _fk("silver.order_items.order_id", "silver_order_items", "item_id", "order_id", "silver_orders", "order_id"),
    _fk("silver.order_items.product_id", "silver_order_items", "item_id", "product_id", "silver_products", "product_id"),
    _fk("gold.fact_sales.date_key", "fact_sales", "item_id", "date_key", "dim_date", "date_key"),
    _fk("gold.fact_sales.customer_id", "fact_sales", "item_id", "customer_id", "dim_customer", "customer_id"),
    _fk("gold.fact_sales.store_id", "fact_sales", "item_id", "store_id", "dim_store", "store_id"),
    _fk("gold.fact_sales.product_id", "fact_sales", "item_id", "product_id", "dim_product", "product_id"),
]))


def _nulls(name: str, table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS null_rows FROM {table} WHERE {c} IS NULL HAVING count(*) > 0"
        for c in cols
    )


CHECK_NOT_NULL_SQL = _q("\nUNION ALL\n".join([
    _nulls("silver.customers", "silver_customers", ["customer_id"]),
    _nulls("silver.stores", "silver_stores", ["store_id"]),
    _nulls("silver.products", "silver_products", ["product_id"]),
    _nulls("silver.orders", "silver_orders", ["order_id"]),
    _nulls("silver.order_items", "silver_order_items", ["item_id"]),
    _nulls("gold.dim_date", "dim_date", ["date_key", "full_date", "year", "quarter", "month", "week", "day_of_week", "day_of_month"]),
    _nulls("gold.dim_customer", "dim_customer", ["customer_id"]),
    _nulls("gold.dim_product", "dim_product", ["product_id"]),
    _nulls("gold.dim_store", "dim_store", ["store_id"]),
    _nulls("gold.fact_sales", "fact_sales", ["item_id", "order_id", "quantity"]),
]))

_WIDTHS = {
    "customers": {"customer_id": 50, "name": 100, "city": 80, "registration_date": 30, "type": 30},
    "stores": {"store": 50, "title": 100, "city": 80, "region": 50},
    "products": {"product": 50, "title": 100, "category": 50, "cost": 20},
    "orders": {"order": 50, "customer_name": 100, "store": 50, "date": 30, "status": 30},
    "order_items": {"item": 50, "order": 50, "product": 100, "qty": 20, "price": 20},
}

CHECK_VALUE_BOUNDS_SQL = _q("\nUNION ALL\n".join(
    [
        f"SELECT 'stg_{t}' AS table_name, '{c}' AS column_name, id, \"{c}\" AS raw_value, 'too_long' AS problem "
        f"FROM stg_{t} WHERE length(\"{c}\") > {w}"
        for t, cols in _WIDTHS.items() for c, w in cols.items()
    ] + [
        f"SELECT 'stg_products', 'cost', id, cost, 'overflow' FROM stg_products WHERE {money_overflow('cost')}",
        f"SELECT 'stg_order_items', 'price', id, price, 'overflow' FROM stg_order_items WHERE {money_overflow('price')}",
        f"SELECT 'stg_order_items', 'qty', id, qty, 'overflow' FROM stg_order_items WHERE {qty_overflow('qty')}",
    ]
))

CATEGORY_AFFINITY_SQL = _q("""
SELECT pa.category AS primary_category, pb.category AS secondary_category, count(*) AS times_purchased_together
FROM line_pairs l JOIN dim_product pa ON l.product_id_a = pa.product_id JOIN dim_product pb ON l.product_id_b = pb.product_id
GROUP BY ALL""")

MULTI_KEY_SORT_SQL = _q("""
SELECT row_number() OVER (ORDER BY store_region ASC NULLS LAST, total_revenue DESC NULLS FIRST, product_name ASC NULLS LAST)
         AS position, store_region, product_name, total_revenue
FROM region_product""")

VALUE_TIERS_SQL = _q("""
SELECT customer_id, total_spending, tier::INTEGER AS tier,
       CASE tier WHEN 1 THEN 'High Value' WHEN 2 THEN 'Mid Value' ELSE 'Low Value' END AS value_segment
FROM (SELECT *, ntile(3) OVER (ORDER BY total_spending DESC NULLS FIRST, customer_id ASC NULLS LAST) AS tier FROM spend)""")

SILVER_REFRESH_SQL = _q("""
SELECT 'customers' AS table_name, count(*) AS row_count FROM silver_customers
UNION ALL SELECT 'stores', count(*) FROM silver_stores
UNION ALL SELECT 'products', count(*) FROM silver_products
UNION ALL SELECT 'orders', count(*) FROM silver_orders
UNION ALL SELECT 'order_items', count(*) FROM silver_order_items""")

GOLD_REFRESH_SQL = _q("""
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales""")

REPORT_REFRESH_SQL = _q("""
SELECT 'regional_top_products' AS report, count(*) AS row_count
FROM (SELECT dense_rank() OVER (PARTITION BY store_region ORDER BY total_revenue DESC NULLS FIRST) AS r FROM region_product)
WHERE r <= 5
UNION ALL SELECT 'customer_segments', least(count(*), 15) FROM spend s JOIN dim_customer c USING (customer_id)
UNION ALL SELECT 'product_affinity', least(count(*), 10) FROM title_pairs
UNION ALL SELECT 'retention_rate', 1""")

LAYER_SCAN_SQL = _q("SELECT * FROM silver_orders")

CUSTOMER_HISTORY_CTE = f"""
, typed_customers AS (
  SELECT id, loaded_at, {surrogate("customer_id")} AS customer_id, {na("name")} AS name, {na("city")} AS city,
         {parse_date("registration_date")} AS registration_date, {title(strip(na("type")))} AS customer_type
  FROM stg_customers WHERE {na("customer_id")} IS NOT NULL),
flagged_customers AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR city IS DISTINCT FROM lag(city) OVER w
         OR registration_date IS DISTINCT FROM lag(registration_date) OVER w
         OR customer_type IS DISTINCT FROM lag(customer_type) OVER w AS changed
  FROM typed_customers WINDOW w AS (PARTITION BY customer_id ORDER BY id)),
customer_history AS (
  SELECT customer_id, row_number() OVER w AS version, name, city, registration_date, customer_type,
         loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, lead(id) OVER w IS NULL AS is_current
  FROM flagged_customers WHERE changed WINDOW w AS (PARTITION BY customer_id ORDER BY id))
"""

_NAMED_TABLES = (
    ("bronze", "customers", "stg_customers", "name"),
    ("bronze", "orders", "stg_orders", "customer_name"),
    ("silver", "customers", "silver_customers", "name"),
    ("silver", "orders", "silver_orders", "customer_name"),
    ("gold", "dim_customer", "silver_customers", "name"),
)
FORGET_INACTIVE_CUSTOMERS_SQL = _q(f""", forgotten AS (
  SELECT k FROM (
    SELECT {match_key("name")} AS k, {parse_date("registration_date")} AS day FROM stg_customers
    UNION ALL SELECT {match_key("customer_name")}, {parse_date("date")} FROM stg_orders)
  WHERE k <> '' GROUP BY k HAVING max(day) < DATE '2023-01-01')
""" + " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS rows_changed, count(DISTINCT k) AS names_removed "
    f"FROM (SELECT {match_key(text)} AS k FROM {source}) JOIN forgotten USING (k)"
    for layer, table, source, text in _NAMED_TABLES))

CUSTOMER_HISTORY_SQL = _q(CUSTOMER_HISTORY_CTE + "SELECT * FROM customer_history")

SALES_BY_CUSTOMER_VERSION_SQL = _q(CUSTOMER_HISTORY_CTE + f"""
, arrivals AS (SELECT {surrogate('"order"')} AS order_id, arg_min(loaded_at, id) AS arrived FROM stg_orders GROUP BY 1),
sales AS (
  SELECT f.*, coalesce((SELECT max(version) FROM customer_history h
                        WHERE h.customer_id = f.customer_id AND h.valid_from <= a.arrived), 1) AS version
  FROM fact_sales f LEFT JOIN arrivals a USING (order_id) WHERE f.customer_id IS NOT NULL)
SELECT s.customer_id, s.version, h.city, h.customer_type, count(DISTINCT s.order_id) AS orders, sum(s.quantity)::BIGINT AS units,
       sum(s.revenue)::DECIMAL(25,2) AS revenue
FROM sales s JOIN customer_history h USING (customer_id, version) GROUP BY ALL""")

LATE_CORRECTIONS_SQL = f"""
WITH rows_of_orders AS (
  SELECT id, {surrogate('"order"')} AS order_id, lower({strip(na("status"))}) AS status
  FROM stg_orders WHERE {na('"order"')} IS NOT NULL),
ends_of_orders AS (
  SELECT order_id, min(id) AS first_id, max(id) AS last_id FROM rows_of_orders GROUP BY order_id),
pairs AS (
  SELECT e.order_id, a.status AS reported_status, b.status AS latest_status
  FROM ends_of_orders e JOIN rows_of_orders a ON a.id = first_id JOIN rows_of_orders b ON b.id = last_id),
rows_of_items AS (
  SELECT id, {surrogate("item")} AS item_id, {surrogate('"order"')} AS order_id,
         ({parse_qty("qty")} * {parse_money("price")})::DECIMAL(25,2) AS revenue
  FROM stg_order_items WHERE {na("item")} IS NOT NULL),
ends_of_items AS (SELECT min(id) AS first_id, max(id) AS last_id FROM rows_of_items GROUP BY item_id),
reported AS (SELECT order_id, sum(revenue) AS revenue FROM rows_of_items JOIN ends_of_items ON id = first_id GROUP BY 1),
restated AS (SELECT order_id, sum(revenue) AS revenue FROM rows_of_items JOIN ends_of_items ON id = last_id GROUP BY 1)
SELECT reported_status, latest_status, count(*) AS orders, sum(a.revenue)::DECIMAL(25,2) AS reported_revenue,
       sum(b.revenue)::DECIMAL(25,2) AS restated_revenue
FROM pairs p LEFT JOIN reported a USING (order_id) LEFT JOIN restated b USING (order_id)
GROUP BY reported_status, latest_status"""

PRICE_OUTLIERS_SQL = _q(f"""
, priced AS (
  SELECT i.*, k.price AS raw_price FROM silver_order_items i JOIN k_items k ON k.item_key = i.item_id
  WHERE i.product_id IS NOT NULL AND i.unit_price > 0),
usual AS (SELECT product_id, quantile_disc(unit_price, 0.5) AS usual_price FROM priced GROUP BY product_id)
SELECT item_id, product_id, raw_price, quantity, unit_price, usual_price,
       (quantity * (unit_price - usual_price))::DECIMAL(25,2) AS excess_revenue
FROM priced JOIN usual USING (product_id)
WHERE unit_price >= 50 * usual_price OR 50 * unit_price <= usual_price""")

# Query name -> DuckDB statement, for the queries whose result SQL states exactly.
DUCKDB_SQL: dict[str, str] = {
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_stores": SILVER_STORES_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_orders": SILVER_ORDERS_SQL,
    "silver_order_items": SILVER_ORDER_ITEMS_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_store": DIM_STORE_SQL,
    "fact_sales": FACT_SALES_SQL,
    "regional_top_products": REGIONAL_TOP_PRODUCTS_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
    "product_affinity": PRODUCT_AFFINITY_SQL,
    "retention_rate": RETENTION_RATE_SQL,
    "revenue_by_region_product": REVENUE_BY_REGION_PRODUCT_SQL,
    "top_n_per_group": TOP_N_PER_GROUP_SQL,
    "spend_by_customer": SPEND_BY_CUSTOMER_SQL,
    "global_top_k": GLOBAL_TOP_K_SQL,
    "pair_counts": PAIR_COUNTS_SQL,
    "active_quarters": ACTIVE_QUARTERS_SQL,
    "repeat_share": REPEAT_SHARE_SQL,
    "basket_pairs": BASKET_PAIRS_SQL,
    "star_join": STAR_JOIN_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "revenue_by_order_status": REVENUE_BY_ORDER_STATUS_SQL,
    "returns_by_product": RETURNS_BY_PRODUCT_SQL,
    "margin_by_category": MARGIN_BY_CATEGORY_SQL,
    "revenue_by_store": REVENUE_BY_STORE_SQL,
    "revenue_by_customer_type": REVENUE_BY_CUSTOMER_TYPE_SQL,
    "registrations_by_month": REGISTRATIONS_BY_MONTH_SQL,
    "days_to_first_order": DAYS_TO_FIRST_ORDER_SQL,
    "customer_quarter_revenue": CUSTOMER_QUARTER_REVENUE_SQL,
    "revenue_by_quarter_region": REVENUE_BY_QUARTER_REGION_SQL,
    "quarterly_cohort_retention": QUARTERLY_COHORT_RETENTION_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "date_keys": DATE_KEYS_SQL,
    "multi_key_sort": MULTI_KEY_SORT_SQL,
    "category_affinity": CATEGORY_AFFINITY_SQL,
    "value_tiers": VALUE_TIERS_SQL,
    "silver_refresh": SILVER_REFRESH_SQL,
    "gold_refresh": GOLD_REFRESH_SQL,
    "report_refresh": REPORT_REFRESH_SQL,
    "layer_scan": LAYER_SCAN_SQL,
    "calendar_spine": CALENDAR_SPINE_SQL,
    "calendar_attributes": CALENDAR_ATTRIBUTES_SQL,
    "region_backfill": REGION_BACKFILL_SQL,
    "drop_null_keys": DROP_NULL_KEYS_SQL,
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS_SQL,
    "standardize_dates": STANDARDIZE_DATES_SQL,
    "standardize_money": STANDARDIZE_MONEY_SQL,
    "standardize_quantity": STANDARDIZE_QUANTITY_SQL,
    "standardize_text": STANDARDIZE_TEXT_SQL,
    "name_match_keys": NAME_MATCH_KEYS_SQL,
    "resolve_order_customer": RESOLVE_ORDER_CUSTOMER_SQL,
    "resolve_item_product": RESOLVE_ITEM_PRODUCT_SQL,
    "items_with_orders": ITEMS_WITH_ORDERS_SQL,
    "items_with_cost": ITEMS_WITH_COST_SQL,
    "line_measures": LINE_MEASURES_SQL,
    "unresolved_lookups": UNRESOLVED_LOOKUPS_SQL,
    "ambiguous_lookup_keys": AMBIGUOUS_LOOKUP_KEYS_SQL,
    "typing_failures": TYPING_FAILURES_SQL,
    "silver_rejects": SILVER_REJECTS_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_value_bounds": CHECK_VALUE_BOUNDS_SQL,
    "customer_history": CUSTOMER_HISTORY_SQL,
    "forget_inactive_customers": FORGET_INACTIVE_CUSTOMERS_SQL,
    "sales_by_customer_version": SALES_BY_CUSTOMER_VERSION_SQL,
    "late_corrections": LATE_CORRECTIONS_SQL,
    "price_outliers": PRICE_OUTLIERS_SQL,
}
