"""Reference SQL for DuckDB, stating what each query returns in a second engine.

The tables are registered as views under their export names. Every statement starts
from the same cleaning CTEs (``CLEANED_EXPORTS_SQL``), written directly from the
loading rules rather than from the Spark code: null tokens, exact dedup, Unicode
trimming, money/integer text and strict date shapes. Tests run each statement on the
same Parquet files and compare its rows with the Spark query's.
"""

from __future__ import annotations

from marketrecon.functions.text import NULL_TOKENS, UNICODE_WHITESPACE
from marketrecon.sources.exports import EXPORTS

_TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_WS = " || ".join(f"chr({ord(ch)})" for ch in UNICODE_WHITESPACE)


def _tok(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKEN_LIST}) THEN NULL ELSE {x} END"


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _money(x: str) -> str:
    t = _trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '-?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END"
    )


def _int(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _ts(x: str, day_first: bool = False) -> str:
    t = _trim(x)
    iso = (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN try_strptime(replace({t}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"
    )
    if not day_first:
        return iso
    dmy = (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%d/%m/%Y %H:%M') END"
    )
    return f"coalesce({iso}, {dmy})"


_ORDER_COLS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]
_ITEM_TEXT = ["order_id", "product_id", "seller_id", "shipping_limit_date"]
_PAY_TEXT = ["order_id", "payment_type"]
_CUST_TEXT = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]
_PROD_INTS = [
    "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
]


def _sel(parts: list[str]) -> str:
    return ",\n       ".join(parts)


_ORDERS_TOK = _sel([f"{_tok(c)} AS {c}" for c in _ORDER_COLS] + ["exported_at"])
_ORDERS_CLEAN = _sel(
    [
        f"{_ts(c)} AS {c}" if c in ("order_purchase_timestamp", "order_delivered_customer_date") else f"{_trim(c)} AS {c}"
        for c in _ORDER_COLS
    ]
    + ["exported_at"]
)
_ITEMS_TYPED = _sel(
    [
        f"{_tok('order_id')} AS order_id",
        f"{_int('order_item_id')} AS order_item_id",
        f"{_tok('product_id')} AS product_id",
        f"{_tok('seller_id')} AS seller_id",
        f"{_tok('shipping_limit_date')} AS shipping_limit_date",
        f"{_money('price')} AS price",
        f"{_money('freight_value')} AS freight_value",
        "exported_at",
    ]
)
_ITEMS_CLEAN = _sel(
    [
        f"{_trim('order_id')} AS order_id",
        "order_item_id",
        f"{_trim('product_id')} AS product_id",
        f"{_trim('seller_id')} AS seller_id",
        f"{_trim('shipping_limit_date')} AS shipping_limit_date",
        "CASE WHEN price IS NULL OR price < 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE price END AS price",
        "coalesce(freight_value, CAST(0 AS DECIMAL(18,2))) AS freight_value",
        "exported_at",
    ]
)
_PAY_TYPED = _sel(
    [
        f"{_tok('order_id')} AS order_id",
        f"{_int('payment_sequential')} AS payment_sequential",
        f"{_tok('payment_type')} AS payment_type",
        f"{_int('payment_installments')} AS payment_installments",
        f"{_money('payment_value')} AS payment_value",
        "exported_at",
    ]
)
_PAY_CLEAN = _sel(
    [
        f"{_trim('order_id')} AS order_id",
        "payment_sequential",
        f"{_trim('payment_type')} AS payment_type",
        "payment_installments",
        "CASE WHEN payment_value IS NULL OR payment_value < 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE payment_value END AS payment_value",
        "exported_at",
    ]
)
_CUST_TOK = _sel([f"{_tok(c)} AS {c}" for c in _CUST_TEXT] + ["exported_at"])
_CUST_CLEAN = _sel(
    [
        f"{_trim('customer_id')} AS customer_id",
        f"{_trim('customer_unique_id')} AS customer_unique_id",
        f"{_trim('customer_zip_code_prefix')} AS customer_zip_code_prefix",
        f"lower(coalesce({_trim('customer_city')}, 'unknown')) AS customer_city",
        f"upper(coalesce({_trim('customer_state')}, 'unknown')) AS customer_state",
        "exported_at",
    ]
)
_PROD_TYPED = _sel(
    [f"{_tok('product_id')} AS product_id", f"{_tok('product_category_name')} AS product_category_name"]
    + [f"{_int(c)} AS {c}" for c in _PROD_INTS]
    + ["exported_at"]
)
_PROD_CLEAN = _sel(
    [
        f"{_trim('product_id')} AS product_id",
        f"coalesce({_trim('product_category_name')}, 'uncategorized') AS product_category_name",
    ]
    + _PROD_INTS
    + ["exported_at"]
)

# The five loaders, the rollups and the reconciled table, as CTEs.
CLEANED_EXPORTS_SQL = f"""
WITH
orders_tok AS (SELECT {_ORDERS_TOK} FROM order_export),
orders_dedup AS (SELECT DISTINCT * FROM orders_tok),
orders_clean AS (SELECT {_ORDERS_CLEAN} FROM orders_dedup),
load_orders AS (
  SELECT * FROM orders_clean
  WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'canceled')),
items_typed AS (SELECT {_ITEMS_TYPED} FROM item_export),
items_dedup AS (SELECT DISTINCT * FROM items_typed),
load_order_items AS (SELECT {_ITEMS_CLEAN} FROM items_dedup),
payments_typed AS (SELECT {_PAY_TYPED} FROM payment_export),
payments_dedup AS (SELECT DISTINCT * FROM payments_typed),
load_payments AS (SELECT {_PAY_CLEAN} FROM payments_dedup),
customers_tok AS (SELECT {_CUST_TOK} FROM customer_export),
customers_dedup AS (SELECT DISTINCT * FROM customers_tok),
load_customers AS (SELECT {_CUST_CLEAN} FROM customers_dedup),
products_typed AS (SELECT {_PROD_TYPED} FROM product_export),
products_dedup AS (SELECT DISTINCT * FROM products_typed),
load_products AS (SELECT {_PROD_CLEAN} FROM products_dedup),
item_rollup AS (
  SELECT order_id, sum(price) AS total_price, sum(freight_value) AS total_freight,
         CAST(count(product_id) AS BIGINT) AS n_items
  FROM load_order_items WHERE order_id IS NOT NULL GROUP BY order_id),
payment_type_counts AS (
  SELECT order_id, payment_type, count(*) AS n
  FROM load_payments WHERE order_id IS NOT NULL AND payment_type IS NOT NULL
  GROUP BY order_id, payment_type),
payment_mode AS (
  SELECT order_id, payment_type FROM (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id ORDER BY n DESC, payment_type) AS rn
    FROM payment_type_counts) WHERE rn = 1),
payment_totals AS (
  SELECT order_id, sum(payment_value) AS total_paid
  FROM load_payments WHERE order_id IS NOT NULL GROUP BY order_id),
payment_rollup AS (
  SELECT t.order_id, t.total_paid, m.payment_type
  FROM payment_totals t LEFT JOIN payment_mode m ON t.order_id = m.order_id),
item_categories AS (
  SELECT i.order_id, p.product_category_name AS category
  FROM load_order_items i LEFT JOIN load_products p ON i.product_id = p.product_id
  WHERE i.order_id IS NOT NULL),
category_counts AS (
  SELECT order_id, category, count(*) AS n FROM item_categories
  WHERE category IS NOT NULL GROUP BY order_id, category),
category_mode AS (
  SELECT order_id, category FROM (
    SELECT order_id, category,
           row_number() OVER (PARTITION BY order_id ORDER BY n DESC, category) AS rn
    FROM category_counts) WHERE rn = 1),
dominant_category AS (
  SELECT o.order_id, coalesce(m.category, 'unknown') AS dominant_category
  FROM (SELECT DISTINCT order_id FROM item_categories) o
  LEFT JOIN category_mode m ON o.order_id = m.order_id),
annotated AS (
  SELECT o.*, i.total_price, i.total_freight, i.n_items, p.total_paid, p.payment_type
  FROM load_orders o
  LEFT JOIN item_rollup i ON o.order_id = i.order_id
  LEFT JOIN payment_rollup p ON o.order_id = p.order_id),
reconcile_orders AS (
  SELECT a.order_id, a.customer_id, a.order_status, a.order_purchase_timestamp, a.order_approved_at,
         a.order_delivered_carrier_date, a.order_delivered_customer_date, a.order_estimated_delivery_date,
         a.exported_at, a.total_price, a.total_freight, a.n_items, a.total_paid, a.payment_type,
         c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         d.dominant_category
  FROM annotated a
  LEFT JOIN load_customers c ON a.customer_id = c.customer_id
  LEFT JOIN dominant_category d ON a.order_id = d.order_id
  WHERE a.total_price IS NOT NULL AND a.total_paid IS NOT NULL),
dated AS (
  SELECT *, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM reconcile_orders WHERE order_purchase_timestamp IS NOT NULL),
monthly_volume AS (
  SELECT s.m AS order_purchase_timestamp, CAST(coalesce(v.n, 0) AS BIGINT) AS order_count,
         CAST(coalesce(v.r, 0) AS DECIMAL(38,2)) AS revenue
  FROM (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS m FROM dated) s
  LEFT JOIN (SELECT month, count(*) AS n, sum(total_paid) AS r FROM dated GROUP BY month) v ON s.m = v.month),
monthly_state_volume AS (
  SELECT month, customer_state, CAST(count(*) AS BIGINT) AS order_count,
         CAST(sum(total_paid) AS DECIMAL(38,2)) AS revenue
  FROM dated WHERE customer_state IS NOT NULL GROUP BY month, customer_state),
grid_rows AS (
  SELECT customer_state, dominant_category, total_paid FROM reconcile_orders
  WHERE customer_state IS NOT NULL AND dominant_category IS NOT NULL),
state_category_revenue AS (
  SELECT s.customer_state, c.dominant_category, CAST(coalesce(v.r, 0) AS DECIMAL(38,2)) AS revenue
  FROM (SELECT DISTINCT customer_state FROM grid_rows) s
  CROSS JOIN (SELECT DISTINCT dominant_category FROM grid_rows) c
  LEFT JOIN (SELECT customer_state, dominant_category, sum(total_paid) AS r FROM grid_rows
             GROUP BY 1, 2) v
    ON s.customer_state = v.customer_state AND c.dominant_category = v.dominant_category),
buyer_summary AS (
  SELECT customer_unique_id, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS n_accounts,
         CAST(sum(total_paid) AS DECIMAL(38,2)) AS revenue,
         min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
  FROM (SELECT DISTINCT customer_unique_id, customer_id, order_id, exported_at, total_paid,
                        order_purchase_timestamp
        FROM reconcile_orders WHERE customer_unique_id IS NOT NULL)
  GROUP BY customer_unique_id),
stats_long AS (
  SELECT 'orders_in' AS metric, count(*) AS value FROM annotated
  UNION ALL SELECT 'order_items_in', count(*) FROM load_order_items
  UNION ALL SELECT 'payments_in', count(*) FROM load_payments
  UNION ALL SELECT 'orders_after_join', count(*) FROM reconcile_orders
  UNION ALL SELECT 'orders_dropped_no_items', count(*) FILTER (WHERE total_price IS NULL) FROM annotated
  UNION ALL SELECT 'orders_dropped_no_payment', count(*) FILTER (WHERE total_paid IS NULL) FROM annotated),
dup_counts AS (
  SELECT 'order_export' AS source, (SELECT count(*) FROM orders_tok) AS rows_read,
         (SELECT count(*) FROM orders_tok) - (SELECT count(*) FROM orders_dedup) AS duplicates_removed
  UNION ALL SELECT 'item_export', (SELECT count(*) FROM items_typed),
         (SELECT count(*) FROM items_typed) - (SELECT count(*) FROM items_dedup)
  UNION ALL SELECT 'payment_export', (SELECT count(*) FROM payments_typed),
         (SELECT count(*) FROM payments_typed) - (SELECT count(*) FROM payments_dedup)
  UNION ALL SELECT 'customer_export', (SELECT count(*) FROM customers_tok),
         (SELECT count(*) FROM customers_tok) - (SELECT count(*) FROM customers_dedup)
  UNION ALL SELECT 'product_export', (SELECT count(*) FROM products_typed),
         (SELECT count(*) FROM products_typed) - (SELECT count(*) FROM products_dedup))
"""

TYPED_ITEMS_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM items_typed"
LOADED_ORDERS_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM load_orders"
LOADED_ORDER_ITEMS_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM load_order_items"
LOADED_PAYMENTS_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM load_payments"
LOADED_CUSTOMERS_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM load_customers"
LOADED_PRODUCTS_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM load_products"
DUPLICATE_COUNTS_SQL = CLEANED_EXPORTS_SQL + "SELECT source, CAST(rows_read AS BIGINT) AS rows_read, CAST(duplicates_removed AS BIGINT) AS duplicates_removed FROM dup_counts"
CONFORMED_DATES_SQL = f"""
SELECT order_id, exported_at, order_purchase_timestamp AS order_purchase_raw,
       {_ts(_tok('order_purchase_timestamp'), day_first=True)} AS order_purchase_timestamp
FROM order_export
"""
RAW_ORDER_TOTALS_SQL = f"""
WITH o AS (SELECT {_ORDERS_TOK} FROM order_export),
     t AS (SELECT {_tok('order_id')} AS order_id, coalesce(sum({_money('price')}), 0) AS price
           FROM item_export WHERE {_tok('order_id')} IS NOT NULL GROUP BY 1)
SELECT o.*, CAST(t.price AS DECIMAL(28,2)) AS price FROM o LEFT JOIN t ON o.order_id = t.order_id
"""
ITEM_ROLLUP_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM item_rollup"
PAYMENT_ROLLUP_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM payment_rollup"
DOMINANT_CATEGORY_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM dominant_category"
RECONCILED_ORDERS_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM reconcile_orders"
RECONCILIATION_STATS_SQL = CLEANED_EXPORTS_SQL + """
SELECT CAST(max(value) FILTER (WHERE metric = 'orders_in') AS BIGINT) AS orders_in,
       CAST(max(value) FILTER (WHERE metric = 'order_items_in') AS BIGINT) AS order_items_in,
       CAST(max(value) FILTER (WHERE metric = 'payments_in') AS BIGINT) AS payments_in,
       CAST(max(value) FILTER (WHERE metric = 'orders_after_join') AS BIGINT) AS orders_after_join,
       CAST(max(value) FILTER (WHERE metric = 'orders_dropped_no_items') AS BIGINT) AS orders_dropped_no_items,
       CAST(max(value) FILTER (WHERE metric = 'orders_dropped_no_payment') AS BIGINT) AS orders_dropped_no_payment,
       CAST(CASE WHEN max(value) FILTER (WHERE metric = 'orders_in') = 0 THEN 0
            ELSE round_even(100.0 * max(value) FILTER (WHERE metric = 'orders_after_join')
                            / max(value) FILTER (WHERE metric = 'orders_in'), 1) END AS DECIMAL(10,1)) AS pct_kept
FROM stats_long
"""
QUALITY_REPORT_SQL = CLEANED_EXPORTS_SQL + """
SELECT CASE WHEN metric IN ('orders_in', 'order_items_in', 'payments_in') THEN 'volumes' ELSE 'outcome' END AS section,
       metric, CAST(value AS DOUBLE) AS value FROM stats_long
UNION ALL
SELECT 'outcome', 'pct_kept',
       CASE WHEN (SELECT value FROM stats_long WHERE metric = 'orders_in') = 0 THEN 0.0
       ELSE CAST(round_even(CAST(100 * (SELECT value FROM stats_long WHERE metric = 'orders_after_join') AS DECIMAL(38,6))
                      / (SELECT value FROM stats_long WHERE metric = 'orders_in'), 1) AS DOUBLE) END
UNION ALL
SELECT 'duplicates', source, CAST(duplicates_removed AS DOUBLE) FROM dup_counts
"""
MONTHLY_VOLUME_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM monthly_volume ORDER BY 1"
DAILY_VOLUME_SQL = CLEANED_EXPORTS_SQL + """
, days AS (SELECT CAST(order_purchase_timestamp AS DATE) AS d, total_paid FROM dated)
SELECT s.day, CAST(coalesce(v.n, 0) AS BIGINT) AS order_count, CAST(coalesce(v.r, 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM days) s
LEFT JOIN (SELECT d, count(*) AS n, sum(total_paid) AS r FROM days GROUP BY d) v ON s.day = v.d
ORDER BY 1
"""
MONTHLY_STATE_VOLUME_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM monthly_state_volume"
MONTHLY_CATEGORY_REVENUE_SQL = CLEANED_EXPORTS_SQL + """
SELECT month, dominant_category, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(total_paid) AS DECIMAL(38,2)) AS revenue
FROM dated GROUP BY month, dominant_category
"""
MONTH_OVER_MONTH_GROWTH_SQL = CLEANED_EXPORTS_SQL + """
SELECT m.order_purchase_timestamp AS month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM monthly_volume m
LEFT JOIN monthly_volume p ON p.order_purchase_timestamp = CAST(m.order_purchase_timestamp - INTERVAL 1 MONTH AS DATE)
ORDER BY 1
"""
RUNNING_STATE_REVENUE_SQL = CLEANED_EXPORTS_SQL + """
SELECT customer_state, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY customer_state ORDER BY month
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue
FROM monthly_state_volume
"""
STATE_CATEGORY_REVENUE_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM state_category_revenue ORDER BY 1, 2"
PIVOT_HEAD_SQL = CLEANED_EXPORTS_SQL + """
SELECT * FROM state_category_revenue
WHERE customer_state IN (SELECT DISTINCT customer_state FROM state_category_revenue ORDER BY 1 LIMIT 10)
ORDER BY 1, 2
"""
TOP_CATEGORIES_BY_STATE_SQL = CLEANED_EXPORTS_SQL + """
SELECT customer_state, CAST(rank AS INTEGER) AS rank, dominant_category, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY revenue DESC, dominant_category) AS rank
  FROM state_category_revenue WHERE revenue > 0) WHERE rank <= 3
"""
REVENUE_BY_CITY_SQL = CLEANED_EXPORTS_SQL + """
SELECT customer_state, customer_city, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(total_paid) AS DECIMAL(38,2)) AS revenue
FROM reconcile_orders WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
GROUP BY 1, 2
"""
STATE_REVENUE_SHARE_SQL = CLEANED_EXPORTS_SQL + """
SELECT customer_state, n_rows, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
FROM (SELECT customer_state, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(total_paid) AS DECIMAL(38,2)) AS revenue
      FROM reconcile_orders GROUP BY 1)
"""
DELIVERY_DAYS_BY_STATE_SQL = CLEANED_EXPORTS_SQL + """
SELECT customer_state, CAST(count(*) AS BIGINT) AS n_rows, avg(d) AS avg_delivery_days,
       min(d) AS min_delivery_days, max(d) AS max_delivery_days
FROM (SELECT customer_state,
             CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS DOUBLE) / 86400e6 AS d
      FROM reconcile_orders
      WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
        AND customer_state IS NOT NULL)
GROUP BY 1
"""
AMOUNT_MISMATCH_SQL = CLEANED_EXPORTS_SQL + """
SELECT *, CAST(total_paid - (total_price + total_freight) AS DECIMAL(30,2)) AS difference
FROM (SELECT DISTINCT order_id, exported_at, total_price, total_freight, total_paid FROM reconcile_orders)
WHERE total_paid - (total_price + total_freight) <> 0
"""
BUYER_SUMMARY_SQL = CLEANED_EXPORTS_SQL + "SELECT * FROM buyer_summary"
TOP_BUYERS_SQL = CLEANED_EXPORTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_unique_id) AS INTEGER) AS rank,
       customer_unique_id, n_orders, revenue
FROM buyer_summary ORDER BY revenue DESC, customer_unique_id LIMIT 100
"""
ENGLISH_CATEGORY_REVENUE_SQL = CLEANED_EXPORTS_SQL + """
SELECT coalesce(t.product_category_name_english, r.dominant_category) AS category,
       t.product_category_name_english IS NOT NULL AS translated,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(r.total_paid) AS DECIMAL(38,2)) AS revenue
FROM reconcile_orders r LEFT JOIN category_translation t ON r.dominant_category = t.product_category_name
GROUP BY 1, 2
"""
STATUS_SUMMARY_SQL = CLEANED_EXPORTS_SQL + """
SELECT s.order_status, s.n_rows,
       coalesce(s.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'canceled'), false) AS allowed,
       CAST(coalesce(r.n, 0) AS BIGINT) AS n_reconciled
FROM (SELECT order_status, CAST(count(*) AS BIGINT) AS n_rows FROM orders_clean GROUP BY 1) s
LEFT JOIN (SELECT order_status, count(*) AS n FROM reconcile_orders GROUP BY 1) r
  ON s.order_status IS NOT DISTINCT FROM r.order_status
"""
PAYMENT_TYPE_SUMMARY_SQL = CLEANED_EXPORTS_SQL + """
SELECT payment_type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value
FROM load_payments GROUP BY 1
"""
INSTALLMENT_PROFILE_SQL = CLEANED_EXPORTS_SQL + """
SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(payment_value) AS DECIMAL(28,2)) AS total_value
FROM load_payments GROUP BY 1, 2
"""
PRODUCT_SALES_SQL = CLEANED_EXPORTS_SQL + """
SELECT product_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight
FROM load_order_items WHERE product_id IS NOT NULL GROUP BY 1
"""
SELLER_REVENUE_SQL = CLEANED_EXPORTS_SQL + """
SELECT seller_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight
FROM load_order_items WHERE seller_id IS NOT NULL GROUP BY 1
"""
EXPORT_LAG_BY_MONTH_SQL = CLEANED_EXPORTS_SQL + """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_rows,
       avg(lag) AS avg_lag_days, max(lag) AS max_lag_days, min(lag) AS min_lag_days
FROM (SELECT order_purchase_timestamp,
             CAST(epoch_us(exported_at) - epoch_us(order_purchase_timestamp) AS DOUBLE) / 86400e6 AS lag
      FROM load_orders WHERE order_purchase_timestamp IS NOT NULL)
GROUP BY 1
"""
TRANSLATED_CATEGORIES_SQL = CLEANED_EXPORTS_SQL + """
SELECT p.product_id, p.exported_at, p.product_category_name,
       coalesce(t.product_category_name_english, p.product_category_name) AS product_category_english
FROM load_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""
UNTRANSLATED_CATEGORIES_SQL = CLEANED_EXPORTS_SQL + """
SELECT product_category_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT product_id) AS BIGINT) AS n_products
FROM load_products
WHERE product_category_name NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY 1
"""
KEY_VIOLATIONS_SQL = CLEANED_EXPORTS_SQL + """
, keyed AS (
  SELECT 'order_export' AS source, order_id AS key_value, count(*) AS n_rows, count(DISTINCT o) AS n_distinct
  FROM load_orders o GROUP BY order_id
  UNION ALL
  SELECT 'customer_export', customer_id, count(*), count(DISTINCT c) FROM load_customers c GROUP BY customer_id
  UNION ALL
  SELECT 'product_export', product_id, count(*), count(DISTINCT p) FROM load_products p GROUP BY product_id
  UNION ALL
  SELECT 'category_translation', product_category_name, count(*), count(DISTINCT t)
  FROM category_translation t GROUP BY product_category_name)
SELECT source, key_value, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct AS BIGINT) AS n_distinct
FROM keyed WHERE key_value IS NULL OR n_rows > 1
"""
UNMATCHED_REFERENCES_SQL = CLEANED_EXPORTS_SQL + """
, links AS (
  SELECT 'order_customer' AS link, o.customer_id AS k,
         EXISTS (SELECT 1 FROM load_customers c WHERE c.customer_id = o.customer_id) AS matched
  FROM load_orders o
  UNION ALL
  SELECT 'item_order', i.order_id, EXISTS (SELECT 1 FROM load_orders o WHERE o.order_id = i.order_id)
  FROM load_order_items i
  UNION ALL
  SELECT 'payment_order', p.order_id, EXISTS (SELECT 1 FROM load_orders o WHERE o.order_id = p.order_id)
  FROM load_payments p
  UNION ALL
  SELECT 'item_product', i.product_id, EXISTS (SELECT 1 FROM load_products p WHERE p.product_id = i.product_id)
  FROM load_order_items i)
SELECT link, CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND NOT matched) AS BIGINT) AS unmatched_rows,
       CAST(count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND NOT matched) AS BIGINT) AS unmatched_keys
FROM links GROUP BY link
"""
REJECTED_ROWS_SQL = CLEANED_EXPORTS_SQL + f"""
, dup_rows AS (
  SELECT 'order_export' AS source, {_trim('order_id')} AS record_key, n - 1 AS extra
  FROM (SELECT *, count(*) AS n FROM orders_tok GROUP BY ALL) WHERE n > 1
  UNION ALL
  SELECT 'item_export', {_trim('order_id')}, n - 1
  FROM (SELECT *, count(*) AS n FROM items_typed GROUP BY ALL) WHERE n > 1
  UNION ALL
  SELECT 'payment_export', {_trim('order_id')}, n - 1
  FROM (SELECT *, count(*) AS n FROM payments_typed GROUP BY ALL) WHERE n > 1
  UNION ALL
  SELECT 'customer_export', {_trim('customer_id')}, n - 1
  FROM (SELECT *, count(*) AS n FROM customers_tok GROUP BY ALL) WHERE n > 1
  UNION ALL
  SELECT 'product_export', {_trim('product_id')}, n - 1
  FROM (SELECT *, count(*) AS n FROM products_typed GROUP BY ALL) WHERE n > 1),
reasons AS (
  SELECT source, record_key, 'duplicate' AS reason, sum(extra) AS n FROM dup_rows GROUP BY 1, 2
  UNION ALL
  SELECT 'order_export', order_id, 'bad_status', count(*) FROM orders_clean
  WHERE order_status IS NULL OR order_status NOT IN ('delivered', 'shipped', 'invoiced', 'processing', 'canceled')
  GROUP BY 2
  UNION ALL
  SELECT 'order_export', order_id, 'no_items', count(*) FROM annotated WHERE total_price IS NULL GROUP BY 2
  UNION ALL
  SELECT 'order_export', order_id, 'no_payment', count(*) FROM annotated WHERE total_paid IS NULL GROUP BY 2
  UNION ALL
  SELECT 'item_export', order_id, 'orphan_child', count(*) FROM load_order_items i
  WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM load_orders o WHERE o.order_id = i.order_id) GROUP BY 2
  UNION ALL
  SELECT 'payment_export', order_id, 'orphan_child', count(*) FROM load_payments p
  WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM load_orders o WHERE o.order_id = p.order_id) GROUP BY 2)
SELECT source, record_key, reason, CAST(n AS BIGINT) AS n_rows FROM reasons
"""
RESOLVED_ORDERS_SQL = CLEANED_EXPORTS_SQL + """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, exported_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY exported_at DESC NULLS LAST, order_status DESC NULLS LAST,
                 order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                 order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
                 order_estimated_delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
      FROM load_orders WHERE order_id IS NOT NULL)
WHERE rn = 1
"""
LATEST_CUSTOMER_VERSIONS_SQL = CLEANED_EXPORTS_SQL + """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, exported_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY exported_at DESC NULLS LAST, customer_unique_id DESC NULLS LAST,
                 customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST,
                 customer_state DESC NULLS LAST) AS rn
      FROM load_customers WHERE customer_id IS NOT NULL)
WHERE rn = 1
"""
ORDER_STATUS_HISTORY_SQL = CLEANED_EXPORTS_SQL + """
SELECT order_id,
       list(order_status ORDER BY exported_at, order_status NULLS FIRST) AS statuses,
       CAST(count(*) AS BIGINT) AS n_snapshots,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
       list(order_status ORDER BY exported_at, order_status NULLS FIRST)[-1] AS final_status
FROM orders_clean WHERE order_id IS NOT NULL GROUP BY order_id
"""


def _audit_sql() -> str:
    loaded = {
        "order_export": "load_orders",
        "item_export": "load_order_items",
        "payment_export": "load_payments",
        "customer_export": "load_customers",
        "product_export": "load_products",
    }
    parts = []
    for spec in EXPORTS:
        for i, c in enumerate(spec.columns):
            missing_raw = f"{c} IS NULL" if c == "exported_at" else f"{c} IS NULL OR {c} IN ({_TOKEN_LIST})"
            parts.append(
                f"SELECT '{spec.name}' AS source, '{c}' AS column_name,"
                f" (SELECT count(*) FROM {spec.name}) AS rows_before,"
                f" (SELECT count(*) FROM {loaded[spec.name]}) AS rows_after,"
                f" (SELECT count(*) FILTER (WHERE {missing_raw}) FROM {spec.name}) AS nulls_before,"
                f" (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM {loaded[spec.name]}) AS nulls_after"
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        CLEANED_EXPORTS_SQL
        + f", audit AS ({body})\n"
        + "SELECT source, column_name, CAST(rows_before AS BIGINT) AS rows_before,"
        " CAST(rows_after AS BIGINT) AS rows_after, CAST(nulls_before AS BIGINT) AS nulls_before,"
        " CAST(nulls_after AS BIGINT) AS nulls_after,"
        " CASE WHEN nulls_before <> 0 THEN CAST(nulls_before - nulls_after AS DOUBLE) / nulls_before END"
        " AS nulls_fixed_share FROM audit"
    )


CLEANING_AUDIT_SQL = _audit_sql()

SELLER_MISMATCH_RATE_SQL = CLEANED_EXPORTS_SQL + """
, snapshot_totals AS (
  SELECT DISTINCT order_id, exported_at, total_price, total_freight, total_paid FROM reconcile_orders),
snapshots AS (
  SELECT order_id, count(*) AS snapshots,
         count(*) FILTER (WHERE total_paid - (total_price + total_freight) <> 0) AS mismatched
  FROM snapshot_totals GROUP BY order_id),
sellers AS (
  SELECT DISTINCT order_id, seller_id FROM load_order_items
  WHERE seller_id IS NOT NULL AND order_id IS NOT NULL)
SELECT seller_id, CAST(count(*) AS BIGINT) AS n_orders, CAST(sum(snapshots) AS BIGINT) AS n_snapshots,
       CAST(sum(mismatched) AS BIGINT) AS n_mismatched,
       CAST(sum(mismatched) AS DOUBLE) / CAST(sum(snapshots) AS DOUBLE) AS mismatch_share
FROM sellers JOIN snapshots USING (order_id) GROUP BY seller_id
"""


def _quality_by_day_sql() -> str:
    typed = {
        "order_export": "orders_tok",
        "item_export": "items_typed",
        "payment_export": "payments_typed",
        "customer_export": "customers_tok",
        "product_export": "products_typed",
    }
    parts = []
    for spec in EXPORTS:
        text = [c for c in spec.columns if c != "exported_at"]
        missing = " + ".join(f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKEN_LIST}) THEN 1 ELSE 0 END" for c in text)
        parts.append(
            f"SELECT '{spec.name}' AS source, d.export_day, d.rows, coalesce(c.dups, 0) AS duplicates_removed,"
            f" d.missing_values FROM"
            f" (SELECT CAST(exported_at AS DATE) AS export_day, count(*) AS rows, sum({missing}) AS missing_values"
            f"  FROM {spec.name} GROUP BY 1) d"
            f" LEFT JOIN (SELECT CAST(exported_at AS DATE) AS export_day, sum(n - 1) AS dups"
            f"  FROM (SELECT *, count(*) AS n FROM {typed[spec.name]} GROUP BY ALL) GROUP BY 1) c"
            f" ON d.export_day IS NOT DISTINCT FROM c.export_day"
        )
    body = "\nUNION ALL\n".join(parts)
    return (
        CLEANED_EXPORTS_SQL
        + f", daily AS ({body})\n"
        + "SELECT source, export_day, CAST(rows AS BIGINT) AS rows, CAST(duplicates_removed AS BIGINT)"
        " AS duplicates_removed, CAST(missing_values AS BIGINT) AS missing_values FROM daily"
    )


QUALITY_BY_EXPORT_DAY_SQL = _quality_by_day_sql()
