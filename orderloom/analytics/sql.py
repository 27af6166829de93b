"""DuckDB SQL reference queries for this package's exact analytics queries."""

from orderloom.sources.sql import csv_cells_sql, json_orders_sql
from orderloom.sql_fragments import (
    CATEGORIES,
    CATEGORIZED_LINES,
    ENTRIES,
    LINES,
    LINES_AND_EMPTY_ORDERS,
    ROW_COST,
    SALES_DAY,
    total,
)

_CUSTOMER_LINES = f"""(
    FROM {LINES_AND_EMPTY_ORDERS} WHERE customer_id IS NOT NULL AND order_id IS NOT NULL)"""

_CUSTOMER_ORDERS = f"""(
    SELECT customer_id, order_id, min(received_at) AS first_received, {total("cost")} AS order_total
    FROM {_CUSTOMER_LINES} GROUP BY ALL)"""

DAILY_CATEGORY_SALES = f"""
SELECT *, sum(day_total) OVER (
    PARTITION BY category ORDER BY sales_day RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS week_total
FROM (
    SELECT category, {SALES_DAY} AS sales_day, count(DISTINCT order_id) AS order_count,
        {total("quantity")} AS units, {total("cost")} AS day_total
    FROM {CATEGORIZED_LINES} WHERE sales_day IS NOT NULL GROUP BY ALL)"""

_ROLLUP_MEASURES = f"""count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, {total("cost")} AS total_cost"""

CATEGORY_MONTH_ROLLUP = f"""
WITH lines AS (SELECT *, strftime({SALES_DAY}, '%Y-%m') AS order_month FROM {CATEGORIZED_LINES})
SELECT 'category_month' AS grain, category, order_month, {_ROLLUP_MEASURES} FROM lines GROUP BY ALL
UNION ALL SELECT 'category', category, NULL, {_ROLLUP_MEASURES} FROM lines GROUP BY category
UNION ALL SELECT 'month', NULL, order_month, {_ROLLUP_MEASURES} FROM lines GROUP BY order_month
UNION ALL SELECT 'total', NULL, NULL, {_ROLLUP_MEASURES} FROM lines HAVING count(*) > 0"""

CATEGORY_YEARLY_GROWTH = f"""
WITH products AS (
    SELECT category, product,
        sum(quantity) FILTER (y = 2023) AS old_units, sum(cost) FILTER (y = 2023) AS old_cost,
        sum(quantity) FILTER (y = 2024) AS new_units, sum(cost) FILTER (y = 2024) AS new_cost
    FROM (SELECT *, year({SALES_DAY}) AS y FROM {CATEGORIZED_LINES})
    WHERE quantity > 0 AND price > 0 AND y IN (2023, 2024) GROUP BY ALL)
SELECT category, {total("old_cost")} AS sales_2023, {total("new_cost")} AS sales_2024,
    {total("new_cost", "old_cost IS NULL")} AS new_sales,
    {total("old_cost", "new_cost IS NULL")} AS lost_sales,
    coalesce(sum(new_units * old_cost / old_units), 0) AS sales_at_old_prices
FROM products GROUP BY ALL"""

LOCATION_CATEGORY_SALES = f"""
SELECT shopper_location, category, count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count, {total("cost")} AS total_cost
FROM {CATEGORIZED_LINES}
LEFT JOIN (SELECT customer_id, min(shopper_location) AS shopper_location FROM shoppers GROUP BY ALL)
    USING (customer_id)
GROUP BY ALL"""

ORDER_VALUE_BANDS = f"""
WITH totals AS (
    SELECT order_id, sum(cost) AS order_total FROM {LINES}
    WHERE order_id IS NOT NULL AND cost IS NOT NULL GROUP BY ALL),
bands AS (
    SELECT (order_total - 1 - ((order_total - 1) % 250 + 250) % 250)::BIGINT AS band_floor,
        count(*) AS order_count, {total("order_total")} AS band_total
    FROM totals GROUP BY ALL)
SELECT *, sum(order_count) OVER above::BIGINT AS orders_above,
    sum(band_total) OVER above::BIGINT AS total_above
FROM bands WINDOW above AS (ORDER BY band_floor DESC)"""

FLAGGED_BASKET_SALES = f"""
SELECT with_product, category, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
    {total("cost")} AS total_cost
FROM (
    SELECT *,
        bool_or(product IS NOT DISTINCT FROM 'P003') OVER (PARTITION BY order_id) AS with_product
    FROM {CATEGORIZED_LINES} WHERE order_id IS NOT NULL)
WHERE product IS DISTINCT FROM 'P003' GROUP BY ALL"""

ORDER_CATEGORY_MIX = f"""
SELECT order_id, count(category)::INT AS category_count,
    any_value(category ORDER BY spent DESC, category) AS top_category,
    coalesce(string_agg(category || '=' || spent, '|' ORDER BY spent DESC, category), '')
        AS category_totals,
    {total("spent", "category IS NULL")} AS uncategorized_total
FROM (
    SELECT order_id, category, {total("cost")} AS spent
    FROM {LINES_AND_EMPTY_ORDERS} LEFT JOIN {CATEGORIES} USING (product) GROUP BY ALL)
WHERE order_id IS NOT NULL GROUP BY ALL"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY total_cost DESC, product)::INT AS rank_no,
    product, units, total_cost
FROM (
    SELECT category, product, {total("quantity")} AS units, {total("cost")} AS total_cost
    FROM {CATEGORIZED_LINES} WHERE product IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 10"""

PRODUCT_ABC_CLASSES = f"""
WITH sales AS (
    SELECT product, {total("cost")} AS total_cost
    FROM {LINES} SEMI JOIN product_catalog ON product = product_id
    GROUP BY ALL HAVING total_cost > 0),
ranked AS (
    SELECT *, row_number() OVER best AS rank_no, sum(total_cost) OVER best AS so_far,
        sum(total_cost) OVER () AS whole
    FROM sales WINDOW best AS (ORDER BY total_cost DESC, product))
SELECT product, total_cost, rank_no, so_far / whole AS cumulative_share,
    CASE WHEN (so_far - total_cost) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - total_cost) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

IDLE_PRODUCTS = f"""
SELECT product AS product_id, category, max(sales_day) AS last_sold,
    (DATE '2024-12-31' - last_sold)::INT AS idle_days
FROM {CATEGORIES}
LEFT JOIN (SELECT product, {SALES_DAY} AS sales_day FROM {LINES} WHERE sales_day <= '2024-12-31')
    USING (product)
GROUP BY product, category HAVING last_sold IS NULL OR last_sold < '2024-10-01'"""

PRODUCT_PRICE_PERIODS = f"""
WITH counts AS (
    SELECT product, {SALES_DAY} AS sales_day, price, count(*) AS entries FROM {ENTRIES}
    WHERE sales_day IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
days AS (
    SELECT product, sales_day, first(price ORDER BY entries DESC, price) AS price
    FROM counts GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY sales_day)
        - row_number() OVER (PARTITION BY product, price ORDER BY sales_day) AS run
    FROM days)
SELECT product, min(sales_day) AS first_day, max(sales_day) AS last_day, count(*) AS day_count,
    price, lag(price) OVER (PARTITION BY product ORDER BY min(sales_day)) AS previous_price
FROM runs GROUP BY product, price, run"""

PRODUCT_REPURCHASE = f"""
WITH purchases AS (
    SELECT DISTINCT customer_id, product, {SALES_DAY} AS sales_day FROM {LINES}
    WHERE customer_id IS NOT NULL AND product IS NOT NULL AND sales_day IS NOT NULL),
gaps AS (
    SELECT *, sales_day - lag(sales_day) OVER (
        PARTITION BY customer_id, product ORDER BY sales_day) AS gap
    FROM purchases)
SELECT product, count(DISTINCT customer_id) AS buyer_count,
    count(DISTINCT customer_id) FILTER (gap > 0) AS repeat_buyers,
    median(gap::DOUBLE) AS median_gap_days
FROM gaps GROUP BY ALL"""

PRICE_ELASTICITY = f"""
WITH centred AS (
    SELECT category, product, price > min(price) OVER own AS repriced,
        ln(price) - avg(ln(price)) OVER own AS x, ln(quantity) - avg(ln(quantity)) OVER own AS y
    FROM {CATEGORIZED_LINES} WHERE quantity > 0 AND price > 0
    WINDOW own AS (PARTITION BY product))
SELECT category, count(*) AS line_count, count(DISTINCT product) AS product_count,
    CASE WHEN bool_or(repriced) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY ALL"""

CUSTOMER_SPEND_SUMMARY = f"""
WITH spending AS (
    SELECT customer_id, count(*) AS order_count,
        count(*) FILTER (order_total > 1000) AS high_value_count,
        {total("order_total")} AS total_spend, median(order_total::DOUBLE) AS median_order
    FROM {_CUSTOMER_ORDERS} GROUP BY ALL),
variety AS (
    SELECT customer_id, count(DISTINCT product) AS product_count
    FROM {_CUSTOMER_LINES} GROUP BY ALL),
favorites AS (
    SELECT customer_id, first(category ORDER BY line_count DESC, category) AS favorite_category
    FROM (
        SELECT customer_id, category, count(*) AS line_count
        FROM {_CUSTOMER_LINES} JOIN {CATEGORIES} USING (product) GROUP BY ALL)
    WHERE category IS NOT NULL GROUP BY ALL)
SELECT * FROM spending JOIN variety USING (customer_id) LEFT JOIN favorites USING (customer_id)"""

CUSTOMER_RUNNING_SPEND = f"""
SELECT *, row_number() OVER in_time AS order_no,
    sum(order_total) OVER in_time::BIGINT AS running_spend,
    (first_received::DATE - lag(first_received::DATE) OVER in_time)::INT AS days_since_previous
FROM {_CUSTOMER_ORDERS}
WINDOW in_time AS (PARTITION BY customer_id ORDER BY first_received, order_id)"""

CUSTOMER_RFM_SCORES = f"""
WITH customers AS (
    SELECT customer_id, (DATE '2024-12-31' - max({SALES_DAY}))::INT AS recency_days,
        count(DISTINCT order_id) AS order_count, {total("cost")} AS total_spend
    FROM {_CUSTOMER_LINES} WHERE ({SALES_DAY}) <= '2024-12-31' GROUP BY customer_id)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // n)::INT AS spend_score
FROM (SELECT *, count(*) OVER () AS n FROM customers)"""

COHORT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', {SALES_DAY}) AS active_month
    FROM nested_orders WHERE customer_id IS NOT NULL AND active_month IS NOT NULL),
members AS (
    SELECT customer_id, min(active_month) AS cohort,
        count(*) OVER (PARTITION BY min(active_month)) AS cohort_size
    FROM active GROUP BY customer_id)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, active_month)::INT AS months_later, count(*) AS active_customers,
    cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (customer_id) GROUP BY cohort, active_month, cohort_size"""

CHANNEL_MONTHLY_SALES = f"""
WITH feed AS (SELECT DISTINCT * FROM order_feed),
channels AS (
    SELECT 'loaded' AS channel, * FROM nested_orders
    UNION ALL BY NAME SELECT 'files' AS channel, * FROM {json_orders_sql("order_files", "body")}
    UNION ALL BY NAME SELECT 'feed' AS channel, * FROM {json_orders_sql("feed", "payload")})
SELECT channel, strftime({SALES_DAY}, '%Y-%m') AS order_month, count(*) AS row_count,
    count(DISTINCT customer_id) AS customer_count, {total(ROW_COST)} AS total_cost
FROM channels GROUP BY ALL"""

SIGNUP_CONVERSION = rf"""
WITH signups AS (
    SELECT 'C' || split_part(cell, '.', 1)::HUGEINT AS customer_id,
        min(received_at)::DATE AS signed_up
    FROM {csv_cells_sql("shopper_files")} JOIN shopper_files USING (file_id)
    WHERE column_name = 'id' AND regexp_full_match(cell, '[0-9]+(\.0+)?') GROUP BY ALL),
buyers AS (SELECT customer_id, min(received_at)::DATE AS first_day FROM nested_orders GROUP BY ALL)
SELECT strftime(signed_up, '%Y-%m') AS signup_month, count(*) AS signups,
    count(*) FILTER (first_day < signed_up) AS earlier_buyers,
    count(*) FILTER (first_day - signed_up BETWEEN 0 AND 30) AS converted,
    converted / nullif(count(*) - earlier_buyers, 0) AS conversion
FROM signups LEFT JOIN buyers USING (customer_id) GROUP BY signup_month"""
