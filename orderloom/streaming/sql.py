"""DuckDB reference SQL for the streaming jobs' final tables, computed over the full input."""

from orderloom.sources.sql import json_orders_sql
from orderloom.sql_fragments import (
    LINES,
    ROW_COST,
    SALES_DAY,
    latest_revisions_sql,
    order_lines_sql,
    total,
)

STREAM_PRICED_LINES = f"""
SELECT file_id, order_id, pos, product, category, quantity, price, cost AS total_cost
FROM {order_lines_sql(json_orders_sql("order_files", "body"))}
LEFT JOIN product_catalog ON product = product_id"""

STREAM_CATEGORY_TOTALS = f"""
SELECT category, count(*) AS line_count, sum(cost)::BIGINT AS category_total
FROM {LINES} LEFT JOIN product_catalog ON product = product_id GROUP BY ALL"""

STREAM_DEDUP_LINES = f"""
SELECT order_id, product, received_at, quantity, price, nullif(cost, 0) AS total_cost FROM {LINES}
QUALIFY row_number() OVER (
    PARTITION BY order_id, product ORDER BY received_at, pos, quantity, price) = 1"""

STREAM_HIGH_VALUE_ORDERS = f"""
SELECT order_id, sum({ROW_COST})::BIGINT AS order_total, max(received_at) AS last_received
FROM {json_orders_sql("(SELECT DISTINCT * FROM order_feed)", "payload")}
WHERE order_id IS NOT NULL GROUP BY ALL HAVING order_total > 1000"""

STREAM_DAILY_SALES = f"""
SELECT sales_day,
    count(*) FILTER (NOT late) AS on_time_rows, {total("cost", "NOT late")} AS on_time_total,
    count(*) FILTER (late) AS late_rows, {total("cost", "late")} AS late_total
FROM (
    SELECT {SALES_DAY} AS sales_day, received_at::DATE - sales_day > 3 AS late, {ROW_COST} AS cost
    FROM nested_orders)
WHERE sales_day IS NOT NULL GROUP BY ALL"""

STREAM_CURRENT_ORDERS = f"""
SELECT order_id, revision_id, revised_at, customer_id, coalesce(len(products), 0) AS line_count,
    {ROW_COST} AS order_total
FROM {latest_revisions_sql("order_revisions", "order_id")}"""

STREAM_CUSTOMER_SESSIONS = f"""
WITH marked AS (
    SELECT customer_id, received_at, {ROW_COST} AS cost,
        received_at > lag(received_at) OVER (PARTITION BY customer_id ORDER BY received_at)
            + INTERVAL 30 MINUTES AS after_gap
    FROM nested_orders WHERE customer_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (
        PARTITION BY customer_id ORDER BY received_at) AS session_no
    FROM marked)
SELECT customer_id, min(received_at) AS session_start, max(received_at) AS session_end,
    count(*) AS row_count, {total("cost")} AS session_total
FROM numbered GROUP BY customer_id, session_no"""
