"""DuckDB SQL equivalents of the queries in this package."""

from orderloom.sources.sql import json_objects_sql, json_orders_sql
from orderloom.sql_fragments import (
    CATEGORIZED_LINES,
    LINES,
    ROW_COST,
    SALES_DAY,
    latest_revisions_sql,
    order_lines_sql,
    total,
)

_LATEST_ORDERS = latest_revisions_sql("order_revisions", "order_id")
_LATEST_PRODUCTS = latest_revisions_sql("product_revisions", "product_id")

_DEDUPLICATED_CATALOG = """(
    FROM product_catalog WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY category, product_name) = 1)"""

_DEDUPLICATED_REVISIONS = """(
    FROM product_revisions WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, revised_at ORDER BY revision_id DESC) = 1
)"""

INCREMENTAL_FILE_LOAD = f"""
SELECT file_name, count(*) AS upload_count, count(*) - count(objects) AS unreadable_count,
    last(file_id ORDER BY received_at, file_id) FILTER (objects >= 0) AS loaded_file_id,
    coalesce(last(objects ORDER BY received_at, file_id) FILTER (objects >= 0), 0) AS order_count
FROM (SELECT *, len({json_objects_sql("body")}) AS objects FROM order_files) GROUP BY ALL"""

REFRESH_MONTHLY_LINE_TABLE = f"""
SELECT coalesce(strftime({SALES_DAY}, '%Y-%m'), 'unknown') AS order_month, count(*) AS line_count,
    count(*) FILTER (received_at < '2024-07-01') AS first_run_lines,
    sum(cost)::BIGINT AS total_cost
FROM {LINES} GROUP BY ALL"""

UPSERT_ORDER_REVISIONS = f"""
SELECT order_id, customer_id, order_date, revision_id, coalesce(len(products), 0) AS line_count,
    {ROW_COST} AS order_total
FROM (
    FROM nested_orders ANTI JOIN order_revisions USING (order_id)
    UNION ALL BY NAME FROM {_LATEST_ORDERS})"""

RESTATE_CATEGORY_TOTALS = f"""
WITH lines AS (
    SELECT product, cost, true AS published,
        order_id IN (SELECT order_id FROM order_revisions) AS revised
    FROM {LINES}
    UNION ALL SELECT product, cost, false, false FROM {order_lines_sql(_LATEST_ORDERS)})
SELECT category, {total("cost", "published")} AS old_total, {total("cost", "revised")} AS withdrawn,
    {total("cost", "NOT published")} AS added, old_total - withdrawn + added AS new_total
FROM lines LEFT JOIN product_catalog ON product = product_id GROUP BY category"""

ORDER_REVISION_LINE_CHANGES = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revised_at, revision_id) AS step
    FROM (SELECT DISTINCT ON (revision_id) * FROM order_revisions WHERE order_id IS NOT NULL)),
amounts AS (
    SELECT order_id, step, product, sum(quantity)::BIGINT AS units, min(price) AS price
    FROM {order_lines_sql("versions")} WHERE product IS NOT NULL GROUP BY ALL),
compared AS (
    FROM (
        SELECT order_id, step + 1 AS step, product, units AS old_units, price AS old_price,
            true AS in_old
        FROM amounts)
    FULL JOIN (
        SELECT order_id, step, product, units AS new_units, price AS new_price, true AS in_new
        FROM amounts) USING (order_id, step, product))
SELECT revision_id, product, order_id,
    CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
        WHEN old_units IS DISTINCT FROM new_units OR old_price IS DISTINCT FROM new_price
        THEN 'changed' END AS change_kind,
    old_units, new_units, old_price, new_price
FROM compared JOIN versions USING (order_id, step) WHERE step > 1 AND change_kind IS NOT NULL"""

UPSERT_PRODUCT_CATALOG = f"""
SELECT product_id, product_name, category, revision_id,
    if(product_id IN (SELECT product_id FROM product_catalog), 'updated', 'inserted') AS outcome
FROM {_LATEST_PRODUCTS}
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM {_DEDUPLICATED_CATALOG} ANTI JOIN product_revisions USING (product_id)"""

PRODUCT_CATALOG_HISTORY = f"""
WITH changes AS (
    FROM (FROM {_DEDUPLICATED_CATALOG} UNION ALL BY NAME FROM {_DEDUPLICATED_REVISIONS})
    QUALIFY [product_name, category] IS DISTINCT FROM lag([product_name, category]) OVER (
        PARTITION BY product_id ORDER BY revised_at NULLS FIRST))
SELECT product_id, row_number() OVER in_time::INT AS version_no, product_name, category,
    revised_at AS valid_from, lead(revised_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY product_id ORDER BY revised_at NULLS FIRST)"""

CATEGORY_SALES_AS_OF = f"""
SELECT if(past.revision_id IS NULL, line.category, past.category) AS category_then,
    if(latest.revision_id IS NULL, line.category, latest.category) AS category_now,
    count(*) AS line_count, sum(cost)::BIGINT AS total_cost
FROM {CATEGORIZED_LINES} line
ASOF LEFT JOIN {_DEDUPLICATED_REVISIONS} past
    ON product = past.product_id AND received_at >= past.revised_at
LEFT JOIN {_LATEST_PRODUCTS} latest ON product = latest.product_id
GROUP BY ALL"""

_CHANNELS = {
    "loaded": "nested_orders",
    "file": json_orders_sql("order_files", "body"),
    "feed": json_orders_sql("order_feed", "payload"),
}
_VERSIONS = " UNION ALL ".join(
    f"""
    SELECT order_id, '{channel}' AS channel, received_at, customer_id, order_date,
        coalesce(len(products), 0) AS line_count, {ROW_COST} AS order_total FROM {orders}"""
    for channel, orders in _CHANNELS.items()
)

CONSOLIDATE_ORDER_CHANNELS = f"""
SELECT *, count(*) OVER (PARTITION BY order_id) AS version_count
FROM ({_VERSIONS}) WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, order_total DESC,
    line_count DESC, customer_id DESC, order_date DESC, channel DESC) = 1"""
