"""DuckDB reference SQL defining the expected results of this package's queries."""

from orderloom.sources.sql import SCAN_CSV_PRODUCTS, json_objects_sql, json_orders_sql
from orderloom.sql_fragments import LINES, order_lines_sql

_FILE_LINES = order_lines_sql(json_orders_sql("order_files", "body"))
_FILE_CATALOG = f"({SCAN_CSV_PRODUCTS})"
_MIXED_TEXTS = rf"""(
    SELECT unnest(CASE WHEN ({json_objects_sql("body")}) IS NULL
        THEN regexp_split_to_array(body, '\r\n|\r|\n') ELSE [body] END) AS text FROM order_files
    UNION ALL SELECT payload FROM order_feed)"""
_DISCOUNTED_LINES = f"""(
    SELECT * REPLACE (if(quantity >= 5 AND price > 0, cost::HUGEINT * 9 // 10, cost) AS cost)
    FROM {LINES})"""


def _deduplicated_lines_sql(lines: str) -> str:
    return f"""(
    SELECT * REPLACE (CASE WHEN price <> 0 AND quantity <> 0 THEN cost END AS cost) FROM {lines}
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product ORDER BY pos, quantity, price, customer_id) = 1)"""


def _detail_sql(lines: str, catalog: str) -> str:
    return f"""
SELECT order_id, customer_id, product_name, category, quantity, price, cost AS total_cost,
    CASE WHEN order_id IS NOT NULL AND sum(cost) OVER whole > 1000
        THEN sum(cost) OVER whole END::BIGINT AS order_total
FROM {lines} LEFT JOIN {catalog} ON product = product_id
WINDOW whole AS (PARTITION BY order_id)"""


def _category_totals_sql(lines: str, catalog: str) -> str:
    return f"""
SELECT category, sum(cost)::BIGINT AS category_total
FROM {lines} LEFT JOIN {catalog} ON product = product_id GROUP BY ALL"""


def _summary_sql(lines: str, catalog: str) -> str:
    return f"""
SELECT category, count(*) AS line_count, sum(total_cost)::BIGINT AS category_total,
    count(DISTINCT order_id) FILTER (order_total IS NOT NULL) AS high_value_orders
FROM ({_detail_sql(lines, catalog)}) GROUP BY ALL"""


SALES_REPORT_FROM_FILES = _detail_sql(_FILE_LINES, _FILE_CATALOG)

SALES_REPORT_MIXED_LAYOUTS = _summary_sql(
    order_lines_sql(json_orders_sql(_MIXED_TEXTS, "text")), _FILE_CATALOG
)

SALES_REPORT_CUSTOM_RULE = f"""
SELECT plain.category, plain.category_total AS plain_total, ruled.category_total AS rule_total,
    plain.high_value_orders AS plain_high_orders, ruled.high_value_orders AS rule_high_orders
FROM ({_summary_sql(LINES, "product_catalog")}) plain
JOIN ({_summary_sql(_DISCOUNTED_LINES, "product_catalog")}) ruled
    ON plain.category IS NOT DISTINCT FROM ruled.category"""

DEDUP_SALES_REPORT_FROM_FILES = _category_totals_sql(
    _deduplicated_lines_sql(_FILE_LINES), _FILE_CATALOG
)

FLOW_DETAIL = _detail_sql(LINES, "product_catalog")

FLOW_CATEGORY = _category_totals_sql(LINES, "product_catalog")

FLOW_DEDUP_DETAIL = _detail_sql(_deduplicated_lines_sql(LINES), "product_catalog")

FLOW_DEDUP_CATEGORY = _category_totals_sql(
    _deduplicated_lines_sql(LINES), "product_catalog"
)

HIGH_VALUE_ORDERS = f"""
SELECT order_id, sum(cost)::BIGINT AS order_total
FROM {LINES} LEFT JOIN product_catalog ON product = product_id
GROUP BY ALL HAVING order_total > 1000"""
