"""DuckDB reference SQL defining the expected results of this package's queries."""

from orderloom.sql_fragments import (
    ENTRIES,
    LINES,
    LINES_AND_EMPTY_ORDERS,
    order_lines_sql,
    format_list_sql,
)

POSEXPLODE_LINES = f"""
SELECT order_id, customer_id, order_date, pos, product, quantity, price
FROM {LINES_AND_EMPTY_ORDERS}"""

ZIP_LINES_PRICED = """
SELECT order_id, customer_id, order_date, product, quantity, price_map[product] AS price
FROM (
    SELECT *, unnest(products) AS product, unnest(quantities) AS quantity
    FROM nested_orders WHERE products IS NOT NULL AND quantities IS NOT NULL)"""

FLATTEN_PRICE_MAP = (
    f"SELECT order_id, customer_id, order_date, product, price FROM {ENTRIES}"
)

ORDER_PRICE_LIST = f"""
SELECT order_id, product, price, customer_id, order_date FROM {ENTRIES}
QUALIFY row_number() OVER (
    PARTITION BY order_id, product ORDER BY price, customer_id, order_date) = 1"""

CROSS_EXPLODE_MAP = f"""
SELECT order_id, product, unnest(map_values(price_map)) AS price FROM {ENTRIES}"""

MAP_KEYS_VALUES = f"""
SELECT order_id, received_at, {format_list_sql("map_keys(price_map)")} AS product_keys,
    {format_list_sql("map_values(price_map)")} AS product_prices
FROM nested_orders"""

CONTAINS_PRODUCT = """
SELECT order_id, customer_id, order_date,
    CASE WHEN list_contains(products, 'P003') THEN true
        WHEN list_count(products) = len(products) THEN false END AS contains_product
FROM nested_orders"""

_NONZERO_COST = "CASE WHEN price <> 0 AND quantity <> 0 THEN cost END"

LINE_COST_NATIVE = f"""
SELECT order_id, pos, product, quantity, price, cost AS total_cost FROM {LINES}"""

LINE_COST_TRUTHY = f"""
SELECT order_id, pos, product, quantity, price, {_NONZERO_COST} AS total_cost FROM {LINES}"""

LINE_COST_CUSTOM_RULES = f"""
SELECT order_id, pos, product, quantity, price, cost AS cost_zero_kept,
    {_NONZERO_COST} AS cost_zero_null
FROM {LINES}"""

DEDUP_LINES = f"""
SELECT order_id, customer_id, pos, product, quantity, price FROM {LINES}
QUALIFY row_number() OVER (
    PARTITION BY order_id, product ORDER BY pos, quantity, price, customer_id) = 1"""

ENRICH_LEFT_JOIN = f"""
SELECT order_id, customer_id, pos, product, quantity, price, cost AS total_cost, product_name,
    category
FROM {LINES} LEFT JOIN product_catalog ON product = product_id"""

ORDER_TOTALS = f"""
SELECT order_id, count(pos) AS line_count, count(pos) FILTER (cost IS NULL) AS uncosted_lines,
    sum(quantity)::BIGINT AS units, sum(cost)::BIGINT AS order_total
FROM {LINES_AND_EMPTY_ORDERS} GROUP BY ALL"""

MERGE_REPEATED_LINES = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM nested_orders),
summed AS (
    SELECT row_no, product, min(pos) AS pos, sum(quantity) AS quantity, min(price) AS price
    FROM {order_lines_sql("numbered")} WHERE product IS NOT NULL GROUP BY ALL),
merged AS (
    SELECT row_no, string_agg(product, ',' ORDER BY pos) AS p,
        string_agg(coalesce(quantity::VARCHAR, 'null'), ',' ORDER BY pos) AS q,
        string_agg(product || '=' || coalesce(price::VARCHAR, 'null'), ',' ORDER BY pos) AS m
    FROM summed GROUP BY ALL)
SELECT order_id, received_at, coalesce(p, none) AS products, coalesce(q, none) AS quantities,
    coalesce(m, none) AS prices
FROM (SELECT *, CASE WHEN products IS NOT NULL THEN '' END AS none FROM numbered)
LEFT JOIN merged USING (row_no)"""

NEST_FLAT_ORDERS = f"""
WITH lists AS (
    SELECT l_orderkey AS o_orderkey,
        list(l_partkey ORDER BY l_linenumber, l_partkey, l_quantity) AS parts,
        list(try_cast(trunc(l_quantity) AS INT) ORDER BY l_linenumber, l_partkey, l_quantity)
            AS amounts
    FROM lineitem GROUP BY ALL),
priced AS (
    SELECT DISTINCT l_orderkey AS o_orderkey, l_partkey,
        try_cast(round(p_retailprice * 100) AS INT) AS cents
    FROM lineitem LEFT JOIN part ON l_partkey = p_partkey),
maps AS (
    SELECT o_orderkey,
        string_agg(l_partkey || '=' || coalesce(cents::VARCHAR, 'null'), ',' ORDER BY l_partkey)
            AS entries
    FROM priced GROUP BY ALL)
SELECT o_orderkey::VARCHAR AS order_id, o_custkey::VARCHAR AS customer_id,
    strftime(o_orderdate, '%Y-%m-%d') AS order_date, coalesce({format_list_sql("parts")}, '') AS products,
    coalesce({format_list_sql("amounts")}, '') AS quantities, coalesce(entries, '') AS prices
FROM orders LEFT JOIN lists USING (o_orderkey) LEFT JOIN maps USING (o_orderkey)"""
