"""DuckDB reference SQL defining the expected results of this package's queries."""

from string import ascii_lowercase, ascii_uppercase

from orderloom.sources.sql import SCAN_CSV_PRODUCTS, json_objects_sql, json_orders_sql
from orderloom.sql_fragments import (
    ENTRIES,
    LINES,
    ROW_COST,
    SALES_DAY,
    format_list_sql,
    total,
)

QUARANTINE_ORDER_FEED = rf"""
WITH feed AS (SELECT DISTINCT * FROM order_feed),
written AS (
    SELECT line_id, payload, {json_objects_sql("payload")} AS objects FROM feed),
parsed AS (
    SELECT line_id, count(products) + count(quantities) + count(price_map) AS typed_fields,
        count(*) - count(order_id) AS missing_ids
    FROM {json_orders_sql("feed", "payload")} GROUP BY ALL)
SELECT line_id,
    CASE WHEN NOT regexp_matches(coalesce(payload, ''), '\S') THEN 'blank'
        WHEN objects IS NULL THEN 'malformed'
        WHEN typed_fields < list_count(flatten(
            [[o ->> 'Products', o ->> 'Quantities', o ->> 'PriceMap'] FOR o IN objects]
        )) THEN 'ill_typed'
        WHEN missing_ids > 0 THEN 'no_order_id' ELSE 'ok' END AS verdict,
    coalesce(len(objects), 0) AS order_count
FROM written LEFT JOIN parsed USING (line_id)"""

VALIDATE_ORDERS = f"""
SELECT order_id, received_at, unnest([name FOR name IN [
    CASE WHEN order_id IS NULL THEN 'no_order_id' END,
    CASE WHEN customer_id IS NULL THEN 'no_customer_id' END,
    CASE WHEN ({SALES_DAY}) IS NULL THEN 'bad_date' END,
    CASE WHEN len(listed) = 0 THEN 'no_lines' END,
    CASE WHEN len(listed) <> coalesce(len(quantities), 0) THEN 'length_mismatch' END,
    CASE WHEN list_count(listed) < len(listed) THEN 'null_product' END,
    CASE WHEN list_unique(listed) < list_count(listed) THEN 'repeated_product' END,
    CASE WHEN list_count([p FOR p IN listed IF price_map[p] IS NULL]) > 0 THEN 'missing_price' END,
    CASE WHEN NOT list_has_all(listed, map_keys(price_map)) THEN 'unused_price' END,
    CASE WHEN list_bool_or([q IS NULL OR q < 1 FOR q IN quantities]) THEN 'bad_quantity' END,
    CASE WHEN list_min(map_values(price_map)) < 1 THEN 'bad_price' END,
    CASE WHEN list_bool_or(list_transform(listed, lambda p, i:
        price_map[p]::BIGINT * quantities[i] NOT BETWEEN -2147483648 AND 2147483647))
        THEN 'cost_overflow' END
] IF name IS NOT NULL]) AS rule_name
FROM (SELECT *, coalesce(products, []) AS listed FROM nested_orders)"""

REPEATED_ORDER_IDS = """
SELECT order_id, count(*) AS row_count,
    count(DISTINCT (
        customer_id, products, quantities, list_sort(map_entries(price_map)), order_date
    )) AS version_count,
    count(DISTINCT customer_id) AS customer_count, min(received_at) AS first_received,
    max(received_at) AS last_received
FROM nested_orders WHERE order_id IS NOT NULL GROUP BY ALL HAVING row_count > 1"""

DOUBLE_SUBMITTED_ORDERS = """
SELECT a.order_id, b.order_id AS other_order_id,
    min(abs(epoch_us(a.received_at) - epoch_us(b.received_at))) // 1000000 AS seconds_apart
FROM nested_orders a JOIN nested_orders b
    ON a.customer_id = b.customer_id AND a.products IS NOT DISTINCT FROM b.products
    AND a.quantities IS NOT DISTINCT FROM b.quantities
WHERE a.order_id < b.order_id AND len(a.products) > 0
    AND abs(epoch_us(a.received_at) - epoch_us(b.received_at)) <= 600000000
GROUP BY ALL"""

DEDUP_LOSS_BY_PRODUCT = f"""
SELECT product, count(*) AS line_count, count(*) FILTER (place > 1) AS dropped_lines,
    {total("cost", "place = 1")} AS kept_cost, {total("cost", "place > 1")} AS dropped_cost
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, product ORDER BY pos, quantity, price) AS place
    FROM {LINES})
GROUP BY ALL HAVING dropped_lines > 0"""

UNMATCHED_PRODUCTS = f"""
SELECT *, (
    SELECT min(product_id) FROM product_catalog
    WHERE translate(trim(product_id, ' '), '{ascii_lowercase}', '{ascii_uppercase}')
        = translate(trim(product, ' '), '{ascii_lowercase}', '{ascii_uppercase}')) AS suggested_id
FROM (
    SELECT product, count(*) AS line_count, sum(cost)::BIGINT AS total_cost
    FROM {LINES} ANTI JOIN product_catalog ON product = product_id
    WHERE product IS NOT NULL GROUP BY ALL)"""

CATALOG_DUPLICATE_INFLATION = f"""
SELECT product_id, listing_count, category_count, count(product) AS line_count,
    {total("cost")} AS total_cost, total_cost * (listing_count - 1) AS excess_cost
FROM (
    SELECT product_id, count(*) AS listing_count, count(DISTINCT category) AS category_count
    FROM product_catalog WHERE product_id IS NOT NULL GROUP BY ALL HAVING listing_count > 1)
LEFT JOIN {LINES} ON product = product_id
GROUP BY product_id, listing_count, category_count"""

FILL_MISSING_PRICES = f"""
WITH sales AS (
    SELECT product AS sold, received_at AS priced_at, min(price) AS filled_price
    FROM {LINES} WHERE price > 0 GROUP BY ALL)
SELECT order_id, received_at, pos, product, quantity, filled_price, priced_at,
    filled_price::BIGINT * quantity AS filled_cost
FROM (FROM {LINES} WHERE product IS NOT NULL AND price IS NULL)
ASOF LEFT JOIN sales ON product = sold AND received_at >= priced_at"""

PRICE_OUTLIERS = f"""
WITH entries AS (FROM {ENTRIES} WHERE price > 0),
medians AS (
    SELECT product, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM entries GROUP BY ALL)
SELECT order_id, product, price, median_price,
    CASE WHEN price >= 5 * median_price::BIGINT THEN 'high'
        WHEN 5 * price::BIGINT <= median_price THEN 'low' END AS direction
FROM entries JOIN medians USING (product) WHERE direction IS NOT NULL"""

_NORMALIZED_IDS_TEMPLATE = (
    r"[regexp_replace(p, '^ *[Pp]?([0-9]+) *$', 'P\1') FOR p IN {}]"
)

REPAIR_ORDERS = f"""
WITH parsed AS (
    SELECT *, {_NORMALIZED_IDS_TEMPLATE.format("products")} AS ids,
        {_NORMALIZED_IDS_TEMPLATE.format("map_keys(price_map)")} AS keys,
        CASE WHEN regexp_full_match(order_date, '[-/0-9T: ]+') THEN nullif(nullif(try_strptime(
            split_part(trim(order_date), 'T', 1), ['%Y-%m-%d', '%Y%m%d', '%d/%m/%Y']
        )::DATE::VARCHAR, '1970-01-01'), '2099-12-31') END AS written
    FROM nested_orders),
mended AS (
    SELECT *, [
            k || '=' || coalesce(nullif(
                coalesce(price_map[k], map_values(price_map)[list_position(keys, k)]), 999999999
            )::VARCHAR, 'null')
            FOR k IN list_filter(keys, lambda k, i: list_position(keys, k) = i)] AS entries,
        concat_ws(',',
            CASE WHEN written <> order_date THEN 'date_format' END,
            CASE WHEN written IS NULL THEN 'date_from_arrival' END,
            CASE WHEN (ids, keys) IS DISTINCT FROM (products, map_keys(price_map))
                THEN 'product_spelling' END,
            CASE WHEN list_contains(map_values(price_map), 999999999) THEN 'placeholder_price' END
        ) AS repairs
    FROM parsed)
SELECT order_id, received_at, coalesce(written, received_at::DATE::VARCHAR) AS order_date,
    {format_list_sql("ids")} AS products, {format_list_sql("quantities")} AS quantities, {format_list_sql("entries")} AS prices,
    repairs
FROM mended WHERE repairs <> ''"""

CATEGORY_SPELLINGS = """
SELECT category, count(*) AS listing_count,
    first(category) OVER (PARTITION BY lower(trim(category)) ORDER BY count(*) DESC, category)
        AS standard_category
FROM product_catalog WHERE category IS NOT NULL GROUP BY category"""


def _deduplicated_catalog_sql(catalog: str) -> str:
    return f"""(
    SELECT DISTINCT ON (product_id) product_id, product_name, category FROM {catalog}
    WHERE product_id IS NOT NULL ORDER BY category, product_name)"""


CATALOG_FILE_DIFFERENCES = f"""
SELECT product_id,
    CASE WHEN u.product_id IS NULL THEN 'only_in_catalog'
        WHEN c.product_id IS NULL THEN 'only_uploaded'
        WHEN c.category IS DISTINCT FROM u.category THEN 'category' ELSE 'name' END AS difference,
    c.product_name AS catalog_name, u.product_name AS uploaded_name,
    c.category AS catalog_category, u.category AS uploaded_category
FROM {_deduplicated_catalog_sql("product_catalog")} c
FULL JOIN {_deduplicated_catalog_sql(f"({SCAN_CSV_PRODUCTS})")} u USING (product_id)
WHERE difference <> 'name' OR catalog_name IS DISTINCT FROM uploaded_name"""

ARRIVAL_DELAYS = f"""
WITH delays AS (
    SELECT (received_at::DATE - ({SALES_DAY}))::INT AS delay_days, count(*) AS row_count,
        {total(ROW_COST)} AS total_cost
    FROM nested_orders WHERE delay_days IS NOT NULL GROUP BY ALL)
SELECT *, (sum(row_count) OVER (ORDER BY delay_days DESC) - row_count)::BIGINT AS rows_later,
    rows_later / sum(row_count) OVER () AS share_later
FROM delays"""
