"""DuckDB SQL equivalents of the queries in this package."""

from orderloom.sql_fragments import LINES, SALES_DAY

_BASKET_CTES = f"""
items AS (
    SELECT DISTINCT order_id, product FROM {LINES}
    WHERE order_id IS NOT NULL AND product IS NOT NULL),
counts AS (SELECT product, count(*) AS baskets FROM items GROUP BY ALL)"""

_PAIR_CTES = f"""{_BASKET_CTES},
pairs AS (
    SELECT product_a, product_b, pair_count, a.baskets AS count_a, b.baskets AS count_b
    FROM (
        SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_count
        FROM items a JOIN items b ON a.order_id = b.order_id AND a.product < b.product
        GROUP BY ALL HAVING pair_count >= 3)
    JOIN counts a ON a.product = product_a JOIN counts b ON b.product = product_b)"""

# One row per frequent itemset and basket containing it. Each recursive step adds one product.
_ITEMSET_CTES = f"""{_BASKET_CTES},
support AS (SELECT greatest(10, ceil(count(DISTINCT order_id) / 1000)) FROM items),
held AS (
    SELECT order_id, [product] AS products, baskets
    FROM items JOIN counts USING (product) WHERE baskets >= (FROM support)
    UNION ALL
    SELECT order_id, list_append(products, product),
        count(*) OVER (PARTITION BY products, product) AS holders
    FROM held JOIN items USING (order_id) WHERE product > products[-1]
    QUALIFY holders >= (FROM support)),
sets AS (SELECT DISTINCT products, baskets FROM held)"""

PRODUCT_PAIR_AFFINITY = f"""
WITH {_PAIR_CTES}
SELECT *, pair_count / count_a AS confidence,
    pair_count * (SELECT count(DISTINCT order_id) FROM items) / (count_a * count_b) AS lift
FROM pairs"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_ITEMSET_CTES}
SELECT array_to_string(products, ',') AS product_set, len(products)::INT AS set_size,
    baskets AS basket_count
FROM sets"""

BASKET_COMPLETION = f"""
WITH RECURSIVE {_ITEMSET_CTES},
rules AS (
    SELECT [p FOR p IN whole IF p <> product] AS products, product, together
    FROM (SELECT products AS whole, unnest(products) AS product, baskets AS together FROM sets))
SELECT order_id, product AS suggested_product, together / baskets AS confidence
FROM held JOIN rules USING (products) ANTI JOIN items USING (order_id, product)
WHERE confidence >= 0.5
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY confidence DESC, product) = 1"""

PURCHASE_SEQUENCES = f"""
WITH purchases AS (
    SELECT DISTINCT customer_id, product, {SALES_DAY} AS sales_day FROM {LINES}
    WHERE customer_id IS NOT NULL AND product IS NOT NULL AND sales_day IS NOT NULL),
support AS (SELECT greatest(20, ceil(count(DISTINCT customer_id) / 100)) FROM purchases),
spans AS (
    SELECT customer_id, product, min(sales_day) AS first_day, max(sales_day) AS last_day
    FROM purchases GROUP BY customer_id, product
    QUALIFY count(*) OVER (PARTITION BY product) >= (FROM support)),
twos AS (
    SELECT customer_id, a.product AS first_product, b.product AS second_product,
        min(sales_day) AS second_day
    FROM spans a JOIN purchases b USING (customer_id) WHERE first_day < sales_day
    GROUP BY customer_id, a.product, b.product
    QUALIFY count(*) OVER (PARTITION BY a.product, b.product) >= (FROM support))
SELECT first_product, second_product, product AS third_product, count(*) AS customer_count
FROM twos JOIN spans USING (customer_id) WHERE second_day < last_day
GROUP BY ALL HAVING customer_count >= (FROM support)
UNION ALL
SELECT first_product, second_product, NULL, count(*) FROM twos GROUP BY 1, 2"""

APPROX_SIMILAR_CUSTOMERS = f"""
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
    FROM (
        SELECT DISTINCT customer_id, product FROM {LINES}
        WHERE customer_id IS NOT NULL AND product IS NOT NULL)
    QUALIFY size >= 5)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_count,
    count(*) / (min(a.size + b.size) - count(*)) AS similarity
FROM bought a JOIN bought b ON a.product = b.product AND a.customer_id < b.customer_id
GROUP BY ALL HAVING similarity >= 0.5"""

COPURCHASE_GROUPS = f"""
WITH RECURSIVE {_PAIR_CTES},
links AS (
    SELECT unnest([product_a, product_b]) AS product, unnest([product_b, product_a]) AS partner
    FROM pairs WHERE 10 * pair_count >= count_a + count_b - pair_count),
reached AS (
    SELECT product AS origin, product FROM counts
    UNION SELECT origin, partner FROM reached JOIN links USING (product))
SELECT product, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""
