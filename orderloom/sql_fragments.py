"""Pieces shared by each package's ``sql`` module, which restates its queries for DuckDB.

That SQL says what a query returns in the plainest way, with no regard for scale. The tests run
both over the same tables and compare.
"""

SALES_DAY = """CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND order_date >= '0001' THEN try_cast(order_date AS DATE) END"""

CATEGORIES = """(
    SELECT product_id AS product, min(category) AS category
    FROM product_catalog WHERE product_id IS NOT NULL GROUP BY ALL)"""


def order_lines_sql(orders: str, keep_empty: bool = False) -> str:
    """A subquery with the costed lines of a relation of nested orders."""
    positions = "range(len(products))"
    if keep_empty:
        positions = f"CASE WHEN len(products) > 0 THEN {positions} ELSE [NULL] END"
    return f"""(
    SELECT *, products[pos + 1] AS product, quantities[pos + 1] AS quantity,
        price_map[product] AS price, price::BIGINT * quantity AS cost
    FROM (SELECT *, unnest({positions})::INT AS pos FROM {orders}))"""


def price_entries_sql(orders: str) -> str:
    """A subquery with the price map entries of a relation of nested orders."""
    return f"""(
    SELECT *, unnest(map_keys(price_map)) AS product, unnest(map_values(price_map)) AS price
    FROM {orders})"""


def latest_revisions_sql(revisions: str, key: str) -> str:
    """A subquery with the latest revision of each non-null key."""
    return f"""(
    FROM {revisions} WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY revised_at DESC, revision_id DESC) = 1)"""


def format_list_sql(values: str) -> str:
    """An expression for a list as comma-separated text."""
    return f"""CASE WHEN len({values}) = 0 THEN ''
    ELSE list_aggregate([coalesce(v::VARCHAR, 'null') FOR v IN {values}], 'string_agg', ',') END"""


def total(value: str, where: str = "true") -> str:
    """An aggregate for a 64-bit sum that starts at 0."""
    return f"coalesce(sum({value}) FILTER ({where}), 0)::BIGINT"


LINES = order_lines_sql("nested_orders")
LINES_AND_EMPTY_ORDERS = order_lines_sql("nested_orders", keep_empty=True)
CATEGORIZED_LINES = f"(FROM {LINES} LEFT JOIN {CATEGORIES} USING (product))"
ENTRIES = price_entries_sql("nested_orders")
ROW_COST = """list_sum(
    list_transform(products, lambda p, i: price_map[p]::BIGINT * quantities[i]))::BIGINT"""
