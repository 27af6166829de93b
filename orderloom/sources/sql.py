"""DuckDB reference SQL for the queries in this package."""

from orderloom.sql_fragments import ROW_COST, format_list_sql


def json_objects_sql(text: str) -> str:
    """Build an expression that parses a JSON object or array of objects into a list, else null."""
    return f"""CASE WHEN json_valid({text}) THEN CASE
        WHEN json_type({text}) = 'OBJECT' THEN [{text}::JSON]
        WHEN json_type({text}) = 'ARRAY'
            AND len([kind FOR kind IN json_type({text}, '$[*]') IF kind <> 'OBJECT']) = 0
            THEN json_extract({text}, '$[*]') END END"""


def _json_integers_sql(field: str, expected_type: str, path_suffix: str) -> str:
    values = f"json_extract(o, '$.{field}{path_suffix}')"
    is_valid_int = "regexp_full_match(v::VARCHAR, '-?[0-9]+') AND try_cast(v::VARCHAR AS INT) IS NOT NULL"
    return f"""CASE WHEN json_type(o, '$.{field}') = '{expected_type}'
        AND len([v FOR v IN {values} IF v::VARCHAR <> 'null' AND NOT ({is_valid_int})]) = 0
        THEN [try_cast(v::VARCHAR AS INT) FOR v IN {values}] END"""


def json_orders_sql(relation: str, column: str) -> str:
    """Build a subquery that parses JSON orders; ``keys`` and ``amounts`` hold the raw price map."""
    return f"""(
    SELECT * EXCLUDE (o), o ->> 'OrderID' AS order_id, o ->> 'CustomerID' AS customer_id,
        CASE WHEN json_type(o, '$.Products') = 'ARRAY' THEN o ->> '$.Products[*]' END AS products,
        {_json_integers_sql("Quantities", "ARRAY", "[*]")} AS quantities,
        map_from_entries([
            (k, amounts[list_position(keys, k)]) FOR k IN list_sort(list_distinct(keys))
        ]) AS price_map,
        o ->> 'OrderDate' AS order_date
    FROM (
        SELECT *, CASE WHEN amounts IS NOT NULL THEN json_keys(o, '$.PriceMap') END AS keys
        FROM (
            SELECT *, {_json_integers_sql("PriceMap", "OBJECT", ".*")} AS amounts
            FROM (SELECT * EXCLUDE ({column}), unnest({json_objects_sql(column)}) AS o FROM {relation}))))"""


def csv_lines_sql(relation: str) -> str:
    """Build a subquery that splits non-blank CSV lines into ``cells``; the header is ``line_no`` 1."""
    cell_pattern = '("(?:[^"]|"")*"|[^,]*),'
    return rf"""(
    SELECT file_id, line_no, [
        nullif(if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c), '')
        FOR c IN regexp_extract_all(line || ',', '{cell_pattern}', 1)] AS cells
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT file_id, [l FOR l IN regexp_split_to_array(body, '\r?\n')
                IF regexp_matches(l, '[^ \t]')] AS lines
            FROM {relation})))"""


def csv_cells_sql(relation: str) -> str:
    """Build a subquery with one row per CSV column and line; ``cell`` is null for the header."""
    return f"""(
    SELECT file_id, column_pos, column_name, line_no,
        CASE WHEN line_no > 1 THEN cells[column_pos + 1] END AS cell
    FROM (
        SELECT file_id, unnest(cells) AS column_name, unnest(range(len(cells)))::INT AS column_pos
        FROM {csv_lines_sql(relation)} WHERE line_no = 1)
    JOIN {csv_lines_sql(relation)} USING (file_id))"""


CSV_TYPE = r"""CASE
    WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN CASE count(cell)
        WHEN count(try_cast(cell AS INT)) THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) THEN 'bigint' ELSE 'double' END
    WHEN bool_and(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
        THEN 'double'
    ELSE 'string' END"""


def _scan(relation: str, id_column: str, json_column: str) -> str:
    prices = "[k || '=' || coalesce(price_map[k]::VARCHAR, 'null') FOR k IN map_keys(price_map)]"
    return rf"""
SELECT {id_column}, order_id, customer_id, {format_list_sql("products")} AS products,
    {format_list_sql("quantities")} AS quantities, {format_list_sql(prices)} AS prices, order_date, false AS unreadable
FROM {json_orders_sql(relation, json_column)}
UNION ALL BY NAME
SELECT {id_column}, true AS unreadable FROM {relation}
WHERE regexp_matches({json_column}, '\S') AND ({json_objects_sql(json_column)}) IS NULL"""


SCAN_JSON_LINES = _scan("order_feed", "line_id", "payload")

SCAN_JSON_MULTILINE = _scan("order_files", "file_id", "body")

FLATTEN_MAP_KEYS_LOOKUP = f"""
SELECT line_id, order_id, product, entry_price, price_map[product] AS lookup_price
FROM (
    SELECT *, unnest(keys) AS product, unnest(amounts) AS entry_price
    FROM {json_orders_sql("order_feed", "payload")})"""

JSON_LAYOUT_CHECK = rf"""
WITH counted AS (
    SELECT file_id, count(line) AS text_lines,
        count(line) FILTER (({json_objects_sql("line")}) IS NULL) AS bad_lines
    FROM (
        SELECT file_id, CASE WHEN regexp_matches(raw, '[^ \t]') THEN raw END AS line
        FROM (SELECT file_id, regexp_split_to_table(body, '\r\n|\r|\n') AS raw FROM order_files))
    GROUP BY ALL)
SELECT file_id,
    CASE WHEN text_lines = 0 THEN 'empty' WHEN bad_lines = 0 THEN 'line_wise'
        WHEN ({json_objects_sql("body")}) IS NOT NULL THEN 'multi_line' ELSE 'broken' END AS layout,
    text_lines, bad_lines
FROM order_files JOIN counted USING (file_id)"""

SCAN_CSV_PRODUCTS = f"""
SELECT file_id, cells[1] AS product_id, cells[2] AS product_name, cells[3] AS category
FROM {csv_lines_sql("product_files")} WHERE line_no > 1"""

INFER_CSV_SCHEMA = f"""
WITH cells AS {csv_cells_sql("shopper_files")},
per_file AS (
    SELECT file_id, column_pos, column_name, count(*) - 1 AS record_count,
        count(cell) AS filled_count, {CSV_TYPE} AS file_type
    FROM cells GROUP BY ALL),
overall AS (SELECT column_name AS name, {CSV_TYPE} AS overall_type FROM cells GROUP BY ALL)
SELECT * EXCLUDE (name) FROM per_file JOIN overall ON column_name IS NOT DISTINCT FROM name"""

EXPORT_ORDERS_JSON = f"""
SELECT unnest(['line_wise', 'multi_line']) AS layout, * FROM (
    SELECT order_date, count(*) AS order_count,
        coalesce(sum(len(products)), 0)::BIGINT AS line_count,
        coalesce(sum(cardinality(price_map)), 0)::BIGINT AS price_count,
        sum({ROW_COST})::BIGINT AS total_cost
    FROM nested_orders GROUP BY ALL)"""
