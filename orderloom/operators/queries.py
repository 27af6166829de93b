"""Queries that run the core operators on a data directory. Arrays are formatted as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.nested import format_line_columns, format_array
from orderloom.operators import catalog, dedup, flatten, nesting, pricing, totals
from orderloom.tables import read_catalog, read_orders, read_table

_HEADER_COLUMNS = ("order_id", "customer_id", "order_date")
_LINE_COLUMNS = ("pos", "product", "quantity", "price")


def posexplode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced lines with positions; an empty order yields one row with null line columns."""
    lines = flatten.order_lines(read_orders(spark, data_dir), keep_empty=True)
    return lines.select(*_HEADER_COLUMNS, *_LINE_COLUMNS)


def zip_lines_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip products and quantities into priced lines, padding the shorter array with nulls."""
    lines = flatten.zipped_lines(read_orders(spark, data_dir))
    return lines.select(*_HEADER_COLUMNS, "product", "quantity", "price")


def flatten_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price map entry."""
    return flatten.explode_price_entries(read_orders(spark, data_dir)).select(
        *_HEADER_COLUMNS, "product", "price"
    )


def order_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest price per order and product."""
    return dedup.keep_lowest_prices(
        flatten.explode_price_entries(read_orders(spark, data_dir))
    )


def cross_explode_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Cartesian product of each price map's keys and values."""
    return flatten.cross_join_map_keys_values(
        read_orders(spark, data_dir).select("order_id", "price_map")
    )


def map_keys_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's price map as parallel lists of products and prices."""
    return flatten.with_price_lists(read_orders(spark, data_dir)).select(
        "order_id",
        "received_at",
        format_array("product_keys").alias("product_keys"),
        format_array("product_prices").alias("product_prices"),
    )


def contains_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each order contains the flagged product."""
    flagged = flatten.with_product_flag(read_orders(spark, data_dir))
    return flagged.select(*_HEADER_COLUMNS, "contains_product")


def line_cost_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line costs; a price or quantity of 0 gives a cost of 0."""
    lines = flatten.order_lines(read_orders(spark, data_dir))
    return lines.select("order_id", *_LINE_COLUMNS, "total_cost")


def line_cost_truthy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line costs; a price or quantity of 0 gives a null cost."""
    return pricing.nullify_zero_costs(line_cost_native(spark, data_dir))


def line_cost_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line costs with two Python UDFs: one keeps zeros, the other maps them to null."""

    def compute_cost(price: int | None, quantity: int | None) -> int | None:
        return None if None in (price, quantity) else price * quantity

    def compute_nonzero_cost(price: int | None, quantity: int | None) -> int | None:
        return compute_cost(price, quantity) or None

    lines = flatten.order_lines(read_orders(spark, data_dir)).select(
        "order_id", *_LINE_COLUMNS
    )
    rules = {"cost_zero_kept": compute_cost, "cost_zero_null": compute_nonzero_cost}
    return pricing.with_cost_rules(lines, rules, "bigint")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines by order and product."""
    lines = flatten.order_lines(read_orders(spark, data_dir))
    return dedup.deduplicate_order_lines(lines).select(
        "order_id", "customer_id", *_LINE_COLUMNS
    )


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join lines to the catalog, adding the name and category of each matching listing."""
    lines = flatten.order_lines(read_orders(spark, data_dir))
    return catalog.with_listings(lines, read_catalog(spark, data_dir)).select(
        "order_id",
        "customer_id",
        *_LINE_COLUMNS,
        "total_cost",
        "product_name",
        "category"
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total and its count of lines with a null cost."""
    return totals.order_totals(read_orders(spark, data_dir))


def merge_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate products within each order, summing their quantities."""
    merged = nesting.merge_repeated_lines(read_orders(spark, data_dir))
    return merged.select("order_id", "received_at", *format_line_columns())


def nest_flat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nested orders from ``orders``, ``lineitem`` and ``part``, with prices in cents."""
    headers = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").alias("order_date"),
    )
    lines = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("order_id"),
        F.col("l_linenumber").alias("line_no"),
        F.col("l_partkey").alias("product"),
        F.col("l_quantity").alias("quantity"),
    )
    prices = read_table(spark, data_dir, "part").select(
        F.col("p_partkey").alias("product"),
        F.round(F.col("p_retailprice") * 100).alias("price"),
    )
    return nesting.nest_orders(headers, lines, prices).select(
        *_HEADER_COLUMNS, *format_line_columns()
    )
