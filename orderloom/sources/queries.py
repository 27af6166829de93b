"""Queries that run the readers and writers on a data directory. Arrays are formatted as strings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import order_row_cost
from orderloom.functions.nested import (
    format_map_entries,
    format_line_columns,
    format_array,
    size_or_zero,
)
from orderloom.operators.flatten import explode_price_entries_with_lookup
from orderloom.sources import csv_files, export, inference
from orderloom.sources.order_json import (
    parse_orders,
    recover_intact_orders,
    with_layout,
)
from orderloom.tables import read_orders, read_texts
from orderloom.workspace import create_scratch_folder


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders on each feed line, plus a flagged row for each malformed line."""
    feed = read_texts(spark, data_dir, "order_feed")
    return _format_orders(parse_orders(feed, "payload"), "line_id")


def scan_json_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders in each uploaded document, plus a flagged row for each malformed one."""
    uploads = read_texts(spark, data_dir, "order_files")
    return _format_orders(parse_orders(uploads, "body"), "file_id")


def scan_json_multiline_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded orders with an inferred schema, including undeclared fields."""
    return inference.read_inferred(read_texts(spark, data_dir, "order_files"))


def scan_json_lines_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed value, cast to the type inferred for its field across all lines."""
    feed = read_texts(spark, data_dir, "order_feed")
    return inference.explode_typed_values(feed.select("line_id", "payload"), "payload")


def salvage_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover intact orders from malformed files. All other jobs drop these orders."""
    orders = recover_intact_orders(read_texts(spark, data_dir, "order_files"))
    header_columns = ("file_id", "order_no", "order_id", "customer_id", "order_date")
    return orders.select(
        *header_columns, order_row_cost().alias("order_total"), *format_line_columns()
    )


def flatten_map_keys_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price map entry in the feed alongside the price found by key lookup."""
    feed = read_texts(spark, data_dir, "order_feed")
    entries = explode_price_entries_with_lookup(
        parse_orders(feed, "payload", keep_repeated_keys=True)
    )
    return entries.select(
        "line_id", "order_id", "product", "entry_price", "lookup_price"
    )


def json_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order file parses line by line, only as a whole, or not at all."""
    uploads = read_texts(spark, data_dir, "order_files")
    return with_layout(uploads).select("file_id", "layout", "text_lines", "bad_lines")


def infer_order_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type, value count and null count of each field path in the order files."""
    profile = inference.profile_documents(read_texts(spark, data_dir, "order_files"))
    return inference.describe_paths(profile)


def scan_csv_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records from the uploaded catalog files."""
    return csv_files.parse_products(read_texts(spark, data_dir, "product_files"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the sign-up files' column types, per file and overall, to locate type drift."""
    return csv_files.detect_type_drift(read_texts(spark, data_dir, "shopper_files"))


def export_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export orders in both layouts, read them back and return control totals by layout and date."""
    export_dir = create_scratch_folder(spark, "export")
    orders = read_orders(spark, data_dir)
    round_trip_dfs = []
    for layout in export.LAYOUTS:
        export.write_orders_json(orders, f"{export_dir}/{layout}", layout)
        round_trip_df = export.read_orders_json(spark, f"{export_dir}/{layout}", layout)
        round_trip_dfs.append(round_trip_df.withColumn("layout", F.lit(layout)))
    return (
        reduce(DataFrame.unionByName, round_trip_dfs)
        .groupBy("layout", "order_date")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(size_or_zero("products")).alias("line_count"),
            F.sum(size_or_zero("price_map")).alias("price_count"),
            F.sum(order_row_cost()).alias("total_cost"),
        )
    )


def _format_orders(orders: DataFrame, source_id_column: str) -> DataFrame:
    return orders.select(
        source_id_column,
        "order_id",
        "customer_id",
        format_array("products").alias("products"),
        format_array("quantities").alias("quantities"),
        format_map_entries(F.sort_array(F.map_entries("price_map"))).alias("prices"),
        "order_date",
        "unreadable",
    )
