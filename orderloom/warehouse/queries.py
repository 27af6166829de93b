"""Table maintenance jobs that read a data folder and return results backed by scratch tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import start_of_day
from orderloom.functions.money import order_row_cost
from orderloom.functions.nested import size_or_zero
from orderloom.tables import read_catalog, read_orders, read_table, read_texts
from orderloom.warehouse.channels import ConsolidatedOrders, read_order_channels
from orderloom.warehouse.file_load import OrderFileTable
from orderloom.warehouse.monthly_lines import MonthlyLineTable
from orderloom.warehouse.order_revisions import (
    CategoryLedger,
    OrderTable,
    compute_line_changes,
)
from orderloom.warehouse.product_revisions import (
    CatalogTable,
    catalog_history,
    compare_as_of_and_current_sales,
)
from orderloom.warehouse.store import KeyedTable
from orderloom.workspace import create_scratch_folder


def incremental_file_load(
    spark: SparkSession, data_dir: str, first_run: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the load status per file name after a run on ``first_run``, a catch-up and a rerun."""
    uploads = read_texts(spark, data_dir, "order_files")
    table = OrderFileTable(spark, create_scratch_folder(spark, "order-files"))
    table.load(uploads.filter(F.col("received_at") < start_of_day(first_run)))
    table.load(uploads)
    table.load(uploads)
    return table.status()


def refresh_monthly_line_table(
    spark: SparkSession, data_dir: str, first_run: date = date(2024, 7, 1)
) -> DataFrame:
    """Return monthly totals after a load on ``first_run``, a catch-up load and its rerun."""
    orders = read_orders(spark, data_dir)
    in_first_load = F.col("received_at") < start_of_day(first_run)
    table = MonthlyLineTable(spark, create_scratch_folder(spark, "monthly-lines"))
    table.load(orders.filter(in_first_load), "first")
    table.load(orders.filter(~in_first_load), "catch-up")
    table.load(orders.filter(~in_first_load), "catch-up")
    lines = table.read()
    return lines.groupBy("order_month").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("load_id") == "first").alias("first_run_lines"),
        F.sum("total_cost").alias("total_cost"),
    )


def upsert_order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions into the order table and return each row with its line count and total."""
    table = OrderTable(spark, create_scratch_folder(spark, "orders"))
    table.create(read_orders(spark, data_dir))
    table.merge(read_table(spark, data_dir, "order_revisions"))
    return table.read().select(
        "order_id",
        "customer_id",
        "order_date",
        "revision_id",
        size_or_zero("products").alias("line_count"),
        order_row_cost().alias("order_total"),
    )


def consolidate_order_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each order's latest version across loaded orders, files and the feed."""
    table = ConsolidatedOrders(spark, create_scratch_folder(spark, "all-orders"))
    table.build(read_order_channels(spark, data_dir))
    header_columns = ("order_id", "channel", "received_at", "customer_id", "order_date")
    return table.orders().select(
        *header_columns, "line_count", "order_total", "version_count"
    )


def restate_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate published category totals for revised orders, showing withdrawn and added amounts."""
    folder = create_scratch_folder(spark, "category-ledger")
    ledger = CategoryLedger(
        folder, read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )
    ledger.publish()
    ledger.restate(read_table(spark, data_dir, "order_revisions"))
    return ledger.read()


def order_revision_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-product changes between consecutive revisions of each order."""
    return compute_line_changes(read_table(spark, data_dir, "order_revisions"))


def upsert_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions into the catalog table and return one row per product."""
    table = CatalogTable(spark, create_scratch_folder(spark, "catalog"))
    table.create(read_catalog(spark, data_dir))
    table.merge(read_table(spark, data_dir, "product_revisions"))
    return table.read().select(
        "product_id", "product_name", "category", "revision_id", "outcome"
    )


def product_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the SCD Type 2 history of each product's name and category."""
    revisions = read_table(spark, data_dir, "product_revisions")
    folder = create_scratch_folder(spark, "catalog-history")
    table = KeyedTable(spark, folder, keys=["product_id", "version_no"])
    table.replace(catalog_history(read_catalog(spark, data_dir), revisions))
    return table.read()


def category_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by product category as of order arrival and by current category."""
    revisions = read_table(spark, data_dir, "product_revisions")
    orders = read_orders(spark, data_dir)
    return compare_as_of_and_current_sales(
        orders, read_catalog(spark, data_dir), revisions
    )
