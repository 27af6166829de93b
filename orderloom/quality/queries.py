"""Data quality checks that run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.nested import format_line_columns, format_array
from orderloom.operators.skew import ensure_min_partitions
from orderloom.quality import (
    catalog_match,
    duplicates,
    lateness,
    prices,
    repair,
    validation,
)
from orderloom.sources.csv_files import parse_products
from orderloom.tables import read_catalog, read_orders, read_table, read_texts
from orderloom.workspace import create_scratch_folder


def quarantine_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid orders, quarantine rejected lines and return each line's validation status."""
    output_dir = create_scratch_folder(spark, "feed")
    feed = read_table(spark, data_dir, "order_feed")
    return validation.validate_and_write_feed(
        feed, f"{output_dir}/orders", f"{output_dir}/quarantine"
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined orders separately and return one row per rule violation."""
    output_dir = f"{create_scratch_folder(spark, 'validation')}/orders"
    validated = validation.validate_and_write_orders(
        ensure_min_partitions(read_orders(spark, data_dir)), output_dir
    )
    quarantined = validated.filter(F.col("status") == "quarantine")
    rule_name = F.explode("broken_rules").alias("rule_name")
    return quarantined.select("order_id", "received_at", rule_name)


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids received more than once, with identical or conflicting content."""
    return duplicates.find_duplicate_order_ids(read_orders(spark, data_dir))


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find baskets a customer submitted twice within ten minutes under different order ids."""
    return duplicates.find_double_submissions(read_orders(spark, data_dir))


def dedup_loss_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lines and sales dropped per product when deduplicating by order and product."""
    return duplicates.compute_deduplication_loss(read_orders(spark, data_dir))


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordered product ids missing from the catalog, with their sales and a suggested match."""
    orders = read_orders(spark, data_dir)
    return catalog_match.find_unmatched_products(orders, read_catalog(spark, data_dir))


def catalog_duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with duplicate listings and measure how much they inflate the sales report."""
    orders = read_orders(spark, data_dir)
    return catalog_match.find_duplicate_listings(orders, read_catalog(spark, data_dir))


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unpriced lines with costs imputed from the product's last known positive price."""
    return prices.impute_missing_prices(read_orders(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that differ from their product's median by a factor of five or more."""
    return prices.find_price_outliers(read_orders(spark, data_dir))


def repair_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dates, product ids and placeholder prices, and return only the repaired orders."""
    repaired = repair.apply_order_repairs(read_orders(spark, data_dir)).filter(
        F.size("repairs") > 0
    )
    repairs = format_array("repairs").alias("repairs")
    return repaired.select(
        "order_id", "received_at", "order_date", *format_line_columns(), repairs
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category variant in the catalog to its canonical spelling."""
    return repair.build_category_mapping(read_catalog(spark, data_dir))


def catalog_file_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that differ between the catalog table and the uploaded catalog files."""
    uploaded = parse_products(read_texts(spark, data_dir, "product_files"))
    return catalog_match.diff_catalogs(read_catalog(spark, data_dir), uploaded)


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of order arrival delays in days, for choosing a grace period."""
    return lateness.compute_delay_histogram(read_orders(spark, data_dir))
