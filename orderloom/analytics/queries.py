"""Report queries over the tables in a data directory, as of the end of the business year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.analytics import customers, products, sales, sketches
from orderloom.defaults import LAST_QUARTER_START, YEAR_END
from orderloom.functions.nested import format_map
from orderloom.sources.csv_files import parse_signups
from orderloom.sources.order_json import parse_readable_orders
from orderloom.tables import read_catalog, read_orders, read_table, read_texts
from orderloom.workspace import create_scratch_folder, write_new_table


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per category and day, with a trailing seven-day total."""
    return sales.daily_sales(
        read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )


def category_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, orders and customers by category and month, with subtotals and grand total."""
    return sales.compute_monthly_rollup(
        read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )


def channel_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by channel: loaded orders, uploaded files and the order feed."""
    uploads = read_texts(spark, data_dir, "order_files")
    deduplicated_feed = read_table(spark, data_dir, "order_feed").distinct()
    return sales.aggregate_sales_by_channel(
        {
            "loaded": read_orders(spark, data_dir),
            "files": parse_readable_orders(uploads, "body"),
            "feed": parse_readable_orders(deduplicated_feed, "payload"),
        }
    )


def category_yearly_growth(
    spark: SparkSession, data_dir: str, year: int = YEAR_END.year
) -> DataFrame:
    """Break down year-over-year growth per category into new products, lost products and volume."""
    return sales.compute_yearly_growth(
        read_orders(spark, data_dir), read_catalog(spark, data_dir), year
    )


def location_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by customer location and product category."""
    orders = read_orders(spark, data_dir)
    shoppers = read_table(spark, data_dir, "shoppers")
    return sales.aggregate_sales_by_location(
        orders, read_catalog(spark, data_dir), shoppers
    )


def order_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders in value buckets of width 250, to help choose the high-value threshold."""
    return sales.bucket_orders_by_value(read_orders(spark, data_dir))


def flagged_basket_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare other products' sales by category in orders with and without the flagged product."""
    return sales.compare_baskets_by_product(
        read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )


def order_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's spend by category, formatted as ``category=total|...``."""
    category_mix = sales.compute_category_mix(
        read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )
    return category_mix.withColumn(
        "category_totals", format_map("category_totals", "|")
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category."""
    return products.rank_best_sellers(
        read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify catalog products as A, B or C by cumulative sales share."""
    return products.assign_abc_classes(
        read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )


def idle_products(
    spark: SparkSession,
    data_dir: str,
    since: date = LAST_QUARTER_START,
    until: date = YEAR_END,
) -> DataFrame:
    """Return catalog products unsold in the last quarter, with their last sale date."""
    orders = read_orders(spark, data_dir)
    return products.find_unsold_products(
        orders, read_catalog(spark, data_dir), since, until
    )


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from the order price maps."""
    return products.compute_price_periods(read_orders(spark, data_dir))


def product_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat buyer count and median repurchase interval for each product."""
    return products.summarize_repurchases(read_orders(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return products.estimate_price_elasticities(
        read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, spend, high-value orders and favorite category."""
    return customers.summarize_customer_spend(
        read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically, with a running total of spend."""
    return customers.running_spend(read_orders(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spending."""
    return customers.compute_rfm_scores(read_orders(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for customer cohorts defined by month of first order."""
    return customers.compute_cohort_retention(read_orders(spark, data_dir))


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day conversion rate from sign-up to first order, by sign-up month."""
    signups = parse_signups(read_texts(spark, data_dir, "shopper_files"))
    return customers.compute_monthly_conversion(signups, read_orders(spark, data_dir))


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category, monthly and overall ('all'), from stored sketches."""
    path = f"{create_scratch_folder(spark, 'buyers')}/sketches"
    monthly_sketches = sketches.build_buyer_sketches(
        read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )
    stored_sketches = write_new_table(monthly_sketches, path)
    overall_estimates = sketches.estimate_buyers(
        stored_sketches, ["category"]
    ).withColumn("sales_month", F.lit("all"))
    return sketches.estimate_buyers(
        stored_sketches, ["category", "sales_month"]
    ).unionByName(overall_estimates)


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of order totals for each month."""
    return sketches.estimate_order_total_percentiles(read_orders(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products on at least 1% of each month's order lines using a frequent-items sketch."""
    return sketches.find_frequent_products(read_orders(spark, data_dir))
