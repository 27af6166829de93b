"""Queries that replay a full source table through a streaming job and return its output table.

Every replay stops once, at the start of the business year, and resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import YEAR_END
from orderloom.functions.money import order_row_cost
from orderloom.functions.nested import size_or_zero
from orderloom.streaming import jobs
from orderloom.streaming.replay import replay
from orderloom.tables import read_catalog, read_orders, read_table
from orderloom.workspace import create_scratch_folder

_STOP = YEAR_END.replace(month=1, day=1)


def stream_priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced, categorized lines of every uploaded order file, written exactly once."""
    job = jobs.PricedLinesJob(
        spark, create_scratch_folder(spark, "lines"), read_catalog(spark, data_dir)
    )
    return replay(job, read_table(spark, data_dir, "order_files"), "received_at", _STOP)


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running line counts and sales totals by category."""
    job = jobs.CategoryTotalsJob(
        spark, create_scratch_folder(spark, "totals"), read_catalog(spark, data_dir)
    )
    return replay(job, read_orders(spark, data_dir), "received_at", _STOP)


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest received line per order and product, however late duplicates arrive."""
    job = jobs.DeduplicatedLinesJob(spark, create_scratch_folder(spark, "first-lines"))
    return replay(job, read_orders(spark, data_dir), "received_at", _STOP)


def stream_high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current high-value orders in the raw feed, ignoring redelivered lines."""
    job = jobs.HighValueOrdersJob(spark, create_scratch_folder(spark, "high-value"))
    return replay(job, read_table(spark, data_dir, "order_feed"), "received_at", _STOP)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by order date, with separate totals for orders over three days late."""
    job = jobs.DailySalesJob(spark, create_scratch_folder(spark, "daily-sales"))
    return replay(job, read_orders(spark, data_dir), "received_at", _STOP)


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each revised order, with its line count and total."""
    job = jobs.CurrentOrdersJob(spark, create_scratch_folder(spark, "current-orders"))
    return replay(
        job, read_table(spark, data_dir, "order_revisions"), "revised_at", _STOP
    ).select(
        "order_id",
        "revision_id",
        "revised_at",
        "customer_id",
        size_or_zero("products").alias("line_count"),
        order_row_cost().alias("order_total"),
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's shopping sessions, using a 30-minute inactivity gap."""
    job = jobs.CustomerSessionsJob(spark, create_scratch_folder(spark, "sessions"))
    return replay(job, read_orders(spark, data_dir), "received_at", _STOP)
