"""CLI commands. Each returns its output tables, keyed by name.

Keyword-only parameters become command-line options; their help text is defined in ``cli``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import FLAGGED_PRODUCT, HIGH_VALUE_THRESHOLD
from orderloom.operators.pricing import CostRule
from orderloom.plans.load import LoadedInputs
from orderloom.plans.sales_report import DeduplicatedSalesReport, SalesReport
from orderloom.quality.repair import apply_order_repairs
from orderloom.quality.validation import (
    validate_and_write_feed,
    validate_and_write_orders,
)
from orderloom.registry import discover_queries
from orderloom.sources.export import write_orders_json
from orderloom.sources.inference import MAP_FIELDS
from orderloom.streaming import jobs
from orderloom.warehouse.channels import ConsolidatedOrders, read_order_channels
from orderloom.warehouse.file_load import OrderFileTable
from orderloom.warehouse.monthly_lines import MonthlyLineTable
from orderloom.warehouse.order_revisions import CategoryLedger, OrderTable
from orderloom.warehouse.product_revisions import CatalogTable

Tables = dict[str, DataFrame]

STREAM_JOBS = {
    "priced-lines": jobs.PricedLinesJob,
    "category-totals": jobs.CategoryTotalsJob,
    "first-lines": jobs.DeduplicatedLinesJob,
    "high-value-orders": jobs.HighValueOrdersJob,
    "daily-sales": jobs.DailySalesJob,
    "current-orders": jobs.CurrentOrdersJob,
    "customer-sessions": jobs.CustomerSessionsJob,
}
APPENDED_TABLES = {"uploads": OrderFileTable, "lines": MonthlyLineTable}


class UsageError(ValueError):
    """Raised when a command is missing a conditionally required option."""


def load(
    spark: SparkSession,
    *,
    orders: Sequence[str],
    products: str,
    whole_files: bool = False,
    map_fields: Sequence[str] = MAP_FIELDS,
) -> Tables:
    """Load order and catalog files, inferring their schemas."""
    return LoadedInputs(spark, orders, products, whole_files, map_fields).tables()


def report(
    spark: SparkSession,
    *,
    orders: Sequence[str],
    products: str,
    whole_files: bool = False,
    deduplicate: bool = False,
    threshold: int = HIGH_VALUE_THRESHOLD,
    flagged_product: str = FLAGGED_PRODUCT,
    cost_rule: CostRule | None = None,
) -> Tables:
    """Build the sales report from order and catalog files."""
    report_cls = DeduplicatedSalesReport if deduplicate else SalesReport
    settings = {
        "threshold": threshold,
        "flagged_product": flagged_product,
        "cost_rule": cost_rule,
    }
    return (
        report_cls.from_files(spark, orders, products, whole_files, **settings)
        .stored()
        .tables()
    )


def sql(
    spark: SparkSession, statement: str, *, orders: Sequence[str], products: str
) -> Tables:
    """Run Spark SQL against the orders, catalog and lines views and the report tables."""
    SalesReport.from_files(spark, orders, products).stored().create_views()
    return {"result": spark.sql(statement)}


def query(spark: SparkSession, name: str, *, data_dir: str) -> Tables:
    """Run a named query against a data directory."""
    return {name: discover_queries()[name](spark, data_dir)}


def validate(
    spark: SparkSession, *, order_table: str, folder: str, repair: bool = False
) -> Tables:
    """Validate orders and write valid and invalid records separately."""
    orders = spark.read.parquet(order_table)
    validated = validate_and_write_orders(
        apply_order_repairs(orders) if repair else orders, folder
    )
    return {"statuses": validated.groupBy("status").count()}


def screen_feed(spark: SparkSession, *, feed_table: str, folder: str) -> Tables:
    """Write orders from valid feed lines and quarantine the remaining lines."""
    feed = spark.read.parquet(feed_table)
    validated = validate_and_write_feed(
        feed, f"{folder}/orders", f"{folder}/quarantine"
    )
    return {"verdicts": validated.groupBy("verdict").count()}


def export(
    spark: SparkSession, *, order_table: str, folder: str, layout: str = "line_wise"
) -> Tables:
    """Export orders as JSON files."""
    write_orders_json(spark.read.parquet(order_table), folder, layout)
    return {}


def ingest(
    spark: SparkSession,
    *,
    orders: Sequence[str],
    folder: str,
    whole_files: bool = False,
) -> Tables:
    """Incrementally load order files into a table, skipping files already processed."""
    table = OrderFileTable(spark, folder)
    table.load_files(orders, whole_files)
    return {"status": table.status(), "orders": table.orders()}


def consolidate(spark: SparkSession, *, data_dir: str, folder: str) -> Tables:
    """Deduplicate orders across the loaded table, uploaded files and feed, and write the result."""
    table = ConsolidatedOrders(spark, folder)
    table.build(read_order_channels(spark, data_dir))
    return {"orders": table.orders(), "set_aside": table.set_aside()}


def append_lines(
    spark: SparkSession, *, order_table: str, folder: str, load_id: str
) -> Tables:
    """Append the lines from a batch of orders to a table partitioned by month."""
    MonthlyLineTable(spark, folder).load(spark.read.parquet(order_table), load_id)
    return {}


def compact(
    spark: SparkSession, table_kind: str, *, folder: str, most_folders: int = 16
) -> Tables:
    """Merge the many folders that ingest or append-lines has left, and list the expired ones."""
    table = APPENDED_TABLES[table_kind](spark, folder)
    table.compact(most_folders)
    expired = [(path,) for path in table.expired_paths()]
    return {"expired_paths": spark.createDataFrame(expired, "path string")}


def merge_orders(
    spark: SparkSession, *, order_table: str, revision_table: str, folder: str
) -> Tables:
    """Merge revisions into stored orders, initialized from the order table on first run."""
    table = OrderTable(spark, folder)
    if not table.exists():
        table.create(spark.read.parquet(order_table))
    table.merge(spark.read.parquet(revision_table))
    return {"orders": table.read()}


def merge_catalog(
    spark: SparkSession, *, catalog_table: str, revision_table: str, folder: str
) -> Tables:
    """Merge revisions into a stored catalog, initialized from the catalog table on first run."""
    table = CatalogTable(spark, folder)
    if not table.exists():
        table.create(spark.read.parquet(catalog_table))
    table.merge(spark.read.parquet(revision_table))
    return {"catalog": table.read()}


def restate(
    spark: SparkSession,
    *,
    order_table: str,
    catalog_table: str,
    revision_table: str,
    folder: str,
) -> Tables:
    """Restate category totals for revised orders, publishing the initial totals on first run."""
    orders = spark.read.parquet(order_table)
    catalog = spark.read.parquet(catalog_table)
    ledger = CategoryLedger(folder, orders, catalog)
    if not ledger.is_published():
        ledger.publish()
    ledger.restate(spark.read.parquet(revision_table))
    return {"category_totals": ledger.read()}


def stream(
    spark: SparkSession,
    job_name: str,
    *,
    inbox: str,
    folder: str,
    catalog_table: str | None = None,
    every: str | None = None,
) -> Tables:
    """Run a streaming job from its checkpoint, either over available input or indefinitely."""
    job_cls = STREAM_JOBS[job_name]
    if job_cls not in (jobs.PricedLinesJob, jobs.CategoryTotalsJob):
        job = job_cls(spark, folder)
    elif catalog_table:
        job = job_cls(spark, folder, spark.read.parquet(catalog_table))
    else:
        raise UsageError(f"{job_name} needs --catalog-table")

    if every:
        job.start(job.watch(inbox), processingTime=every).awaitTermination()
    else:
        job.catch_up(job.watch(inbox))
    return {job_name.replace("-", "_"): job.read()} if job.has_table() else {}


COMMANDS = (
    load,
    report,
    sql,
    query,
    validate,
    screen_feed,
    export,
    ingest,
    consolidate,
    append_lines,
    compact,
    merge_orders,
    merge_catalog,
    restate,
    stream,
)
