"""End-to-end jobs that run against the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.pricing import volume_discount
from orderloom.operators.skew import skew_join
from orderloom.plans.load import LoadedInputs
from orderloom.plans.sales_report import DeduplicatedSalesReport, SalesReport
from orderloom.tables import read_catalog, read_orders, table_path


def load_and_describe_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile inferred field types and completeness of the uploaded order and catalog files."""
    return LoadedInputs(spark, *_upload_paths(data_dir), whole_files=True).description()


def sales_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales report detail directly from the uploaded JSON and CSV files."""
    report = SalesReport.from_files(spark, *_upload_paths(data_dir), whole_files=True)
    return report.stored().detail()


def sales_report_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines, sales and high-value orders by category from JSON and JSON Lines input."""
    documents_path, products_path = _upload_paths(data_dir)
    order_paths = [documents_path, table_path(data_dir, "order_feed")]
    return (
        SalesReport.from_files(spark, order_paths, products_path)
        .stored()
        .category_summary()
    )


def sales_report_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales and high-value orders by category with and without a volume discount."""
    baseline = SalesReport(*_read_orders_and_catalog(spark, data_dir))
    reports = {"plain": baseline, "rule": replace(baseline, cost_rule=volume_discount)}
    summaries = (
        report.category_summary().toDF(
            "category", "lines", f"{name}_total", f"{name}_high_orders"
        )
        for name, report in reports.items()
    )
    return skew_join(*summaries, "category", nulls_match=True).select(
        "category", "plain_total", "rule_total", "plain_high_orders", "rule_high_orders"
    )


def dedup_sales_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category totals from the uploaded files, deduplicated by order and product."""
    report = DeduplicatedSalesReport.from_files(
        spark, *_upload_paths(data_dir), whole_files=True
    )
    return report.category_totals()


def flow_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced lines with product details and, for high-value orders, the order total."""
    return SalesReport(*_read_orders_and_catalog(spark, data_dir)).detail()


def flow_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category for the loaded orders."""
    return SalesReport(*_read_orders_and_catalog(spark, data_dir)).category_totals()


def high_value_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total in the sales report exceeds the threshold."""
    return SalesReport(*_read_orders_and_catalog(spark, data_dir)).high_value_orders()


def flow_dedup_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``flow_detail``, but deduplicate by order and product and treat zero costs as null."""
    return DeduplicatedSalesReport(*_read_orders_and_catalog(spark, data_dir)).detail()


def flow_dedup_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``flow_category``, but deduplicate by order and product and treat zero costs as null."""
    return DeduplicatedSalesReport(
        *_read_orders_and_catalog(spark, data_dir)
    ).category_totals()


def _upload_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "order_files"), table_path(data_dir, "product_files")


def _read_orders_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, data_dir), read_catalog(spark, data_dir)
