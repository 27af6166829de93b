"""Aggregate order lines by order, category and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.defaults import HIGH_VALUE_THRESHOLD
from orderloom.operators.catalog import get_catalog_listings, sum_by_listed_category
from orderloom.operators.flatten import order_lines
from orderloom.operators.skew import lookup_join, skew_join
from orderloom.workspace import materialize


def order_totals(orders: DataFrame) -> DataFrame:
    """Return the line count, null-cost line count, units and total cost per order id."""
    return (
        order_lines(orders, keep_empty=True)
        .groupBy("order_id")
        .agg(
            F.count("pos").alias("line_count"),
            (F.count("pos") - F.count("total_cost")).alias("uncosted_lines"),
            F.sum("quantity").alias("units"),
            F.sum("total_cost").alias("order_total"),
        )
    )


def high_value_orders(
    lines: DataFrame, catalog: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return orders whose ``order_total`` exceeds ``threshold``, counting a line once per listing.

    Only products with duplicate listings change a total, so only those are joined to the lines.
    They are materialized first: if there are few, even a huge catalog causes no shuffle join.
    """
    duplicates = materialize(
        get_catalog_listings(catalog).groupBy("product").count().filter("count > 1")
    )
    weighted_cost = F.col("total_cost") * F.coalesce("count", F.lit(1))
    return (
        skew_join(lines, duplicates, "product", "left")
        .groupBy("order_id")
        .agg(F.sum(weighted_cost).alias("order_total"))
        .filter(F.col("order_total") > threshold)
    )


def with_order_total(
    lines: DataFrame, hot_totals: DataFrame | None = None
) -> DataFrame:
    """Add ``order_total`` to each line in one shuffle. The total is null for a null order id.

    A window processes all lines of an id in one task. To avoid skew, null ids and ids with a total
    precomputed in ``hot_totals`` (``order_id, hot_total``) are salted by their input partition.
    """
    is_null_id = F.isnull("order_id")
    if hot_totals is None:
        lines = lines.withColumns({"_hot": F.lit(False), "hot_total": F.lit(None)})
    else:
        lines = lookup_join(
            lines, hot_totals.withColumn("_hot", F.lit(True)), "order_id", "left"
        )
    salted = lines.withColumn(
        "_salt", F.when(is_null_id | F.col("_hot"), F.spark_partition_id())
    )
    # Including the salt in the hash stops Spark from reusing an existing partitioning by id alone.
    keys = ("order_id", "_salt")
    window_total = F.sum("total_cost").over(Window.partitionBy(F.hash(*keys), *keys))
    total = F.when(F.isnull("_salt"), window_total).otherwise(F.col("hot_total"))
    return salted.withColumn("order_total", total).drop("_hot", "hot_total", "_salt")


def category_totals(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum line costs into ``category_total``; products not in the catalog get a null category."""
    totals = sum_by_listed_category(lines, catalog, ["total_cost"])
    return totals.withColumnRenamed("total_cost", "category_total")


def aggregate_product_sales(lines: DataFrame) -> DataFrame:
    """Return ``line_count``, ``units`` and ``total_cost`` per non-null product.

    A sum is null if all of its inputs are null.
    """
    return (
        lines.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_cost").alias("total_cost"),
        )
    )
