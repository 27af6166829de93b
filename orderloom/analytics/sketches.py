"""Approximate monthly aggregates using fixed-size sketches, built per task and merged by Spark."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import format_month
from orderloom.operators.catalog import with_category
from orderloom.operators.flatten import order_lines, explode_products


def build_buyer_sketches(
    orders: DataFrame, catalog: DataFrame, precision: int = 14
) -> DataFrame:
    """Compute ``line_count`` and a HyperLogLog sketch of ``buyers`` per category and arrival month.

    A sketch has ``2 ** precision`` registers: by default at most 16 KB, for a standard error of
    0.8%. Store the result and use ``estimate_buyers`` to query any range of months.
    """
    customer_orders = _with_arrival_month(
        orders.filter(F.col("customer_id").isNotNull())
    )
    # Hash the ids first because the sketch ignores empty strings.
    buyer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), precision)
    return (
        with_category(explode_products(customer_orders), catalog)
        .groupBy("category", "sales_month")
        .agg(F.count("*").alias("line_count"), buyer_sketch.alias("buyers"))
    )


def estimate_buyers(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum lines and estimate distinct buyers per group from ``build_buyer_sketches`` output."""
    return sketches.groupBy(*by).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_estimate"),
    )


def estimate_order_total_percentiles(
    orders: DataFrame,
    percents: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate order total percentiles by first arrival month, within relative ``rank_error``."""
    estimates = F.percentile_approx(
        "order_total",
        [percent / 100 for percent in percents],
        math.ceil(1 / rank_error),
    )
    return (
        order_lines(orders.filter(F.col("order_id").isNotNull()), keep_empty=True)
        .groupBy("order_id")
        .agg(
            F.min("received_at").alias("received_at"),
            F.sum("total_cost").alias("order_total"),
        )
        .filter(F.col("order_total").isNotNull())
        .transform(_with_arrival_month)
        .groupBy("sales_month")
        .agg(F.count("*").alias("order_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("place", "total_estimate"))
        .withColumn("pct", F.lit(list(percents))[F.col("place")])
        .select("sales_month", "pct", "order_count", "total_estimate")
    )


def find_frequent_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Find products on at least ``share`` of each month's lines, excluding any below ``share / 2``.

    The frequent-items sketch has a maximum error of ``3.5 / max_items_tracked`` times the month's
    line count. It is sized for an error of ``share / 10``, and the reporting threshold is the
    midpoint between ``share / 2`` and ``share``.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(35 / share)
    return (
        explode_products(_with_arrival_month(orders))
        .groupBy("sales_month")
        .agg(
            F.count("*").alias("month_lines"),
            F.expr(f"approx_top_k(product, {top_k}, {max_items_tracked})").alias(
                "leaders"
            ),
        )
        .select("*", F.inline("leaders").alias("product", "line_estimate"))
        .filter(F.col("line_estimate") >= 0.75 * share * F.col("month_lines"))
        .select("sales_month", "product", "month_lines", "line_estimate")
    )


def _with_arrival_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("sales_month", format_month(F.col("received_at")))
