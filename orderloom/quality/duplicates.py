"""Detect duplicate orders, whether or not they share an order id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import time_bucket
from orderloom.functions.money import sum_or_zero
from orderloom.functions.nested import nulls_last_struct
from orderloom.operators.dedup import LINE_KEY
from orderloom.operators.flatten import order_lines
from orderloom.operators.skew import skew_join, tiled_join
from orderloom.workspace import materialize


def find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Return order ids with multiple rows. A ``version_count`` of 1 means identical content.

    Duplicate detection scans only the id column; only rows with those ids are compared in full.
    """
    duplicate_ids = materialize(
        orders.groupBy("order_id").count().filter("count > 1").drop("count")
    )
    sorted_prices = F.sort_array(F.map_entries("price_map"))
    versions = (
        skew_join(orders, duplicate_ids, "order_id", "left_semi")
        .groupBy(
            "order_id",
            "customer_id",
            "products",
            "quantities",
            sorted_prices,
            "order_date",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return versions.groupBy("order_id").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("version_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def find_double_submissions(orders: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Return order id pairs with the same customer and basket, at most ``within_seconds`` apart.

    The self-join is blocked by basket and time bucket, and limited to blocks with multiple ids.
    Duplicate rows for an id are first aggregated per second (the precision of the result), so the
    join scales with the number of matching pairs rather than the number of duplicates.
    """
    basket_columns = ["customer_id", "products", "quantities"]
    arrival_second = time_bucket(F.col("received_at"), 1)
    # Buckets are twice as wide as the match window, so a window spans at most two buckets.
    bucket_bounds = [
        F.floor((arrival_second + offset) / (2 * within_seconds))
        for offset in (0, within_seconds)
    ]
    # The hash only reduces shuffle size; the join condition compares the actual basket columns.
    bucketed_orders = (
        orders.filter(
            "order_id IS NOT NULL AND customer_id IS NOT NULL AND size(products) > 0"
        )
        .withColumn("slot", F.explode(F.sequence(*bucket_bounds)))
        .withColumn("cell", F.xxhash64(*basket_columns, "slot"))
    )
    id_counts = bucketed_orders.groupBy("cell").agg(
        F.count_distinct("order_id").alias("ids")
    )
    candidates = materialize(
        skew_join(
            bucketed_orders,
            materialize(id_counts.filter("ids > 1")),
            "cell",
            "left_semi",
        )
        .groupBy("cell", *basket_columns, "order_id", arrival_second.alias("second"))
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    )

    left, right = F.col("a"), F.col("b")
    gap = F.greatest(left["first"] - right["last"], right["first"] - left["last"])
    max_gap = F.make_dt_interval(secs=F.lit(within_seconds))
    join_condition = (left["order_id"] < right["order_id"]) & (gap <= max_gap)
    for column in basket_columns:
        join_condition &= left[column].eqNullSafe(right[column])
    return (
        tiled_join(candidates, candidates, ["cell"], join_condition)
        .groupBy(
            left["order_id"].alias("order_id"),
            right["order_id"].alias("other_order_id"),
        )
        .agg(F.min(gap.cast("bigint")).alias("seconds_apart"))
    )


def compute_deduplication_loss(orders: DataFrame) -> DataFrame:
    """Compute the lines and sales dropped per product when deduplicating by order and product.

    This is the difference between the standard and deduplicated sales reports. Products with no
    dropped lines are excluded.
    """
    retained_cost = F.min_by(
        "total_cost", nulls_last_struct("pos", "quantity", "price")
    )
    order_product_totals = (
        order_lines(orders)
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("lines"),
            retained_cost.alias("kept_cost"),
            F.sum("total_cost").alias("total_cost"),
        )
    )
    losses = order_product_totals.groupBy("product").agg(
        F.sum("lines").alias("line_count"),
        F.sum(F.col("lines") - 1).alias("dropped_lines"),
        sum_or_zero("kept_cost").alias("kept_cost"),
        (sum_or_zero("total_cost") - sum_or_zero("kept_cost")).alias("dropped_cost"),
    )
    return losses.filter("dropped_lines > 0")
