"""Sales reports by category, time, location and order. Each line counts once, in one category."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.defaults import FLAGGED_PRODUCT
from orderloom.functions.dates import format_month, parse_iso_date
from orderloom.functions.money import order_row_cost, sum_or_zero
from orderloom.functions.nested import size_or_zero
from orderloom.operators.catalog import with_category
from orderloom.operators.flatten import (
    filter_valid_date_orders,
    order_lines,
    get_paid_lines,
)
from orderloom.operators.ordered import with_running_columns
from orderloom.operators.sizing import LoadEstimate, estimate_load, skew_aware_sum
from orderloom.operators.skew import skew_join
from orderloom.operators.totals import order_totals
from orderloom.schemas import ORDER_COLUMNS
from orderloom.workspace import materialize

_DISTINCT_COUNT_ALIASES = {"order_id": "order_count", "customer_id": "customer_count"}


def daily_sales(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate orders, units and sales per category and day, with a trailing seven-day total."""
    lines = with_category(order_lines(filter_valid_date_orders(orders)), catalog)
    group_cols = ["category", "sales_day"]
    daily_totals = (
        skew_aware_sum(
            lines,
            _measure_line_load(orders, "order_id"),
            group_cols,
            ["quantity", "total_cost"],
        )
        .groupBy(group_cols)
        .agg(
            F.count("order_id").alias("order_count"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("total_cost").alias("day_total"),
        )
    )
    # Each window partition has at most one row per calendar day, regardless of sales volume.
    trailing_week_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("sales_day"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumn(
        "week_total", F.sum("day_total").over(trailing_week_window)
    )


def _measure_line_load(orders: DataFrame, key: str) -> LoadEstimate:
    return estimate_load(orders, key, F.greatest(size_or_zero("products"), F.lit(1)))


def compute_monthly_rollup(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate lines, distinct orders and customers, and sales by category and month.

    Includes all subtotals. ``grain`` distinguishes subtotal nulls from a missing category or month.
    """
    orders_with_month = orders.withColumn(
        "order_month", format_month(parse_iso_date("order_date"))
    )
    cell = F.struct("category", "order_month")
    lines = with_category(order_lines(orders_with_month), catalog)
    lines = materialize(
        lines.select("category", "order_month", *_DISTINCT_COUNT_ALIASES, "total_cost")
    )
    partial_aggregates = (
        lines.groupBy("category", "order_month")
        .agg(F.count("*").alias("line_count"), F.sum("total_cost").alias("total_cost"))
        .select(F.inline(_rollup_grouping_keys(cell)), "line_count", "total_cost")
    )

    def build_distinct_count_rows(key: str, count_alias: str) -> DataFrame:
        # Each id's set is bounded by the number of category-month pairs, regardless of line count.
        cells_by_id = (
            lines.filter(F.isnotnull(key))
            .groupBy(key)
            .agg(F.collect_set(cell).alias("cells"))
        )
        grouping_keys = F.array_distinct(
            F.flatten(F.transform("cells", _rollup_grouping_keys))
        )
        return cells_by_id.select(F.inline(grouping_keys), F.lit(1).alias(count_alias))

    for key, count_alias in _DISTINCT_COUNT_ALIASES.items():
        partial_aggregates = partial_aggregates.unionByName(
            build_distinct_count_rows(key, count_alias), allowMissingColumns=True
        )
    measures = ("line_count", *_DISTINCT_COUNT_ALIASES.values(), "total_cost")
    grouped = partial_aggregates.groupBy("grain", "category", "order_month")
    return grouped.agg(*(sum_or_zero(name).alias(name) for name in measures))


def _rollup_grouping_keys(cell: Column) -> Column:
    """Return the four grouping keys, one per grain, that a category-month pair contributes to."""

    def build_grouping_key(grain: str, *group_cols: str) -> Column:
        keys = (
            F.when(F.lit(key in group_cols), cell[key]).alias(key) for key in dimensions
        )
        return F.struct(F.lit(grain).alias("grain"), *keys)

    dimensions = ("category", "order_month")
    category_keys = [
        build_grouping_key("category_month", *dimensions),
        build_grouping_key("category", "category"),
    ]
    return F.array(
        *category_keys,
        build_grouping_key("month", "order_month"),
        build_grouping_key("total"),
    )


def aggregate_sales_by_channel(channels: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate row counts, distinct customers and sales by channel and order month."""
    channel_dfs = [
        orders.select(F.lit(name).alias("channel"), *ORDER_COLUMNS)
        for name, orders in channels.items()
    ]
    return (
        reduce(DataFrame.unionByName, channel_dfs)
        .groupBy(
            "channel", format_month(parse_iso_date("order_date")).alias("order_month")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            sum_or_zero(order_row_cost()).alias("total_cost"),
        )
    )


def compute_yearly_growth(
    orders: DataFrame, catalog: DataFrame, year: int
) -> DataFrame:
    """Break down each category's year-over-year change in sales for ``year``.

    ``new_sales`` and ``lost_sales`` come from products sold in only one of the two years.
    For products sold in both, ``sales_at_old_prices`` values current-year units at the
    prior year's average price.
    """
    sales_year = F.year("sales_day")
    is_prior_year = sales_year == year - 1
    is_current_year = sales_year == year
    product_sales = (
        get_paid_lines(
            filter_valid_date_orders(orders).filter(is_prior_year | is_current_year)
        )
        .groupBy("product")
        .agg(
            sum_or_zero("quantity", where=is_prior_year).alias("old_units"),
            sum_or_zero("quantity", where=is_current_year).alias("new_units"),
            sum_or_zero("total_cost", where=is_prior_year).alias("old_cost"),
            sum_or_zero("total_cost", where=is_current_year).alias("new_cost"),
        )
    )
    sales_at_prior_price = F.col("new_units") * F.try_divide("old_cost", "old_units")
    return (
        with_category(product_sales, catalog)
        .groupBy("category")
        .agg(
            F.sum("old_cost").alias(f"sales_{year - 1}"),
            F.sum("new_cost").alias(f"sales_{year}"),
            sum_or_zero("new_cost", where=F.col("old_units") == 0).alias("new_sales"),
            sum_or_zero("old_cost", where=F.col("new_units") == 0).alias("lost_sales"),
            sum_or_zero(sales_at_prior_price).alias("sales_at_old_prices"),
        )
    )


def aggregate_sales_by_location(
    orders: DataFrame, catalog: DataFrame, shoppers: DataFrame
) -> DataFrame:
    """Aggregate lines, distinct customers and sales by category and customer location.

    Customers with multiple locations are assigned the one that sorts first.
    """
    locations = shoppers.groupBy("customer_id").agg(
        F.min("shopper_location").alias("shopper_location")
    )
    # Pre-aggregate by customer and category so the guest account does not skew the location join.
    lines = with_category(order_lines(orders), catalog).withColumn(
        "line_count", F.lit(1)
    )
    load_estimate = _measure_line_load(orders, "customer_id")
    customer_spend = skew_aware_sum(
        lines, load_estimate, ["category"], ["line_count", "total_cost"]
    )
    return (
        skew_join(customer_spend, locations, "customer_id", "left")
        .groupBy("shopper_location", "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("customer_id").alias("customer_count"),
            sum_or_zero("total_cost").alias("total_cost"),
        )
    )


def bucket_orders_by_value(orders: DataFrame, width: int = 250) -> DataFrame:
    """Bucket orders by value, with the cumulative count and total above each ``band_floor``.

    Lower bounds are exclusive, since a high-value order must be strictly above the threshold.
    """
    offset_total = F.col("order_total") - 1
    buckets = (
        order_totals(orders)
        .filter("order_id IS NOT NULL AND order_total IS NOT NULL")
        .groupBy(
            (offset_total - F.pmod(offset_total, F.lit(width))).alias("band_floor")
        )
        .agg(
            F.count("*").alias("order_count"), F.sum("order_total").alias("band_total")
        )
    )
    sums = {"orders": F.col("order_count"), "total": F.col("band_total")}
    return with_running_columns(buckets, [], [-F.col("band_floor")], sums).select(
        *buckets.columns,
        F.col("running_orders").alias("orders_above"),
        F.col("running_total").alias("total_above"),
    )


def compare_baskets_by_product(
    orders: DataFrame, catalog: DataFrame, product: str = FLAGGED_PRODUCT
) -> DataFrame:
    """Compare other products' sales by category in orders with and without ``product``."""
    orders_with_id = orders.filter(F.col("order_id").isNotNull())
    is_flagged = F.col("product").eqNullSafe(product)
    measures = {
        "flagged_lines": is_flagged.cast("int"),
        "line_count": (~is_flagged).cast("int"),
        "total_cost": F.when(~is_flagged, F.col("total_cost")),
    }
    lines = with_category(order_lines(orders_with_id), catalog).withColumns(measures)
    order_category_totals = skew_aware_sum(
        lines,
        _measure_line_load(orders_with_id, "order_id"),
        ["category"],
        list(measures),
    )
    # Each window partition has one row per category, regardless of the order's line count.
    has_product = F.max("flagged_lines").over(Window.partitionBy("order_id")) > 0
    return (
        order_category_totals.withColumn("with_product", has_product)
        .filter("line_count > 0")
        .groupBy("with_product", "category")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("line_count").alias("line_count"),
            sum_or_zero("total_cost").alias("total_cost"),
        )
    )


def compute_category_mix(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per order with ``category_totals``, a category-to-spend map, largest first.

    The map has one entry per category, so it stays small regardless of the order's line count.
    """
    orders_with_id = orders.filter(F.col("order_id").isNotNull())
    lines = with_category(order_lines(orders_with_id, keep_empty=True), catalog)
    is_uncategorized = F.col("category").isNull()
    category_entry = F.struct(
        (-F.col("total")).alias("descending"), "category", "total"
    )
    aggregated_orders = (
        skew_aware_sum(
            lines,
            _measure_line_load(orders_with_id, "order_id"),
            ["category"],
            ["total_cost"],
        )
        .withColumn("total", F.coalesce("total_cost", F.lit(0)))
        .groupBy("order_id")
        .agg(
            F.sort_array(
                F.collect_list(F.when(~is_uncategorized, category_entry))
            ).alias("shares"),
            sum_or_zero("total", where=is_uncategorized).alias("uncategorized_total"),
        )
    )
    return aggregated_orders.select(
        "order_id",
        F.size("shares").alias("category_count"),
        F.get("shares.category", 0).alias("top_category"),
        F.map_from_arrays("shares.category", "shares.total").alias("category_totals"),
        "uncategorized_total",
    )
