"""Product analytics reports: best sellers, unsold products, pricing and repeat purchases."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.catalog import (
    get_catalog_listings,
    get_product_categories,
    with_category,
)
from orderloom.operators.flatten import (
    filter_valid_date_orders,
    order_lines,
    explode_products,
    get_paid_lines,
    explode_price_entries,
)
from orderloom.operators.ordered import with_running_columns
from orderloom.operators.totals import aggregate_product_sales


def rank_best_sellers(
    orders: DataFrame, catalog: DataFrame, per_category: int = 10
) -> DataFrame:
    """Return the top products by sales in each category, with their rank in ``rank_no``."""
    sales = aggregate_product_sales(order_lines(orders)).fillna(
        {"units": 0, "total_cost": 0}
    )
    # The rank filter below lets Spark rank within each task first and shuffle only the top rows.
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("total_cost"), "product"
    )
    return (
        with_category(sales, catalog)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= per_category)
        .select("category", "rank_no", "product", "units", "total_cost")
    )


def assign_abc_classes(
    orders: DataFrame, catalog: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank catalog products with positive sales and classify them by cumulative sales share.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of sales,
    in B if they account for less than ``b_percent``, and in C otherwise.
    """
    sales = (
        aggregate_product_sales(order_lines(orders))
        .filter("total_cost > 0")
        .join(
            get_catalog_listings(catalog).select("product").distinct(),
            "product",
            "left_semi",
        )
        .select("product", "total_cost")
    )
    cost = F.col("total_cost")
    overall_cost = F.col("overall_cost")
    ranked = with_running_columns(
        sales, [], [-cost, "product"], sums={"rank": F.lit(1), "cost": cost}
    )
    # Use decimals so the comparison stays exact even when total * 100 would overflow 64 bits.
    scaled_preceding_cost = (F.col("running_cost") - cost).cast("decimal(20)") * 100
    abc_class = (
        F.when(
            scaled_preceding_cost < overall_cost.cast("decimal(20)") * a_percent, "A"
        )
        .when(scaled_preceding_cost < overall_cost.cast("decimal(20)") * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product",
        "total_cost",
        F.col("running_rank").alias("rank_no"),
        (F.col("running_cost") / overall_cost).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_unsold_products(
    orders: DataFrame, catalog: DataFrame, since: date, until: date
) -> DataFrame:
    """Return catalog products unsold from ``since`` to ``until``, with their last sale date."""
    last_sales = (
        explode_products(
            filter_valid_date_orders(orders).filter(F.col("sales_day") <= until)
        )
        .groupBy("product")
        .agg(F.max("sales_day").alias("last_sold"))
    )
    last_sold = F.col("last_sold")
    return (
        get_product_categories(catalog)
        .join(last_sales, "product", "left")
        .filter(last_sold.isNull() | (last_sold < since))
        .select(
            F.col("product").alias("product_id"),
            "category",
            last_sold,
            F.datediff(F.lit(until), last_sold).alias("idle_days"),
        )
    )


def compute_price_periods(orders: DataFrame) -> DataFrame:
    """Group each product's consecutive observed days with the same modal price into periods.

    Window partitions have at most one row per calendar day, so best sellers do not cause skew.
    """
    daily_prices = (
        explode_price_entries(filter_valid_date_orders(orders))
        .filter(F.col("price").isNotNull())
        .groupBy("product", "sales_day", "price")
        .count()
        .groupBy("product", "sales_day")
        .agg(F.min_by("price", F.struct(-F.col("count"), "price")).alias("price"))
    )
    product_window = Window.partitionBy("product").orderBy("sales_day")
    is_period_start = ~F.col("price").eqNullSafe(F.col("price_before"))
    return (
        daily_prices.withColumn("price_before", F.lag("price").over(product_window))
        .withColumn(
            "first_day",
            F.max(F.when(is_period_start, F.col("sales_day"))).over(product_window),
        )
        .groupBy("product", "first_day")
        .agg(
            F.max("sales_day").alias("last_day"),
            F.count("*").alias("day_count"),
            F.min("price").alias("price"),
            F.min_by("price_before", "sales_day").alias("previous_price"),
        )
    )


def summarize_repurchases(orders: DataFrame) -> DataFrame:
    """Compute buyers, repeat buyers and median days between purchases for each product.

    A repeat buyer bought the product on more than one day. Each buyer's date set and the distinct
    gaps tracked by the median are both bounded by the number of calendar days.
    """
    purchase_dates = F.col("days")
    gap_count = F.size(purchase_dates) - 1
    gaps = F.zip_with(
        F.slice(purchase_dates, 2, gap_count),
        F.slice(purchase_dates, 1, gap_count),
        F.datediff,
    )
    return (
        explode_products(
            filter_valid_date_orders(orders).filter(F.col("customer_id").isNotNull())
        )
        .groupBy("product", "customer_id")
        .agg(F.sort_array(F.collect_set("sales_day")).alias("days"))
        .select("product", F.posexplode_outer(gaps).alias("gap_no", "gap"))
        .groupBy("product")
        .agg(
            F.count_if(F.coalesce("gap_no", F.lit(0)) == 0).alias("buyer_count"),
            F.count_if(F.col("gap_no") == 0).alias("repeat_buyers"),
            F.median("gap").alias("median_gap_days"),
        )
    )


def estimate_price_elasticities(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Regress log quantity on log price for each category, with product fixed effects.

    Each product is centered on its own means, so expensive, low-volume products are not mistaken
    for a price effect. The slope is null if no product in the category changed price.
    """
    log_price = F.log("price")
    log_quantity = F.log("quantity")
    product_stats = (
        get_paid_lines(orders)
        .groupBy("product")
        .agg(
            F.count("*").alias("line_count"),
            (F.min("price") < F.max("price")).alias("repriced"),
            F.regr_sxx(log_quantity, log_price).alias("sxx"),
            F.regr_sxy(log_quantity, log_price).alias("sxy"),
        )
    )
    slope = F.try_divide(F.sum("sxy"), F.sum(F.when(F.col("repriced"), F.col("sxx"))))
    return (
        with_category(product_stats, catalog)
        .groupBy("category")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("product").alias("product_count"),
            slope.alias("elasticity"),
        )
    )
