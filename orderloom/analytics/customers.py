"""Customer analytics reports.

The guest account is treated as a regular customer and can cause skew, so no step collects all of
a customer's orders in one task.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.defaults import HIGH_VALUE_THRESHOLD
from orderloom.functions.dates import format_month
from orderloom.functions.money import sum_or_zero
from orderloom.operators.catalog import with_category
from orderloom.operators.flatten import (
    filter_valid_date_orders,
    order_lines,
    explode_products,
)
from orderloom.operators.ordered import with_running_columns
from orderloom.operators.skew import skew_join
from orderloom.workspace import materialize

_HAS_CUSTOMER_AND_ORDER_ID = "customer_id IS NOT NULL AND order_id IS NOT NULL"


def aggregate_customer_orders(orders: DataFrame) -> DataFrame:
    """Compute ``first_received`` and ``order_total`` per non-null customer id and order id."""
    return (
        order_lines(orders.filter(_HAS_CUSTOMER_AND_ORDER_ID), keep_empty=True)
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("received_at").alias("first_received"),
            sum_or_zero("total_cost").alias("order_total"),
        )
    )


def summarize_customer_spend(
    orders: DataFrame, catalog: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Summarize orders, spend, median order, distinct products and favorite category per customer.

    The favorite category has the most order lines; ties go to the category that sorts first.
    """
    order_total = F.col("order_total")
    ranked_orders = with_running_columns(
        aggregate_customer_orders(orders).drop("first_received"),
        keys=["customer_id"],
        order=[order_total, "order_id"],
        sums={"orders": F.lit(1)},
    )
    is_median_row = (2 * F.col("running_orders") - F.col("overall_orders")).between(
        0, 2
    )
    spend_stats = ranked_orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.count_if(order_total > threshold).alias("high_value_count"),
        F.sum(order_total).alias("total_spend"),
        F.avg(F.when(is_median_row, order_total)).alias("median_order"),
    )
    purchase_counts = (
        explode_products(orders.filter(_HAS_CUSTOMER_AND_ORDER_ID))
        .groupBy("customer_id", "product")
        .count()
    )
    category_sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("lines"), "category")
    )
    product_stats = (
        with_category(purchase_counts, catalog)
        .groupBy("customer_id", "category")
        .agg(F.count("*").alias("products"), F.sum("count").alias("lines"))
        .groupBy("customer_id")
        .agg(
            F.sum("products").alias("product_count"),
            F.min_by("category", category_sort_key).alias("favorite_category"),
        )
    )
    return spend_stats.join(product_stats, "customer_id", "left").fillna(
        {"product_count": 0}
    )


def running_spend(orders: DataFrame) -> DataFrame:
    """Number each customer's orders by arrival, with running spend and days since the prior one."""
    totals = aggregate_customer_orders(orders)
    received_date = F.col("first_received").cast("date")
    running_totals = with_running_columns(
        totals,
        keys=["customer_id"],
        order=["first_received", "order_id"],
        sums={"orders": F.lit(1), "spend": F.col("order_total")},
        previous={"day": received_date},
    )
    return running_totals.select(
        *totals.columns,
        F.col("running_orders").alias("order_no"),
        "running_spend",
        F.datediff(received_date, "previous_day").alias("days_since_previous"),
    )


def compute_rfm_scores(orders: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score customers from 1 to ``levels`` on recency, frequency and spending up to ``as_of``.

    Scores are based on the fraction of customers who rank strictly lower, so ties get the same
    score. The fraction is computed from each metric's histogram to avoid sorting the customers.
    """
    eligible_orders = filter_valid_date_orders(
        orders.filter(_HAS_CUSTOMER_AND_ORDER_ID)
    ).filter(F.col("sales_day") <= as_of)
    customers = materialize(
        order_lines(eligible_orders, keep_empty=True)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("sales_day")).alias("recency_days"),
            F.count_distinct("order_id").alias("order_count"),
            sum_or_zero("total_cost").alias("total_spend"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days").cast("bigint"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("total_spend"),
    }
    histogram = (
        customers.withColumns(metrics)
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    score_lookup = materialize(
        with_running_columns(
            histogram, ["measure"], ["merit"], sums={"count": F.col("count")}
        ).select(
            "measure",
            "merit",
            F.expr(
                f"int(1 + {levels} * (running_count - count) div overall_count)"
            ).alias("score"),
        )
    )
    scored = customers
    for score_name, metric in metrics.items():
        metric_scores = score_lookup.filter(F.col("measure") == score_name).drop(
            "measure"
        )
        scored = skew_join(scored.withColumn("merit", metric), metric_scores, "merit")
        scored = scored.withColumnRenamed("score", score_name)
    return scored.select(*customers.columns, *metrics)


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first order.

    Each customer's month set and each cohort's window are bounded by the number of calendar months.
    """
    cohort_activity = (
        filter_valid_date_orders(orders.filter(F.col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc("sales_day", "month")).alias("months"))
        .select(F.array_min("months").alias("cohort"), "months")
        .select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"))
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        format_month(F.col("cohort")).alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_later"),
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
    )


def compute_monthly_conversion(
    signups: DataFrame, orders: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute conversion to a first order within ``within_days`` days, by month of first sign-up.

    ``earlier_buyers`` counts customers who ordered before their sign-up date. They are excluded
    from ``conversion``, which is null if no customers remain.
    """

    def get_first_received_dates(df: DataFrame, output_col: str) -> DataFrame:
        with_customer_id = df.filter(F.col("customer_id").isNotNull())
        return with_customer_id.groupBy("customer_id").agg(
            F.min("received_at").cast("date").alias(output_col)
        )

    days_to_first_order = F.datediff("first_order", "signed_up")
    return (
        get_first_received_dates(signups, "signed_up")
        .join(get_first_received_dates(orders, "first_order"), "customer_id", "left")
        .groupBy(format_month(F.col("signed_up")).alias("signup_month"))
        .agg(
            F.count("*").alias("signups"),
            F.count_if(days_to_first_order < 0).alias("earlier_buyers"),
            F.count_if(days_to_first_order.between(0, within_days)).alias("converted"),
        )
        .withColumn(
            "conversion", F.expr("try_divide(converted, signups - earlier_buyers)")
        )
    )
