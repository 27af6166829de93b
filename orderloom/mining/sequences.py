"""Frequent sequential pattern mining over customer purchase histories."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.mining.itemsets import Support
from orderloom.operators.flatten import filter_valid_date_orders, explode_products
from orderloom.operators.skew import repartition_for_fan_out, skew_join
from orderloom.workspace import materialize, release

CUSTOMER_SUPPORT = Support(count=20, share=Fraction(1, 100))

# Number of first products per history slice. Slicing spreads pair generation across tasks.
SLICE_PRODUCTS = 32

_PAIR_COLUMNS = ["first_product", "second_product"]


def mine_frequent_sequences(
    orders: DataFrame, support: Support = CUSTOMER_SUPPORT
) -> DataFrame:
    """Return frequent sequences of two or three products bought on strictly increasing dates.

    Support is counted in customers. Sequences may have gaps and repeated products. Only frequent
    products are paired, and a third is a candidate only if it frequently follows both of them.
    """
    histories, min_count = _build_purchase_histories(orders, support)
    is_frequent = F.col("customer_count") >= min_count
    customer_count = F.count("*").alias("customer_count")

    customer_pairs = materialize(_build_sequential_pairs(histories))
    pairs = materialize(
        customer_pairs.groupBy(*_PAIR_COLUMNS).agg(customer_count).filter(is_frequent)
    )

    candidates = skew_join(
        customer_pairs, materialize(_find_candidate_extensions(pairs)), _PAIR_COLUMNS
    )
    last_days = F.arrays_zip("history.product", "history.last_day").alias("last_days")
    later_items = F.filter(
        "last_days", lambda item: item["last_day"] > F.col("second_day")
    )
    triples = (
        skew_join(candidates, histories.select("customer_id", last_days), "customer_id")
        .withColumn(
            "third_product",
            F.explode(F.array_intersect("thirds", later_items["product"])),
        )
        .groupBy(*_PAIR_COLUMNS, "third_product")
        .agg(customer_count)
        .filter(is_frequent)
    )
    return triples.unionByName(pairs, allowMissingColumns=True)


def _build_sequential_pairs(histories: DataFrame) -> DataFrame:
    """Return each customer's sequential product pairs with the earliest ``second_day``.

    Using the earliest valid day for the second product maximizes the time window for a third.
    """
    starts = F.explode(F.sequence(F.lit(1), F.size("history"), F.lit(SLICE_PRODUCTS)))
    slices = repartition_for_fan_out(
        histories.withColumn("start", starts), "customer_id", "start"
    )
    second_day = F.array_min(F.filter("b.days", lambda day: day > F.col("a.first_day")))
    return (
        slices.withColumn(
            "a", F.explode(F.slice("history", F.col("start"), SLICE_PRODUCTS))
        )
        .withColumn("b", F.explode("history"))
        .filter(F.col("a.first_day") < F.col("b.last_day"))
        .select(
            "customer_id",
            F.col("a.product").alias("first_product"),
            F.col("b.product").alias("second_product"),
            second_day.alias("second_day"),
        )
    )


def _build_purchase_histories(
    orders: DataFrame, support: Support
) -> tuple[DataFrame, int]:
    """Return each customer's purchase days per frequent product, and the minimum support count.

    History size is bounded by the number of frequent products and distinct dates, so the guest
    account's history does not grow with its order count.
    """
    purchases = materialize(
        explode_products(
            filter_valid_date_orders(orders).filter(F.col("customer_id").isNotNull())
        )
        .groupBy("customer_id", "product")
        .agg(F.collect_set("sales_day").alias("days"))
    )
    min_count = support.threshold(purchases.select("customer_id").distinct().count())
    frequent = materialize(
        purchases.groupBy("product").count().filter(F.col("count") >= min_count)
    )
    history_entry = F.struct(
        "product",
        "days",
        F.array_min("days").alias("first_day"),
        F.array_max("days").alias("last_day"),
    )
    histories = materialize(
        repartition_for_fan_out(
            skew_join(purchases, frequent, "product", "left_semi"), "customer_id"
        )
        .groupBy("customer_id")
        .agg(F.collect_list(history_entry).alias("history"))
    )
    release(purchases, frequent)
    return histories, min_count


def _find_candidate_extensions(pairs: DataFrame) -> DataFrame:
    """For each frequent pair, return the ``thirds`` that frequently follow both of its products."""
    successors = pairs.groupBy("first_product").agg(F.collect_list("second_product"))
    return (
        pairs.join(successors.toDF("first_product", "after_first"), "first_product")
        .join(successors.toDF("second_product", "after_second"), "second_product")
        .select(
            *_PAIR_COLUMNS,
            F.array_intersect("after_first", "after_second").alias("thirds")
        )
        .filter(F.size("thirds") > 0)
    )
