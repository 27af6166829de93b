"""Frequent itemset mining and association rules for basket completion."""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.mining.baskets import select_basket_rows
from orderloom.operators.flatten import explode_products
from orderloom.operators.skew import repartition_for_fan_out, skew_join
from orderloom.workspace import materialize, release


@dataclass(frozen=True)
class Support:
    """Minimum support: a pattern must meet both an absolute ``count`` and a relative ``share``."""

    count: int
    share: Fraction

    def threshold(self, num_transactions: int) -> int:
        """Return the minimum support count for a dataset of ``num_transactions``."""
        return max(self.count, ceil(self.share * num_transactions))


BASKET_SUPPORT = Support(count=10, share=Fraction(1, 1000))


def mine_frequent_itemsets(
    orders: DataFrame, support: Support = BASKET_SUPPORT
) -> DataFrame:
    """Return frequent itemsets of all sizes as sorted ``products`` with their ``basket_count``."""
    baskets, min_count = _build_frequent_item_baskets(orders, support)
    return _mine_itemsets(_distinct(baskets), min_count)


def complete_baskets(
    orders: DataFrame, support: Support = BASKET_SUPPORT, min_confidence: float = 0.5
) -> DataFrame:
    """Recommend a missing product for each order using its highest-confidence matching rule.

    Orders with no matching rule are omitted. Rules are joined to baskets on one antecedent product
    and evaluated once per distinct basket, regardless of how many orders share it.
    """
    baskets, min_count = _build_frequent_item_baskets(orders, support)
    baskets = materialize(baskets)
    distinct_baskets = _distinct(baskets)
    rules = materialize(
        derive_association_rules(
            materialize(_mine_itemsets(distinct_baskets, min_count)), min_confidence
        )
    )
    rule_applies = ~F.array_contains("products", F.col("suggested_product")) & F.forall(
        "given", lambda product: F.array_contains("products", product)
    )
    sort_key = F.struct(-F.col("confidence"), "suggested_product")
    recommendations = (
        skew_join(
            distinct_baskets.withColumn("anchor", F.explode("products")),
            rules.withColumn("anchor", F.array_max("given")),
            "anchor",
        )
        .filter(rule_applies)
        .groupBy("products")
        .agg(
            F.min_by("suggested_product", sort_key).alias("suggested_product"),
            F.max("confidence").alias("confidence"),
        )
    )
    return skew_join(baskets, recommendations, "products").drop("products")


def derive_association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive rules ``given -> suggested_product`` from the complete set of frequent itemsets."""
    candidate_rules = itemsets.withColumn(
        "suggested_product", F.explode("products")
    ).select(
        F.array_remove("products", F.col("suggested_product")).alias("given"),
        "suggested_product",
        "basket_count",
    )
    confidence = F.col("basket_count") / F.col("given_count")
    return (
        skew_join(candidate_rules, itemsets.toDF("given", "given_count"), "given")
        .select("given", "suggested_product", confidence.alias("confidence"))
        .filter(F.col("confidence") >= min_confidence)
    )


def _build_frequent_item_baskets(
    orders: DataFrame, support: Support
) -> tuple[DataFrame, int]:
    """Return each order's frequent products as a sorted array, and the minimum support count.

    Products are filtered by row count, an upper bound on basket count that avoids shuffling the
    line items. The number of products that pass is at most the mean line items per basket divided
    by ``support.share``, which bounds the array size for even the largest order.
    """
    rows = select_basket_rows(orders)
    min_count = support.threshold(rows.select("order_id").distinct().count())
    items = explode_products(rows)
    frequent_items = materialize(
        items.groupBy("product").count().filter(F.col("count") >= min_count)
    )
    baskets = (
        skew_join(items, frequent_items, "product", "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product")).alias("products"))
    )
    return baskets, min_count


def _distinct(baskets: DataFrame) -> DataFrame:
    """Deduplicate baskets by ``products``, recording their frequency in ``basket_count``."""
    basket_counts = baskets.groupBy("products").agg(F.count("*").alias("basket_count"))
    return materialize(repartition_for_fan_out(basket_counts))


def _mine_itemsets(distinct_baskets: DataFrame, min_count: int) -> DataFrame:
    """Mine frequent itemsets level by level, extending them by one product per pass.

    A *projection* is a frequent ``prefix`` with the ``products`` that follow it in a basket.
    Products that don't extend the prefix to a frequent itemset are pruned before the next pass, and
    identical projections are merged, so the table shrinks quickly. Only counts are grouped by prefix,
    so a popular product's baskets stay distributed across tasks. MLlib's FP-growth would instead
    build trees as deep as the widest basket, overflowing the stack at several hundred products.
    """
    support_count = F.sum("basket_count").alias("basket_count")

    def find_frequent_extensions(projections: DataFrame) -> DataFrame:
        counts = (
            explode_products(projections)
            .groupBy("prefix", "product")
            .agg(support_count)
        )
        return counts.filter(F.col("basket_count") >= min_count)

    frontier = distinct_baskets.withColumn("prefix", F.array().cast("array<string>"))
    levels = [find_frequent_extensions(frontier)]
    while not frontier.isEmpty():
        prev_frontier = frontier
        extended = _extend_prefixes(frontier)
        levels.append(materialize(find_frequent_extensions(extended)))
        extensions = (
            levels[-1].groupBy("prefix").agg(F.collect_list("product").alias("useful"))
        )
        frontier = materialize(
            skew_join(extended, extensions.filter(F.size("useful") > 1), "prefix")
            .withColumn(
                "products", F.sort_array(F.array_intersect("useful", "products"))
            )
            .filter(F.size("products") > 1)
            .groupBy("prefix", "products")
            .agg(support_count)
        )
        release(prev_frontier)
    release(frontier)
    products = F.array_append("prefix", F.col("product")).alias("products")
    return reduce(DataFrame.union, levels).select(products, "basket_count")


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each product except the last, keeping the products that follow it."""
    size = F.size("products")
    leading_products = F.posexplode(F.slice("products", 1, size - 1)).alias(
        "place", "product"
    )
    return projections.select("*", leading_products).select(
        F.array_append("prefix", F.col("product")).alias("prefix"),
        F.slice("products", F.col("place") + 2, size).alias("products"),
        "basket_count",
    )
