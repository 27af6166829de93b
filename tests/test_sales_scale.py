"""Tests that reports grouping lines by order keep the row count per task bounded."""

from pyspark.sql import functions as F

from orderloom.analytics import sales
from orderloom.operators.catalog import with_category
from orderloom.operators.flatten import order_lines
from orderloom.operators.sizing import estimate_load, skew_aware_sum
from tests.support import create_catalog_df, order, create_orders_df, rows


def orders_and_catalog(spark):
    baskets = [
        ("A", ["a", "b"]),
        ("A", ["a", "P003"]),
        ("B", ["a"]),
        (None, ["a"]),
        ("C", []),
    ]
    orders = create_orders_df(spark, *(order(*basket) for basket in baskets))
    return orders, create_catalog_df(
        spark, ("a", "Apple", "Food"), ("P003", "Ball", "Toys")
    )


def assert_one_sized_shuffle_by_order(plan):
    [shuffle] = [
        node for node in plan.splitlines() if "Exchange" in node and "order_id" in node
    ]
    assert "REPARTITION_BY_NUM" in shuffle


def test_large_catalog_lookup_avoids_sort_merge_join(spark, like_a_cluster, plan_of):
    catalog_exprs = [
        "string(id) AS product_id",
        "'Ball' AS product_name",
        "'Toys' AS category",
    ]
    lines = order_lines(create_orders_df(spark, order("A", ["7", "x", None])))
    joined_df = with_category(lines, spark.range(150_000).selectExpr(*catalog_exprs))
    assert "SortMergeJoin" not in plan_of(joined_df)
    assert rows(joined_df, "product", "category") == [
        ("7", "Toys"),
        ("x", None),
        (None, None),
    ]


def test_skew_aware_sum_matches_group_by_for_hot_null_and_rare_keys(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 12 END AS key"
    facts = spark.range(3000).selectExpr(
        key_expr, "id % 2 AS side", "nullif(id % 5, 0) AS value"
    )
    load_estimate = estimate_load(facts, "key", task_rows=200)
    assert len(load_estimate.hot_hashes) == 2
    expected_df = facts.groupBy("key", "side").agg(F.sum("value"))
    assert rows(skew_aware_sum(facts, load_estimate, ["side"], ["value"])) == rows(
        expected_df
    )


def test_daily_sales_shuffles_by_order_with_explicit_partition_count(spark, plan_of):
    daily_sales_df = sales.daily_sales(*orders_and_catalog(spark))
    assert_one_sized_shuffle_by_order(plan_of(daily_sales_df))
    assert rows(daily_sales_df, "category", "order_count", "day_total") == [
        ("Food", 2, 40),
        ("Toys", 1, 10),
        (None, 1, 10),
    ]


def test_category_mix_shuffles_by_order_with_explicit_partition_count(spark, plan_of):
    category_mix_df = sales.compute_category_mix(*orders_and_catalog(spark))
    assert_one_sized_shuffle_by_order(plan_of(category_mix_df))
    assert rows(
        category_mix_df, "order_id", "category_totals", "uncategorized_total"
    ) == [
        ("A", {"Food": 20, "Toys": 10}, 10),
        ("B", {"Food": 10}, 0),
        ("C", {}, 0),
    ]


def test_basket_comparison_shuffles_by_order_with_explicit_partition_count(
    spark, plan_of
):
    comparison_df = sales.compare_baskets_by_product(*orders_and_catalog(spark))
    assert_one_sized_shuffle_by_order(plan_of(comparison_df))
    assert rows(comparison_df) == [
        (False, "Food", 1, 1, 10),
        (True, "Food", 1, 2, 20),
        (True, None, 1, 1, 10),
    ]
