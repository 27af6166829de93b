"""Tests for the operators that parallelize large and skewed inputs, and their query plans."""

import os
import random
import statistics
import subprocess
import sys
import tempfile
from collections import defaultdict
from dataclasses import replace
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators.catalog import with_listings
from orderloom.operators.components import find_connected_components
from orderloom.operators.flatten import order_lines
from orderloom.operators.ordered import compute_medians, with_running_columns
from orderloom.operators.skew import lookup_join, skew_join, tiled_join
from orderloom.plans.sales_report import DeduplicatedSalesReport, SalesReport
from orderloom.registry import discover_queries
from orderloom.tables import read_catalog, read_orders
from orderloom.workspace import (
    CHECKPOINT_DIR_KEY,
    exists,
    list_names,
    materialize,
    release,
    create_scratch_folder,
    get_shared_folder,
    write_new_table,
)
from tests.support import (
    assert_records_equal,
    create_catalog_df,
    order,
    create_orders_df,
    rows,
)

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 5 + list("abcdefgh")
    records = [(rng.choice(keys), n, rng.randrange(-5, 40)) for n in range(600)]
    return spark.createDataFrame(records, "key string, n int, value int")


def test_skew_join_between_aggregations_splits_partitions_unlike_regular_join(
    spark, like_a_cluster, plan_of
):
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS v"
    )

    def splits_skewed_partitions(join_fn):
        joined_df = join_fn(facts, facts.groupBy("key").count(), "key", "left")
        result_df = joined_df.groupBy("key").agg(F.max("v"), F.max("count"))
        result_df.collect()
        return "skew=true" in plan_of(result_df)

    assert splits_skewed_partitions(skew_join)
    assert not splits_skewed_partitions(lambda left, *args: left.join(*args))


def largest_task_share(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("hot_id", ["hot", None])
@pytest.mark.parametrize("kind", [SalesReport, DeduplicatedSalesReport])
def test_report_splits_hot_order_id_across_tasks(
    spark, medium_dir, like_a_cluster, kind, hot_id
):
    is_hot = F.hash("received_at") % 3 == 0
    orders = read_orders(spark, medium_dir).withColumns(
        {
            "order_id": F.when(is_hot, F.lit(hot_id)).otherwise(F.col("order_id")),
            "products": F.array_append("products", F.md5("order_id")),
        }
    )
    report = kind(materialize(orders.repartition(8)), read_catalog(spark, medium_dir))
    detail_df = materialize(report.detail().withColumn("task", F.spark_partition_id()))
    hot_key_df = detail_df.where(F.col("order_id").eqNullSafe(hot_id))
    assert hot_key_df.select("task").distinct().count() >= 4
    assert rows(detail_df.drop("task")) == rows(
        replace(report, hot_order_rows=10**9).detail()
    )


def test_product_with_many_listings_is_split_across_tasks(spark, like_a_cluster):
    listings = [("a", f"name{n}", "X") for n in range(300)] + [
        ("a", "same", None)
    ] * 305
    catalog = create_catalog_df(spark, *listings, *[("b", "Ball", "Toys")] * 2)
    lines = order_lines(create_orders_df(spark, order("A", ["a", "b", "c", None])))
    tiled_df = with_listings(lines, catalog, tile_rows=10)
    assert rows(tiled_df) == rows(with_listings(lines, catalog, tile_rows=10**6))
    assert largest_task_share(tiled_df) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_regular_join(spark, skewed, how, nulls_match):
    names = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("z", 4)], ["twin", "name"]
    )
    condition = F.expr("key <=> twin" if nulls_match else "key = twin")
    joined_df = skew_join(skewed, names.toDF("key", "name"), "key", how, nulls_match)
    assert rows(joined_df) == rows(skewed.join(names, condition, how).drop("twin"))


@pytest.mark.parametrize(("limit", "broadcast"), [(5, True), (4, False)])
def test_lookup_join_broadcasts_up_to_row_limit(
    spark, like_a_cluster, plan_of, limit, broadcast
):
    joined_df = lookup_join(
        spark.range(3, 100), spark.range(5), "id", broadcast_rows=limit
    )
    assert rows(joined_df) == [(3,), (4,)]
    assert ("BroadcastHashJoin" in plan_of(joined_df)) == broadcast


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(spark.range(1), spark.range(1).select(F.col("id").cast("int")), "id")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_columns_match_window_functions(skewed, like_a_cluster, keys):
    sparse = F.when(F.col("n") % 250 == 7, F.col("n"))
    actual = with_running_columns(
        skewed, keys, ["n"], {"value": F.col("value")}, {"rare": sparse}
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("n").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = skewed.select(
        "*",
        F.sum("value").over(group_window.orderBy("n")),
        F.sum("value").over(group_window),
        F.last(sparse, ignorenulls=True).over(preceding_window),
    )
    assert rows(actual) == rows(expected)


def test_medians_are_exact_across_partitions(skewed, like_a_cluster):
    values_by_key = defaultdict(list)
    for key, _, value in skewed.collect():
        values_by_key[key].append(value)
    expected = [
        (key, statistics.median_low(values), float(statistics.median(values)))
        for key, values in values_by_key.items()
    ]
    assert_records_equal(rows(compute_medians(skewed, ["key"], "value")), expected)


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_tiled_join_returns_each_matching_pair_exactly_once(skewed, tile_rows):
    left, right = (skewed.where(F.col("key") != excluded_key) for excluded_key in "ab")
    joined_df = tiled_join(
        left, right, ["key"], F.col("a.value") < F.col("b.value"), tile_rows
    )
    all_pairs = product(left.collect(), right.collect())
    expected = [
        (a.n, b.n) for a, b in all_pairs if a.key == b.key and a.value < b.value
    ]
    assert_records_equal(rows(joined_df, "a.n", "b.n"), expected)


@pytest.mark.parametrize(
    "name",
    [
        "category_sales_as_of",
        "customer_rfm_scores",
        "customer_running_spend",
        "fill_missing_prices",
        "order_revision_line_changes",
        "order_value_bands",
        "product_abc_classes",
        "product_catalog_history",
    ],
)
def test_results_are_independent_of_partitioning(spark, odd_dir, request, name):
    baseline_rows = rows(QUERIES[name](spark, odd_dir))
    request.getfixturevalue("like_a_cluster")
    assert_records_equal(rows(QUERIES[name](spark, odd_dir)), baseline_rows)


@pytest.mark.parametrize(
    "name", ["dedup_lines", "order_price_list", "top_products_per_category"]
)
def test_partial_window_group_limit_runs_before_shuffle(
    spark, small_dir, plan_of, name
):
    plan_nodes = plan_of(QUERIES[name](spark, small_dir)).splitlines()
    assert any("WindowGroupLimit" in node and "Partial" in node for node in plan_nodes)


@pytest.mark.parametrize(
    "name", ["posexplode_lines", "zip_lines_priced", "merge_repeated_lines"]
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_cost_udfs_share_one_python_eval_after_price_lookup(spark, small_dir, plan_of):
    plan_nodes = plan_of(
        QUERIES["line_cost_custom_rules"](spark, small_dir)
    ).splitlines()
    [python_node] = [node for node in plan_nodes if "EvalPython" in node]
    assert "price_map" not in python_node


def test_category_totals_prune_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["flow_category"](spark, small_dir))
    assert not any(
        column in plan for column in ("order_id", "customer_id", "product_name")
    )


@pytest.mark.parametrize(
    ("name", "shuffles"), [("flow_detail", 2), ("flow_dedup_detail", 3)]
)
def test_lines_are_exploded_once_and_shuffled_once_per_step(
    spark, small_dir, like_a_cluster, plan_of, name, shuffles
):
    detail_df = QUERIES[name](spark, small_dir)
    detail_df.collect()
    plan, catalog_shuffles = plan_of(detail_df), 1
    assert plan.count("Generate posexplode") == 1
    assert plan.count("Exchange") == shuffles + catalog_shuffles


def test_rollup_plan_has_no_expand_node(spark, small_dir, plan_of):
    assert "Expand" not in plan_of(QUERIES["category_month_rollup"](spark, small_dir))


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch = materialize(spark.range(3))
    saved = write_new_table(spark.range(3), f"{tmp_path}/own")
    [scratch_file, *_] = scratch.inputFiles()
    release(scratch, saved, scratch.where("id > 0"))
    assert not exists(spark, scratch_file)
    assert saved.count() == 3


def test_connected_components_retains_only_final_scratch_table(spark):
    existing_names = set(list_names(spark, get_shared_folder(spark)))
    components_df = find_connected_components(
        spark.range(40).selectExpr("id", "id + 1 AS next")
    )
    assert rows(components_df.groupBy("root").count()) == [(0, 40)]
    assert len(set(list_names(spark, get_shared_folder(spark))) - existing_names) == 1


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert create_scratch_folder(spark, "trial").startswith(f"{checkpoint_dir}/")
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(file.startswith(f"file://{checkpoint_dir}/") for file in files)


def test_checkpoint_dir_is_required_unless_running_locally():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(mock_spark)
    mock_spark.sparkContext.master = "local[2]"
    assert get_shared_folder(mock_spark).startswith(tempfile.gettempdir())


def test_python_udfs_run_without_package_installed_on_executors(small_dir, tmp_path):
    query_names = [
        "sales_report_custom_rule",
        "salvage_damaged_files",
        "scan_json_lines_inferred",
    ]
    script = f"""
import sys
sys.path.append({str(Path(__file__).parent.parent)!r})
from orderloom.cli import main
for name in {query_names}:
    main(["query", name, "--data-dir", {small_dir!r}])
"""
    env = os.environ | {"PYTHONPATH": ""}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, check=True)
