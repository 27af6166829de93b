"""Test the models on held-out data, synthetic patterns and edge-case rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.defaults import HISTORY_START, LAST_QUARTER_START, YEAR_END
from orderloom.models import queries
from orderloom.models.categories import predict_categories
from orderloom.models.demand import forecast_units
from orderloom.models.recommendations import find_substitutes
from orderloom.models.repeat_purchase import predict_repeat_probabilities
from orderloom.models.segments import SEGMENT_FEATURES, segment_customers
from orderloom.models.unusual_orders import score_orders
from orderloom.sql_fragments import CATEGORIZED_LINES, LINES, SALES_DAY
from orderloom.tables import read_orders
from tests.support import (
    assert_records_equal,
    create_catalog_df,
    order,
    create_orders_df,
    rows,
    fetch_sql_rows,
)


def get_purchases(data_dir, condition):
    purchases = defaultdict(set)
    not_null = "customer_id IS NOT NULL AND product IS NOT NULL"
    statement = (
        f"SELECT customer_id, product FROM {LINES} WHERE {not_null} AND {condition}"
    )
    for customer, product in fetch_sql_rows(data_dir, statement):
        purchases[customer].add(product)
    return purchases


def run_and_validate_recommendations(spark, data_dir):
    train = get_purchases(data_dir, "received_at < '2024-10-01'")
    candidates = set().union(*train.values())
    recs = defaultdict(list)
    for customer, *entry in sorted(
        queries.recommend_products(spark, data_dir).collect()
    ):
        recs[customer].append(entry)
    assert set(recs) <= set(train)
    for customer, purchased in train.items():
        expected_count = min(10, len(candidates - purchased))
        assert [rank for rank, _, _ in recs[customer]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(
                {product for _, product, _ in recs[customer]} & (candidates - purchased)
            )
            == expected_count
        )
        scores = [score for _, _, score in recs[customer]]
        assert scores == sorted(scores, reverse=True)
    return train, {
        customer: {entry[1] for entry in recs[customer]} for customer in train
    }


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    train, recommended = run_and_validate_recommendations(spark, medium_dir)
    holdout = get_purchases(medium_dir, "received_at >= '2024-10-01'")
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = sum(len(recommended[customer] & holdout[customer]) for customer in train)
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in best_sellers if p not in purchased][:10]
            )
        )
        for customer, purchased in train.items()
    )
    assert hits > 1.2 * baseline_hits


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(spark, odd_dir):
    run_and_validate_recommendations(spark, odd_dir)


def test_substitutes_share_copurchased_products_but_not_baskets(spark):
    baskets = [
        ["butter", "bread"],
        ["butter", "flour"],
        ["margarine", "bread"],
        ["margarine", "flour"],
        ["knife", "bread"],
        ["salt", "pepper", "flour"],
    ]
    orders = create_orders_df(
        spark, *(order(f"O{n}", basket) for n, basket in enumerate(baskets * 5))
    )
    food = [(name, name, "Food") for name in ("butter", "margarine", "salt", "pepper")]
    substitutes = find_substitutes(
        orders, create_catalog_df(spark, *food, ("knife", "knife", "Tools"))
    )
    top_ranked = dict(rows(substitutes.where("rank_no = 1"), "product", "substitute"))
    assert (top_ranked["butter"], top_ranked["margarine"]) == ("margarine", "butter")
    pairs = rows(substitutes, "product", "substitute")
    assert ("salt", "pepper") not in pairs
    assert not any("knife" in pair for pair in pairs)


def test_substitutes_fall_back_to_category_best_sellers_without_copurchases(spark):
    orders = create_orders_df(
        spark, order("A", ["c"]), order("B", ["c"]), order("C", ["b"])
    )
    products = [(name, name, "Food") for name in "abc"] + [
        ("alone", "x", "Tools"),
        ("d", "x", None),
    ]
    substitutes = find_substitutes(
        orders, create_catalog_df(spark, *products), per_product=1
    )
    assert rows(substitutes, "product", "rank_no", "substitute", "basis") == [
        ("a", 1, "c", "best_seller"),
        ("b", 1, "c", "best_seller"),
        ("c", 1, "b", "best_seller"),
    ]


def test_segments_are_compact_clusters(spark, medium_dir):
    segments = queries.customer_segments(spark, medium_dir).toPandas()
    log_features = np.log(segments[list(SEGMENT_FEATURES)].to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = segments["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2


def test_segment_features_use_only_paid_lines(spark, odd_dir):
    reference_sql = f"""SELECT customer_id, count(*), avg(quantity), sum(cost) / sum(quantity) FROM {LINES}
        WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0 GROUP BY ALL"""
    segments = queries.customer_segments(spark, odd_dir)
    assert_records_equal(
        rows(segments.drop("segment")), fetch_sql_rows(odd_dir, reference_sql)
    )


def test_identical_customers_share_a_segment(spark):
    orders = create_orders_df(
        spark, *(order("O", ["a"], customer=name) for name in "XYZ")
    )
    assert rows(segment_customers(orders), "segment") == [(0,)] * 3


def test_categories_are_predicted_from_other_products(spark, medium_dir):
    predictions = rows(queries.predict_product_category(spark, medium_dir))
    labeled = [
        (label, predicted) for _, label, predicted in predictions if label is not None
    ]
    assert sum(label == predicted for label, predicted in labeled) >= 0.8 * len(labeled)
    assert {predicted for _, _, predicted in predictions} <= {
        label for label, _ in labeled
    }


def test_category_prediction_does_not_leak_own_label(spark):
    pans = [(f"P{n}", f"Pan {n}", "Cookware") for n in range(20)]
    rakes = [(f"R{n}", f"RAKE {n}", "Garden") for n in range(9)]
    edge_cases = [("x", "Unique rake", "Toys"), ("y", "rake", None), ("z", None, None)]
    predictions = predict_categories(
        create_catalog_df(spark, *pans, *rakes, *edge_cases)
    )
    assert rows(predictions.where("product_id >= 'x'")) == [
        ("x", "Toys", "Garden"),
        ("y", None, "Garden"),
        ("z", None, "Cookware"),
    ]


@pytest.mark.parametrize("category", ["Tools", None])
def test_prediction_is_null_only_without_labeled_products(spark, category):
    predictions = predict_categories(
        create_catalog_df(spark, ("a", "Awl", category), ("b", "Bag", None))
    )
    assert rows(predictions, "predicted_category") == [(category,)] * 2


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    statement = f"""SELECT category, {SALES_DAY}, sum(quantity)::BIGINT FROM {CATEGORIZED_LINES}
        WHERE quantity > 0 AND category IS NOT NULL GROUP BY ALL"""
    units = Counter({row[:2]: row[2] for row in fetch_sql_rows(medium_dir, statement)})
    train_categories = {
        c for c, day in units if day and HISTORY_START <= day < LAST_QUARTER_START
    }
    days = [LAST_QUARTER_START + timedelta(n) for n in range(28)]
    forecasts = rows(queries.forecast_category_demand(spark, medium_dir))
    assert_records_equal(
        [row[:3] for row in forecasts],
        [(c, d, units[c, d]) for c in train_categories for d in days],
    )

    def predict_baseline(category, day):
        return units[category, day - timedelta(weeks=days.index(day) // 7 + 1)]

    assert all(0 <= forecast < math.inf for *_, forecast in forecasts)
    error = sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)
    assert error < sum(
        abs(actual - predict_baseline(c, d)) for c, d, actual, _ in forecasts
    )


def test_forecast_captures_weekly_seasonality_without_leakage(spark):
    saturdays = [date(2024, 1, 6) + timedelta(weeks=n) for n in range(8)]
    history = [order("O", ["a"], [7], day=day.isoformat()) for day in saturdays]
    orders = create_orders_df(
        spark, *history, order("O", ["a"], [900], day="2024-03-01")
    )
    catalog = create_catalog_df(spark, ("a", "Awl", "Tools"))
    forecasts = forecast_units(
        orders, catalog, HISTORY_START, date(2024, 3, 1), horizon_days=2
    )
    assert_records_equal(
        rows(forecasts),
        [("Tools", date(2024, 3, 1), 900, 0.0), ("Tools", date(2024, 3, 2), 0, 7.0)],
    )


def test_repeat_purchase_predictions_meet_auc_and_brier_thresholds(spark, medium_dir):
    predictions = queries.predict_repeat_purchase(spark, medium_dir).toPandas()
    labels = predictions["ordered_again"].to_numpy()
    probs = predictions["probability"].to_numpy()
    assert (probs[labels][:, None] > probs[~labels]).mean() >= 0.8
    assert ((probs - labels) ** 2).mean() < labels.var()


def test_repeat_purchase_labels_and_order_counts_match_sql(spark, odd_dir):
    reference_sql = """SELECT customer_id, count(DISTINCT order_id) FILTER (received_at < '2024-10-01'),
            bool_or(received_at::DATE BETWEEN '2024-10-01' AND '2024-12-31')
        FROM nested_orders WHERE customer_id IS NOT NULL
        GROUP BY ALL HAVING min(received_at) < '2024-10-01'"""
    predictions = rows(queries.predict_repeat_purchase(spark, odd_dir))
    assert_records_equal(
        [row[:3] for row in predictions], fetch_sql_rows(odd_dir, reference_sql)
    )
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_repeat_probabilities_have_no_leakage_from_prediction_period(spark, small_dir):
    def get_probabilities(orders):
        predictions = predict_repeat_probabilities(orders, LAST_QUARTER_START, YEAR_END)
        return dict(rows(predictions, "customer_id", "probability"))

    orders = read_orders(spark, small_dir)
    expected = get_probabilities(orders.where("received_at < '2024-10-01'"))
    assert get_probabilities(orders) == pytest.approx(expected, abs=1e-6)


def test_anomaly_scores_are_relative_to_customer_history(spark):
    rng = random.Random(7)
    normal_orders = [
        order(
            f"{customer}{n}",
            ["a"],
            [rng.randint(min_qty, 2 * min_qty)],
            customer=customer,
        )
        for customer, min_qty in (
            *((f"home{k}-", 1) for k in range(8)),
            ("trader", 100),
        )
        for n in range(30)
    ]
    anomalies = [
        order("bulk at home", ["a"], [150], customer="home0-"),
        order("slipped price", ["a"], [1], {"a": 1000}, customer="home1-"),
        order("new taste", ["b"], customer="home2-"),
    ]
    orders = create_orders_df(
        spark,
        *normal_orders,
        *anomalies,
        order("bulk", ["a"], [150], customer="trader"),
    )
    scores = score_orders(
        orders, create_catalog_df(spark, ("a", "Awl", "Tools"), ("b", "Ball", "Toys"))
    )
    assert rows(
        scores.orderBy(F.desc("score")).limit(3), "order_id", "main_reason"
    ) == [
        ("bulk at home", "odd_quantity"),
        ("new taste", "unfamiliar_categories"),
        ("slipped price", "odd_price"),
    ]
    assert scores.where("order_id = 'bulk'").first().score < 1


def test_every_order_with_lines_gets_a_finite_score(spark, odd_dir):
    scores = rows(
        queries.unusual_order_scores(spark, odd_dir), "order_id", "customer_id", "score"
    )
    reference_sql = (
        f"SELECT DISTINCT order_id, customer_id FROM {LINES} WHERE order_id IS NOT NULL"
    )
    assert_records_equal(
        [row[:2] for row in scores], fetch_sql_rows(odd_dir, reference_sql)
    )
    assert all(0 <= row[2] < math.inf for row in scores)
