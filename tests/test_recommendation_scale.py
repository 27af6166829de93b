"""Test that recommendations and pair counts stay exact when rows are shuffled as arrays."""

import random
from collections import Counter
from itertools import chain, combinations, permutations

import pyarrow as pa
import pytest

from orderloom.functions.packed import pack_numbers, unpack_numbers
from orderloom.mining.baskets import Baskets
from orderloom.models.recommendations import recommend
from orderloom.operators.sizing import skew_aware_join, estimate_load
from tests.support import assert_records_equal, order, create_orders_df, rows


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(8)
    products = [f"P{n}" for n in range(30)]
    weights = [1 / (n + 1) for n in range(30)]
    return [
        sorted(set(rng.choices(products, weights, k=rng.randint(1, 9))))
        for _ in range(80)
    ]


@pytest.fixture(scope="module")
def orders(spark, baskets):
    order_rows = (
        order(f"O{n}", basket, customer=f"C{n}") for n, basket in enumerate(baskets)
    )
    return create_orders_df(spark, *order_rows)


def rank_by_brute_force(baskets):
    counts = Counter(chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    confidences = {
        (a, b): n / counts[a]
        for (a, b), n in pair_counts.items()
        if n >= max(3, counts[a] / 20)
    }
    for n, basket in enumerate(baskets):
        scores = {
            candidate: round(
                sum(confidences.get((p, candidate), 0) for p in basket)
                + count / len(baskets),
                9,
            )
            for candidate, count in counts.items()
            if candidate not in basket
        }
        for rank_no, candidate in enumerate(
            sorted(scores, key=lambda p: (-scores[p], p))[:10], 1
        ):
            yield f"C{n}", rank_no, candidate, scores[candidate]


def test_short_histories_are_ranked_without_exploding_candidates(
    orders, baskets, plan_of
):
    ranked = recommend(orders)
    assert_records_equal(rows(ranked), rank_by_brute_force(baskets))
    assert "partial_sum(pull" not in plan_of(ranked)


def test_long_history_ranking_matches_brute_force(orders, baskets, monkeypatch):
    monkeypatch.setattr("orderloom.models.recommendations.LONG_HISTORY", 4)
    assert_records_equal(rows(recommend(orders)), rank_by_brute_force(baskets))


def test_pair_counts_include_skewed_products(orders, baskets, monkeypatch):
    monkeypatch.setattr("orderloom.mining.baskets._TASK_PAIRS", 200)
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = [(*pair, count) for pair, count in counts.items() if count >= 3]
    assert_records_equal(rows(Baskets(orders).pair_counts()), expected)


def test_task_count_scales_with_rows_and_hot_keys_join_correctly(spark):
    facts = spark.range(100_000).selectExpr("if(id % 2 = 0, 0, id) AS key")
    load = estimate_load(facts, "key", task_rows=1000)
    assert load.tasks > 90
    assert rows(facts.filter(load.is_hot).distinct()) == [(0,)]
    joined = skew_aware_join(facts, spark.range(4).toDF("key"), "key", task_rows=20_000)
    assert rows(joined.groupBy("key").count()) == [(0, 50_000), (1, 1), (3, 1)]


def test_packed_numbers_round_trip():
    lists = [[0, 127, 128], [], [2**63 - 1, 16_384]]
    packed = pack_numbers(pa.array(lists))
    assert [len(value) for value in packed.to_pylist()] == [4, 0, 12]
    assert unpack_numbers(packed).tolist() == [*chain(*lists)]
