"""Test the pattern mining algorithms against brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest

from orderloom.mining.baskets import Baskets
from orderloom.mining.graph import find_connected_components, page_rank
from orderloom.mining.itemsets import Support, mine_frequent_itemsets
from orderloom.mining.queries import copurchase_rank
from orderloom.mining.sequences import mine_frequent_sequences
from orderloom.mining.similarity import find_similar_customers
from orderloom.mining.sql import PRODUCT_PAIR_AFFINITY
from tests.support import (
    assert_records_equal,
    order,
    create_orders_df,
    rows,
    fetch_sql_rows,
)


def generate_random_baskets(count, products, largest):
    rng = random.Random(4)
    product_ids = [f"P{n}" for n in range(products)]
    return [
        sorted(rng.sample(product_ids, rng.randint(1, largest))) for _ in range(count)
    ]


def baskets_to_orders(spark, baskets):
    """Create a duplicated order per basket, each with its own customer and a null product."""
    orders = [
        order(f"O{n}", [*basket, None], customer=f"C{n:03}")
        for n, basket in enumerate(baskets)
    ]
    return create_orders_df(
        spark, *orders, *orders, order(None, baskets[0], customer=None)
    )


@pytest.mark.parametrize(
    ("min_baskets", "wide"), [(1, 4), (3, 0), (3, 6), (5, 6), (3, 20)]
)
def test_pair_counts_are_exact_for_any_wide_basket_threshold(spark, min_baskets, wide):
    baskets = generate_random_baskets(40, products=25, largest=12)
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    actual = Baskets(baskets_to_orders(spark, baskets), wide)
    assert_records_equal(
        rows(actual.pair_counts(min_baskets)),
        [(*pair, count) for pair, count in counts.items() if count >= min_baskets],
    )
    assert_records_equal(rows(actual.product_counts), Counter(chain(*baskets)).items())
    assert actual.count() == len(baskets)


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    large = spark.range(200_000).selectExpr(
        "'giant' AS order_id", "array(string(id)) AS products"
    )
    small = spark.createDataFrame([(order_id, ["1", "2"]) for order_id in "AB"])
    assert rows(Baskets(large.union(small)).pair_counts()) == [("1", "2", 3)]


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = generate_random_baskets(70, products=9, largest=8)
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 9)
        for itemset in combinations(basket, size)
    )
    actual = mine_frequent_itemsets(
        baskets_to_orders(spark, baskets), Support(2, Fraction(1, 10))
    )
    assert_records_equal(
        rows(actual), [(list(itemset), n) for itemset, n in counts.items() if n >= 7]
    )


def test_handles_basket_with_thousands_of_frequent_products(spark):
    products = [f"P{n:04}" for n in range(2000)]
    baskets = [products, products[:3], *([product] for product in products[3:])]
    actual = mine_frequent_itemsets(
        baskets_to_orders(spark, baskets), Support(2, Fraction(0))
    )
    itemsets = [
        *combinations(products, 1),
        *combinations(products[:3], 2),
        products[:3],
    ]
    assert_records_equal(rows(actual), [(list(itemset), 2) for itemset in itemsets])


def test_sequences_require_strictly_increasing_dates(spark):
    rng = random.Random(5)
    histories = {
        f"C{n}": sorted(
            (f"2024-01-0{rng.randint(1, 5)}", rng.choice("abcd")) for _ in range(6)
        )
        for n in range(40)
    }
    counts = Counter()
    for history in histories.values():
        subsequences = [*combinations(history, 2), *combinations(history, 3)]
        increasing = [
            seq for seq in subsequences if len({day for day, _ in seq}) == len(seq)
        ]
        counts.update(
            {(*(product for _, product in seq), None)[:3] for seq in increasing}
        )
    orders = [
        order("O", [p], customer=c, day=d)
        for c, history in histories.items()
        for d, p in history
    ]
    actual = mine_frequent_sequences(
        create_orders_df(spark, *orders), Support(4, Fraction(0))
    )
    assert_records_equal(
        rows(actual), [(*seq, n) for seq, n in counts.items() if n >= 4]
    )


@pytest.mark.parametrize("least", [Fraction(1, 2), Fraction(7, 10)])
def test_finds_all_customer_pairs_meeting_jaccard_threshold(spark, least):
    baskets = generate_random_baskets(120, products=16, largest=14)
    items = {
        f"C{n:03}": set(basket) for n, basket in enumerate(baskets) if len(basket) >= 5
    }
    expected = [
        (
            a,
            b,
            len(items[a] & items[b]),
            len(items[a] & items[b]) / len(items[a] | items[b]),
        )
        for a, b in combinations(items, 2)
        if Fraction(len(items[a] & items[b]), len(items[a] | items[b])) >= least
    ]
    assert_records_equal(
        rows(find_similar_customers(baskets_to_orders(spark, baskets), least)), expected
    )


def test_each_long_path_forms_one_connected_component(spark):
    nodes = random.Random(6).sample(range(300), 300)
    paths = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [edge for path in paths for edge in zip(path, path[1:], strict=False)]
    roots = find_connected_components(
        spark.createDataFrame([*edges, (7, 7)], ["one", "other"])
    )
    assert_records_equal(
        rows(roots), [(node, min(path)) for path in paths for node in sorted(path)[1:]]
    )


def solve_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    degrees = (weights > 0).sum(axis=0)
    return {
        node: (degree, pytest.approx(score, rel=1e-7))
        for node, degree, score in zip(nodes, degrees, scores, strict=True)
    }


def test_product_scores_satisfy_page_rank_equations(spark, small_dir):
    edges = [row[:3] for row in fetch_sql_rows(small_dir, PRODUCT_PAIR_AFFINITY)]
    ranked = rows(copurchase_rank(spark, small_dir))
    assert {row[0]: row[1:] for row in ranked} == solve_page_rank(edges)
    assert sum(row[2] for row in ranked) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("hub_links", [40, 1000])
def test_page_rank_converges_on_star_and_path_graphs(spark, hub_links):
    star_edges = [("hub", f"leaf{n}", n + 1) for n in range(300)]
    edges = star_edges + [(f"link{n}", f"link{n + 1}", 3 + n % 2) for n in range(30)]
    symmetric_edges = edges + [(b, a, weight) for a, b, weight in edges]
    graph = spark.createDataFrame(symmetric_edges, ["product", "partner", "weight"])
    ranked = page_rank(graph, hub_links=hub_links)
    assert {row[0]: row[1:] for row in rows(ranked)} == solve_page_rank(edges)


def test_page_rank_state_has_one_row_per_block(spark, monkeypatch):
    edges = [
        (f"P{n}", f"P{(n + hop) % 200}", 1 + n % 5)
        for n in range(200)
        for hop in (1, 17)
    ]
    symmetric_edges = edges + [(b, a, weight) for a, b, weight in edges]
    row_counts = set()
    monkeypatch.setattr(
        "orderloom.mining.graph.release", lambda state: row_counts.add(state.count())
    )
    ranked = page_rank(
        spark.createDataFrame(symmetric_edges, ["product", "partner", "weight"]),
        hub_links=40,
    )
    assert {row[0]: row[1:] for row in rows(ranked)} == solve_page_rank(edges)
    assert row_counts == {4}
