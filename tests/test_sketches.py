"""Tests that sketch estimates match exact results within their documented error bounds."""

from collections import Counter, defaultdict
from math import ceil

import pytest

from orderloom.analytics import queries
from orderloom.analytics.sketches import find_frequent_products
from orderloom.sql_fragments import CATEGORIZED_LINES, LINES, LINES_AND_EMPTY_ORDERS
from tests.support import order, create_orders_df, rows, fetch_sql_rows

MONTH = "strftime(received_at, '%Y-%m')"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyer_estimates_are_within_error_bounds(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT category, sales_month, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([{MONTH}, 'all']) AS sales_month FROM {CATEGORIZED_LINES})
        WHERE product IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3] for row in rows(queries.approx_category_buyers(spark, data_dir))
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact
    }


def test_percentile_estimates_are_within_error_bounds(spark, data_dir):
    totals = defaultdict(list)
    for month, total in fetch_sql_rows(
        data_dir,
        f"""SELECT min({MONTH}), sum(cost)::BIGINT AS total FROM {LINES_AND_EMPTY_ORDERS}
        WHERE order_id IS NOT NULL GROUP BY order_id HAVING total IS NOT NULL ORDER BY total""",
    ):
        totals[month].append(total)
    estimates = rows(queries.approx_order_total_quantiles(spark, data_dir))
    expected_keys = [
        (month, percent) for month in sorted(totals) for percent in (10, 50, 90, 99)
    ]
    assert [row[:2] for row in estimates] == expected_keys
    for month, percent, count, estimate in estimates:
        assert count == len(totals[month])
        low = max(int(count * (percent - 0.5) / 100), 1)
        high = ceil(count * (percent + 0.5) / 100)
        assert totals[month][low - 1] <= estimate <= totals[month][high - 1]


def assert_frequent_items(estimates, lines):
    counts = Counter(lines)
    month_counts = Counter(month for month, _ in lines)
    frequent_keys = {
        key for key, count in counts.items() if 100 * count >= month_counts[key[0]]
    }
    assert frequent_keys
    assert frequent_keys <= {row[:2] for row in estimates}
    for month, product, month_line_count, estimate in estimates:
        assert month_line_count == month_counts[month]
        assert counts[month, product] >= 0.005 * month_line_count
        assert abs(estimate - counts[month, product]) <= 0.0025 * month_line_count


def test_frequent_product_estimates_are_within_error_bounds(spark, data_dir):
    lines = fetch_sql_rows(
        data_dir, f"SELECT {MONTH}, product FROM {LINES} WHERE product IS NOT NULL"
    )
    assert_frequent_items(
        rows(queries.approx_frequent_products(spark, data_dir)), lines
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    baskets = [["common", *(f"{n}-{k}" for k in range(99))] for n in range(600)]
    orders = create_orders_df(
        spark, *(order("A", basket, [], {}) for basket in baskets)
    )
    lines = [("2024-01", product) for basket in baskets for product in basket]
    assert_frequent_items(rows(find_frequent_products(orders)), lines)
