"""Test queries against small edge-case datasets with manually calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from orderloom.registry import discover_queries
from tests.odd_shop import SCHEMAS, write_tables
from tests.support import NOON, assert_records_equal, order, records, make_revision

CATALOG = [
    ("a", "Awl", "Tools"),
    ("a", "Awl", "Wood"),
    ("b", "Ball", "Toys"),
    ("c", "Cog", "Tools"),
]
HEADER = "ProductID,ProductName,Category"
EXAMPLES = {}


def register_example(name, expected, orders=(), **tables):
    EXAMPLES[name] = expected, {
        "nested_orders": orders,
        "product_catalog": CATALOG,
        **tables,
    }


def sale(order_id, product_id, price, quantity=1, **kwargs):
    return order(order_id, [product_id], [quantity], {product_id: price}, **kwargs)


def noon_plus(**offset):
    return NOON + timedelta(**offset)


def files(*contents):
    return [
        (file_id, f"file{file_id}", NOON, content)
        for file_id, content in enumerate(contents)
    ]


register_example(
    "daily_category_sales",
    [
        ("Tools", date(2024, 1, 1), 1, 3, 30, 30),
        ("Tools", date(2024, 1, 7), 1, 1, 5, 35),
        ("Tools", date(2024, 1, 8), 0, 1, 0, 5),
    ],
    [
        order("A", ["a", "c"], [1, 2]),
        sale("B", "a", 5, day="2024-01-07"),
        sale(None, "a", None, day="2024-01-08"),
        sale("C", "a", 99, day="2024-1-8"),
    ],
)
register_example(
    "category_month_rollup",
    [
        ("category_month", "Tools", "2024-01", 2, 1, 1, 20),
        ("category_month", None, "2024-01", 1, 1, 1, 10),
        ("category_month", "Tools", None, 1, 0, 1, 0),
        ("category", "Tools", None, 3, 1, 2, 20),
        ("category", None, None, 1, 1, 1, 10),
        ("month", None, "2024-01", 3, 1, 1, 30),
        ("month", None, None, 1, 0, 1, 0),
        ("total", None, None, 4, 1, 2, 30),
    ],
    [
        order("A", ["a", "c", "x"]),
        sale(None, "a", None, customer="C2", day="2023-02-29"),
    ],
)
register_example(
    "category_yearly_growth",
    [("Tools", 47, 60, 0, 7, 40.0), ("Toys", 0, 9, 9, 0, 0.0)],
    [
        sale("A", "a", 10, 4, day="2023-12-31"),
        sale("B", "a", 15, 4),
        sale("C", "c", 7, day="2023-01-01"),
        sale("D", "c", 7, -1),
        sale("E", "b", 9),
        sale("F", "b", 9, day="2022-12-31"),
    ],
)
register_example(
    "location_category_sales",
    [("Ax", "Tools", 2, 1, 20), (None, "Toys", 2, 1, 10)],
    [
        order("A", ["a", "c"]),
        order("B", ["b"], customer=None),
        sale("C", "b", None, customer="C2"),
    ],
    shoppers=[
        ("C1", "Ann", "Bo"),
        ("C1", "Ann", "Ax"),
        ("C1", "Ann", None),
        (None, "Ed", "Cy"),
    ],
)
register_example(
    "order_value_bands",
    [(-250, 1, 0, 4, 2752), (750, 2, 1751, 3, 2752), (1000, 1, 1001, 1, 1001)],
    [sale(str(total), "a", total) for total in (0, 751, 1000, 1001, None)]
    + [sale(None, "a", 5)],
)
register_example(
    "flagged_basket_sales",
    [(True, "Tools", 1, 2, 20), (False, "Tools", 1, 1, 10), (False, None, 1, 1, 0)],
    [
        order("A", ["P003"]),
        order("A", ["a", "c"]),
        order("B", ["a", None]),
        order(None, ["b"]),
    ],
)
register_example(
    "order_category_mix",
    [("A", 2, "Tools", "Tools=20|Toys=20", 10), ("B", 0, None, "", 0)],
    [order("A", ["b", "a", "x"], [2, 1, 1]), order("A", ["c"]), order("B", [])],
)
register_example(
    "top_products_per_category",
    [("Toys", 1, "b", 1, 0), *((None, n + 1, f"x{n:02}", 1, 10) for n in range(10))],
    [order("A", [f"x{n:02}" for n in range(11)]), sale("B", "b", None)],
)
register_example(
    "product_abc_classes",
    [("a", 80, 1, 0.8, "A"), ("b", 15, 2, 0.95, "B"), ("c", 5, 3, 1.0, "C")],
    [
        sale("A", "a", 80),
        sale("A", "b", 15),
        sale("A", "c", 5),
        sale("A", "unlisted", 900),
    ],
)
register_example(
    "idle_products",
    [("b", "Toys", date(2024, 9, 30), 92), ("c", "Tools", None, None)],
    [
        order("A", ["a"], day="2024-10-01"),
        order("B", ["b"], day="2024-09-30"),
        order("C", ["b", "c"], day="2025-01-01"),
    ],
)
register_example(
    "product_price_periods",
    [
        ("a", date(2024, 1, 1), date(2024, 1, 5), 2, 5, None),
        ("a", date(2024, 1, 6), date(2024, 1, 6), 1, 7, 5),
        ("a", date(2024, 1, 9), date(2024, 1, 9), 1, 5, 7),
    ],
    [
        sale("A", "a", price, day=f"2024-01-0{day}")
        for day, price in [
            (1, 5),
            (5, 5),
            (5, 7),
            (6, 7),
            (6, 7),
            (6, 5),
            (8, None),
            (9, 5),
        ]
    ],
)
register_example(
    "product_repurchase",
    [("a", 2, 1, 3.5), ("b", 1, 0, None)],
    [order("A", ["a"], day=f"2024-01-0{day}") for day in (1, 1, 3, 8)]
    + [order("B", ["a", "b", "b"], customer="C2")],
)
register_example(
    "price_elasticity",
    [("Tools", 3, 2, -2.0), ("Toys", 2, 1, None)],
    [sale("A", "a", 1, 4), sale("B", "a", 2), sale("C", "c", 9), sale("D", "c", 0)]
    + [sale("E", "b", 3), sale("F", "b", 3, 5)],
)
register_example(
    "customer_spend_summary",
    [("C1", 4, 1, 2002, 500.5, 3, "Tools")],
    [
        sale("A", "a", 1000),
        sale("B", "b", 1001),
        sale("C", "x", 1),
        sale("D", "x", None),
    ]
    + [sale(None, "b", 5)],
)
register_example(
    "customer_running_spend",
    [
        ("C1", "A", NOON, 3, 1, 3, None),
        ("C1", "B", NOON, 0, 2, 3, 0),
        ("C1", "C", noon_plus(hours=12), 4, 3, 7, 1),
    ],
    [
        sale("B", "a", None),
        sale("A", "a", 1),
        sale("A", "a", 2, received=noon_plus(days=9)),
        sale("C", "a", 4, received=noon_plus(hours=12)),
    ],
)
register_example(
    "customer_rfm_scores",
    [
        ("C1", 0, 2, 20, 4, 4, 2),
        ("C2", 1, 1, 20, 2, 1, 2),
        ("C3", 1, 1, 30, 2, 1, 4),
        ("C4", 365, 1, 0, 1, 1, 1),
    ],
    [
        sale("A", "a", 10, day="2024-12-31"),
        sale("B", "a", 10),
        sale("C", "a", 20, customer="C2", day="2024-12-30"),
        sale("D", "a", 30, customer="C3", day="2024-12-30"),
        sale("E", "a", None, customer="C4"),
        sale("F", "a", 99, customer="C4", day="2025-01-01"),
    ],
)
register_example(
    "cohort_retention",
    [("2023-12", 0, 2, 2, 1.0), ("2023-12", 1, 1, 2, 0.5), ("2023-12", 13, 1, 2, 0.5)],
    [
        order("A", [], customer=customer, day=day)
        for customer, days in [
            ("C1", "2023-12-31 2024-01-01"),
            ("C2", "2023-12-01 2025-01-31"),
        ]
        for day in days.split()
    ],
)
register_example(
    "signup_conversion",
    [("2024-01", 4, 1, 1, 1 / 3)],
    [
        order("A", [], customer=customer, received=noon_plus(days=days))
        for customer, days in [("C1", 30), ("C2", 31), ("C3", -1)]
    ],
    shopper_files=files("id,name,location\n001,A,X\n2.0,B,X\n3,C,X\n4,D,X\nfive,E,X"),
)
register_example(
    "channel_monthly_sales",
    [
        ("loaded", "2024-01", 2, 1, 20),
        ("files", None, 2, 0, 0),
        ("feed", "2024-02", 1, 1, 0),
    ],
    [order("A", ["a"])] * 2,
    order_files=files("[{}, {}]", "[{}"),
    order_feed=[(1, NOON, '{"OrderDate": "2024-02-29", "CustomerID": 7}')] * 2,
)
register_example(
    "repeated_order_ids",
    [("A", 2, 1, 1, NOON, noon_plus(days=1)), ("B", 2, 2, 0, NOON, NOON)],
    [
        order("A", ["a"], prices={"a": 1, "b": 2}),
        order("A", ["a"], prices={"b": 2, "a": 1}, received=noon_plus(days=1)),
        order("B", [], customer=None),
        order("B", None, customer=None),
        order("C", []),
        *[order(None, [])] * 2,
    ],
)
register_example(
    "double_submitted_orders",
    [("A", "B", 600), ("B", "C", 0)],
    [
        order("A", ["a"]),
        sale("B", "a", 7, received=noon_plus(seconds=600)),
        order("C", ["a"], received=noon_plus(seconds=600, microseconds=1)),
        order("D", ["a"], [2]),
        order("E", ["a"], customer="C2"),
    ],
)
register_example(
    "dedup_loss_by_product",
    [("a", 4, 2, 30, 40), (None, 2, 1, 0, 0)],
    [
        order("A", ["a", "a"], [3, 1]),
        order("A", ["a"], [2]),
        order("B", ["a", None, None, "b"]),
    ],
)
register_example(
    "unmatched_products",
    [(" A ", 2, 20, "a"), ("x", 1, None, None)],
    [order("A", [" A ", " A ", "a", None]), sale("B", "x", None)],
)
register_example(
    "catalog_duplicate_inflation",
    [("a", 3, 2, 2, 30, 60), ("b", 2, 1, 0, 0, 0)],
    [order("A", ["a", "a", "c"], [1, 2, 1])],
    product_catalog=[*CATALOG, CATALOG[0], ("b", None, None), *[(None, "x", "y")] * 2],
)
register_example(
    "fill_missing_prices",
    [
        ("A", noon_plus(days=-1), 0, "a", 1, None, None, None),
        ("B", NOON, 0, "a", 3, 4, NOON, 12),
    ],
    [
        sale("A", "a", None, received=noon_plus(days=-1)),
        sale("B", "a", None, 3),
        *(sale("C", "a", price) for price in (0, 4, 6)),
        sale("D", "a", 1, received=noon_plus(microseconds=1)),
    ],
)
register_example(
    "price_outliers",
    [("A", "a", 2, 10, "low"), ("A", "a", 50, 10, "high")],
    [sale("A", "a", price) for price in (0, 2, 3, 10, 20, 49, 50)],
)
register_example(
    "catalog_file_differences",
    [
        ("b", "name", "Ball", "Bat", "Toys", "Toys"),
        ("c", "category", "Cog", "Cog", "Tools", None),
        ("d", "only_uploaded", None, "Die", None, "Toys"),
        ("e", "only_in_catalog", None, None, None, None),
    ],
    product_catalog=[*CATALOG, ("e", None, None)],
    product_files=files(f"{HEADER}\na,Awl,Tools\nb,Bat,Toys\nc,Cog\nd,Die,Toys"),
)
register_example(
    "arrival_delays",
    [(0, 3, 30, 1, 0.25), (1, 1, 10, 0, 0.0)],
    [order("A", ["a"], received=noon_plus(hours=hours)) for hours in (-12, 0, 11, 12)]
    + [order("B", ["a"], day=None)],
)
register_example(
    "order_revision_line_changes",
    [
        (2, "b", "A", "removed", 1, None, 10, None),
        (2, "c", "A", "added", None, None, None, 10),
        (3, "a", "A", "changed", 2, 2, 10, None),
    ],
    order_revisions=[
        make_revision(1, NOON, "A", ["a", "b"], [2, 1]),
        *[make_revision(2, NOON, "A", ["a", "a", "c"], [1, 1])] * 2,
        make_revision(3, NOON, "A", ["c", "a"], [None, 2], {"c": 10}),
    ],
)
register_example(
    "product_catalog_history",
    [
        ("a", 1, "Awl", "Tools", None, noon_plus(days=1)),
        ("a", 2, None, None, noon_plus(days=1), None),
        ("new", 1, "Nut", "Tools", NOON, None),
    ],
    product_catalog=CATALOG[:2],
    product_revisions=[
        (1, NOON, "a", "Axe", "Wood"),
        (2, NOON, "a", "Awl", "Tools"),
        (3, noon_plus(days=1), "a", None, None),
        (4, NOON, "new", "Nut", "Tools"),
    ],
)
register_example(
    "category_sales_as_of",
    [("Tools", None, 1, 1), ("Garden", None, 1, 2), (None, None, 2, 4)],
    [
        sale("A", "a", 1, received=noon_plus(microseconds=-1)),
        sale("B", "a", 2),
        sale("C", "a", 4, received=noon_plus(days=1)),
        sale("D", "x", None),
    ],
    product_revisions=[
        (1, NOON, "a", "Awl", "Wood"),
        (2, NOON, "a", "Awl", "Garden"),
        (3, noon_plus(days=1), "a", "Awl", None),
    ],
)
register_example(
    "basket_completion",
    [(f"alone{n}", "b", 0.5) for n in range(10)],
    [order(f"both{n}", ["a", "b", "c"]) for n in range(10)]
    + [order(f"alone{n}", ["a"]) for n in range(10)]
    + [order(f"other{n}", ["c"]) for n in range(11)],
)
register_example(
    "order_totals",
    [("A", 3, 1, 5, 2_999_999_997), ("B", 0, 0, None, None), (None, 2, 0, 2, 20)],
    [
        order("A", ["a", "b"], [3, 2, 50], {"a": 999_999_999}),
        sale("A", "a", 5, 0),
        order("B", None),
        *[order(None, ["a"])] * 2,
    ],
)
register_example(
    "flatten_map_keys_lookup",
    [(1, "7", "a", None, None), (1, "7", "a", 2, None), (1, "7", "b", 3, 3)],
    order_feed=[
        (1, NOON, '{"OrderID": 7, "PriceMap": {"a": null, "b": 3, "a": 2}}'),
        (2, NOON, '{"PriceMap": {"a": 1, "b": 2147483648}}'),
    ],
)
register_example(
    "json_layout_check",
    [
        (0, "empty", 0, 0),
        (1, "line_wise", 3, 0),
        (2, "multi_line", 3, 2),
        (3, "broken", 2, 1),
    ],
    order_files=files(" \t\r\n", "{}\r[]\r\n\n [{}] ", "[\n{}\n]", "{}\n[1]"),
)
register_example(
    "sales_report_custom_rule",
    [("Toys", 1105, 994, 1, 0), (None, 1999, 1999, 1, 1)],
    [
        sale("A", "b", 221, 5),
        sale("B", "x", 501, 4),
        sale("C", "x", -1, 5),
        sale("D", "x", None),
    ],
)
ORDER_JSON = (
    '{"OrderID": "A", "Products": ["a"], "Quantities": [1], "PriceMap": {"a": 300}}'
)
register_example(
    "sales_report_mixed_layouts",
    [("Tools", 4, 1200, 1)],
    order_files=files(
        f"[\n{ORDER_JSON}\n]", f"{ORDER_JSON}\nnot json\r\n[{ORDER_JSON}]"
    ),
    order_feed=[(1, NOON, ORDER_JSON), (2, NOON, None), (3, NOON, "]")],
    product_files=files(f"{HEADER}\na,Awl,Tools"),
)
register_example(
    "consolidate_order_channels",
    [
        ("A", "file", NOON, None, None, 1, 300, 5),
        ("B", "loaded", NOON, "C1", None, 0, None, 2),
    ],
    [
        sale("A", "a", 299),
        sale("A", "a", 900, received=noon_plus(seconds=-1)),
        order("B", None, day=None),
        order("B", [], customer=None),
        order(None, ["a"]),
    ],
    order_files=files(ORDER_JSON, ORDER_JSON[:-1]),
    order_feed=[(1, NOON, ORDER_JSON)] * 2,
)
register_example(
    "scan_json_lines_inferred",
    [
        (1, 0, "Id", None, "string", "-0", None, None, None),
        (1, 0, "Tip", None, "double", None, None, 1.0, None),
        (1, 0, "Box", None, "string", '{"a":  [1.50]}', None, None, None),
        (1, 1, "Id", None, "string", 'é"', None, None, None),
        (1, 1, "Rows[].Cells[]", 1, "bigint", None, 7, None, None),
        (1, 1, "Rows[].Ok", 1, "boolean", None, None, None, False),
        (2, 0, "Tip", None, "double", None, None, 9223372036854775808.0, None),
        (2, 0, "Box", None, "string", "true", None, None, None),
        *[(3, 0, "_corrupt_record", None, "string", "[{}, 1]", None, None, None)] * 2,
    ],
    order_feed=[
        (
            1,
            NOON,
            '[{"Id": -0, "Tip": 1, "Tip": "x", "Box": {"a":  [1.50]}},'
            ' {"Id": "\\u00e9\\"", "Rows": [{"Cells": [null, 7]}, {"Ok": false}], "None": null}]',
        ),
        (2, NOON, '{"Tip": 9223372036854775808, "Box": true, "Empty": []}'),
        *[(3, NOON, "[{}, 1]")] * 2,
        (4, NOON, " "),
        (5, NOON, None),
    ],
)


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    def run_query(name, tmp_dir):
        data_dir = write_tables(tmp_dir, dict.fromkeys(SCHEMAS, ()) | EXAMPLES[name][1])
        return records(discover_queries()[name](spark, data_dir).toArrow())

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    names = [test.callspec.params["name"] for test in selected_tests]
    executor = ThreadPoolExecutor(max_workers=6)
    yield {
        name: executor.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_records_equal(results[name].result(), EXAMPLES[name][0])
