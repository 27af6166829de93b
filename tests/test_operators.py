import pytest
from pyspark.errors import PythonException

from orderloom.functions.dates import parse_iso_date
from orderloom.operators import flatten
from orderloom.operators.dedup import deduplicate_order_lines
from orderloom.operators.nesting import merge_repeated_lines, nest_orders
from orderloom.operators.pricing import with_cost_rules, nullify_zero_costs
from orderloom.quality.validation import with_broken_rules
from tests.support import assert_records_equal, order, create_orders_df, rows


@pytest.fixture(scope="module")
def edge_orders(spark):
    return create_orders_df(
        spark,
        order("short", ["a", "b"], [1], {"a": 5, "b": 6}),
        order("long", ["a"], [1, 2], {"a": 5}),
        order("no key", ["zz"], [2], {"a": 5}),
        order("zero", ["a"], [0], {"a": 5}),
        order("null list", None, [1], {"a": 5}),
        order("empty", []),
        order("null map", ["a"], [1], None),
        order("repeat", ["a", "a"], [4, 1], {"a": 5}),
        order("null element", [None], [1], {"a": 5}),
        order("big", ["a"], [2], {"a": 2_000_000_000}),
    )


def test_order_lines_look_up_quantity_by_position_and_price_by_key(edge_orders):
    assert_records_equal(
        rows(
            flatten.order_lines(edge_orders),
            "order_id",
            "product",
            "quantity",
            "total_cost",
        ),
        [
            ("short", "a", 1, 5),
            ("short", "b", None, None),
            ("long", "a", 1, 5),
            ("no key", "zz", 2, None),
            ("zero", "a", 0, 0),
            ("null map", "a", 1, None),
            ("repeat", "a", 4, 20),
            ("repeat", "a", 1, 5),
            ("null element", None, 1, None),
            ("big", "a", 2, 4_000_000_000),
        ],
    )


def test_keep_empty_retains_orders_without_lines(edge_orders):
    lines = flatten.order_lines(edge_orders, keep_empty=True)
    assert rows(lines.filter("pos IS NULL"), "order_id") == [("empty",), ("null list",)]


def test_zipped_lines_include_unmatched_quantities(edge_orders):
    zipped = flatten.zipped_lines(edge_orders.filter("order_id = 'long'"))
    assert rows(zipped, "product", "quantity", "price") == [
        ("a", 1, 5),
        (None, 2, None),
    ]


def test_product_flag_is_null_when_membership_is_unknown(edge_orders):
    flags = dict(
        rows(
            flatten.with_product_flag(edge_orders, "a"), "order_id", "contains_product"
        )
    )
    cases = ("short", "no key", "empty", "null list", "null element")
    assert [flags[case] for case in cases] == [True, False, False, None, None]


@pytest.mark.parametrize("tile_rows", [2, 5, 100])
def test_map_key_value_cross_join_is_complete_for_any_tile_size(spark, tile_rows):
    prices = {"a": 1, "b": 1, "c": None, "d": 4, "e": 5}
    joined = flatten.cross_join_map_keys_values(
        create_orders_df(spark, order("A", [], [], prices)), tile_rows
    )
    expected = [(key, value) for key in prices for value in prices.values()]
    assert_records_equal(rows(joined, "product", "price"), expected)


def test_nullifies_zero_costs(edge_orders):
    lines = flatten.order_lines(edge_orders.filter("order_id IN ('zero', 'long')"))
    assert rows(nullify_zero_costs(lines), "total_cost") == [(5,), (None,)]


def test_deduplication_keeps_first_line_without_summing_quantities(edge_orders):
    lines = flatten.order_lines(edge_orders.filter("order_id = 'repeat'"))
    assert rows(deduplicate_order_lines(lines.union(lines)), "pos", "quantity") == [
        (0, 4)
    ]


def test_cost_rule_receives_python_ints_and_none(edge_orders):
    lines = flatten.order_lines(edge_orders.filter("order_id = 'short'"))
    actual = with_cost_rules(lines, {"seen": lambda *args: repr(args)}, "string")
    assert rows(actual, "seen") == [("(5, 1)",), ("(6, None)",)]


def test_cost_rule_raises_on_integer_overflow(edge_orders):
    lines = flatten.order_lines(edge_orders.filter("order_id = 'big'"))
    with pytest.raises(PythonException):
        with_cost_rules(
            lines, {"cost": lambda price, quantity: price * quantity}, "int"
        ).collect()


def test_merged_lines_keep_first_occurrence_order_and_sum_as_bigint(spark):
    int32_max = 2**31 - 1
    products = ["z", None, "a", "z", "m", "a", "q"]
    order_row = order(
        "A",
        products,
        [int32_max, 9, None, int32_max, 1, None],
        {"a": 1, "z": 2, "unused": 3},
    )
    merged = merge_repeated_lines(create_orders_df(spark, order_row)).first()
    assert merged.products == ["z", "a", "m", "q"]
    assert merged.quantities == [2 * int32_max, None, 1, None]
    assert merged.price_map == {"z": 2, "a": 1, "m": None, "q": None}


@pytest.mark.parametrize(
    "step", [flatten.order_lines, merge_repeated_lines, with_broken_rules]
)
def test_results_do_not_depend_on_ansi_mode(spark, edge_orders, step):
    ansi_rows = rows(step(edge_orders))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert rows(step(edge_orders)) == ansi_rows
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_nested_orders_match_declared_schema(spark):
    nested = nest_orders(
        spark.createDataFrame(
            [(1, 7, "2024-01-02")], ["order_id", "customer_id", "order_date"]
        ),
        spark.createDataFrame(
            [(1, 2, 10, 1.9), (1, 1, 9, 2.0), (2, 1, 9, 1.0)],
            ["order_id", "line_no", "product", "quantity"],
        ),
        spark.createDataFrame([(9, 50)], ["product", "price"]),
    )
    assert nested.dtypes == create_orders_df(spark).drop("received_at").dtypes
    assert tuple(nested.first()) == (
        *("1", "7", ["9", "10"], [2, 1]),
        *({"9": 50, "10": None}, "2024-01-02"),
    )


def test_parses_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-09\n",
        "0000-01-01",
        "٢٠٢٤-01-01",
    ]
    dates = spark.createDataFrame([(text,) for text in texts], ["text"])
    assert rows(dates.filter(parse_iso_date("text").isNotNull())) == [("2024-02-29",)]
