import pytest

from orderloom.quality.repair import (
    PLACEHOLDER_PRICE,
    apply_order_repairs,
    with_standard_categories,
)
from orderloom.sources.csv_files import parse_signups
from orderloom.tables import read_orders
from tests.support import (
    create_catalog_df,
    order,
    create_orders_df,
    rows,
    create_order_files_df,
)


@pytest.mark.parametrize(
    ("written", "day", "repairs"),
    [
        (["2023-11-02"], "2023-11-02", []),
        (
            ["02/11/2023", "20231102", " 2023-11-2", "2023-11-02T09:30:00"],
            "2023-11-02",
            ["date_format"],
        ),
        (
            [None, "", "unknown", "2023", "2023-02-29", "1970-01-01", "31/12/2099"],
            "2024-01-01",
            ["date_from_arrival"],
        ),
    ],
)
def test_dates_are_normalized_or_fall_back_to_received_date(
    spark, written, day, repairs
):
    repaired = apply_order_repairs(
        create_orders_df(spark, *(order("A", ["P1"], day=text) for text in written))
    )
    assert rows(repaired, "order_date", "repairs") == [(day, repairs)] * len(written)


def test_normalized_product_ids_match_price_map_keys(spark):
    prices = {"p1": 9, "P1": 5, " P2": 6, "P3": 7, "P4": PLACEHOLDER_PRICE, "gift": 0}
    products = ["p1", "2", "P3 ", None, "P4", "gift"]
    repaired = apply_order_repairs(
        create_orders_df(spark, order("A", products, prices=prices))
    ).first()
    assert repaired.products == ["P1", "P2", "P3", None, "P4", "gift"]
    assert repaired.price_map == {"P1": 5, "P2": 6, "P3": 7, "P4": None, "gift": 0}
    assert repaired.repairs == ["product_spelling", "placeholder_price"]


def test_repair_preserves_row_count_and_is_idempotent(spark, small_dir):
    orders = read_orders(spark, small_dir)
    repaired_twice = apply_order_repairs(apply_order_repairs(orders))
    assert rows(repaired_twice.groupBy("repairs").count()) == [([], orders.count())]


def test_categories_are_standardized_to_most_frequent_spelling(spark):
    spellings = ["Tools", "tools ", "tools ", "TOOLS", "Toys", None]
    catalog = create_catalog_df(
        spark, *((f"P{n}", "name", text) for n, text in enumerate(spellings))
    )
    standardized = with_standard_categories(catalog)
    assert standardized.columns == catalog.columns
    assert [row[2] for row in rows(standardized)] == [*["tools "] * 4, "Toys", None]


def test_spreadsheet_ids_are_normalized_to_customer_ids(spark):
    uploads = create_order_files_df(
        spark, "id,name,location\n0070,a\n70.0,b\n000,c\n7.5,d\n,e"
    )
    customers = dict(rows(parse_signups(uploads), "shopper_name", "customer_id"))
    assert customers == {"a": "C70", "b": "C70", "c": "C0", "d": None, "e": None}
