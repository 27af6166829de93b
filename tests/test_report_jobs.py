"""Tests for the load job and both sales reports, run end to end from raw input files."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from orderloom.cli import main
from orderloom.operators.pricing import make_cost_udf
from orderloom.plans.load import LoadedInputs
from orderloom.plans.queries import load_and_describe_inputs
from orderloom.plans.sales_report import DeduplicatedSalesReport, SalesReport
from orderloom.schemas import ORDER_JSON_SCHEMA
from orderloom.sources.export import LAYOUTS
from orderloom.tables import read_catalog, read_orders, read_table
from tests import plain_json
from tests.support import (
    assert_records_equal,
    create_catalog_df,
    order,
    create_orders_df,
    rows,
)

# Sample data: three orders, with fields in ORDER_JSON_SCHEMA order, and their product catalog.
SAMPLE_ORDERS = [
    (
        "O001",
        "C001",
        ["P001", "P002", "P003"],
        [2, 1, 3],
        {"P001": 500, "P002": 300, "P003": 1500},
        "2025-01-01",
    ),
    (
        "O002",
        "C002",
        ["P002", "P004"],
        [1, 2],
        {"P002": 300, "P004": 700},
        "2025-01-02",
    ),
    ("O003", "C001", ["P003"], [1], {"P003": 1500}, "2025-01-03"),
]
SAMPLE_CATALOG = """ProductID,ProductName,Category
P001,Laptop,Electronics
P002,Smartphone,Electronics
P003,Desk,Office Supplies
P004,Chair,Office Supplies"""


@pytest.fixture(scope="module")
def sample_paths(tmp_path_factory):
    folder = tmp_path_factory.mktemp("sample")
    records = [
        dict(zip(ORDER_JSON_SCHEMA.names, values, strict=True))
        for values in SAMPLE_ORDERS
    ]
    (folder / "indented.json").write_text(json.dumps(records[:1], indent=2))
    (folder / "one_line.json").write_text(json.dumps(records[1:]))
    (folder / "catalog.csv").write_text(SAMPLE_CATALOG)
    return f"{folder}/*.json", f"{folder}/catalog.csv"


@pytest.mark.parametrize("kind", [SalesReport, DeduplicatedSalesReport])
def test_both_reports_match_on_clean_input(spark, sample_paths, kind):
    report = kind.from_files(spark, *sample_paths)
    assert rows(report.detail()) == [
        ("O001", "C001", "Desk", "Office Supplies", 3, 1500, 4500, 5800),
        ("O001", "C001", "Laptop", "Electronics", 2, 500, 1000, 5800),
        ("O001", "C001", "Smartphone", "Electronics", 1, 300, 300, 5800),
        ("O002", "C002", "Chair", "Office Supplies", 2, 700, 1400, 1700),
        ("O002", "C002", "Smartphone", "Electronics", 1, 300, 300, 1700),
        ("O003", "C001", "Desk", "Office Supplies", 1, 1500, 1500, 1500),
    ]
    assert rows(report.high_value_orders()) == [
        ("O001", 5800),
        ("O002", 1700),
        ("O003", 1500),
    ]
    assert rows(report.category_totals()) == [
        ("Electronics", 1600),
        ("Office Supplies", 7400),
    ]
    assert report.zipped_lines().count() == report.price_list().count() == 6
    flags = rows(
        report.order_flags(), "contains_product", "product_keys", "product_prices"
    )
    assert flags == [
        (False, ["P002", "P004"], [300, 700]),
        (True, ["P001", "P002", "P003"], [500, 300, 1500]),
        (True, ["P003"], [1500]),
    ]


def test_reports_differ_on_duplicate_products_and_zero_quantities(spark):
    orders = create_orders_df(
        spark, order("A", ["a", "a"], [1, 4]), order("B", ["free"], [0])
    )
    catalog = create_catalog_df(
        spark, ("a", "Awl", "Tools"), ("free", "Leaflet", "Gifts")
    )
    assert rows(SalesReport(orders, catalog).category_totals()) == [
        ("Gifts", 0),
        ("Tools", 50),
    ]
    dedup_report = DeduplicatedSalesReport(orders, catalog)
    assert rows(dedup_report.category_totals()) == [("Gifts", None), ("Tools", 10)]


def test_order_totals_apply_threshold_and_include_duplicate_catalog_matches(spark):
    orders = create_orders_df(
        spark,
        order("at", ["unlisted"], [10]),
        order("above", ["unlisted"], [11]),
        order("doubled", ["twice"], [6]),
        order(None, ["unlisted"], [50]),
    )
    catalog = create_catalog_df(
        spark, ("twice", "x", "A"), ("twice", "y", "B"), (None, "z", "C")
    )
    report = SalesReport(orders, catalog, threshold=100)
    assert rows(report.detail(), "order_id", "category", "order_total") == [
        ("above", None, 110),
        ("at", None, None),
        ("doubled", "A", 120),
        ("doubled", "B", 120),
        (None, None, None),
    ]
    assert rows(report.high_value_orders()) == [
        ("above", 110),
        ("doubled", 120),
        (None, 500),
    ]


@pytest.mark.parametrize(
    "flattening",
    [
        "SELECT order_id, explode(price_map) AS (product, price) FROM orders",
        "SELECT order_id, inline(map_entries(price_map)) FROM orders",
        "SELECT order_id, p, price_map[p] FROM order_flags LATERAL VIEW explode(product_keys) AS p",
        "SELECT order_id, product, price FROM lines",
    ],
)
def test_flattened_sql_views_match_price_list(spark, sample_paths, flattening):
    report = SalesReport.from_files(spark, *sample_paths)
    report.create_views()
    assert rows(spark.sql(flattening)) == rows(
        report.price_list(), "order_id", "product", "price"
    )


def test_cost_udf_is_callable_from_sql(spark, sample_paths):
    SalesReport.from_files(spark, *sample_paths).create_views()
    spark.udf.register(
        "third_free", make_cost_udf(lambda price, qty: price * (qty - qty // 3))
    )
    assert rows(spark.sql("SELECT sum(third_free(price, quantity)) FROM lines")) == [
        (7500,)
    ]


def test_load_job_matches_spark_schema_inference(spark, sample_paths):
    orders_path, products_path = sample_paths
    inputs = LoadedInputs(spark, orders_path, products_path, map_fields=())
    for actual_df, expected_df in (
        (inputs.orders(), spark.read.json(orders_path, multiLine=True)),
        (
            inputs.products(),
            spark.read.options(header=True, inferSchema=True).csv(products_path),
        ),
    ):
        assert actual_df.drop("file_id", "_more_fields").dtypes == expected_df.dtypes
        assert rows(actual_df, *expected_df.columns) == rows(expected_df)


def test_load_job_infers_schema_from_all_json_lines(spark, sample_paths, tmp_path):
    (tmp_path / "log.json").write_text(
        '{"Tip": 1}\n[{"Tip": 2.5}, {"PriceMap": {"a": 3}}]\n'
    )
    orders = LoadedInputs(spark, str(tmp_path), sample_paths[1]).orders()
    assert_records_equal(
        rows(orders, "PriceMap", "Tip"), [(None, 1.0), (None, 2.5), ({"a": 3}, None)]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_report_from_export_matches_report_from_source_table(
    spark, odd_dir, tmp_path, layout
):
    orders, products, output = (
        f"{tmp_path}/{name}" for name in ("orders", "products", "output")
    )
    source_arg = f"--order-table={odd_dir}/nested_orders.parquet"
    main(["export", source_arg, f"--layout={layout}", f"--folder={orders}"])
    # Replace empty strings because CSV cannot distinguish them from nulls.
    catalog = read_catalog(spark, odd_dir).replace("", "blank")
    catalog.toDF("ProductID", "ProductName", "Category").write.csv(
        products,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    main(
        ["report", f"--orders={orders}", f"--products={products}", f"--output={output}"]
    )
    expected_df = SalesReport(read_orders(spark, odd_dir), catalog).category_totals()
    assert rows(spark.read.parquet(f"{output}/category_totals")) == rows(expected_df)
    assert spark.read.parquet(f"{output}/rejected").isEmpty()


def test_report_lists_malformed_input_as_rejected(spark, sample_paths, tmp_path):
    # Synthetic malformed JSON files.
    (tmp_path / "log.json").write_text('{"OrderID": "A"}\n{"Order\n\n')
    (tmp_path / "cut.json").write_text('[\n{"OrderID": "B",')

    def get_rejected_rows(whole_files):
        report = SalesReport.from_files(
            spark, str(tmp_path), sample_paths[1], whole_files
        )
        return rows(
            report.stored().rejected(), "file_name", "rejected_text", "whole_file"
        )

    assert get_rejected_rows(False) == [
        ("cut.json", "[", True),
        ("cut.json", '{"OrderID": "B",', True),
        ("log.json", '{"Order', False),
    ]
    assert [
        (file_name, whole_file) for file_name, _, whole_file in get_rejected_rows(True)
    ] == [
        ("cut.json", True),
        ("log.json", True),
    ]


@pytest.mark.parametrize("kind", [SalesReport, DeduplicatedSalesReport])
def test_custom_cost_rule_applies_to_all_totals(spark, plan_of, kind):
    orders = create_orders_df(
        spark, order("A", ["a", "b"], [2, None]), order("B", ["a"], [1])
    )
    default_report = kind(
        orders, create_catalog_df(spark, ("a", "Awl", "Tools")), threshold=15
    )
    assert "Python" not in plan_of(default_report.stored().detail())

    def charge_half_or_flat_fee(price, quantity):
        return 7.5 if quantity is None else price * quantity / 2

    report = replace(
        default_report, cost_rule=charge_half_or_flat_fee, cost_type="double"
    )
    assert_records_equal(
        rows(report.detail(), "order_id", "category", "total_cost", "order_total"),
        [("A", "Tools", 10.0, 17.5), ("A", None, 7.5, 17.5), ("B", "Tools", 5.0, None)],
    )
    assert rows(report.high_value_orders()) == [("A", 17.5)]
    assert rows(report.category_totals()) == [("Tools", 15.0), (None, 7.5)]


def test_cli_accepts_cost_rule_import_path(spark, sample_paths, tmp_path):
    input_args = ["--orders", sample_paths[0], "--products", sample_paths[1]]
    main(["report", *input_args, "--cost-rule=operator:add", f"--output={tmp_path}"])
    totals = rows(spark.read.parquet(f"{tmp_path}/category_totals"))
    assert totals == [("Electronics", 1104), ("Office Supplies", 3706)]


def test_load_job_profiles_edge_case_files(spark, odd_dir):
    bodies = [row.body for row in read_table(spark, odd_dir, "order_files").collect()]
    order_count = sum(len(plain_json.parse_objects(body) or []) for body in bodies)
    order_fields = [
        ("orders", path, data_type, order_count, non_null_count)
        for path, data_type, non_null_count, _ in plain_json.profile_field_paths(bodies)
        if path.isalpha()
    ]
    product_fields = [
        ("products", name, "string", 6, non_null_count)
        for name, non_null_count in (
            ("ProductID", 5),
            ("ProductName", 5),
            ("Category", 4),
        )
    ]
    assert_records_equal(
        rows(load_and_describe_inputs(spark, odd_dir)), order_fields + product_fields
    )


def test_duplicate_json_key_is_counted_once_per_record(spark, sample_paths, tmp_path):
    (tmp_path / "twice.json").write_text('[{"Tip": 1, "Tip": 2}, {}]')
    profile_df = LoadedInputs(spark, str(tmp_path), sample_paths[1]).description()
    assert rows(profile_df.filter("input_name = 'orders'")) == [
        ("orders", "Tip", "bigint", 2, 1)
    ]


def test_cli_writes_report_and_refuses_to_overwrite(spark, sample_paths, tmp_path):
    input_args = ["--orders", sample_paths[0], "--products", sample_paths[1]]
    command = ["report", *input_args, "--threshold", "5000", "--output", str(tmp_path)]
    main(command)
    assert len(list(tmp_path.iterdir())) == 7
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(command)
    assert rows(spark.read.parquet(f"{tmp_path}/high_value_orders")) == [("O001", 5800)]


def test_cli_prints_results(spark, sample_paths, odd_dir, capsys):
    main(["list"])
    input_args = ["--orders", sample_paths[0], "--products", sample_paths[1]]
    main(["load", *input_args])
    main(["sql", "SELECT -max(order_total) FROM high_value_orders", *input_args])
    main(["query", "flow_category", "--data-dir", odd_dir])
    stdout = capsys.readouterr().out
    for expected_text in (
        "cohort_retention",
        "PriceMap.P004",
        "|-5800",
        "category_total",
    ):
        assert expected_text in stdout
