import csv
import io
import random

from orderloom.sources.csv_files import (
    parse_products,
    read_csv_uploads,
    read_products,
    detect_type_drift,
    parse_typed_records,
)
from tests.odd_shop import EDGE_CASE_PRODUCT_FILES, EDGE_CASE_SHOPPER_FILES
from tests.support import assert_records_equal, rows, create_order_files_df


def test_python_csv_writer_output_round_trips(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('ab ,"\\é0\r\n', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        body = io.StringIO()
        header = ["ProductID", "ProductName", "Category"]
        csv.writer(body, quoting=quoting).writerows([header, *records])
        parsed_df = parse_products(create_order_files_df(spark, body.getvalue())).drop(
            "file_id"
        )
        assert_records_equal(
            rows(parsed_df), [[field or None for field in record] for record in records]
        )


def test_raw_files_and_uploads_produce_same_catalog(spark, tmp_path):
    for file_id, body in enumerate(EDGE_CASE_PRODUCT_FILES):
        (tmp_path / f"{file_id}.csv").write_bytes(body.encode())
    uploaded_df = parse_products(
        create_order_files_df(spark, *EDGE_CASE_PRODUCT_FILES)
    ).drop("file_id")
    assert rows(read_products(spark, str(tmp_path))) == rows(uploaded_df)
    assert ("007", "Pen", None) in rows(uploaded_df)


def test_resolves_columns_by_header_name(spark):
    uploads_df = create_order_files_df(spark, "Category,ProductID\nTools,P1")
    assert rows(parse_products(uploads_df)) == [(0, "P1", None, "Tools")]


def test_infers_narrowest_type_per_file(spark):
    drift_df = detect_type_drift(
        create_order_files_df(spark, *EDGE_CASE_SHOPPER_FILES)
    ).filter("column_name = 'id'")
    assert rows(drift_df, "file_id", "record_count", "file_type", "overall_type") == [
        (0, 2, "int", "double"),
        (1, 2, "bigint", "double"),
        (2, 2, "double", "double"),
        (3, 0, "string", "double"),
    ]


def test_casts_records_to_merged_schema(spark):
    uploads_df = create_order_files_df(
        spark, "id,name,zip\n001,Ann,\n", "id,name,zip\n4294967296,7,1.5"
    )
    typed_df = parse_typed_records(uploads_df).drop("_more_fields")
    assert typed_df.dtypes == [("id", "bigint"), ("name", "string"), ("zip", "double")]
    assert rows(typed_df) == [(1, "Ann", None), (4294967296, "7", 1.5)]


def test_stores_columns_beyond_typed_field_limit_in_map(spark):
    typed_df = parse_typed_records(
        create_order_files_df(spark, "a,b,c\n1,2,\n3,,x"), typed_fields=1
    )
    assert rows(typed_df) == [(1, {"b": "2", "c": None}), (3, {"b": None, "c": "x"})]


def test_preserves_newlines_in_quoted_fields(spark, tmp_path):
    body = 'ProductID,ProductName,Category\nP1,"Desk,\n\noak",Office\nP2,24" screen,Office\n'
    (tmp_path / "a.csv").write_text(body)
    expected = [("P1", "Desk,\n\noak", "Office"), ("P2", '24" screen', "Office")]
    assert rows(read_products(spark, str(tmp_path))) == expected
    assert (
        rows(parse_products(read_csv_uploads(spark, str(tmp_path))).drop("file_id"))
        == expected
    )


def test_line_by_line_profiling_matches_whole_file_profiling(spark, tmp_path):
    for file_id, body in enumerate(EDGE_CASE_SHOPPER_FILES):
        (tmp_path / f"{file_id}.csv").write_bytes(body.encode())
    chunks_df = read_csv_uploads(spark, str(tmp_path))
    assert chunks_df.count() == 13
    expected_df = detect_type_drift(
        create_order_files_df(spark, *EDGE_CASE_SHOPPER_FILES)
    )
    assert rows(detect_type_drift(chunks_df).drop("file_id")) == rows(
        expected_df.drop("file_id")
    )
