"""Test each corpus query on empty and edge-case tables, and against its reference SQL if any."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.llm import queries, sql
from tests.llm.texts import EDGE_CASE_ROWS, prose, with_conflicting_columns
from tests.support import assert_records_equal, records, run_sql

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(sql, name.upper())]
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    actual = QUERIES[name](spark, medium_dir).toArrow()
    expected = run_sql(medium_dir, getattr(sql, name.upper()))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_records_equal(records(actual), records(expected))


@pytest.mark.parametrize("filled", [True, False], ids=["odd", "empty"])
def test_queries_return_one_row_per_input_row(spark, odd_docs, tmp_path, filled):
    labels = [(None, 1, 1), (20, 1, 1), (20, 0, 0), (21, None, None), (-5, 1, 0)]
    items = [(None, prose(1)), (1, None), *[(2, prose(2))] * 2]
    tables = {
        "documents": odd_docs.select("doc_id", "text", "lang", "source"),
        "pages": odd_docs.selectExpr(
            "doc_id AS page_id", "source AS url", "text AS html"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).filter(str(filled)).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    def collect_keys(query):
        return records(query(spark, str(tmp_path)).toArrow().select([0]))

    with ThreadPoolExecutor(max_workers=5) as pool:
        for actual_keys in pool.map(collect_keys, QUERIES.values()):
            assert_records_equal(
                actual_keys, [row[:1] for row in EDGE_CASE_ROWS if filled]
            )
