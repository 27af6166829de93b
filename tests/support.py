"""Helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from orderloom.schemas import SHOP_TABLE_SCHEMAS
from orderloom.workspace import create_marker

NOON = datetime(2024, 1, 1, 12)


def order(
    order_id,
    products,
    quantities=...,
    prices=...,
    customer="C1",
    day="2024-01-01",
    received=NOON,
):
    """Build a ``nested_orders`` row, defaulting to one unit of each product at a price of 10."""
    if quantities is ...:
        quantities = [1] * len(products or [])
    if prices is ...:
        prices = {product: 10 for product in products or [] if product is not None}
    return order_id, customer, products, quantities, prices, day, received


def make_revision(revision_id, revised_at, *args, **kwargs):
    """Build an ``order_revisions`` row."""
    return revision_id, revised_at, *order(*args, **kwargs)[:-1]


def table(spark, name, rows):
    return spark.createDataFrame(rows, SHOP_TABLE_SCHEMAS[name])


def create_orders_df(spark, *rows):
    return table(spark, "nested_orders", list(rows))


def create_catalog_df(spark, *rows):
    return table(spark, "product_catalog", list(rows))


def create_order_files_df(spark, *bodies):
    files = [
        (file_id, f"file{file_id}", NOON, body) for file_id, body in enumerate(bodies)
    ]
    return table(spark, "order_files", files)


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_records((df.select(*columns) if columns else df).collect())


def sort_records(records):
    """Return records as tuples, sorted by their non-float values."""
    return sorted(
        map(tuple, records), key=lambda r: [repr(v) for v in r if type(v) is not float]
    )


def assert_records_equal(actual, expected):
    """Assert that records match in any order, with a relative tolerance of 1e-9 for floats."""
    actual = sort_records(actual)
    expected = sort_records(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if type(v) is float else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)
    assert len(actual) == len(expected)


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def records(arrow_table):
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def fetch_sql_rows(data_dir, sql):
    return records(run_sql(data_dir, sql))


@contextmanager
def stopped_at_commit(after=False):
    """Inject a failure at commit time and assert that the block raises it.

    The data is already written when the failure occurs: just before the commit marker is
    created, or just after it if ``after`` is true.
    """

    def fail_commit(spark, marker_path):
        if after:
            create_marker(spark, marker_path)
        raise RuntimeError("stopped for the test")

    with patch("orderloom.warehouse.commits.create_marker", fail_commit):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
