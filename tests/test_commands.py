"""Test the table maintenance jobs as a scheduler runs them: through the CLI, including reruns."""

import json

import pytest

from orderloom.cli import main
from orderloom.operators.flatten import order_lines
from orderloom.sources.export import read_orders_json
from orderloom.streaming.sql import STREAM_CATEGORY_TOTALS, STREAM_HIGH_VALUE_ORDERS
from orderloom.tables import read_orders, read_table, table_path
from orderloom.warehouse import sql
from orderloom.warehouse.monthly_lines import MonthlyLineTable
from tests.support import assert_records_equal, records, rows, run_sql, fetch_sql_rows


@pytest.fixture
def run(spark, odd_dir, tmp_path, tmp_path_factory):
    """Return a function that runs a command on the named edge-case tables and reads its output.

    All calls within a test share one job directory.
    """

    def run_command(*args, **tables):
        output_dir = tmp_path_factory.mktemp("output")
        options = [
            f"--{option.replace('_', '-')}={table_path(odd_dir, name)}"
            for option, name in tables.items()
        ]
        main([*args, *options, f"--folder={tmp_path}/job", f"--output={output_dir}"])
        return {
            path.name: spark.read.parquet(str(path)) for path in output_dir.iterdir()
        }

    return run_command


@pytest.mark.parametrize(
    ("command", "tables", "delivered", "statement"),
    [
        (
            "ingest --whole-files",
            {"orders": "order_files"},
            "status",
            sql.INCREMENTAL_FILE_LOAD,
        ),
        (
            "merge-orders",
            {"order_table": "nested_orders", "revision_table": "order_revisions"},
            "orders",
            f"SELECT order_id, order_date, revision_id FROM ({sql.UPSERT_ORDER_REVISIONS})",
        ),
        (
            "merge-catalog",
            {"catalog_table": "product_catalog", "revision_table": "product_revisions"},
            "catalog",
            sql.UPSERT_PRODUCT_CATALOG,
        ),
        (
            "restate",
            {
                "order_table": "nested_orders",
                "catalog_table": "product_catalog",
                "revision_table": "order_revisions",
            },
            "category_totals",
            sql.RESTATE_CATEGORY_TOTALS,
        ),
    ],
    ids=["ingest", "merge-orders", "merge-catalog", "restate"],
)
def test_command_is_idempotent(run, odd_dir, command, tables, delivered, statement):
    expected = run_sql(odd_dir, statement)
    for _ in range(2):
        output_df = run(*command.split(), **tables)[delivered]
        assert_records_equal(rows(output_df, *expected.schema.names), records(expected))


def test_lines_are_appended_once_per_load_id(spark, run, odd_dir, tmp_path):
    for load_id in ("monday", "monday", "tuesday"):
        run("append-lines", "--load-id", load_id, order_table="nested_orders")
    [(line_count,)] = fetch_sql_rows(
        odd_dir, "SELECT sum(len(products)) FROM nested_orders"
    )
    assert MonthlyLineTable(spark, f"{tmp_path}/job").read().count() == 2 * line_count


def test_validation_after_repair_finds_no_bad_date(spark, run, odd_dir, tmp_path):
    counts = dict(
        rows(run("validate", "--repair", order_table="nested_orders")["statuses"])
    )
    assert counts["clean"] + counts["quarantine"] == read_orders(spark, odd_dir).count()
    validated_df = spark.read.parquet(f"{tmp_path}/job")
    assert validated_df.filter("array_contains(broken_rules, 'bad_date')").isEmpty()


def test_screen_feed_reports_quarantined_line_counts(spark, run, tmp_path):
    counts = dict(rows(run("screen-feed", feed_table="order_feed")["verdicts"]))
    rejected_count = sum(counts.values()) - counts["ok"]
    assert (
        spark.read.parquet(f"{tmp_path}/job/quarantine").count() == rejected_count > 0
    )


def test_export_includes_all_orders(spark, run, odd_dir, tmp_path):
    run("export", "--layout", "multi_line", order_table="nested_orders")
    exported_df = read_orders_json(spark, f"{tmp_path}/job", "multi_line")
    assert rows(exported_df, "order_id") == rows(
        read_orders(spark, odd_dir), "order_id"
    )


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        ("category-totals", "nested_orders", STREAM_CATEGORY_TOTALS),
        ("high-value-orders", "order_feed", STREAM_HIGH_VALUE_ORDERS),
    ],
    ids=["category-totals", "high-value-orders"],
)
def test_scheduled_stream_resumes(
    spark, run, odd_dir, tmp_path, job, source, statement
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    command = ("stream", job, f"--inbox={inbox}")
    assert run(*command, catalog_table="product_catalog") == {}
    for date_filter in ("received_at >= '2024-06-01'", "received_at < '2024-06-01'"):
        read_table(spark, odd_dir, source).filter(date_filter).write.parquet(
            str(inbox), mode="append"
        )
        [output_df] = run(*command, catalog_table="product_catalog").values()
    assert_records_equal(rows(output_df), fetch_sql_rows(odd_dir, statement))


def test_stream_reports_missing_catalog_option(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("stream", "priced-lines", f"--inbox={tmp_path}")
    assert "needs --catalog-table" in capsys.readouterr().err


def test_ingest_replaces_orders_from_overwritten_file(run, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for files in ({"a": "old", "b": "kept"}, {"a": "new"}):
        for name, order_id in files.items():
            (inbox / f"{name}.json").write_text(json.dumps({"OrderID": order_id}))
        outputs = run("ingest", f"--orders={inbox}")
    assert rows(outputs["orders"], "order_id") == [("kept",), ("new",)]
    assert rows(outputs["status"], "upload_count") == [(1,), (2,)]


def test_ingest_distinguishes_directories_and_reads_json_lines(run, tmp_path):
    # The second file contains a deliberately malformed line.
    for day, text in (
        ("day1", '{\n"OrderID": "A"}'),
        ("day2", '{"OrderID": "B"}\n{"Or\n[{}]'),
    ):
        (tmp_path / "inbox" / day).mkdir(parents=True)
        (tmp_path / "inbox" / day / "orders.json").write_text(text)
        outputs = run("ingest", f"--orders={tmp_path}/inbox/*/orders.json")
    assert rows(outputs["orders"], "file_name", "order_id") == [
        ("day1/orders.json", "A"),
        ("day2/orders.json", "B"),
        ("day2/orders.json", None),
    ]


def test_consolidate_is_idempotent(run, odd_dir):
    expected = run_sql(odd_dir, sql.CONSOLIDATE_ORDER_CHANNELS)
    first_run, second_run = (
        run("consolidate", f"--data-dir={odd_dir}") for _ in range(2)
    )
    assert_records_equal(
        rows(second_run["orders"], *expected.schema.names), records(expected)
    )
    assert rows(first_run["set_aside"]) == rows(second_run["set_aside"])
    assert rows(second_run["set_aside"].select("channel", "reason").distinct()) == [
        ("feed", "no_order_id"),
        ("feed", "unreadable"),
        ("file", "no_order_id"),
        ("file", "unreadable"),
        ("loaded", "no_order_id"),
    ]
    line_count = order_lines(second_run["orders"]).count()
    assert line_count == sum(expected["line_count"].to_pylist())
