import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.cli import main
from orderloom.quality.validation import (
    validate_and_write_feed,
    validate_and_write_orders,
)
from orderloom.tables import read_catalog, read_orders, read_table
from orderloom.warehouse import commits
from orderloom.warehouse.file_load import OrderFileTable
from orderloom.warehouse.monthly_lines import MonthlyLineTable
from orderloom.warehouse.order_revisions import CategoryLedger, OrderTable
from orderloom.warehouse.product_revisions import CatalogTable
from orderloom.warehouse.sql import RESTATE_CATEGORY_TOTALS, UPSERT_PRODUCT_CATALOG
from orderloom.warehouse.store import KeyedTable
from orderloom.workspace import list_names
from tests.support import (
    NOON,
    assert_records_equal,
    create_catalog_df,
    order,
    create_orders_df,
    make_revision,
    rows,
    fetch_sql_rows,
    stopped_at_commit,
    table,
)

ONE_HOUR_LATER = NOON + timedelta(hours=1)


def test_upserts_replace_and_delete_rows_and_survive_compaction(spark, tmp_path):
    def create_df(*records):
        return spark.createDataFrame(list(records), "key string, value int")

    target = KeyedTable(
        spark, str(tmp_path), ["key"], present=F.col("value") > 0, most_changes=3
    )
    with pytest.raises(FileNotFoundError):
        target.read()
    target.replace(
        create_df(("a", 1), ("a", 2), ("b", 1), ("b", 1), (None, 1), ("gone", 1))
    )
    initial_df = target.read()
    target.upsert(create_df(("a", 3), (None, 2), ("gone", 0)))
    target.upsert(create_df(("a", 4)))
    expected = [("a", 4), ("b", 1), ("b", 1), (None, 2)]
    assert rows(target.read()) == expected
    target.upsert(create_df())
    target.compact()
    assert rows(target.read()) == expected
    assert all("snapshot" in folder for folder in target.live_folders())
    assert initial_df.count() == 6


@pytest.mark.parametrize("competing", [False, True])
def test_random_upserts_match_reference_dict(spark, tmp_path, competing):
    rng, expected = random.Random(4), {}
    precedence = [F.desc("version")] if competing else []
    target = KeyedTable(
        spark, str(tmp_path), ["key"], precedence, F.col("value") > 0, 3, 2
    )
    for batch_size in (200, 5, 3, 4, 40, 2, 2, 2, 30):
        keys = rng.sample(range(220), batch_size)
        batch = [(key, rng.randrange(3), rng.randrange(4)) for key in keys]
        target.upsert(
            spark.createDataFrame(batch, "key int, version int, value int").coalesce(1)
        )
        for row in batch:
            if not competing or row[1] >= expected.get(row[0], row)[1]:
                expected[row[0]] = row
        assert_records_equal(
            rows(target.read()), [row for row in expected.values() if row[2] > 0]
        )
        assert sum("changes" in folder for folder in target.live_folders()) <= 2


def test_only_heavily_updated_partition_is_rewritten(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["id"], partitions=4, most_changes=2)
    target.replace(spark.range(4000))
    snapshot_folders = set(target.live_folders())
    for key in range(4):
        target.upsert(spark.range(key, key + 1))
    assert snapshot_folders < set(target.live_folders())
    target.upsert(spark.range(2000).filter(F.pmod(F.xxhash64("id"), 4) == 1))
    [rewritten_folder] = snapshot_folders - set(target.live_folders())
    assert rewritten_folder.endswith("table_part=1-initial")
    assert target.read().count() == 4000


def test_read_scans_snapshot_once(spark, small_dir, tmp_path, plan_of):
    target = OrderTable(spark, str(tmp_path))
    target.create(read_orders(spark, small_dir))
    target.merge(table(spark, "order_revisions", [make_revision(1, NOON, "A", [])]))
    scans = [node for node in plan_of(target.read()).splitlines() if "FileScan" in node]
    assert sum("(8 paths)" in scan for scan in scans) == 1
    assert all("(8 paths)" in scan or "(1 paths)" in scan for scan in scans)


def test_commit_does_not_list_entire_commit_log(spark, tmp_path, monkeypatch):
    log = commits.CommitLog(spark, str(tmp_path))
    for commit_number in range(103):
        with log.commit(str(commit_number)):
            pass
    listed_names = []

    def list_names_spy(*args):
        listed_names.extend(names := list_names(*args))
        return names

    monkeypatch.setattr(commits, "list_names", list_names_spy)
    assert log.has("7") and not log.has("103")
    with log.commit("103") as commit:
        assert commit.number == 103
    assert len(listed_names) < 12


def test_table_remains_usable_after_expired_paths_are_removed(spark, tmp_path):
    target = KeyedTable(spark, f"{tmp_path}/full", ["id"], partitions=1)
    for batch_id in range(3):
        target.upsert(spark.range(batch_id, batch_id + 1), label=str(batch_id))
    expired_paths = set(map(Path, target.expired_paths()))
    assert all(path.exists() for path in expired_paths)

    def skip_expired(folder, names):
        return [name for name in names if Path(folder, name) in expired_paths]

    shutil.copytree(target.path, tmp_path / "trimmed", ignore=skip_expired)
    assert len(list((tmp_path / "trimmed").rglob("*.parquet"))) == 1

    vacuumed_table = KeyedTable(spark, f"{tmp_path}/trimmed", ["id"])
    assert vacuumed_table.log.has("2")
    vacuumed_table.upsert(spark.range(3, 4))
    assert rows(vacuumed_table.read()) == [(0,), (1,), (2,), (3,)]


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path):
    target = OrderTable(spark, str(tmp_path))
    target.create(
        create_orders_df(
            spark, order("A", ["old"]), order("A", ["old"]), order(None, ["x"])
        )
    )
    revisions = table(
        spark,
        "order_revisions",
        [make_revision(1, NOON, "A", []), make_revision(2, NOON, "B", ["new"])],
    )
    rows_before = rows(target.read())
    with stopped_at_commit():
        target.merge(revisions)
    assert rows(target.read()) == rows_before
    for _ in range(2):
        target.merge(revisions)
        merged = rows(target.read(), "order_id", "products")
        assert merged == [("A", []), ("B", ["new"]), (None, ["x"])]


def test_file_load_resumes_replaces_old_versions_and_skips_loaded_files(
    spark, tmp_path
):
    uploads = table(
        spark,
        "order_files",
        [
            (1, "a", NOON, '[{"OrderID": "old"}, {"OrderID": "old"}]'),
            (2, "b", ONE_HOUR_LATER, '{"OrderID": "kept"}'),
            (3, "a", ONE_HOUR_LATER, '{"OrderID": "new"}'),
            (4, "b", NOON, '{"OrderID": "overtaken"}'),
            # Synthetic truncated upload.
            (5, "b", ONE_HOUR_LATER, '{"OrderID": "cut'),
        ],
    )
    target = OrderFileTable(spark, str(tmp_path))
    assert target.load(uploads.filter("file_id <= 2"))
    with stopped_at_commit():
        target.load(uploads)
    assert rows(target.orders(), "order_id") == [("kept",), ("old",), ("old",)]
    assert target.load(uploads)
    assert not target.load(uploads)
    assert rows(target.orders(), "file_id", "order_id") == [(2, "kept"), (3, "new")]
    assert rows(target.unreadable(), "file_id", "body") == [(5, '{"OrderID": "cut')]
    assert target.ledger().count() == 5


def test_late_arriving_order_updates_only_its_month_partition(spark, tmp_path):
    def get_partition_mtimes(month):
        return {
            f: f.stat().st_mtime_ns
            for f in (tmp_path / f"order_month={month}").rglob("*")
        }

    target = MonthlyLineTable(spark, str(tmp_path))
    first_batch = [
        order(day, ["a"], day=day) for day in ("2024-01-05", "2024-02-05", "5.2.2024")
    ]
    target.load(create_orders_df(spark, *first_batch), "day 1/a.b")
    february_mtimes = get_partition_mtimes("2024-02")
    late_order = order("L", ["a"], day="2024-01-31", received=datetime(2024, 3, 1))
    late_df = create_orders_df(spark, late_order, late_order)
    with stopped_at_commit():
        target.load(late_df, "day 2")
    assert target.load(late_df, "day 2")
    assert not target.load(late_df, "day 2")
    assert not target.load(late_df, "day 1/a.b")
    month_counts = target.read().groupBy("order_month").count()
    assert rows(month_counts) == [("2024-01", 3), ("2024-02", 1), ("unknown", 1)]
    assert february_mtimes
    assert get_partition_mtimes("2024-02") == february_mtimes


def test_only_month_partitions_over_folder_limit_are_compacted(spark, tmp_path):
    def get_input_folders():
        return {
            file.rsplit("/", 1)[0]
            for (file,) in rows(target.read(), F.input_file_name())
        }

    target = MonthlyLineTable(spark, f"{tmp_path}/lines")
    for day in ("2024-01-01", "2024-01-02", "2024-02-01"):
        target.load(create_orders_df(spark, order(day, ["a", "a"], day=day)), day)
    rows_before = rows(target.read())
    folders_before = get_input_folders()
    with stopped_at_commit():
        target.compact()
    assert get_input_folders() == folders_before

    path_args = ["--folder", f"{tmp_path}/lines", "--output", f"{tmp_path}/out"]
    main(["compact", "lines", "--most-folders", "1", *path_args])
    assert rows(target.read()) == rows_before
    [unchanged_folder] = get_input_folders() & folders_before
    assert "order_month=2024-02" in unchanged_folder and len(get_input_folders()) == 2
    expired_paths = rows(spark.read.parquet(f"{tmp_path}/out/expired_paths"))
    assert ["order_month=2024-01" in path for (path,) in expired_paths] == [True] * 3

    late_df = create_orders_df(spark, order("late", ["a"], day="2024-01-03"))
    assert not target.load(late_df, "2024-01-01")
    assert target.load(late_df, "late")
    assert target.read().count() == len(rows_before) + 1


def test_file_load_compaction_preserves_ledger_and_drops_superseded_orders(
    spark, tmp_path
):
    # The last upload is a synthetic truncated file.
    bodies = ['{"OrderID": "old"}', '{"OrderID": "new"}', '{"OrderID": "cut']
    uploads = table(
        spark, "order_files", [(n, "a", NOON, body) for n, body in enumerate(bodies)]
    )
    target = OrderFileTable(spark, str(tmp_path))
    target.load(uploads.filter("file_id = 0"))
    target.load(uploads)
    readers = (target.orders, target.ledger, target.unreadable)
    rows_before = [rows(reader()) for reader in readers]
    target.compact()
    assert [rows(reader()) for reader in readers] == rows_before
    assert not target.load(uploads)
    [live_folder] = set(map(str, (tmp_path / "orders").iterdir())) - set(
        target.expired_paths()
    )
    assert rows(spark.read.parquet(live_folder), "order_id") == [("new",)]


def test_restating_overlapping_batches_matches_single_restatement(
    spark, odd_dir, tmp_path
):
    revisions = read_table(spark, odd_dir, "order_revisions")
    orders = read_orders(spark, odd_dir)
    catalog = read_catalog(spark, odd_dir)
    ledger = CategoryLedger(str(tmp_path), orders, catalog)
    ledger.publish()
    for batch_filter in ("revision_id >= 60", "revision_id < 70", "revision_id < 30"):
        ledger.restate(revisions.filter(batch_filter))
    assert_records_equal(
        rows(ledger.read()), fetch_sql_rows(odd_dir, RESTATE_CATEGORY_TOTALS)
    )


def test_restatement_drops_category_found_only_in_superseded_revision(spark, tmp_path):
    catalog = create_catalog_df(spark, ("a", "Awl", "Tools"), ("b", "Ball", "Toys"))
    ledger = CategoryLedger(
        str(tmp_path), create_orders_df(spark, order("A", ["a"])), catalog
    )
    ledger.publish()
    ledger.restate(
        table(spark, "order_revisions", [make_revision(1, NOON, "A", ["b"])])
    )
    ledger.restate(
        table(
            spark,
            "order_revisions",
            [make_revision(2, ONE_HOUR_LATER, "A", ["a"], [3])],
        )
    )
    assert rows(ledger.read()) == [("Tools", 10, 10, 30, 30)]


def test_merging_overlapping_catalog_batches_matches_single_merge(
    spark, odd_dir, tmp_path
):
    revisions = read_table(spark, odd_dir, "product_revisions")
    target = CatalogTable(spark, str(tmp_path))
    target.create(read_catalog(spark, odd_dir))
    for batch_filter in ("revision_id >= 20", "revision_id < 25", "revision_id < 10"):
        target.merge(revisions.filter(batch_filter))
    merged = rows(
        target.read(),
        "product_id",
        "product_name",
        "category",
        "revision_id",
        "outcome",
    )
    assert_records_equal(merged, fetch_sql_rows(odd_dir, UPSERT_PRODUCT_CATALOG))


def test_validation_routes_each_order_to_clean_or_quarantine(spark, tmp_path):
    orders = create_orders_df(
        spark, order("good", ["a"]), order("bad", ["a", "a"], [1])
    )
    validate_and_write_orders(orders, f"{tmp_path}/checked")
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/checked/status={name}")
        for name in ("clean", "quarantine")
    )
    assert rows(clean_df) == [(*order("good", ["a"]), [])]
    quarantined_rows = rows(quarantine_df, "order_id", "broken_rules")
    assert quarantined_rows == [("bad", ["length_mismatch", "repeated_product"])]


def test_feed_lines_are_deduplicated_and_accepted_or_rejected_in_full(spark, tmp_path):
    valid_line = (
        1,
        NOON,
        '[{"OrderID": "A", "PriceMap": {"a": 1, "a": 2}}, {"OrderID": "B"}]',
    )
    partly_valid_line = (
        2,
        NOON,
        '[{"OrderID": "C"}, {"OrderID": "D", "Quantities": ["two"]}]',
    )
    feed = table(spark, "order_feed", [valid_line, partly_valid_line] * 2)
    validate_and_write_feed(feed, f"{tmp_path}/orders", f"{tmp_path}/quarantine")
    accepted = rows(
        spark.read.parquet(f"{tmp_path}/orders"), "line_id", "order_id", "price_map"
    )
    assert accepted == [(1, "A", {"a": 1}), (1, "B", None)]
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (*partly_valid_line, "ill_typed")
    ]
