"""Tests for streaming jobs with out-of-order delivery, crash recovery and batch replay."""

import json
import os
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.sources.uploads import read_upload_stream
from orderloom.streaming import jobs, queries, sql
from orderloom.tables import read_catalog, read_table
from tests.support import (
    NOON,
    assert_records_equal,
    create_catalog_df,
    order,
    create_orders_df,
    rows,
    fetch_sql_rows,
    stopped_at_commit,
    table,
)


def ingest_batch(job, batch_df):
    """Append a batch to the inbox, dated 45 days before the previous one, and restart the job."""
    inbox = Path(job.folder, "inbox.parquet")
    old_files = set(inbox.glob("part-*"))
    batch_df.write.mode("append").parquet(str(inbox))
    mtime = (
        min((file.stat().st_mtime for file in old_files), default=time.time())
        - 45 * 86400
    )
    for file in set(inbox.glob("part-*")) - old_files:
        os.utime(file, (mtime, mtime))
    job.catch_up(job.watch(str(inbox)))


def rough_replay(job, history, *_):
    """Replay the rows in three batches, simulating a crash after the second is written."""
    batch_index = F.monotonically_increasing_id() % 3
    ingest_batch(job, history.filter(batch_index == 0))
    with stopped_at_commit(after=True):
        ingest_batch(job, history.filter(batch_index == 1))
    ingest_batch(job, history.filter(batch_index == 2))
    return job.read()


@pytest.mark.parametrize(
    "name",
    [
        "stream_category_totals",
        "stream_current_orders",
        "stream_customer_sessions",
        "stream_daily_sales",
        "stream_dedup_lines",
        "stream_high_value_orders",
    ],
)
def test_out_of_order_and_replayed_batches_do_not_change_results(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(queries, "replay", rough_replay)
    actual = rows(getattr(queries, name)(spark, odd_dir))
    assert_records_equal(actual, fetch_sql_rows(odd_dir, getattr(sql, name.upper())))


def test_priced_lines_are_written_exactly_once_on_batch_replay(
    spark, odd_dir, tmp_path
):
    uploads = read_table(spark, odd_dir, "order_files")
    catalog = read_catalog(spark, odd_dir)
    job = jobs.PricedLinesJob(spark, f"{tmp_path}/first", catalog)
    for batch_index in range(2):
        ingest_batch(job, uploads.filter(F.col("file_id") % 3 == batch_index))

    # Simulate a crash after the second batch is written but before its checkpoint commit.
    def skip_commit(folder, names):
        return {"1", ".1.crc"} if folder.endswith("commits") else set()

    shutil.copytree(
        f"{job.folder}/progress", f"{tmp_path}/second/progress", ignore=skip_commit
    )
    resumed_job = jobs.PricedLinesJob(spark, f"{tmp_path}/second", catalog)
    resumed_job.table_path, inbox = job.table_path, f"{job.folder}/inbox.parquet"
    uploads.filter(F.col("file_id") % 3 == 2).write.mode("append").parquet(inbox)
    resumed_job.catch_up(resumed_job.watch(inbox))
    assert_records_equal(
        rows(resumed_job.read()), fetch_sql_rows(odd_dir, sql.STREAM_PRICED_LINES)
    )


def test_file_stream_ingests_each_json_file_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_job():
        job = jobs.PricedLinesJob(
            spark, f"{tmp_path}/job", create_catalog_df(spark, ("a", "Awl", "Tools"))
        )
        job.catch_up(read_upload_stream(spark, str(inbox), files_per_batch=1))
        return rows(job.read(), "order_id", "category", "total_cost")

    order_fields = {"Products": ["a"], "Quantities": [2], "PriceMap": {"a": 5}}
    (inbox / "1.json").write_text(
        json.dumps([{"OrderID": "A", **order_fields}], indent=2)
    )
    assert run_job() == [("A", "Tools", 10)]
    (inbox / "2.json").write_text(json.dumps({"OrderID": "B", **order_fields}))
    # Synthetic truncated file.
    (inbox / "3.json").write_text('[{"OrderID": "C"')
    assert run_job() == run_job() == [("A", "Tools", 10), ("B", "Tools", 10)]


def test_high_value_order_is_removed_when_total_no_longer_exceeds_threshold(
    spark, tmp_path
):
    def make_row(line_id, quantity):
        order_fields = {
            "Products": ["a"],
            "Quantities": [quantity],
            "PriceMap": {"a": 500},
        }
        return line_id, NOON, json.dumps({"OrderID": "A", **order_fields})

    job = jobs.HighValueOrdersJob(spark, str(tmp_path))
    ingest_batch(
        job, table(spark, "order_feed", [make_row(1, 3), (2, NOON, "not json")])
    )
    assert rows(job.read()) == [("A", 1500, NOON)]
    ingest_batch(
        job,
        table(
            spark,
            "order_feed",
            [make_row(1, 3), (2, NOON, "not json"), make_row(3, -1)],
        ),
    )
    assert rows(job.read()) == []
    assert rows(job.unreadable(), "line_id", "payload") == [(2, "not json")]
    assert not (tmp_path / "progress" / "state").exists()


def test_late_arriving_order_merges_two_sessions(spark, tmp_path):
    def create_orders_at(*minute_offsets):
        timestamps = [NOON + timedelta(minutes=offset) for offset in minute_offsets]
        return create_orders_df(
            spark, *(order("A", ["a"], received=ts) for ts in timestamps)
        )

    job = jobs.CustomerSessionsJob(spark, str(tmp_path))
    ingest_batch(job, create_orders_at(0, 60, 91))
    assert job.read().count() == 3
    ingest_batch(job, create_orders_at(30))
    assert rows(job.read(), "session_start", "row_count", "session_total") == [
        (NOON, 3, 30),
        (NOON + timedelta(minutes=91), 1, 10),
    ]
