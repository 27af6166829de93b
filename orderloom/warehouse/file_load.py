"""Incremental loading of uploaded order files, where a re-upload replaces the earlier version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.json_text import parse_json_orders
from orderloom.operators.dedup import keep_first
from orderloom.operators.skew import skew_join
from orderloom.schemas import ORDER, UPLOAD_SCHEMA
from orderloom.sources.order_json import order_columns, read_order_texts
from orderloom.warehouse.commits import CommitLog
from orderloom.workspace import materialize, release

_PART_SCHEMAS = {
    "orders": f"file_id bigint, file_name string, {ORDER}",
    "ledger": "file_id bigint, file_name string, received_at timestamp_ntz, readable boolean",
    "unreadable": UPLOAD_SCHEMA,
}


class OrderFileTable:
    """A table of the orders in the latest readable upload of each file name.

    Each run writes three datasets in one atomic commit: the orders from new uploads, a ledger of
    processed uploads, and the unreadable uploads in full. An upload is therefore either both
    loaded and recorded, or neither.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def load(self, uploads: DataFrame) -> bool:
        """Load the uploads that no earlier run has processed, and return whether there were any."""
        return self._store(self._unhandled(uploads))

    def load_files(self, paths: str | Sequence[str], whole_files: bool = False) -> bool:
        """Like `load`, for files of any layout; see ``read_order_texts``.

        A line-delimited file is readable if most of its lines parse. The rest are quarantined.
        """
        return self._store(
            read_order_texts(self._log.spark, paths, whole_files, self._unhandled)
        )

    def orders(self) -> DataFrame:
        """Return the current orders in the declared schema, plus ``file_id`` and ``file_name``."""
        latest_first = [F.desc("received_at"), F.desc("file_id")]
        current = keep_first(
            self.ledger().filter("readable"), ["file_name"], latest_first
        )
        return skew_join(
            self._read("orders"), current.select("file_id"), "file_id", "left_semi"
        )

    def ledger(self) -> DataFrame:
        """Return every upload processed so far, with its ``readable`` flag."""
        return self._read("ledger")

    def unreadable(self) -> DataFrame:
        """Return the quarantined uploads and lines with their raw text."""
        return self._read("unreadable")

    def status(self) -> DataFrame:
        """Return the upload, unreadable and order counts and the loaded file id per file name."""
        recency = F.when(F.col("readable"), F.struct("received_at", "file_id"))
        upload_stats = (
            self.ledger()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("upload_count"),
                F.count_if(~F.col("readable")).alias("unreadable_count"),
                F.max_by("file_id", recency).alias("loaded_file_id"),
            )
        )
        order_counts = (
            self.orders().groupBy("file_name").agg(F.count("*").alias("order_count"))
        )
        return upload_stats.join(order_counts, "file_name", "left").fillna(
            {"order_count": 0}
        )

    def compact(self, max_folders: int = 1) -> None:
        """Merge all commit folders if they exceed ``max_folders``, dropping superseded orders."""
        if sum(self._log.appended_folders("ledger").values()) <= max_folders:
            return
        parts = {
            "orders": self.orders(),
            "ledger": self.ledger(),
            "unreadable": self.unreadable(),
        }
        with self._log.commit() as commit:
            for part, df in parts.items():
                df.write.parquet(f"{self._log.path}/{part}/commit={commit.name}")
                commit.merged[part] = commit.name

    def expired_paths(self) -> list[str]:
        """Return the folders that a retention job may delete once their readers are done."""
        return self._log.expired_folders(_PART_SCHEMAS)

    def _store(self, texts: DataFrame) -> bool:
        is_readable = F.isnotnull("orders")
        parsed = texts.withColumn("orders", parse_json_orders(F.col("body")))
        parsed = materialize(
            parsed.withColumn("body", F.when(~is_readable, F.col("body")))
        )
        if self._log.latest() and parsed.isEmpty():
            release(parsed)
            return False
        orders = parsed.withColumn("order", F.explode("orders"))
        parts = {
            "orders": orders.select(
                "file_id", "file_name", *order_columns(F.col("order"))
            ),
            "ledger": parsed.groupBy("file_id", "file_name").agg(
                F.max("received_at").alias("received_at"),
                (2 * F.count_if(is_readable) > F.count("*")).alias("readable"),
            ),
            "unreadable": parsed.filter(~is_readable).drop("orders"),
        }
        with self._log.commit() as commit:
            for part, df in parts.items():
                df.write.parquet(f"{self._log.path}/{part}/commit={commit.name}")
        release(parsed)
        return True

    def _unhandled(self, uploads: DataFrame) -> DataFrame:
        """Return the rows of uploads that are not in the ledger, without parsing any body."""
        if not self._log.latest():
            return uploads
        incoming_ids = uploads.select("file_id").distinct()
        new_ids = materialize(incoming_ids.join(self.ledger(), "file_id", "left_anti"))
        (min_id,) = new_ids.agg(F.min("file_id")).first()
        # File ids mostly increase, so this filter lets an archive scan skip older data.
        return skew_join(
            uploads.filter(F.col("file_id") >= min_id), new_ids, "file_id", "left_semi"
        )

    def _read(self, part: str) -> DataFrame:
        return self._log.read_appended(
            f"{self._log.path}/{part}", _PART_SCHEMAS[part], F.lit(part)
        )
