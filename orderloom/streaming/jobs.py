"""Streaming jobs that each maintain one output table under their own folder.

Orders can arrive weeks late and must still be included, so no job uses a watermark. Conflicting
row versions are resolved by the output table. Running totals are also accumulated in the table,
so no job holds state in executor memory.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.defaults import HIGH_VALUE_THRESHOLD
from orderloom.functions.dates import time_bucket
from orderloom.functions.json_text import is_blank, parse_json_orders
from orderloom.functions.money import order_row_cost, sum_or_zero
from orderloom.operators.catalog import sum_by_listed_category, with_listings
from orderloom.operators.dedup import LINE_KEY, keep_first, least
from orderloom.operators.flatten import filter_valid_date_orders, order_lines
from orderloom.operators.pricing import nullify_zero_costs
from orderloom.operators.skew import skew_join
from orderloom.schemas import SHOP_TABLE_SCHEMAS
from orderloom.sources.order_json import parse_readable_orders
from orderloom.sources.uploads import create_file_stream_reader, read_upload_stream
from orderloom.warehouse.order_revisions import OrderTable
from orderloom.warehouse.store import KeyedTable
from orderloom.workspace import list_names, materialize, release


class StreamJob(ABC):
    """Base class for jobs that write to ``folder/table`` and checkpoint to ``folder/progress``.

    A job restarted with the same folder resumes from its checkpoint.
    """

    input_schema = SHOP_TABLE_SCHEMAS["nested_orders"]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"

    def watch(self, input_dir: str, files_per_batch: int = 10_000) -> DataFrame:
        """Return an input stream of the Parquet files that arrive in ``input_dir``."""
        return (
            create_file_stream_reader(self.spark, files_per_batch)
            .schema(self.input_schema)
            .parquet(input_dir)
        )

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start processing ``stream``, with a trigger such as ``processingTime="1 minute"``."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available input, then stop."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def has_table(self) -> bool:
        """Return whether the job has written to its output table yet."""
        return any(
            not name.startswith("_") for name in list_names(self.spark, self.table_path)
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the job's sink."""


class PricedLinesJob(StreamJob):
    """Appends priced order lines from uploads exactly once, with one row per catalog listing."""

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self._catalog = catalog

    def watch(self, input_dir: str, files_per_batch: int = 10_000) -> DataFrame:
        """Return an input stream of the JSON files or upload archives that arrive in ``input_dir``."""
        return read_upload_stream(self.spark, input_dir, files_per_batch)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        lines = with_listings(
            order_lines(parse_readable_orders(stream, "body")), self._catalog
        ).select(
            "file_id",
            "order_id",
            "pos",
            "product",
            "category",
            "quantity",
            "price",
            "total_cost",
        )
        return lines.writeStream.format("parquet").option("path", self.table_path)


class RunningTotalsJob(StreamJob):
    """Accumulates each batch's sums in a small table with one row per ``key``.

    Each commit is labelled with its batch id, which makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        super().__init__(spark, folder)
        self._key = key
        self._table = KeyedTable(spark, self.table_path, [key], partitions=1)

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _sums(self, orders: DataFrame) -> DataFrame:
        """Aggregate a batch to one row per key. All non-key columns must be additive."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add)

    def _add(self, orders: DataFrame, batch_id: int) -> None:
        if self._table.log.has(str(batch_id)):
            return
        totals = self._sums(orders)
        if self._table.exists():
            sum_exprs = [
                F.sum(name).alias(name) for name in totals.columns if name != self._key
            ]
            totals = (
                totals.unionByName(self._table.read())
                .groupBy(self._key)
                .agg(*sum_exprs)
            )
        self._table.replace(totals, str(batch_id))


class CategoryTotalsJob(RunningTotalsJob):
    """Maintains line counts and sales totals by category, using the sales report's rules."""

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder, "category")
        self._catalog = catalog

    def _sums(self, orders: DataFrame) -> DataFrame:
        measures = {"line_count": F.lit(1), "category_total": F.col("total_cost")}
        lines = order_lines(orders).withColumns(measures)
        return sum_by_listed_category(lines, self._catalog, list(measures))


class DailySalesJob(RunningTotalsJob):
    """Maintains sales by order date, with separate totals for rows over ``grace_days`` late."""

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 3):
        super().__init__(spark, folder, "sales_day")
        self._grace_days = grace_days

    def _sums(self, orders: DataFrame) -> DataFrame:
        is_late = (
            F.datediff(F.col("received_at").cast("date"), "sales_day")
            > self._grace_days
        )
        return (
            filter_valid_date_orders(orders)
            .withColumn("cost", order_row_cost())
            .groupBy("sales_day")
            .agg(
                F.count_if(~is_late).alias("on_time_rows"),
                sum_or_zero("cost", where=~is_late).alias("on_time_total"),
                F.count_if(is_late).alias("late_rows"),
                sum_or_zero("cost", where=is_late).alias("late_total"),
            )
        )


class DeduplicatedLinesJob(StreamJob):
    """Deduplicates resent orders, keeping the earliest line per order and product."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._earliest = least("received_at", "pos", "quantity", "price")
        self._table = KeyedTable(
            spark, self.table_path, LINE_KEY, precedence=self._earliest
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("pos")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        lines = nullify_zero_costs(order_lines(stream)).select(
            *LINE_KEY, "received_at", "pos", "quantity", "price", "total_cost"
        )
        return lines.writeStream.foreachBatch(self._merge)

    def _merge(self, lines: DataFrame, _batch_id: int) -> None:
        self._table.upsert(keep_first(lines, LINE_KEY, self._earliest))


class CurrentOrdersJob(StreamJob):
    """Maintains the latest version of each order from a stream of revisions."""

    input_schema = SHOP_TABLE_SCHEMAS["order_revisions"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = OrderTable(spark, self.table_path)

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: self._table.merge(batch_df)
        )


class HighValueOrdersJob(StreamJob):
    """Tracks orders whose total exceeds a threshold, deduplicating the raw feed by line id.

    An order drops out once a return means its total no longer exceeds the threshold. The table in
    ``folder/lines`` stores every feed line seen so far, with either its per-order amounts or its
    malformed payload. Each batch scans only its own line id range and parses only new lines.
    """

    input_schema = SHOP_TABLE_SCHEMAS["order_feed"]

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = HIGH_VALUE_THRESHOLD
    ):
        super().__init__(spark, folder)
        self._threshold = threshold
        self._lines = KeyedTable(spark, f"{folder}/lines", keys=["line_id"])
        self._totals = KeyedTable(spark, self.table_path, keys=["order_id"])

    def read(self) -> DataFrame:
        return self._totals.read().filter(F.col("order_total") > self._threshold)

    def unreadable(self) -> DataFrame:
        """Return the feed lines that were quarantined as malformed."""
        lines = self._lines.read().filter(F.col("payload").isNotNull())
        return lines.select("line_id", "received_at", "payload")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add)

    def _add(self, feed: DataFrame, batch_id: int) -> None:
        """Store new feed lines, then update order totals. A replay skips any committed step."""
        label = str(batch_id)
        in_range = _build_range_filter(feed, "line_id")
        if not self._lines.log.has(label):
            new_lines = keep_first(feed, ["line_id"], least("received_at"))
            if self._lines.exists():
                new_lines = new_lines.join(
                    self._lines.read().filter(in_range), "line_id", "left_anti"
                )
            self._lines.upsert(
                self._parsed(new_lines).withColumn("batch", F.lit(label)), label
            )
        if not self._totals.log.has(label):
            self._book(
                self._lines.read().filter(in_range & (F.col("batch") == label)), label
            )

    @staticmethod
    def _parsed(feed: DataFrame) -> DataFrame:
        payload = F.col("payload")
        orders = F.col("orders")

        def build_order_amount(order: Column) -> Column:
            cost = order_row_cost(
                order["Products"], order["Quantities"], order["PriceMap"]
            )
            return F.struct(
                order["OrderID"].alias("order_id"), cost.alias("order_total")
            )

        return feed.withColumn("orders", parse_json_orders(payload)).select(
            "line_id",
            "received_at",
            F.transform(orders, build_order_amount).alias("amounts"),
            F.when(orders.isNull() & ~is_blank(payload), payload).alias("payload"),
        )

    def _book(self, lines: DataFrame, label: str) -> None:
        amounts = lines.select(
            F.inline("amounts"), F.col("received_at").alias("last_received")
        )
        all_amounts = new_amounts = materialize(
            amounts.filter(F.col("order_id").isNotNull())
        )
        if self._totals.exists():
            stored_totals = self._totals.read().filter(
                _build_range_filter(new_amounts, "order_id")
            )
            affected_ids = new_amounts.select("order_id").distinct()
            all_amounts = new_amounts.unionByName(
                skew_join(stored_totals, affected_ids, "order_id", "left_semi")
            )
        totals = all_amounts.groupBy("order_id").agg(
            F.sum("order_total").alias("order_total"),
            F.max("last_received").alias("last_received"),
        )
        self._totals.upsert(totals, label)
        release(new_amounts)


class CustomerSessionsJob(StreamJob):
    """Sessionizes each customer's orders, ending a session after ``gap_seconds`` of inactivity.

    A late order can connect two stored sessions, so each batch is merged with its customers' stored
    sessions. Only changed sessions are written; superseded ones get a tombstone (``row_count`` 0).
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 1800):
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        self._gap = F.make_dt_interval(secs=F.lit(gap_seconds))
        self._table = KeyedTable(
            spark,
            self.table_path,
            keys=["customer_id", "session_start"],
            present=F.col("row_count") > 0,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        orders_with_customer = stream.filter(F.col("customer_id").isNotNull())
        return orders_with_customer.writeStream.foreachBatch(self._add)

    def _add(self, orders: DataFrame, batch_id: int) -> None:
        if self._table.log.has(str(batch_id)):
            return
        intervals = self._spans(orders).withColumn("stored", F.lit(False))
        if self._table.exists():
            intervals = intervals.unionByName(
                self._within_reach(orders).withColumn("stored", F.lit(True))
            )
        self._table.upsert(self._changed_sessions(intervals), str(batch_id))

    def _within_reach(self, orders: DataFrame) -> DataFrame:
        """Read stored sessions for the batch's customers, skipping any that ended too early to merge."""
        (min_received_at,) = orders.agg(F.min("received_at").cast("string")).first()
        cutoff = F.lit(min_received_at).cast("timestamp_ntz") - self._gap
        recent_sessions = self._table.read().filter(F.col("session_end") >= cutoff)
        return recent_sessions.join(
            orders.select("customer_id").distinct(), "customer_id", "left_semi"
        )

    def _spans(self, orders: DataFrame) -> DataFrame:
        """Pre-aggregate each customer's orders into gap-sized time buckets, which never span sessions.

        This limits even a hot key such as the guest account to one row per time bucket.
        """
        bucket = time_bucket(F.col("received_at"), self._gap_seconds).alias("slot")
        intervals = orders.groupBy("customer_id", bucket).agg(
            F.min("received_at").alias("session_start"),
            F.max("received_at").alias("session_end"),
            F.count("*").alias("row_count"),
            sum_or_zero(order_row_cost()).alias("session_total"),
        )
        return intervals.drop("slot")

    def _changed_sessions(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals and return the changed sessions, plus tombstones for superseded ones."""
        start = F.col("session_start")
        customer_window = Window.partitionBy("customer_id").orderBy(start, "stored")
        max_previous_end = F.max("session_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = start - max_previous_end <= self._gap
        superseded_start = F.when(F.col("stored") & (start > F.col("opened")), start)
        sessions = (
            intervals.withColumn(
                "opening", F.when(continues_session, None).otherwise(start)
            )
            .withColumn("opened", F.max("opening").over(customer_window))
            .groupBy("customer_id", "opened")
            .agg(
                F.max("session_end").alias("session_end"),
                F.sum("row_count").alias("row_count"),
                F.sum("session_total").alias("session_total"),
                F.bool_and("stored").alias("unchanged"),
                F.collect_list(superseded_start).alias("absorbed"),
            )
            .filter("NOT unchanged")
        )
        session_starts = F.explode(F.array_append("absorbed", F.col("opened")))
        return sessions.withColumn("session_start", session_starts).select(
            "customer_id",
            start,
            "session_end",
            F.when(start == F.col("opened"), F.col("row_count"))
            .otherwise(0)
            .alias("row_count"),
            "session_total",
        )


def _build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a min/max filter on a batch's ids. Ids mostly increase, so scans can skip older files."""
    return F.col(column).between(*df.agg(F.min(column), F.max(column)).first())
