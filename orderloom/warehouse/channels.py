"""Consolidate all channels into one table with the latest received version of each order."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import order_row_cost
from orderloom.functions.nested import size_or_zero
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.order_json import parse_or_reject
from orderloom.tables import read_orders, read_texts
from orderloom.warehouse.commits import CommitLog
from orderloom.workspace import materialize, release

# An order's versions are ranked by these columns, descending with nulls last; the first is kept.
_RANKING_COLUMNS = (
    "received_at",
    "order_total",
    "line_count",
    "customer_id",
    "order_date",
    "channel",
)


class ConsolidatedOrders:
    """A table of nested orders deduplicated by order id, usable as input to the report jobs.

    Each build atomically replaces both the orders and the quarantined rows, so reruns are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def build(self, channels: Mapping[str, DataFrame]) -> None:
        """Write the latest version of each order across ``channels``, which need ``received_at``.

        For channels produced by ``parse_or_reject``, malformed records are quarantined too.
        """
        null_text = F.lit(None).cast("string")
        channel_dfs = (
            df.select(
                F.lit(name).alias("channel"),
                "received_at",
                *ORDER_COLUMNS,
                (
                    df.rejected_text if "rejected_text" in df.columns else null_text
                ).alias("text"),
            )
            for name, df in channels.items()
        )
        versions = materialize(reduce(DataFrame.unionByName, channel_dfs))
        has_id = F.isnotnull("order_id")
        reason = F.when(F.isnull("text"), "no_order_id").otherwise("unreadable")
        outputs = {
            "orders": _get_latest_versions(versions.filter(has_id)),
            "set_aside": versions.filter(~has_id).withColumn("reason", reason),
        }
        with self._log.commit() as commit:
            for output_name, df in outputs.items():
                df.write.parquet(f"{self._log.path}/{commit.name}/{output_name}")
        release(versions)

    def orders(self) -> DataFrame:
        """Read the orders, with ``channel``, ``line_count``, ``order_total`` and ``version_count``."""
        return self._read("orders")

    def set_aside(self) -> DataFrame:
        """Read quarantined rows (malformed ``text`` or no order id), with their channel and reason."""
        return self._read("set_aside")

    def _read(self, output_name: str) -> DataFrame:
        return self._log.spark.read.parquet(
            f"{self._log.path}/{self._log.current().name}/{output_name}"
        )


def read_order_channels(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three channels in a data folder: loaded orders, uploaded files and the feed."""
    return {
        "loaded": read_orders(spark, data_dir),
        "file": parse_or_reject(read_texts(spark, data_dir, "order_files"), "body"),
        "feed": parse_or_reject(read_texts(spark, data_dir, "order_feed"), "payload"),
    }


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version and version count of each order.

    Both are partially aggregated before the shuffle. Order line values break any remaining ties.
    """
    versions_with_metrics = versions.withColumns(
        {"line_count": size_or_zero("products"), "order_total": order_row_cost()}
    )
    line_columns = [
        "products",
        "quantities",
        F.map_entries("price_map").alias("price_map"),
    ]
    return (
        versions_with_metrics.groupBy("order_id")
        .agg(
            F.max(F.struct(*_RANKING_COLUMNS, *line_columns)).alias("last"),
            F.count("*").alias("version_count"),
        )
        .select("order_id", "last.*", "version_count")
        .withColumn("price_map", F.map_from_entries("price_map"))
    )
