"""A table of priced order lines, partitioned by order month, with idempotent loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import format_month, parse_iso_date
from orderloom.operators.flatten import order_lines
from orderloom.warehouse.commits import CommitLog
from orderloom.workspace import list_names

UNKNOWN_MONTH = "unknown"

_MONTH_PARTITION_PREFIX = "order_month="
_STORED_LINE_SCHEMA = (
    "order_id string, customer_id string, order_date string, received_at timestamp_ntz, pos int, "
    "product string, quantity int, price int, total_cost bigint, load_id string, "
    "order_month string"
)


class MonthlyLineTable:
    """Lines under ``order_month=<yyyy-MM>/commit=<name>``.

    A load only adds a subfolder to the months it has lines for, so a late order never causes
    an older month to be rewritten. `compact` merges the subfolders of months that have many.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def load(self, orders: DataFrame, load_id: str) -> bool:
        """Append the lines of ``orders``, or return False if ``load_id`` is already committed.

        Duplicate orders can be legitimate, so a rerun is detected by its id and not by its rows.
        """
        if self._log.has(load_id):
            return False
        month = F.coalesce(
            format_month(parse_iso_date("order_date")), F.lit(UNKNOWN_MONTH)
        )
        # Rebalancing writes few files per month while splitting a skewed month across many tasks.
        by_month = orders.withColumn("order_month", month).hint(
            "rebalance", "order_month"
        )
        with self._log.commit(load_id) as commit:
            self._append(
                order_lines(by_month).withColumn("load_id", F.lit(load_id)), commit.name
            )
        return True

    def read(self) -> DataFrame:
        """Read the lines of all committed loads. A filter on ``order_month`` prunes partitions."""
        folder = F.concat(F.lit(_MONTH_PARTITION_PREFIX), "order_month")
        return self._log.read_appended(self._log.path, _STORED_LINE_SCHEMA, folder)

    def compact(self, max_folders: int = 1) -> None:
        """Compact each month with more than ``max_folders`` subfolders into a single subfolder."""
        to_compact = [
            folder
            for folder in self._month_folders()
            if sum(self._log.appended_folders(folder).values()) > max_folders
        ]
        if not to_compact:
            return
        in_months = F.col("order_month").isin(
            [name.removeprefix(_MONTH_PARTITION_PREFIX) for name in to_compact]
        )
        with self._log.commit() as commit:
            self._append(
                self.read().filter(in_months).hint("rebalance", "order_month"),
                commit.name,
            )
            commit.merged.update(dict.fromkeys(to_compact, commit.name))

    def expired_paths(self) -> list[str]:
        """Return the folders that a retention job may delete once their readers are done."""
        return self._log.expired_folders(self._month_folders())

    def _append(self, lines: DataFrame, commit_name: str) -> None:
        writer = lines.withColumn("commit", F.lit(commit_name)).write
        writer.partitionBy("order_month", "commit").mode("append").parquet(
            self._log.path
        )

    def _month_folders(self) -> list[str]:
        names = list_names(self._log.spark, self._log.path)
        return [name for name in names if name.startswith(_MONTH_PARTITION_PREFIX)]
