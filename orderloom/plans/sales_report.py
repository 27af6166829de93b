"""Sales report: priced lines with product details, high-value orders and category totals."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderloom.defaults import FLAGGED_PRODUCT, HIGH_VALUE_THRESHOLD
from orderloom.operators import flatten, totals
from orderloom.operators.catalog import with_listings
from orderloom.operators.dedup import keep_lowest_prices, deduplicate_order_lines
from orderloom.operators.pricing import CostRule, with_cost_rules, nullify_zero_costs
from orderloom.operators.skew import skew_join
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.csv_files import read_products
from orderloom.sources.order_json import (
    parse_or_reject,
    read_order_texts,
    get_rejected_input,
)
from orderloom.workspace import materialize

DETAIL_COLUMNS = (
    "order_id",
    "customer_id",
    "product_name",
    "category",
    "quantity",
    "price",
    "total_cost",
    "order_total",
)


@dataclass(frozen=True)
class SalesReport:
    """Sales report covering every line in ``orders``.

    A line is counted once per matching listing in ``catalog``. Zero costs are preserved.

    Args:
        cost_rule: Computes a line's cost as ``cost_type`` from its price and quantity, either of
            which may be null. Applies to all totals. Defaults to price times quantity, which
            needs no Python UDF.
        hot_order_rows: Row count above which an order id is treated as a hot key and aggregated
            across multiple tasks.
        parsed_files: The input parsed by `from_files`, used by `rejected`.
    """

    orders: DataFrame
    catalog: DataFrame
    threshold: int = HIGH_VALUE_THRESHOLD
    flagged_product: str = FLAGGED_PRODUCT
    cost_rule: CostRule | None = None
    cost_type: DataType | str = "bigint"
    hot_order_rows: int = 1000
    parsed_files: DataFrame | None = None

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        orders_path: str | Sequence[str],
        products_path: str,
        whole_files: bool = False,
        **report_options,
    ) -> Self:
        """Build a report from order JSON files in any layout and catalog CSV files.

        With ``whole_files``, a file that is not a single document is rejected instead of being
        read as JSON Lines.
        """
        parsed = parse_or_reject(
            read_order_texts(spark, orders_path, whole_files), "body"
        )
        catalog = read_products(spark, products_path)
        return cls(
            _select_accepted_orders(parsed),
            catalog,
            parsed_files=parsed,
            **report_options,
        )

    def stored(self) -> Self:
        """Return a copy of the report with materialized inputs, so files are parsed only once."""
        report = replace(self, catalog=materialize(self.catalog))
        if self.parsed_files is None:
            return replace(report, orders=materialize(self.orders))
        parsed = materialize(self.parsed_files)
        return replace(
            report, orders=_select_accepted_orders(parsed), parsed_files=parsed
        )

    def lines(self) -> DataFrame:
        """Return the order lines included in the report, with their costs."""
        lines = self._counted(flatten.order_lines(self.orders))
        if self.cost_rule is None:
            return lines
        return with_cost_rules(lines, {"total_cost": self.cost_rule}, self.cost_type)

    def detail(self) -> DataFrame:
        """Return lines with product details and, for high-value orders, ``order_total``."""
        enriched_lines = with_listings(self.lines(), self.catalog)
        with_totals = totals.with_order_total(enriched_lines, self._hot_totals())
        total = F.col("order_total")
        detail = with_totals.withColumn(
            "order_total", F.when(total > self.threshold, total)
        )
        return detail.select(*DETAIL_COLUMNS)

    def high_value_orders(self) -> DataFrame:
        """Return the orders above the threshold, with their totals."""
        return totals.high_value_orders(self.lines(), self.catalog, self.threshold)

    def category_totals(self) -> DataFrame:
        """Aggregate sales by category."""
        return totals.category_totals(self.lines(), self.catalog)

    def category_summary(self) -> DataFrame:
        """Return the line count, sales and distinct high-value order count for each category."""
        high_value_id = F.when(F.isnotnull("order_total"), F.col("order_id"))
        by_category = self.detail().groupBy("category")
        return by_category.agg(
            F.count("*").alias("line_count"),
            F.sum("total_cost").alias("category_total"),
            F.count_distinct(high_value_id).alias("high_value_orders"),
        )

    def rejected(self) -> DataFrame:
        """Return the documents and lines that failed to parse, each with its source file."""
        if self.parsed_files is None:
            raise ValueError("This report was not read from files.")
        return get_rejected_input(self.parsed_files)

    def zipped_lines(self) -> DataFrame:
        """Zip products and quantities into priced lines, keeping unmatched quantities."""
        return flatten.zipped_lines(self.orders)

    def price_list(self) -> DataFrame:
        """Return the lowest price for each order and product."""
        return keep_lowest_prices(flatten.explode_price_entries(self.orders))

    def order_flags(self) -> DataFrame:
        """Return orders with the product flag and the price map's keys and values as arrays."""
        flagged = flatten.with_product_flag(self.orders, self.flagged_product)
        return flatten.with_price_lists(flagged)

    def tables(self) -> dict[str, DataFrame]:
        """Return all output tables, keyed by name."""
        outputs = {
            "detail": self.detail(),
            "high_value_orders": self.high_value_orders(),
            "category_totals": self.category_totals(),
            "zipped_lines": self.zipped_lines(),
            "price_list": self.price_list(),
            "order_flags": self.order_flags(),
        }
        return (
            outputs
            if self.parsed_files is None
            else outputs | {"rejected": self.rejected()}
        )

    def create_views(self) -> None:
        """Register ``orders``, ``catalog``, ``lines`` and all output tables as temporary views."""
        inputs = {"orders": self.orders, "catalog": self.catalog, "lines": self.lines()}
        for name, table in (inputs | self.tables()).items():
            table.createOrReplaceTempView(name)

    def _counted(self, lines: DataFrame) -> DataFrame:
        return lines

    def _hot_totals(self) -> DataFrame | None:
        """Return totals for hot order ids, if any. Hot key detection scans only the id column."""
        row_counts = (
            self.orders.filter("order_id IS NOT NULL").groupBy("order_id").count()
        )
        hot_keys = row_counts.filter(F.col("count") > self.hot_order_rows)
        if hot_keys.isEmpty():
            return None
        hot_orders = skew_join(
            self.orders, materialize(hot_keys), "order_id", "left_semi"
        )
        enriched_lines = with_listings(
            replace(self, orders=hot_orders).lines(), self.catalog
        )
        return materialize(
            enriched_lines.groupBy("order_id").agg(
                F.sum("total_cost").alias("hot_total")
            )
        )


class DeduplicatedSalesReport(SalesReport):
    """Sales report that deduplicates lines by order and product and treats zero costs as null."""

    def _counted(self, lines: DataFrame) -> DataFrame:
        return nullify_zero_costs(deduplicate_order_lines(lines))


def _select_accepted_orders(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.filter("rejected_text IS NULL").select(*ORDER_COLUMNS)
