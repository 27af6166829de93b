"""Measure order arrival delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import order_row_cost, sum_or_zero
from orderloom.operators.flatten import filter_valid_date_orders
from orderloom.operators.ordered import with_running_columns


def compute_delay_histogram(orders: DataFrame) -> DataFrame:
    """Aggregate row counts and sales by ``delay_days``, from a valid order date to arrival.

    ``rows_later`` and ``share_later`` measure the late-arriving rows a daily report would miss if
    it used that delay as its cutoff. Use them to choose the grace period for daily sales.
    """
    delays = (
        filter_valid_date_orders(orders)
        .groupBy(
            F.datediff(F.col("received_at").cast("date"), "sales_day").alias(
                "delay_days"
            )
        )
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero(order_row_cost()).alias("total_cost"),
        )
    )
    late_row_count = F.col("overall_rows") - F.col("running_rows")
    return with_running_columns(
        delays, [], ["delay_days"], sums={"rows": F.col("row_count")}
    ).select(
        *delays.columns,
        late_row_count.alias("rows_later"),
        (late_row_count / F.col("overall_rows")).alias("share_later"),
    )
