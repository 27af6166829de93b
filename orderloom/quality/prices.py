"""Impute missing prices and detect price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import line_cost
from orderloom.operators.flatten import order_lines, explode_price_entries
from orderloom.operators.ordered import compute_medians, with_running_columns
from orderloom.operators.skew import skew_join
from orderloom.workspace import materialize


def impute_missing_prices(orders: DataFrame) -> DataFrame:
    """Return unpriced lines, costed at the product's latest positive price as of ``received_at``.

    Timestamp ties resolve to the lowest price. Prices are forward-filled per product because
    joining priced to unpriced lines directly would be quadratic for high-volume products.
    """
    lines = order_lines(orders).filter(F.col("product").isNotNull())
    line_columns = ("order_id", "received_at", "pos", "product", "quantity")
    unpriced_lines = materialize(
        lines.filter(F.col("price").isNull()).select(*line_columns)
    )

    join_keys = ["product", "received_at"]
    affected_products = unpriced_lines.select("product").distinct()
    price_history = (
        skew_join(
            lines.filter("price IS NULL OR price > 0"),
            affected_products,
            "product",
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(
            F.min("price").alias("price"), F.bool_or(F.isnull("price")).alias("has_gap")
        )
    )
    sale = F.when(F.col("price").isNotNull(), F.struct("price", "received_at"))
    imputed_prices = (
        with_running_columns(
            price_history, ["product"], ["received_at"], previous={"sale": sale}
        )
        .filter("has_gap")
        .select(*join_keys, F.coalesce(sale, "previous_sale").alias("sale"))
    )
    return skew_join(unpriced_lines, imputed_prices, join_keys).select(
        *line_columns,
        F.col("sale.price").alias("filled_price"),
        F.col("sale.received_at").alias("priced_at"),
        line_cost(F.col("sale.price"), F.col("quantity")).alias("filled_cost"),
    )


def compute_median_prices(orders: DataFrame) -> DataFrame:
    """Compute each product's ``median_price`` as the lower median of its positive price entries."""
    medians = compute_medians(
        explode_price_entries(orders).filter("price > 0"), ["product"], "price"
    )
    return medians.select("product", F.col("lower_median").alias("median_price"))


def find_price_outliers(orders: DataFrame, factor: int = 5) -> DataFrame:
    """Return positive prices at least ``factor`` times higher or lower than the product median."""
    price = F.col("price").cast("bigint")
    median = F.col("median_price").cast("bigint")
    direction = F.when(price >= factor * median, "high").when(
        factor * price <= median, "low"
    )
    median_prices = materialize(compute_median_prices(orders))
    return (
        skew_join(
            explode_price_entries(orders).filter("price > 0"), median_prices, "product"
        )
        .select(
            "order_id", "product", "price", "median_price", direction.alias("direction")
        )
        .filter(F.col("direction").isNotNull())
    )
