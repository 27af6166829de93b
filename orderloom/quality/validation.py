"""Validation and quarantine of orders, both as raw feed lines and as loaded rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_iso_date
from orderloom.functions.json_text import is_blank, parse_order_document
from orderloom.functions.money import line_cost
from orderloom.functions.nested import has_duplicates, size_or_zero
from orderloom.sources.order_json import order_columns
from orderloom.workspace import materialize, write_new_table


def build_validation_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a nested order violates the rule."""
    products = F.coalesce("products", F.array())
    prices = F.col("price_map")
    costs = F.transform(
        products,
        lambda product, pos: line_cost(prices[product], F.get("quantities", pos)),
    )
    return {
        "no_order_id": F.isnull("order_id"),
        "no_customer_id": F.isnull("customer_id"),
        "bad_date": parse_iso_date("order_date").isNull(),
        "no_lines": F.size(products) == 0,
        "length_mismatch": F.size(products) != size_or_zero("quantities"),
        "null_product": F.exists(products, F.isnull),
        "repeated_product": has_duplicates(F.array_compact(products)),
        "missing_price": F.exists(
            products, lambda product: product.isNotNull() & prices[product].isNull()
        ),
        "unused_price": size_or_zero(F.array_except(F.map_keys(prices), products)) > 0,
        "bad_quantity": F.exists(
            "quantities", lambda quantity: quantity.isNull() | (quantity < 1)
        ),
        "bad_price": F.array_min(F.map_values(prices)) < 1,
        "cost_overflow": F.exists(
            costs, lambda cost: ~cost.between(-(2**31), 2**31 - 1)
        ),
    }


def with_broken_rules(orders: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules each row violates (empty for valid rows)."""
    violations = [
        F.when(is_violated, name)
        for name, is_violated in build_validation_rules().items()
    ]
    return orders.withColumn("broken_rules", F.array_compact(F.array(*violations)))


def validate_and_write_orders(orders: DataFrame, output_dir: str) -> DataFrame:
    """Validate orders and write them to a new ``output_dir``, partitioned by status.

    The ``status=clean`` and ``status=quarantine`` partitions are written in one pass. Returns all
    written rows, with ``status`` and ``broken_rules``.
    """
    status = F.when(F.size("broken_rules") == 0, "clean").otherwise("quarantine")
    return write_new_table(
        with_broken_rules(orders).withColumn("status", status), output_dir, "status"
    )


def with_verdict(feed: DataFrame) -> DataFrame:
    """Add each line's parsed ``orders`` and its ``verdict``: 'ok' or the first failed check.

    The checks, in order, are 'blank', 'malformed' (invalid JSON), 'ill_typed' (field type
    mismatch) and 'no_order_id'.
    """
    payload = F.col("payload")
    orders = F.col("_document.orders")
    verdict = (
        F.when(is_blank(payload), "blank")
        .when(orders.isNull(), "malformed")
        .when(F.col("_document.ill_typed"), "ill_typed")
        .when(F.exists(orders, lambda order: order["OrderID"].isNull()), "no_order_id")
        .otherwise("ok")
    )
    parsed = feed.withColumn("_document", parse_order_document(payload))
    return parsed.withColumns({"orders": orders, "verdict": verdict}).drop("_document")


def validate_and_write_feed(
    feed: DataFrame, orders_path: str, quarantine_path: str
) -> DataFrame:
    """Write orders from valid lines to a new table, and invalid lines to a new quarantine table.

    Each line is accepted or rejected as a whole, and redelivered lines are deduplicated. Returns
    each line's ``verdict`` and ``order_count``.
    """
    validated = materialize(with_verdict(feed.distinct()))
    is_valid = F.col("verdict") == "ok"
    orders = (
        validated.filter(is_valid)
        .withColumn("order", F.explode("orders"))
        .select("line_id", "received_at", *order_columns(F.col("order")))
    )
    orders.write.parquet(orders_path)
    validated.filter(~is_valid).drop("orders").write.parquet(quarantine_path)
    return validated.select(
        "line_id", "verdict", size_or_zero("orders").alias("order_count")
    )
