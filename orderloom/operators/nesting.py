"""Build nested orders from relational tables or from orders with duplicate product lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.nested import (
    array_total,
    bind,
    distinct_values,
    nulls_last_struct,
)
from orderloom.operators.skew import skew_join


def merge_repeated_lines(orders: DataFrame) -> DataFrame:
    """Merge duplicate products within each row, summing their quantities.

    Products keep the order of their first appearance. Null products and unused prices are
    dropped, which leaves the row's cost unchanged. Quantities become 64-bit. No shuffle is needed.
    """
    lines = F.filter(
        F.transform(
            "products",
            lambda product, pos: F.struct(
                product.alias("product"),
                pos.alias("pos"),
                F.get("quantities", pos).alias("quantity"),
            ),
        ),
        lambda line: line["product"].isNotNull(),
    )
    distinct_products = F.col("_distinct")
    size = F.array_size(distinct_products)
    nothing_to_merge = (F.array_size("products") == size) & (
        F.array_size("quantities") == size
    )
    quantities = F.when(nothing_to_merge, F.col("quantities").cast("array<bigint>"))
    prices = F.transform(distinct_products, lambda product: F.col("price_map")[product])
    merged_cols = {
        "products": distinct_products,
        "quantities": quantities.otherwise(
            bind(F.sort_array(lines), _sum_quantities_by_product)
        ),
        "price_map": F.map_from_arrays(distinct_products, prices),
    }
    with_distinct = orders.withColumn("_distinct", distinct_values("products"))
    return with_distinct.withColumns(merged_cols).drop("_distinct")


def nest_orders(headers: DataFrame, lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Denormalize relational tables into the nested order schema.

    Args:
        headers: One row per ``order_id``, with ``customer_id`` and ``order_date``.
        lines: ``order_id, line_no, product, quantity``. Lines without a header are dropped.
        prices: One row per ``product``, with its ``price``.

    Arrays are sorted by line number, product and quantity, nulls last; the map is sorted by the
    source product key. Quantities and prices are truncated to 32-bit integers, or null on overflow.
    Each order becomes one output row, so all of its lines must fit in a single row.
    """
    priced_lines = skew_join(lines, prices, "product", "left")
    matched_lines = skew_join(
        priced_lines, headers.select("order_id"), "order_id", "left_semi"
    )
    sortable_line = nulls_last_struct("line_no", "product", "quantity", "price")
    entries = F.arrays_zip("lines.product", "lines.price")
    # Repartition first: partial aggregation with collect_list would not reduce the shuffle size.
    nested_lines = (
        matched_lines.repartition("order_id")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(sortable_line)).alias("lines"))
        .withColumn("entries", bind(F.sort_array(entries), _deduplicate_by_product))
    )

    def to_typed_array(field: str, element_type: str) -> Column:
        return F.coalesce(F.col(field), F.array()).try_cast(f"array<{element_type}>")

    price_map = F.map_from_arrays(
        to_typed_array("entries.product", "string"),
        to_typed_array("entries.price", "int"),
    )
    return headers.join(nested_lines, "order_id", "left").select(
        F.col("order_id").cast("string"),
        F.col("customer_id").cast("string"),
        to_typed_array("lines.product", "string").alias("products"),
        to_typed_array("lines.quantity", "int").alias("quantities"),
        price_map.alias("price_map"),
        F.col("order_date").cast("date").cast("string").alias("order_date"),
    )


def _is_run_start(lines: Column, index: Column) -> Column:
    """Return whether the product at ``index`` differs from the previous one in sorted ``lines``."""
    return ~F.get(lines, index)["product"].eqNullSafe(
        F.get(lines, index - 1)["product"]
    )


def _deduplicate_by_product(lines: Column) -> Column:
    """Keep one line per non-null product. ``lines`` must be sorted by product, nulls first."""
    return F.filter(lines, lambda _, index: _is_run_start(lines, index))


def _sum_quantities_by_product(lines: Column) -> Column:
    """Sum quantities per product in order of first appearance. Expects lines sorted by product."""
    indices = F.sequence(F.lit(0), F.array_size(lines))
    run_boundaries = F.filter(indices, lambda index: _is_run_start(lines, index))

    def sum_run(start: Column, end: Column) -> Column:
        total = array_total(F.slice(lines, start + 1, end - start)["quantity"])
        return F.struct(
            F.get(lines, start)["pos"].alias("pos"), total.alias("quantity")
        )

    def sum_all_runs(bounds: Column) -> Column:
        num_runs = F.greatest(F.size(bounds) - 1, F.lit(0))
        return F.zip_with(
            F.slice(bounds, 1, num_runs), F.slice(bounds, 2, num_runs), sum_run
        )

    return F.sort_array(bind(run_boundaries, sum_all_runs))["quantity"]
