"""Flatten nested orders into rows. Every function preserves the other input columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.defaults import FLAGGED_PRODUCT
from orderloom.functions.dates import parse_iso_date
from orderloom.functions.money import line_cost
from orderloom.operators.skew import TILE_ROWS, repartition_for_fan_out

NESTED_COLUMNS = ("products", "quantities", "price_map")


def filter_valid_date_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a valid yyyy-MM-dd ``order_date``, parsed into ``sales_day``."""
    parsed = orders.withColumn("sales_day", parse_iso_date("order_date"))
    return parsed.filter(F.col("sales_day").isNotNull())


def order_lines(orders: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``products`` into order lines: ``pos, product, quantity, price, total_cost``.

    The quantity is matched by position and the price is looked up in the order's ``price_map``. If
    either is missing, that value and the cost are null. Extra quantities are ignored.
    With ``keep_empty``, an order without products yields one row with a null ``pos``.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    quantity = F.get("quantities", F.col("pos"))
    price = F.col("price_map")[F.col("product")]
    return (
        orders.select("*", explode("products").alias("pos", "product"))
        .withColumns({"quantity": quantity, "price": price})
        .withColumn("total_cost", line_cost(F.col("price"), F.col("quantity")))
        .drop(*NESTED_COLUMNS)
    )


def get_paid_lines(orders: DataFrame) -> DataFrame:
    """Return lines with a positive quantity and price, excluding returns, free items and nulls."""
    return order_lines(orders).filter("quantity > 0 AND price > 0")


def zipped_lines(orders: DataFrame) -> DataFrame:
    """Zip and explode products and quantities into ``product, quantity, price`` rows.

    The shorter array is null-padded, so unlike ``order_lines`` this keeps extra quantities.
    """
    pairs = F.inline(F.arrays_zip("products", "quantities")).alias(
        "product", "quantity"
    )
    return (
        orders.select("*", pairs)
        .withColumn("price", F.col("price_map")[F.col("product")])
        .drop(*NESTED_COLUMNS)
    )


def explode_products(orders: DataFrame) -> DataFrame:
    """Return one row per non-null element of ``products``, without quantities or prices."""
    return (
        orders.select("*", F.explode("products").alias("product"))
        .filter(F.col("product").isNotNull())
        .drop(*NESTED_COLUMNS)
    )


def explode_price_entries(orders: DataFrame) -> DataFrame:
    """Explode ``price_map`` into ``product, price`` rows, including products not ordered."""
    return orders.select("*", F.explode("price_map").alias("product", "price"))


def explode_price_entries_with_lookup(orders: DataFrame) -> DataFrame:
    """Explode ``price_map``, returning each ``entry_price`` and the ``lookup_price`` for its key.

    They can differ when a raw JSON map has duplicate keys, since a lookup returns the first entry.
    """
    return (
        explode_price_entries(orders)
        .withColumnRenamed("price", "entry_price")
        .withColumn("lookup_price", F.col("price_map")[F.col("product")])
    )


def cross_join_map_keys_values(
    orders: DataFrame, keys_per_slice: int = TILE_ROWS
) -> DataFrame:
    """Cross join the keys and values of each price map, so k entries produce k * k rows.

    This is equivalent to exploding keys and values separately; to price products, use
    ``explode_price_entries``. Maps with more than ``keys_per_slice`` entries are split into key
    slices and repartitioned to spread the fan-out across tasks.
    """
    price_arrays = with_price_lists(orders).drop(*NESTED_COLUMNS)
    num_keys = F.size("product_keys")
    slice_starts = F.sequence(F.lit(1), num_keys, F.lit(keys_per_slice))
    slices = (
        price_arrays.filter(num_keys > keys_per_slice)
        .withColumn("_start", F.explode(slice_starts))
        .withColumn(
            "product_keys", F.slice("product_keys", F.col("_start"), keys_per_slice)
        )
        .drop("_start")
    )
    return (
        price_arrays.filter(num_keys <= keys_per_slice)
        .unionByName(repartition_for_fan_out(slices))
        .withColumn("product", F.explode("product_keys"))
        .withColumn("price", F.explode("product_prices"))
        .drop("product_keys", "product_prices")
    )


def with_price_lists(orders: DataFrame) -> DataFrame:
    """Add the price map as two parallel arrays, ``product_keys`` and ``product_prices``."""
    return orders.withColumns(
        {
            "product_keys": F.map_keys("price_map"),
            "product_prices": F.map_values("price_map"),
        }
    )


def with_product_flag(orders: DataFrame, product: str = FLAGGED_PRODUCT) -> DataFrame:
    """Add ``contains_product``: null if the array is null, or has a null element and no match."""
    return orders.withColumn("contains_product", F.array_contains("products", product))
