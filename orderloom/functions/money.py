"""Cost expressions. Amounts are whole currency units stored as bigint, never floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.nested import array_total


def line_cost(price: Column, quantity: Column, zero_as_null: bool = False) -> Column:
    """Return price times quantity, or null if either is null (or 0, with ``zero_as_null``)."""
    cost = price.cast("bigint") * quantity
    return F.when(cost != 0, cost) if zero_as_null else cost


def order_row_cost(
    products: Column | str = "products",
    quantities: Column | str = "quantities",
    prices: Column | str = "price_map",
) -> Column:
    """Sum a nested order's line costs without exploding it. Return null if no line has a cost."""

    def compute_cost(product: Column, pos: Column) -> Column:
        return line_cost(F.try_element_at(prices, product), F.get(quantities, pos))

    return array_total(F.transform(products, compute_cost))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``, returning 0 instead of null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
