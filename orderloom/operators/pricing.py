"""Compute line costs using built-in rules or custom Python UDFs."""

import sys
from collections.abc import Callable, Mapping
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderloom.functions.money import line_cost

CostRule = Callable[[int | None, int | None], Any]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def volume_discount(price: int | None, quantity: int | None) -> int | None:
    """Return the line cost, with 10% off for 5+ units at a positive price. Costs round down."""
    if price is None or quantity is None:
        return None
    cost = price * quantity
    return cost * 9 // 10 if quantity >= 5 and price > 0 else cost


def nullify_zero_costs(lines: DataFrame) -> DataFrame:
    """Recompute ``total_cost``, treating a price or quantity of 0 as null."""
    cost = line_cost(F.col("price"), F.col("quantity"), zero_as_null=True)
    return lines.withColumn("total_cost", cost)


def with_cost_rules(
    lines: DataFrame,
    rules: Mapping[str, CostRule],
    return_type: DataType | str = "bigint",
) -> DataFrame:
    """Add a ``rule(price, quantity)`` column per named rule, for logic Spark SQL cannot express.

    All rules are evaluated in a single Python UDF pass; see ``make_cost_udf``.
    """
    # Spark would defer the price lookup until after the UDF, buffering the full price map with each
    # line while Python runs. The generator is an optimizer barrier that forces the lookup first.
    projected = lines.select(F.inline(F.array(F.struct("*"))))
    udfs = {name: make_cost_udf(rule, return_type) for name, rule in rules.items()}
    return projected.withColumns(
        {name: udfs[name]("price", "quantity") for name in rules}
    )


def make_cost_udf(
    rule: CostRule, return_type: DataType | str = "bigint"
) -> Callable[..., Column]:
    """Wrap ``rule`` in a two-column Arrow UDF; use ``spark.udf.register`` to call it from SQL.

    Rows are transferred in Arrow batches, and the rule receives Python ints, or ``None`` for nulls.
    A result that overflows ``return_type`` fails the job instead of wrapping around.
    """
    if isinstance(return_type, str):
        return_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def apply_rule(prices: pa.Array, quantities: pa.Array) -> pa.Array:
        arguments = (
            values.to_pandas(integer_object_nulls=True)
            for values in (prices, quantities)
        )
        return pa.array(list(map(rule, *arguments)), arrow_type)

    return apply_rule
