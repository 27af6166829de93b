"""Column expressions for arrays and maps."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches or inside lambdas.
    """
    return F.transform(F.array(value), body)[0]


def size_or_zero(collection: Column | str) -> Column:
    """Return the size of an array or map as a bigint, or 0 if it is null."""
    return F.greatest(F.size(collection), F.lit(0)).cast("bigint")


def distinct_values(values: Column | str) -> Column:
    """Return the distinct non-null elements of an array, in order of first appearance."""
    return F.array_except(values, F.array(F.lit(None)))


def has_duplicates(values: Column) -> Column:
    """Check whether an array contains duplicate values."""
    return F.size(F.array_distinct(values)) < F.size(values)


def nulls_last_struct(*columns: str) -> Column:
    """Build a struct of ``columns`` for use as a sort key with nulls last."""
    field_pairs = [
        (F.isnull(name).alias(f"no_{name}"), F.col(name)) for name in columns
    ]
    return F.struct(*(field for pair in field_pairs for field in pair))


def array_total(values: Column) -> Column:
    """Sum an array as a bigint. Like ``sum``, skip nulls and return null if no values remain."""
    return F.aggregate(
        values,
        F.lit(None).cast("bigint"),
        lambda acc, value: F.coalesce(acc + value, acc, value),
    )


def deduplicate_map_keys(mapping: Column) -> Column:
    """Keep the first entry for each map key, since Spark's JSON parser allows duplicate keys."""
    deduplicated = F.map_zip_with(mapping, mapping, lambda _key, left, _right: left)
    return F.when(has_duplicates(F.map_keys(mapping)), deduplicated).otherwise(mapping)


def format_array(values: Column | str) -> Column:
    """Format an array as ``a,null,c``. An empty array gives ``''``; a null array stays null."""
    values = F.col(values) if isinstance(values, str) else values
    return F.array_join(values.cast("array<string>"), ",", "null")


def format_line_columns() -> list[Column]:
    """Format an order's arrays and price map as string columns ``products, quantities, prices``."""
    return [
        format_array("products").alias("products"),
        format_array("quantities").alias("quantities"),
        format_map("price_map").alias("prices"),
    ]


def format_map(mapping: Column | str, separator: str = ",") -> Column:
    """Format a map as ``a=1,b=null``, preserving entry order."""
    return format_map_entries(F.map_entries(mapping), separator)


def format_map_entries(entries: Column, separator: str = ",") -> Column:
    """Format an array of ``(key, value)`` structs as ``a=1,b=null``."""
    formatted = F.transform(
        entries,
        lambda entry: F.concat_ws(
            "=", entry["key"], F.coalesce(entry["value"].cast("string"), F.lit("null"))
        ),
    )
    return F.array_join(formatted, separator)
