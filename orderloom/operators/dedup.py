"""Deduplication by key, with explicit tie-breaking so that results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_KEY = ("order_id", "product")


def least(*columns: str) -> list[Column]:
    """Return ascending sort expressions for ``columns``, with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def latest_revision_ordering() -> list[Column]:
    """Return sort expressions that put the latest revision first and unrevised rows last."""
    return [F.desc_nulls_last("revised_at"), F.desc_nulls_last("revision_id")]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by``. Null keys are treated as equal.

    Spark plans this as a partial top-1 before the shuffle, so a hot key sends one row per task.
    """
    # The hash does not affect grouping, but it sorts faster than ids with a long common prefix.
    row_number = F.row_number().over(
        Window.partitionBy(F.hash(keys[0]), *keys).orderBy(*order_by)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def deduplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Keep one line per order and product, preferring the lowest position, quantity, then price.

    Quantities on dropped lines are discarded; use ``merge_repeated_lines`` to sum them instead.
    """
    return keep_first(lines, LINE_KEY, least("pos", "quantity", "price", "customer_id"))


def keep_lowest_prices(entries: DataFrame) -> DataFrame:
    """Keep the lowest price entry per order and product, preferring non-null prices."""
    columns = ("price", "customer_id", "order_date")
    return keep_first(entries.select(*LINE_KEY, *columns), LINE_KEY, least(*columns))


def get_latest_revisions(revisions: DataFrame, key: str) -> DataFrame:
    """Return the latest revision for each non-null ``key``, dropping duplicate deliveries."""
    return keep_first(
        revisions.filter(F.col(key).isNotNull()), [key], latest_revision_ordering()
    )
