"""Running totals, previous values and medians over groups of any size.

A window function processes an entire group in one task. Here rows are range-partitioned by group
*and* sort order instead, so a large group spans many buckets (the ``_slab`` column). Each bucket is
processed independently, then adjusted with offsets from the group's other buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.workspace import materialize


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals, group totals and previous values within each group.

    Args:
        keys: Grouping columns. Nulls are treated as equal; if empty, all rows form one group.
        order: Sort keys (ascending, nulls first). Must uniquely identify a row within its group.
        sums: For each name, adds ``running_<name>``, the sum up to and including the row, and
            ``overall_<name>``, the sum over the whole group. The values must not be null.
        previous: For each name, adds ``previous_<name>``, the last non-null value before the row.
    """
    sums, previous = sums or {}, previous or {}
    # Range boundaries are sampled, so materialize to keep bucket ids consistent across both reads.
    bucketed = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slab", F.spark_partition_id())
    )
    window = Window.partitionBy(F.hash("_slab", *keys), "_slab", *keys).orderBy(*order)
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing

    local_cols, global_cols = {}, {}
    for name, value in sums.items():
        for column, end in (
            (f"running_{name}", Window.currentRow),
            (f"overall_{name}", last),
        ):
            local_cols[column] = F.sum(value).over(window.rowsBetween(first, end))
            global_cols[column] = F.col(column) + F.coalesce(
                f"_carry.{column}", F.lit(0)
            )
    for name, value in previous.items():
        column = f"previous_{name}"
        local_cols[column] = F.last(value, ignorenulls=True).over(
            window.rowsBetween(first, -1)
        )
        global_cols[column] = F.coalesce(column, f"_carry.{column}")

    # Safe to broadcast: at most two groups extend beyond a bucket, each adding one offset row.
    offsets = F.broadcast(
        _compute_bucket_offsets(bucketed, keys, order, sums, previous)
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carry.{name}")) for name in ("_slab", *keys)
    ]
    joined = bucketed.withColumns(local_cols).join(offsets, join_condition, "left")
    return joined.withColumns(global_cols).drop("_slab", "_carry")


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact median of each group's non-null values from a histogram.

    ``lower_median`` is the lower of the two middle values, and ``median`` is their mean.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative = with_running_columns(
        histogram, keys, [value_col], sums={"count": F.col("count")}
    )
    running = F.col("running_count")
    total = F.col("overall_count")
    middle = cumulative.filter(
        (2 * running >= total) & (2 * (running - F.col("count")) <= total)
    )
    return middle.groupBy(*keys).agg(
        F.min(value_col).alias("lower_median"), F.avg(value_col).alias("median")
    )


def _compute_bucket_offsets(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute per-bucket sum offsets and previous values for groups spanning multiple buckets."""
    sort_key = F.struct(*order)
    bucket_stats = bucketed.groupBy("_slab", *keys).agg(
        *(F.sum(value).alias(f"_sum_{name}") for name, value in sums.items()),
        *(
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(f"_last_{name}")
            for name, value in previous.items()
        ),
    )
    window = Window.partitionBy(*keys).orderBy("_slab")
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    offsets = []
    for name in sums:
        bucket_sum = F.col(f"_sum_{name}")
        offsets.append(F.sum(bucket_sum).over(preceding_frame).alias(f"running_{name}"))
        offsets.append(
            (F.sum(bucket_sum).over(full_frame) - bucket_sum).alias(f"overall_{name}")
        )
    for name in previous:
        previous_value = F.last(f"_last_{name}", ignorenulls=True).over(preceding_frame)
        offsets.append(previous_value.alias(f"previous_{name}"))
    return (
        bucket_stats.select(
            F.struct("_slab", *keys, *offsets).alias("_carry"),
            F.count("*").over(full_frame).alias("_slab_count"),
        )
        .filter(F.col("_slab_count") > 1)
        .select("_carry")
    )
