"""Size shuffle partitions by row count, keeping rows per task roughly constant at any scale.

Adaptive query execution (AQE) sizes tasks by compressed input bytes. Narrow, repetitive rows
compress so well that a single task can end up sorting or aggregating millions of them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import sum_or_zero

ROWS_PER_TASK = 500_000

_SAMPLES_PER_TASK = 200


@dataclass(frozen=True)
class LoadEstimate:
    """Estimated task count and hot key hashes for a shuffle on ``key``."""

    key: str
    tasks: int
    hot_hashes: Sequence[int]

    @property
    def is_hot(self) -> Column:
        """Predicate matching rows with a hot key. A null key can also be hot."""
        return (
            F.xxhash64(self.key).isin(self.hot_hashes)
            if self.hot_hashes
            else F.lit(False)
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``key`` into ``tasks`` partitions."""
        return df.repartition(self.tasks, self.key)


def estimate_task_count(
    df: DataFrame, num_rows: float, task_rows: int = ROWS_PER_TASK
) -> int:
    """Return the number of tasks needed for ``num_rows`` rows, with at least one per core."""
    return max(
        math.ceil(num_rows / task_rows), df.sparkSession.sparkContext.defaultParallelism
    )


def estimate_load(
    df: DataFrame, key: str, weight: Column | int = 1, task_rows: int = ROWS_PER_TASK
) -> LoadEstimate:
    """Estimate the task count and hot keys in one pass, counting each row as ``weight`` rows.

    The estimate affects only partitioning, never results. A key is hot if it exceeds a quarter of
    ``task_rows``, so there are at most four hot keys per task.
    """
    rows_per_sample = max(task_rows / _SAMPLES_PER_TASK, 1)
    num_samples = F.floor(F.lit(weight) / rows_per_sample + F.rand(0))
    size = F.col("size")
    total_rows, hot_hashes = (
        df.select(F.xxhash64(key).alias("hash"), num_samples.alias("draws"))
        .filter("draws > 0")
        .groupBy("hash")
        .agg((F.sum("draws") * rows_per_sample).alias("size"))
        .agg(
            sum_or_zero(size),
            F.collect_list(F.when(size > task_rows / 4, F.col("hash"))),
        )
        .first()
    )
    return LoadEstimate(key, estimate_task_count(df, total_rows, task_rows), hot_hashes)


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: str, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Inner join ``df`` to a ``lookup`` with one row per key, without sorting ``df``.

    Hot keys use a broadcast join to avoid shuffling their rows; the rest use a shuffle hash join.
    Both sides are scanned multiple times.
    """
    load = estimate_load(df, key, task_rows=task_rows)
    cold_joined = load.deal(df.filter(~load.is_hot)).join(
        load.deal(lookup).hint("shuffle_hash"), key
    )
    hot_joined = df.filter(load.is_hot).join(
        F.broadcast(lookup.filter(load.is_hot)), key
    )
    return cold_joined.unionByName(hot_joined)


def skew_aware_sum(
    df: DataFrame,
    load: LoadEstimate,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` by ``load.key`` and ``group_cols``, optimized for mostly small groups.

    Only hot keys are pre-aggregated before the shuffle; for other keys that would use a lot of
    memory for little benefit. The result can be grouped by the key without another shuffle.
    """

    def sum_measures(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(load.key, *group_cols).agg(
            *(F.sum(c).alias(c) for c in measures)
        )

    df = df.select(load.key, *group_cols, *measures)
    if load.hot_hashes:
        df = df.filter(~load.is_hot).unionByName(sum_measures(df.filter(load.is_hot)))
    return sum_measures(load.deal(df))
