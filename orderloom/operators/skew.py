"""Join and repartitioning helpers that preserve parallelism under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.workspace import materialize

TILE_ROWS = 256
MAX_BROADCAST_ROWS = 1_000_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on shared columns so that adaptive query execution can always split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A join adjacent to an aggregation on the same key,
    the usual case here, does not qualify and sends all rows of a key to one task. Adding the key's
    hash to the join condition forces dedicated shuffles without changing the result. The hash goes
    first, since it sorts faster than ids with a long common prefix. Spark still broadcasts a side
    that it measures as small.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'. The result has the left side's keys.
        nulls_match: Whether to compare join keys with null-safe equality.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"Join key {key!r} must have the same type on both sides.")
    left, right = (
        side.withColumn("_key_hash", F.hash(*keys)) for side in (left, right)
    )
    keys = ["_key_hash", *keys]
    if not nulls_match:
        return left.join(right, keys, how).drop("_key_hash")
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    return joined.drop("_key_hash", *right_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a wide ``df`` to a narrow, materialized lookup table, avoiding a shuffle if possible.

    Counts ``lookup`` and broadcasts it if it has at most ``broadcast_rows`` rows; otherwise uses
    `skew_join`. Spark's own broadcast threshold ignores the cost of shuffling the other side.
    """
    if lookup.count() <= broadcast_rows:
        return df.join(F.broadcast(lookup), on, how)
    return skew_join(df, lookup, on, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on ``keys`` and ``condition``, handling keys that are skewed on both sides.

    In ``condition`` and the result, non-key columns are nested in the structs ``a`` (left) and
    ``b`` (right). On each side, a key's rows are salted into blocks of about ``tile_rows``, and
    each left/right pair of blocks is joined as a separate tile. Rows must be distinct within each
    side. Both sides are scanned multiple times.
    """
    tagged = left.select(*keys, F.lit("a").alias("_side")).union(
        right.select(*keys, F.lit("b"))
    )
    counts = [F.count_if(F.col("_side") == side) for side in "ab"]
    hot_keys = materialize(
        tagged.groupBy(*keys)
        .agg(F.array(*(F.ceil(count / tile_rows) for count in counts)).alias("_blocks"))
        .filter(F.array_max("_blocks") > 1)
    )

    def build_tiles(df: DataFrame, this_side: int) -> DataFrame:
        num_blocks = F.coalesce("_blocks", F.lit([1, 1]))
        other_side = 1 - this_side
        value_cols = [column for column in df.columns if column not in keys]
        salted = (
            skew_join(df, hot_keys, keys, "left")
            .filter(num_blocks[other_side] > 0)
            .withColumn(
                f"_block{this_side}",
                F.pmod(F.xxhash64(*value_cols), num_blocks[this_side]),
            )
            .withColumn(
                f"_block{other_side}",
                F.explode(F.sequence(F.lit(0), num_blocks[other_side] - 1)),
            )
        )
        return repartition_for_fan_out(
            salted.select(*tile_keys, F.struct(*value_cols).alias("ab"[this_side])),
            *tile_keys,
        )

    tile_keys = [*keys, "_block0", "_block1"]
    return (
        build_tiles(left, 0)
        .join(build_tiles(right, 1), tile_keys)
        .filter(condition)
        .select(*keys, "a", "b")
    )


def repartition_for_fan_out(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``df`` before a step that multiplies its rows.

    The partition count is fixed because adaptive query execution sizes tasks by input bytes,
    and would coalesce partitions that are small now but large after the fan-out.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure ``df`` has at least one partition per core before expensive processing.

    Text compresses so well that a single scan partition can take minutes to parse. Streaming inputs
    and inputs that already have enough partitions are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores)
