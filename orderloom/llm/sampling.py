"""Deterministic sampling from hashed row values, reproducible across reruns and task retries."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_uniform(*cols: Column | str, seed: int = 0) -> Column:
    """Hash the given columns to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 12) + 0.5) / float(
        1 << 52
    )


def assign_fold(key: Column | str, num_folds: int) -> Column:
    """Return the CRC-32 of the key as a string, modulo ``num_folds``. Nulls hash as empty."""
    return F.crc32(F.concat_ws("", key).cast("binary")) % num_folds


def collect_bounded_sample(
    df: DataFrame, sample_key: Column, value: Column, row_count: int, limit: int
) -> pa.Array:
    """Collect ``value`` for up to ``limit`` of ``row_count`` rows by lowest uniform ``sample_key``.

    Filtering first means about ``limit`` values are sent in total rather than per task.
    """
    sampled_df = df.filter(sample_key * row_count < limit).select(
        sample_key.alias("draw"), value.alias("value")
    )
    return sampled_df.orderBy("draw").limit(limit).toArrow()["value"].combine_chunks()
