"""Helpers for running NumPy code over a DataFrame in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.workspace import ship_library

SLICE_BYTES = 1 << 19

_VECTOR_CHUNK_SIZE = 1 << 14

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Ship this library to the executors and apply ``function`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of at most ``limit`` bytes plus one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // limit)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that runs ``compute`` on each batch slice, treating null text as empty."""
    ship_library(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[span].fill_null("")) for span in iter_text_slices(texts)]
        )

    # Mark as nondeterministic, or the optimizer inlines the UDF into filters and runs it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def sum_vectors(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    length: int,
    dtype=np.int64,
) -> np.ndarray:
    """Aggregate ``df`` into a fixed-length vector, calling ``accumulate(batch, vector)`` per batch.

    Each task builds a partial vector. These are split into chunks and summed on the executors,
    so the driver collects a single vector regardless of the number of tasks.
    """

    def encode(chunks: dict[int, np.ndarray]) -> Batches:
        if chunks:
            compressed = [
                zstandard.compress(chunk.tobytes(), 1) for chunk in chunks.values()
            ]
            yield pa.record_batch({"start": list(chunks), "cells": compressed})

    def decode(compressed: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(compressed), dtype)

    def aggregate_partition(batches: Batches) -> Batches:
        vector = np.zeros(length, dtype)
        for batch in batches:
            accumulate(batch, vector)
        chunks = {
            i: vector[i : i + _VECTOR_CHUNK_SIZE]
            for i in range(0, length, _VECTOR_CHUNK_SIZE)
        }
        yield from encode(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def merge_chunks(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for start, compressed in zip(*batch.to_pydict().values()):
                sums[start] = sums.get(start, 0) + decode(compressed)
        yield from encode(sums)

    schema = "start long, cells binary"
    num_partitions = min(
        -(-length // _VECTOR_CHUNK_SIZE),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    partial_sums = map_batches(df, aggregate_partition, schema).repartition(
        num_partitions, "start"
    )
    total = np.zeros(length, dtype)
    for start, compressed in map_batches(partial_sums, merge_chunks, schema).collect():
        total[start : start + _VECTOR_CHUNK_SIZE] = decode(compressed)
    return total


def iter_batch_rows(
    batches: Iterable[pa.RecordBatch], step: int = 256
) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting ``step`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def make_batch_mapper(
    make_rows: Callable[[Batches], Iterable[tuple]], schema: str, step: int = 1024
) -> Callable[[Batches], Batches]:
    """Adapt a function that yields tuples of the given schema to `map_batches`."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Batches) -> Batches:
        rows = iter(make_rows(batches))
        while chunk := list(islice(rows, step)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return map_partition


def build_list_array(lengths: np.ndarray, values) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
