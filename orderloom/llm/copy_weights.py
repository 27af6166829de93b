"""Sample weights that make a group of duplicates count about as much as one text in training.

Without weights, a heavily duplicated text dominates the word counts: if it is toxic, all its common
words look toxic, and if it is clean but unlabelled, they all look unlike the labelled good texts.

Each text gets a set of MinHash fingerprints, most of which its exact and near duplicates share.
Fingerprints are counted over all rows in a fixed-size hash table, which avoids shuffling the text,
and a text's median count estimates its number of duplicates. A group too small to stand out from
hash collisions is also too small to bias a model.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from orderloom.llm.batches import sum_vectors, make_text_udf, iter_text_slices
from orderloom.llm.hashing import (
    WHITESPACE_TOKEN_CLASSES,
    TokenSpans,
    hash_to_bucket,
    mix_hash64,
)

_SHINGLE_WORDS = 5
_NUM_FINGERPRINTS = 31
_MULTIPLIERS = mix_hash64(
    np.arange(1, _NUM_FINGERPRINTS + 1, dtype=np.uint64)
) | np.uint64(1)
_BUCKET_BITS = 20
# Counts up to this quantile of all buckets are attributed to hash collisions.
_COLLISION_QUANTILE = 0.9
# Weights are multiples of a power of two, so their sums do not depend on row order.
_MIN_WEIGHT = 2.0**-20

WeightFunction = Callable[[pa.Array], np.ndarray]


def equal_weights(texts: pa.Array) -> np.ndarray:
    """Return a weight of 1 for every row, including duplicates."""
    return np.ones(len(texts))


def fit_duplicate_weights(docs: DataFrame) -> WeightFunction:
    """Return an executor-side function that weights texts by inverse duplicate count in ``docs``.

    Counts are approximate, and only ``text`` is read. Null and blank texts are duplicates of each
    other, and a text that is not in ``docs`` gets weight 1.
    """
    counters = sum_vectors(docs.select("text"), _count_fingerprints, 1 << _BUCKET_BITS)
    duplicate_counts = np.maximum(
        counters - np.quantile(counters, _COLLISION_QUANTILE), 1
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        duplicate_counts.astype(np.float32)
    )

    def compute_weights(texts: pa.Array) -> np.ndarray:
        weights = 1 / np.median(
            broadcast_counts.value[_minhash_fingerprints(texts)], axis=0
        ).astype(float)
        return np.ceil(weights / _MIN_WEIGHT) * _MIN_WEIGHT

    return compute_weights


def weight_column(spark: SparkSession, weight_fn: WeightFunction) -> Column:
    """Return a column with the weight of each row's ``text``."""
    return make_text_udf(spark, lambda texts: pa.array(weight_fn(texts)), "double")(
        "text"
    )


def _minhash_fingerprints(texts: pa.Array) -> np.ndarray:
    """Return bucketed MinHash values, with one row per permutation and one column per text."""
    shingles = (
        TokenSpans(pc.ascii_lower(texts), WHITESPACE_TOKEN_CLASSES)
        .hashed()
        .ngrams(_SHINGLE_WORDS)
    )
    has_shingles = shingles.counts > 0
    starts = (np.cumsum(shingles.counts) - shingles.counts)[has_shingles]
    min_hashes = np.zeros((_NUM_FINGERPRINTS, len(texts)), np.uint64)
    for row, multiplier in zip(min_hashes, _MULTIPLIERS):
        row[has_shingles] = np.minimum.reduceat(shingles.hashes * multiplier, starts)
    return hash_to_bucket(mix_hash64(min_hashes + _MULTIPLIERS[:, None]), _BUCKET_BITS)


def _count_fingerprints(batch: pa.RecordBatch, counters: np.ndarray) -> None:
    for text_slice in iter_text_slices(batch["text"]):
        np.add.at(
            counters,
            _minhash_fingerprints(batch["text"][text_slice].fill_null("")).ravel(),
            1,
        )
