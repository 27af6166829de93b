"""Select documents that resemble a target set using importance resampling (Xie et al. 2023).

Two bag-of-n-grams models are fitted: a target model on the target documents and a raw model on all
documents. A document's importance weight is its target-to-raw likelihood ratio. Adding Gumbel noise
to the log weights and taking the top k draws a weighted sample of k documents without replacement.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import sum_vectors, make_text_udf, iter_text_slices
from orderloom.llm.copy_weights import WeightFunction, equal_weights
from orderloom.llm.hashing import (
    WORD_PUNCT_TOKEN_CLASSES,
    TokenSpans,
    Tokens,
    hash_to_bucket,
)
from orderloom.llm.sampling import hash_uniform
from orderloom.operators.ordered import with_running_columns
from orderloom.workspace import materialize, release

_BUCKET_BITS = 14
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Sentinel for a token equal to the previous one, so repetition is detected regardless of the word.
_REPEATED_TOKEN_HASH = np.uint64(0)
# Pseudocount added to each bucket to smooth the target model towards the raw model.
_SMOOTHING = 10
# Log weights of long texts are normalized to this many n-grams. Otherwise a slight bias in the
# target set, such as against one language, would add up to a larger penalty than real junk gets.
_PASSAGE_NGRAMS = 64


@dataclass(frozen=True)
class ImportanceModel:
    """The target-to-raw log probability ratio for each bucket of hashed unigrams and bigrams."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, weigh: WeightFunction = equal_weights
    ) -> "ImportanceModel":
        """Fit on the n-grams in ``text``. Rows where ``is_target`` is true count in both models.

        ``weigh`` provides each text's sample weight. If there is no target text, the two models are
        identical and all importance weights are 1.
        """
        training_docs = examples.select("text", "is_target").fillna(
            {"is_target": False}
        )
        counts = sum_vectors(
            training_docs, partial(_count_ngrams, weigh), 2 * _NUM_BUCKETS, float
        ).reshape(2, -1)
        expected_counts = counts.sum(axis=0) * (counts[1].sum() / max(counts.sum(), 1))
        return cls(np.log((counts[1] + _SMOOTHING) / (expected_counts + _SMOOTHING)))

    def log_weights(self, texts: pa.Array) -> pa.Array:
        """Compute the log importance weight of each text from all its n-grams."""
        buckets, text_indices = _hash_ngrams(texts)
        num_passages = np.maximum(
            np.bincount(text_indices, minlength=len(texts)) / _PASSAGE_NGRAMS, 1
        )
        return pa.array(
            np.bincount(text_indices, self.log_ratios[buckets], len(texts))
            / num_passages
        )


class Resampling:
    """A Gumbel top-k sample of a table of documents.

    A null or empty text has weight 1. Each row's noise is derived from its ``doc_id``, which may be
    null, and its text, so the sample is deterministic. Rows equal in both columns tie, and all rows
    tied at rank k are kept. An empty table yields an empty sample.

    Args:
        keep_share: The fraction of rows to keep, rounded up to give k.
        plausible_from: Raise k to the number of rows with at least this log weight. Useful for
            filtering, where good rows should not be dropped just to meet a quota.
    """

    def __init__(
        self,
        docs: DataFrame,
        model: ImportanceModel,
        keep_share: float,
        plausible_from: float = math.inf,
        seed: int = 0,
    ):
        self._docs = docs
        self._weigh = make_text_udf(docs.sparkSession, model.log_weights, "double")
        self._noise = -F.log(-F.log(hash_uniform("doc_id", "text", seed=seed)))
        docs_with_noise = docs.select("doc_id", self._noise.alias("noise"), "text")
        self._keys = materialize(
            docs_with_noise.withColumn("log_weight", self._weigh("text")).select(
                "doc_id",
                "log_weight",
                (F.col("log_weight") + F.col("noise")).alias("sample_key"),
            )
        )
        is_plausible = F.col("log_weight") >= plausible_from
        num_rows, num_plausible = self._keys.agg(
            F.count("*"), F.count_if(is_plausible)
        ).first()
        self.k = min(num_rows, max(math.ceil(keep_share * num_rows), num_plausible))
        self._cutoff = _kth_largest(self._keys, "sample_key", self.k)

    def decisions(self) -> DataFrame:
        """Return ``doc_id, log_weight, sample_key, kept`` for every row."""
        return self._keys.withColumn("kept", F.col("sample_key") >= self._cutoff)

    def kept(self) -> DataFrame:
        """Return the sampled rows with all columns. Weights are recomputed to avoid a shuffle."""
        return self._docs.filter(self._weigh("text") + self._noise >= self._cutoff)


def _kth_largest(df: DataFrame, column: str, k: int) -> float:
    if k == 0:
        return math.inf
    histogram = materialize(df.groupBy((-F.col(column)).alias("negated")).count())
    cumulative_counts = with_running_columns(
        histogram, [], ["negated"], sums={"count": F.col("count")}
    )
    negated_kth_value = F.min(F.when(F.col("running_count") >= k, F.col("negated")))
    kth_value = -cumulative_counts.agg(negated_kth_value).first()[0]
    release(histogram)
    return kth_value


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of each unigram and bigram of words and punctuation runs."""
    tokens = TokenSpans(texts, WORD_PUNCT_TOKEN_CLASSES).hashed()
    text_indices = tokens.owners()
    hashes = tokens.hashes.copy()
    hashes[1:][
        (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] = _REPEATED_TOKEN_HASH
    bigrams = Tokens(hashes, tokens.counts).ngrams(2)
    return (
        hash_to_bucket(np.r_[hashes, bigrams.hashes], _BUCKET_BITS),
        np.r_[text_indices, bigrams.owners()],
    )


def _count_ngrams(
    weigh: WeightFunction, batch: pa.RecordBatch, counts: np.ndarray
) -> None:
    for text_slice in iter_text_slices(batch["text"]):
        texts = batch["text"][text_slice].fill_null("")
        buckets, text_indices = _hash_ngrams(texts)
        is_target = batch["is_target"][text_slice].to_numpy(zero_copy_only=False)
        counts += np.bincount(
            is_target[text_indices] * _NUM_BUCKETS + buckets,
            weigh(texts)[text_indices],
            len(counts),
        )
