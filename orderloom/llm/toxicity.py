"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators label toxic texts far more often than non-toxic ones. Given the class prior, the risk on
negatives is the risk on all texts minus the prior-weighted risk on positives. A flexible model can
drive this difference below zero by overfitting, so the non-negative risk estimator of
Kiryo et al. (2017) takes a gradient ascent step whenever that happens.

The model is linear in the log counts of hashed words and word stems.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    build_list_array,
    positions_within_runs,
    sum_vectors,
    make_text_udf,
    iter_text_slices,
)
from orderloom.llm.copy_weights import WeightFunction, equal_weights, weight_column
from orderloom.llm.hashing import ALPHANUMERIC_TOKEN_CLASSES, TokenSpans, hash_to_bucket
from orderloom.llm.learning import Adam, sigmoid
from orderloom.llm.sampling import collect_bounded_sample, hash_uniform

# Prefix lengths in bytes, used as stems to match inflected forms. None means the whole word.
_STEM_BYTES = (None, 4, 5, 6, 7)
_BUCKET_BITS = 21
_NUM_BUCKETS = 1 << _BUCKET_BITS
_PASSAGE_WORDS = 300
_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix stored as per-row entry counts, column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        starts = np.cumsum(self.lengths) - self.lengths
        lengths = self.lengths[row_indices]
        entry_indices = np.repeat(starts[row_indices], lengths) + positions_within_runs(
            lengths
        )
        return SparseRows(
            lengths, self.columns[entry_indices], self.values[entry_indices]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        row_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(
            row_indices, self.values * weights[self.columns], len(self.lengths)
        )

    def weighted_sum(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * np.repeat(row_weights, self.lengths), width
        )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hash buckets selected as features (``cells``) and a significance mask (``proven``).

    Significant words use raw counts regardless of text length. Other words may occur by chance,
    especially in long texts, so their counts are normalized by length.
    """

    cells: np.ndarray
    proven: np.ndarray

    @classmethod
    def choose(
        cls,
        positive_counts: np.ndarray,
        total_counts: np.ndarray,
        prior: float,
        max_features: int,
    ) -> "Lexicon":
        """Select the buckets most overrepresented in positive texts, by log-likelihood ratio."""
        base_rate = positive_counts[-1] / total_counts[-1]
        p_toxic = (
            prior
            * positive_counts[:-1]
            / np.maximum(base_rate * total_counts[:-1], 1e-9)
        )
        buckets = np.flatnonzero(
            (positive_counts[:-1] >= 2) & (p_toxic >= (1 + 3 * prior) / 4)
        )
        n_pos = positive_counts[buckets]
        n_docs = total_counts[buckets]
        llr = n_pos * np.log(n_pos / (base_rate * n_docs))
        llr += (n_docs - n_pos) * np.log(
            (n_docs - n_pos + 1e-9) / ((1 - base_rate) * n_docs + 1e-9)
        )
        top_indices = np.sort(np.argsort(-llr, kind="stable")[:max_features])
        return cls(
            buckets[top_indices],
            llr[top_indices] >= np.log(np.count_nonzero(total_counts)),
        )

    def features(self, texts: pa.Array) -> SparseRows:
        """Build the feature matrix: one column per bucket, then text length, then a bias term."""
        buckets, doc_indices, word_counts = _hash_words_and_stems(texts)
        in_lexicon = np.isin(buckets, self.cells, kind="table")
        width = len(self.cells) + 2
        keys = doc_indices[in_lexicon] * width + np.searchsorted(
            self.cells, buckets[in_lexicon]
        )
        row_ends = np.arange(1, len(texts) + 1) * width
        keys, counts = np.unique(
            np.r_[keys, row_ends - 2, row_ends - 1], return_counts=True
        )
        rows, columns = np.divmod(keys, width)
        length_norm = np.maximum(word_counts / _PASSAGE_WORDS, 1)[rows]
        use_raw_count = np.r_[self.proven, True, True][columns]
        values = np.log2(1 + np.where(use_raw_count, counts, counts / length_norm))
        values[columns == width - 2] = np.log10(word_counts / _PASSAGE_WORDS + 1 / 3)
        return SparseRows(np.bincount(rows, minlength=len(texts)), columns, values)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per lexicon feature."""

    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def untrained(cls) -> "ToxicityModel":
        """Return a model that always predicts non-toxic."""
        return cls(Lexicon(np.zeros(0, int), np.zeros(0, bool)), np.array([0.0, -20.0]))

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.lexicon.features(texts).dot(self.weights)))


def train_toxicity_model(
    examples: DataFrame,
    prior: float,
    max_features: int = 2048,
    max_positives: int = 10_000,
    max_unlabelled: int = 60_000,
    weigh: WeightFunction = equal_weights,
) -> ToxicityModel:
    """Train on ``doc_id``, ``text`` and the ``confirmed`` flag; no row is assumed to be negative.

    ``prior`` is the toxic fraction of all rows; confirmed positives are assumed to be an unbiased
    sample of the toxic rows. Up to ``max_features`` are selected from counts over all rows, then
    fitted on at most ``max_positives`` confirmed rows and ``max_unlabelled`` sampled from all rows.
    ``doc_id`` is only used for sampling. ``weigh`` gives each row a weight of at most 1, used both
    in the counts and as its sampling probability; ``prior`` must be weighted the same way.

    Null flags are treated as false and null text as empty. With no confirmed rows, or with a
    prior of 0, the model always predicts non-toxic.
    """
    train_df = examples.select("doc_id", "text", "confirmed").fillna(
        {"confirmed": False}
    )
    count_fn = partial(_count_document_frequencies, weigh)
    frequencies = sum_vectors(
        train_df, count_fn, 2 * (_NUM_BUCKETS + 1), float
    ).reshape(2, -1)
    positive_counts = frequencies[1]
    total_counts = frequencies.sum(axis=0)
    if not positive_counts[-1] or prior <= 0:
        return ToxicityModel.untrained()
    lexicon = Lexicon.choose(positive_counts, total_counts, prior, max_features)
    is_sampled = hash_uniform("doc_id", "text", seed=1) < weight_column(
        train_df.sparkSession, weigh
    )
    positives_df = train_df.filter("confirmed").filter(is_sampled)
    positives = _sample_feature_rows(
        positives_df, lexicon, int(positive_counts[-1]), max_positives
    )
    unlabelled = _sample_feature_rows(
        train_df.filter(is_sampled), lexicon, int(total_counts[-1]), max_unlabelled
    )
    if not positives.lengths.size or not unlabelled.lengths.size:
        return ToxicityModel.untrained()
    return ToxicityModel(
        lexicon, minimise_risk(positives, unlabelled, prior, lexicon.proven)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Scoring uses only the full ``text``, treating null as empty. All rows and columns are
    preserved, except that existing ``score`` and ``predicted`` columns are overwritten.
    """
    score_udf = make_text_udf(docs.sparkSession, model.scores, "double")
    scored_df = docs.withColumn("score", score_udf("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def minimise_risk(
    positives: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    proven: np.ndarray,
    steps: int = 600,
    l1_penalty: float = 0.002,
) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk under the sigmoid loss.

    Word weights are non-negative so that benign words can't offset toxic ones, and the length
    weight is non-positive. ``l1_penalty`` applies only to words that are not marked ``proven``.
    """
    rng = np.random.default_rng(0)
    weights = np.zeros(len(proven) + 2)
    optimizer = Adam([weights])

    def compute_mean_score_and_grad(rows: SparseRows) -> tuple[float, np.ndarray]:
        if len(rows.lengths) > _BATCH_SIZE:
            rows = rows.take(rng.integers(len(rows.lengths), size=_BATCH_SIZE))
        scores = sigmoid(rows.dot(weights))
        return scores.mean(), rows.weighted_sum(
            scores * (1 - scores) / len(scores), len(weights)
        )

    for step in range(steps):
        positive_score, positive_grad = compute_mean_score_and_grad(positives)
        unlabelled_score, unlabelled_grad = compute_mean_score_and_grad(unlabelled)
        negative_risk_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_score >= prior * positive_score:
            grad = negative_risk_grad - prior * positive_grad
        else:
            grad = -negative_risk_grad
        grad[:-2] += l1_penalty * prior * ~proven
        optimizer.step([grad], 0.2 * (1 - step / steps))
        weights[:-2], weights[-2] = np.maximum(weights[:-2], 0), min(weights[-2], 0)
    return weights


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket and document index of every word and stem, plus per-document word counts.

    A short word is its own stem, with one bucket per prefix length, so it is not underweighted.
    """
    spans = TokenSpans(pc.utf8_lower(texts), ALPHANUMERIC_TOKEN_CLASSES)
    doc_indices = np.repeat(np.arange(len(texts)), spans.counts)
    buckets = [
        hash_to_bucket(spans.hashed(size).hashes, _BUCKET_BITS) ^ (size or 0)
        for size in _STEM_BYTES
    ]
    return np.concatenate(buckets), np.tile(doc_indices, len(buckets)), spans.counts


def _count_document_frequencies(
    weigh: WeightFunction, batch: pa.RecordBatch, frequencies: np.ndarray
) -> None:
    """Accumulate weighted document counts (per bucket, then total): unconfirmed, then confirmed."""
    for row_slice in iter_text_slices(batch["text"]):
        class_offsets = batch["confirmed"][row_slice].to_numpy(zero_copy_only=False) * (
            _NUM_BUCKETS + 1
        )
        texts = batch["text"][row_slice].fill_null("")
        buckets, doc_indices, _ = _hash_words_and_stems(texts)
        doc_indices, buckets = np.divmod(
            np.unique_counts(doc_indices * _NUM_BUCKETS + buckets).values, _NUM_BUCKETS
        )
        weights = weigh(texts)
        np.add.at(
            frequencies, class_offsets[doc_indices] + buckets, weights[doc_indices]
        )
        np.add.at(frequencies, class_offsets + _NUM_BUCKETS, weights)


def _sample_feature_rows(
    df: DataFrame, lexicon: Lexicon, row_count: int, limit: int
) -> SparseRows:
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = lexicon.features(texts)
        fields = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
        return build_list_array(
            matrix.lengths, pa.StructArray.from_arrays(fields, ["column", "value"])
        )

    features_udf = make_text_udf(
        df.sparkSession, extract_features, "array<struct<column int, value float>>"
    )
    sample = collect_bounded_sample(
        df, hash_uniform("doc_id", "text"), features_udf("text"), row_count, limit
    )
    columns, values = (field.to_numpy() for field in sample.flatten().flatten())
    return SparseRows(sample.value_lengths().to_numpy(), columns, values)
