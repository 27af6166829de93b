"""Language identification with a small byte-level convolutional network (based on Kim 2014).

Each text is lowercased and split into fixed-length windows. Each window passes through convolutions
of several widths, global max pooling and a softmax layer. A text's probabilities are the mean over
its windows, weighted by their unpadded length in bytes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import positions_within_runs, make_text_udf
from orderloom.llm.hashing import get_utf8_buffers
from orderloom.llm.learning import Adam, softmax
from orderloom.llm.sampling import hash_uniform
from orderloom.operators.skew import skew_join
from orderloom.workspace import materialize, release

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER_PATTERN = r"\p{L}"
_PADDING_ID = 256
_WINDOW_BATCH_SIZE = 64


class ByteNetwork:
    """A CNN over one-hot encoded bytes, with convolutions computed as sums of table lookups."""

    def __init__(
        self,
        languages: Sequence[str],
        kernel_sizes: Sequence[int],
        num_filters: int,
        seed: int = 0,
    ):
        self.languages = list(languages)
        self.random = np.random.default_rng(seed)
        self.kernels = [
            self._noise(size, _PADDING_ID + 1, num_filters) for size in kernel_sizes
        ]
        self.output = self._noise(len(kernel_sizes) * num_filters, len(languages))
        self.bias = np.zeros(len(languages), np.float32)

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Minimize cross-entropy, randomly truncating some windows to simulate short texts."""
        optimizer = Adam([*self.kernels, self.output, self.bias])
        for step in range(steps):
            indices = self.random.integers(len(labels), size=_WINDOW_BATCH_SIZE)
            max_lengths = self.random.integers(
                8, 2 * WINDOW_BYTES, size=_WINDOW_BATCH_SIZE
            )
            batch = np.where(
                np.arange(WINDOW_BYTES)[:, None] < max_lengths,
                windows[indices].T,
                _PADDING_ID,
            )
            optimizer.step(
                self._gradients(batch, labels[indices]), 0.03 * (1 - step / steps)
            )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        windows, text_indices, lengths = _build_padded_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            feature_maps = self._responses(
                windows[batch_slice].T.astype(np.intp, order="C")
            )
            np.add.at(
                sums,
                text_indices[batch_slice],
                self._forward(feature_maps)[1] * lengths[batch_slice, None],
            )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        labels = np.where(
            has_letter,
            np.array(self.languages, object)[sums.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = (
            sums.max(axis=1)
            / np.maximum(sums.sum(axis=1), 1e-9)
            * (labels != UNDETERMINED)
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    def _noise(self, *shape: int) -> np.ndarray:
        return self.random.normal(0, 0.1, shape).astype(np.float32)

    def _responses(self, batch: np.ndarray) -> list[np.ndarray]:
        """Convolve a (position, window) batch into a (position, window, filter) map per kernel."""
        feature_maps = []
        for kernel in self.kernels:
            num_positions = WINDOW_BYTES - len(kernel) + 1
            feature_map = kernel[0].take(batch[:num_positions], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    batch[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _forward(self, feature_maps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        return pooled, softmax(pooled @ self.output + self.bias)

    def _gradients(self, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        feature_maps = self._responses(batch)
        pooled, logit_grads = self._forward(feature_maps)
        window_indices = np.arange(len(labels))
        logit_grads[window_indices, labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.output.T) * (pooled > 0), len(self.kernels)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads
        ):
            argmax = feature_map.argmax(axis=0)
            filter_indices = np.arange(feature_map.shape[2])
            for offset, rows in enumerate(kernel_grad):
                np.add.at(
                    rows,
                    (batch[argmax + offset, window_indices[:, None]], filter_indices),
                    pooled_grad,
                )
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]


def train_language_network(
    labeled_docs: DataFrame,
    max_examples: int = 12_000,
    example_chars: int = 512,
    kernel_sizes: Sequence[int] = (2, 3, 4),
    num_filters: int = 16,
    steps: int = 600,
) -> ByteNetwork:
    """Train a network to predict ``lang`` from ``text`` on a sample roughly balanced by language.

    The sample has at most ``max_examples`` passages of ``example_chars`` characters, each taken at
    a random offset. Rows with a null language or no letters are ignored; if no rows remain, the
    network predicts ``und``. Increase ``num_filters`` and ``steps`` for dozens of languages.
    """
    rows = labeled_docs.select("lang", "text").filter(F.col("lang").isNotNull())
    lang_counts = materialize(rows.groupBy("lang").count())
    examples_per_lang = max_examples / max(lang_counts.count(), 1)
    max_offset = F.greatest(F.length("text") - example_chars, F.lit(0))
    passage = F.substring(
        "text",
        (hash_uniform("text", seed=1) * max_offset).cast("int") + 1,
        example_chars,
    )
    examples = (
        skew_join(rows, lang_counts, "lang")
        .withColumn("turn", hash_uniform("text") * F.col("count"))
        .filter(
            (F.col("turn") < examples_per_lang) & F.col("text").rlike(_LETTER_PATTERN)
        )
        .select("turn", "lang", passage.alias("text"))
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_examples)
        .collect()
    )
    release(lang_counts)
    if not examples:
        return ByteNetwork([UNDETERMINED], kernel_sizes, num_filters)
    _, example_langs, passages = zip(*examples)
    languages, labels = np.unique(np.array(example_langs, object), return_inverse=True)
    windows, text_indices, _ = _build_padded_windows(pa.array(passages))
    network = ByteNetwork(languages, kernel_sizes, num_filters)
    network.train(windows, labels[text_indices], steps)
    return network


def with_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on the full ``text``.

    Texts that are null or have no letters get ``und`` and 0. All rows, including duplicates, and
    all other columns are preserved. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    predict_udf = make_text_udf(
        docs.sparkSession, network.predict, "lang string, score double"
    )
    prediction = F.col("score")
    scored_docs = docs.withColumn("score", predict_udf("text"))
    return scored_docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _build_padded_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded byte windows, with each window's text index and unpadded length."""
    data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    text_lengths = np.diff(offsets)
    counts = -(-text_lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    lengths = np.minimum(
        text_lengths[text_indices] - positions_within_runs(counts) * WINDOW_BYTES,
        WINDOW_BYTES,
    )
    windows = np.full((len(text_indices), WINDOW_BYTES), _PADDING_ID, np.int16)
    windows[np.arange(WINDOW_BYTES) < lengths[:, None]] = data
    return windows, text_indices, lengths
