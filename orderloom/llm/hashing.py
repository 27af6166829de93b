"""64-bit hashes of the words and word n-grams in a slice of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderloom.llm.batches import positions_within_runs

_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

# Byte class tables for tokenization: a token is a run of bytes with the same nonzero class.
WHITESPACE_TOKEN_CLASSES = (~_SPACE).astype(np.uint8)
ALPHANUMERIC_TOKEN_CLASSES = _ALPHANUMERIC.astype(np.uint8)
WORD_PUNCT_TOKEN_CLASSES = WHITESPACE_TOKEN_CLASSES + ALPHANUMERIC_TOKEN_CLASSES

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """A flat array of token hashes for several texts, with the token count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ngrams(self, n: int) -> "Tokens":
        """Return hashed n-grams. A text with 1 to ``n - 1`` tokens yields one shorter n-gram."""
        counts = np.where(self.counts > 0, np.maximum(self.counts - n + 1, 1), 0)
        padded = np.zeros(len(self.hashes) + (n - 1) * (len(counts) + 1), np.uint64)
        padded[np.arange(len(self.hashes)) + (n - 1) * self.owners()] = self.hashes
        ngram_hashes = np.zeros(len(padded) - n + 1, np.uint64)
        for shift in range(n):
            ngram_hashes *= _GOLDEN
            ngram_hashes += padded[shift : shift + len(ngram_hashes)]
        text_starts = np.cumsum(self.counts + n - 1) - (self.counts + n - 1)
        return Tokens(
            mix_hash64(
                ngram_hashes[
                    np.repeat(text_starts, counts) + positions_within_runs(counts)
                ]
            ),
            counts,
        )


class TokenSpans:
    """The byte offsets and lengths of the tokens in a slice of non-null texts."""

    def __init__(self, texts: pa.Array, byte_classes: np.ndarray):
        data, offsets = get_utf8_buffers(texts)
        data = np.concatenate([data, np.full(8, ord(" "), np.uint8)])
        classes = byte_classes.take(data)
        is_boundary = np.r_[True, classes[1:] != classes[:-1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(classes[boundaries])
        self.starts = boundaries[token_runs]
        self.lengths = boundaries[token_runs + 1] - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, offsets))
        self._eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hashed(self, prefix_bytes: int | None = None) -> Tokens:
        """Hash each token, or only its first ``prefix_bytes`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        hashes = self._pieces(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_tokens] - 1) // 8
        token_indices = np.repeat(long_tokens, extra_chunks)
        offsets = 8 * (positions_within_runs(extra_chunks) + 1)
        np.add.at(
            hashes,
            token_indices,
            self._pieces(
                self.starts[token_indices] + offsets, lengths[token_indices] - offsets
            ),
        )
        return Tokens(hashes, self.counts)

    def _pieces(self, starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = self._eight_bytes_at[starts] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix_hash64(
            mix_hash64(chunks) + remaining_bytes.astype(np.uint64) * _GOLDEN
        )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return each hash's index in a table of ``2 ** bits`` buckets."""
    return (hashes >> (64 - bits)).view(np.int64)
