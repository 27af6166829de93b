import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.batches import sum_vectors, iter_text_slices
from orderloom.llm.hashing import (
    WHITESPACE_TOKEN_CLASSES,
    WORD_PUNCT_TOKEN_CLASSES,
    TokenSpans,
)
from tests.llm.texts import words

TEXT_FRAGMENTS = ["a", "b", "abcdefgh", "\x00", "é", "!", " ", "\n", " "]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


def assert_hashes_one_to_one(tokens, expected):
    assert tokens.counts.tolist() == [len(items) for items in expected]
    items = [item for items in expected for item in items]
    hashes = tokens.hashes.tolist()
    assert len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes)))


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    expected_ngrams = [
        [
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        ]
        for tokens in map(words, texts)
    ]
    assert_hashes_one_to_one(
        TokenSpans(sliced, WHITESPACE_TOKEN_CLASSES).hashed().ngrams(n), expected_ngrams
    )
    word_punct_tokens = [re.findall("[a-hé ]+|[\x00!]+", text) for text in texts]
    assert_hashes_one_to_one(
        TokenSpans(sliced, WORD_PUNCT_TOKEN_CLASSES).hashed(), word_punct_tokens
    )


def test_text_slices_cover_batch_with_bounded_size():
    texts = ["x" * size for size in (3, 500, 0, 40, 40, 40, 40, 7)] + [None]
    chunks = [
        texts[text_slice] for text_slice in iter_text_slices(pa.array(texts), limit=100)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) <= 100 for chunk in chunks)


def test_sums_vectors_across_partitions(spark):
    def accumulate_batch(batch, vector):
        np.add.at(vector, batch["id"].to_numpy() * 7 % len(vector), 1)

    expected = np.bincount(np.arange(60_000) * 7 % 40_001)
    assert np.array_equal(
        sum_vectors(spark.range(0, 60_000, 1, 5), accumulate_batch, 40_001), expected
    )
