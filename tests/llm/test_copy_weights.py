"""A duplicate cluster that makes up a third of all rows must not bias the trained models."""

import random

import pyarrow as pa
import pytest

from orderloom.llm.copy_weights import fit_duplicate_weights, weight_column
from orderloom.llm.corpus import resample_by_quality
from orderloom.llm.queries import toxicity_scores
from tests.llm.texts import EDGE_CASE_ROWS, documents, junk, prose, words
from tests.support import rows

# Synthetic words that stand in for toxic language.
TOXIC_SUFFIX = " zarghul quixnob vyxx"


def make_copies(text, count):
    """Return ``count`` duplicates, replacing one word with a unique token in every other one."""
    duplicates = [words(text) for _ in range(count)]
    for i, duplicate in enumerate(duplicates[::2]):
        duplicate[random.Random(i).randrange(len(duplicate) - 3)] = f"edit{i}"
    return [" ".join(duplicate) for duplicate in duplicates]


def test_exact_and_near_duplicate_weights_sum_to_one(spark):
    texts = [
        *map(prose, range(200)),
        *make_copies(prose("copied"), 100),
        *["two words"] * 4,
    ]
    weights = fit_duplicate_weights(documents(spark, texts))(
        pa.array([*texts, "never seen"])
    )
    assert set(weights[:200]) == {1}
    assert weights[200:300].sum() == pytest.approx(1, abs=0.1)
    assert weights[300:].tolist() == [0.25, 0.25, 0.25, 0.25, 1]


def test_weights_handle_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    weighted = odd_docs.select(
        "text", weight_column(spark, fit_duplicate_weights(odd_docs))
    ).collect()
    assert len(weighted) == len(EDGE_CASE_ROWS)
    word_sequences = [words(text) for _, text, *_ in EDGE_CASE_ROWS]
    for text, weight in weighted:
        duplicate_count = word_sequences.count(words(text))
        assert weight == pytest.approx(1 / duplicate_count, rel=1e-4)
    assert fit_duplicate_weights(no_docs)(pa.array([""])).tolist() == [1]


def test_heavily_duplicated_clean_text_passes_quality_filter(spark):
    texts = [
        *map(prose, range(400)),
        *make_copies(prose("copied"), 250),
        *map(junk, range(100)),
    ]
    labels = spark.range(150).selectExpr("id AS doc_id", "1 AS quality")
    filtered_df = resample_by_quality(documents(spark, texts), labels).kept()
    assert sorted(rows(filtered_df, "doc_id")) == [(doc_id,) for doc_id in range(650)]


def test_heavily_duplicated_toxic_text_does_not_cause_false_positives(spark, tmp_path):
    toxic_texts = [prose(seed) + TOXIC_SUFFIX for seed in range(150)]
    toxic_texts += make_copies(prose("copied", 400) + TOXIC_SUFFIX, 400)
    texts = [*toxic_texts, *map(prose, range(150, 800))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(0, len(texts), 3).selectExpr(
        "id AS doc_id", "int(id < 550) AS toxic"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    flagged_df = toxicity_scores(spark, str(tmp_path)).filter("predicted = 1")
    assert sorted(rows(flagged_df, "doc_id")) == [(doc_id,) for doc_id in range(550)]
