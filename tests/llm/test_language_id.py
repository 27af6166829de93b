import zlib

import numpy as np
import pytest

from orderloom.llm.language_id import (
    WINDOW_BYTES,
    ByteNetwork,
    train_language_network,
    with_language,
)
from orderloom.llm.queries import predicted_languages
from orderloom.tables import read_table
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose
from tests.support import rows

# Derive a second synthetic language by substituting letters in the same prose.
LETTER_SUBSTITUTIONS = str.maketrans("aeioulnrt", "äyüöwzchq")


@pytest.fixture(scope="module")
def network(spark):
    texts = [prose(seed) for seed in range(200)]
    texts += [prose(seed).translate(LETTER_SUBSTITUTIONS) for seed in range(6)]
    train_df = documents(spark, texts, ["common"] * 200 + ["rare"] * 6)
    return train_language_network(train_df, max_examples=20, steps=150)


def test_predicts_from_full_text_and_learns_rare_language(spark, network):
    common = prose("a", 3000)
    rare = prose("b", 9000).translate(LETTER_SUBSTITUTIONS)
    predictions = with_language(
        documents(spark, [common, rare.upper(), common + rare]), network
    )
    assert rows(predictions, "doc_id", "lang_pred") == [
        (0, "common"),
        (1, "rare"),
        (2, "rare"),
    ]
    assert 0.6 < predictions.where("doc_id = 2").first().score < 0.9


def test_handles_edge_case_rows_and_preserves_columns(odd_docs):
    predictions = with_language(odd_docs, train_language_network(odd_docs, steps=20))
    assert predictions.columns == odd_docs.columns
    actual = predictions.collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    for row in actual:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("en", "de") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_predicts_undetermined_without_training_data(spark, no_docs):
    network = train_language_network(no_docs)
    assert with_language(no_docs, network).isEmpty()
    predictions = with_language(documents(spark, ["some words"]), network)
    assert rows(predictions, "lang_pred", "score") == [("und", 0)]


def test_gradients_match_finite_differences():
    network = ByteNetwork(["a", "b", "c"], (2, 3), 4)
    rng = np.random.default_rng(1)
    batch = rng.integers(97, 101, (WINDOW_BYTES, 5))
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(
            network._forward(network._responses(batch))[1][range(5), labels]
        ).mean()

    parameters = [*network.kernels, network.output, network.bias]
    for param, grad in zip(parameters, network._gradients(batch, labels)):
        max_index = np.unravel_index(abs(grad).argmax(), grad.shape)
        base_loss = compute_loss()
        param[max_index] += 0.002
        assert (compute_loss() - base_loss) / 0.002 == pytest.approx(
            grad[max_index], rel=0.05
        )
        param[max_index] -= 0.002


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = read_table(spark, medium_dir, "documents")
    predictions = predicted_languages(spark, medium_dir)
    joined = predictions.join(docs, "doc_id").toPandas()
    assert list(joined["held_out"]) == [
        zlib.crc32(b"%d" % key) % 4 == 2 for key in joined["doc_id"]
    ]
    assert (joined["lang"] == joined["lang_pred"])[joined["held_out"]].mean() >= 0.98

    masked_lang = "if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang) AS lang"
    docs.selectExpr("doc_id", "text", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    masked_predictions = predicted_languages(spark, str(tmp_path))
    assert rows(masked_predictions, "doc_id", "lang_pred") == rows(
        predictions, "doc_id", "lang_pred"
    )
