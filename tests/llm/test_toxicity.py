import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from orderloom.llm.learning import sigmoid
from orderloom.llm.queries import toxicity_scores
from orderloom.llm.toxicity import (
    SparseRows,
    minimise_risk,
    train_toxicity_model,
    with_toxicity,
)
from orderloom.tables import read_table
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_records_equal, rows

# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ["zarghul", "quixnob", "vyxx", "wujjik"]


def make_toxic_text(seed):
    return f"{prose(seed)} {' '.join(random.Random(seed).choices(TOXIC_WORDS, k=3))}"


def test_detects_unlabelled_toxic_texts(spark):
    texts = [
        make_toxic_text(seed) if seed < 150 else prose(seed) for seed in range(750)
    ]
    train_df = documents(spark, texts).withColumn(
        "confirmed", F.when(F.col("doc_id") < 30, True)
    )
    model = train_toxicity_model(train_df, prior=0.2)
    flagged = rows(with_toxicity(train_df, model).where("predicted = 1"), "doc_id")
    assert sorted(flagged) == [(doc_id,) for doc_id in range(150)]

    long_text = prose("long", 3000)
    unseen_texts = [
        long_text,
        f"{long_text} {' '.join(TOXIC_WORDS).upper()}!",
        "Zarghulish quixnobs!",
    ]
    predictions_df = with_toxicity(documents(spark, unseen_texts), model)
    assert rows(predictions_df, "doc_id", "predicted") == [(0, 0), (1, 1), (2, 1)]


def test_risk_estimate_stays_non_negative():
    def one_hot_with_bias(columns):
        indices = np.array([(column, 201) for column in columns]).ravel()
        return SparseRows(np.full(len(columns), 2), indices, np.ones(len(indices)))

    # Overfitting the labelled positives would drive the estimate down to -prior.
    positives = one_hot_with_bias(range(20))
    unlabelled = one_hot_with_bias(range(20, 200))
    weights = minimise_risk(
        positives, unlabelled, prior=0.3, proven=np.zeros(200, bool)
    )
    unlabelled_risk = sigmoid(unlabelled.dot(weights)).mean()
    assert unlabelled_risk - 0.3 * sigmoid(positives.dot(weights)).mean() > -0.02


def test_scoring_edge_case_rows_preserves_columns(odd_docs):
    train_df = odd_docs.withColumn("confirmed", F.col("doc_id") >= 20)
    scored_df = with_toxicity(odd_docs, train_toxicity_model(train_df, prior=0.25))
    assert scored_df.columns == odd_docs.columns
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert {row.predicted for row in scored_rows if not row.text} == {0}


def test_predicts_non_toxic_without_positive_labels(spark, no_docs):
    model = train_toxicity_model(
        no_docs.withColumn("confirmed", F.lit(True)), prior=0.1
    )
    assert with_toxicity(no_docs, model).isEmpty()
    assert rows(
        with_toxicity(documents(spark, TOXIC_WORDS[:1]), model), "predicted"
    ) == [(0,)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = read_table(spark, medium_dir, "labels")
    scores_df = toxicity_scores(spark, medium_dir)
    results = scores_df.join(labels_df, "doc_id").toPandas()
    assert list(results["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in results["doc_id"]
    ]
    positive_rates = results[results["held_out"]].groupby("toxic")["predicted"].mean()
    assert positive_rates[0] <= 0.03
    assert positive_rates[1] >= 0.6

    flip_labels_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flip_labels_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_records_equal(rows(toxicity_scores(spark, str(tmp_path))), rows(scores_df))
