import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm.importance import ImportanceModel, Resampling
from orderloom.llm.queries import importance_sample
from orderloom.tables import read_table
from tests.llm.texts import EDGE_CASE_ROWS, documents, junk, prose
from tests.support import rows


def fit_importance_model(docs, target_expr):
    return ImportanceModel.fit(docs.withColumn("is_target", F.expr(target_expr)))


def test_log_weights_match_ngram_log_likelihood_ratio(spark):
    texts = ["a b c"] * 60 + ["b a"] * 30 + ["c ! d"] * 90

    def ngrams(text):
        return [*text.split(), *zip(text.split(), text.split()[1:])]

    target, raw = (
        Counter(sum(map(ngrams, corpus), [])) for corpus in (texts[:75], texts)
    )
    scale = target.total() / raw.total()
    expected = [
        sum(
            math.log((target[ngram] + 10) / (raw[ngram] * scale + 10))
            for ngram in ngrams(text)
        )
        for text in ("a b c", "c ! d", "b a b")
    ]
    model = fit_importance_model(documents(spark, texts), "doc_id < 75")
    actual = model.log_weights(pa.array(["a b c", "c! d", "b\na b"]))
    assert actual.to_pylist() == pytest.approx(expected)


def test_samples_rows_in_proportion_to_weights(spark):
    docs = documents(spark, ["yes", "no"] * 10_000)
    model = fit_importance_model(docs, "text = 'yes' OR doc_id % 4 = 1")
    sample = Resampling(docs, model, keep_share=0.03)
    decisions = sample.decisions().toPandas()
    assert decisions["kept"].sum() == sample.k == 600
    assert decisions.nlargest(600, "sample_key")["kept"].all()
    odds = math.exp(decisions["log_weight"].max() - decisions["log_weight"].min())
    sampled_counts = dict(rows(sample.kept().groupBy("text").count()))
    assert sampled_counts["yes"] / sampled_counts["no"] == pytest.approx(odds, rel=0.25)


def test_filter_mode_keeps_all_prose_and_drops_junk(spark):
    docs = documents(spark, [*map(prose, range(400)), *map(junk, range(100))])
    sample = Resampling(
        docs,
        fit_importance_model(docs, "doc_id < 150"),
        keep_share=0.5,
        plausible_from=-10,
    )
    assert sorted(rows(sample.kept(), "doc_id")) == [(doc_id,) for doc_id in range(400)]


def test_sampling_edge_case_rows_is_independent_of_partitioning(
    odd_docs, like_a_cluster
):
    model = fit_importance_model(odd_docs, "doc_id >= 20")
    sample = Resampling(odd_docs, model, keep_share=0.5)
    decisions = sample.decisions()
    assert decisions.where("sample_key IS NOT NULL").count() == len(EDGE_CASE_ROWS)
    assert rows(decisions.where("doc_id BETWEEN 0 AND 2"), "log_weight") == [(0,)] * 3
    assert sample.kept().columns == odd_docs.columns
    assert rows(sample.kept(), "doc_id") == rows(decisions.where("kept"), "doc_id")
    repartitioned_decisions = Resampling(
        odd_docs.repartition(5), model, keep_share=0.5
    ).decisions()
    assert set(rows(repartitioned_decisions)) == set(rows(decisions))


def test_empty_input_returns_empty_sample(no_docs):
    sample = Resampling(no_docs, fit_importance_model(no_docs, "true"), keep_share=0.5)
    assert sample.kept().isEmpty() and sample.decisions().isEmpty()


def test_decisions_match_held_out_labels(spark, medium_dir, tmp_path):
    labels = read_table(spark, medium_dir, "labels")
    labels.where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out_df = importance_sample(spark, str(tmp_path)).where("doc_id % 2 = 1")
    keep_rates = (
        held_out_df.join(labels, "doc_id").toPandas().groupby("quality")["kept"].mean()
    )
    assert keep_rates[1] >= 0.97
    assert keep_rates[0] <= 0.1
