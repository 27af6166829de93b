from collections import Counter

import pytest

import corpus_pipeline
from orderloom.llm.token_store import TokenStore
from orderloom.tables import read_table
from orderloom.workspace import materialize
from tests.llm.texts import documents, junk, prose, words
from tests.support import rows

BENCHMARK_QUESTION = prose("benchmark", 30)


def write_data_dir(spark, data_dir, labels, items):
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def run_pipeline_stages(spark, docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def count_doc_ids(df):
    return Counter(doc_id for (doc_id,) in rows(df, "doc_id"))


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = [prose(seed, 60 + seed % 90) for seed in range(300)]
    low_quality = [junk(seed) for seed in range(1000, 1060)]
    duplicates = [*clean[:10], *(f"{text} Extra." for text in clean[10:20])]
    leaks = [
        f"{prose(seed)} {BENCHMARK_QUESTION} {prose(-seed)}"
        for seed in range(2000, 2010)
    ]
    docs = documents(
        spark, clean + low_quality + duplicates + leaks, sources=[*"abc"] * 130
    )
    labels = [(doc_id, int(not 300 <= doc_id < 360)) for doc_id in range(0, 390, 2)]
    data_dir = write_data_dir(spark, tmp_path, labels, [(1, BENCHMARK_QUESTION)])

    filtered, deduped, decontaminated, mixed, tokens = run_pipeline_stages(
        spark, docs, data_dir
    )
    assert count_doc_ids(filtered) == Counter([*range(300), *range(360, 390)])
    assert count_doc_ids(deduped) == Counter([*range(300), *range(380, 390)])
    assert count_doc_ids(decontaminated) == Counter(range(300))
    source_shares = Counter()
    for source, text in rows(mixed, "source", "text"):
        source_shares[source] += len(words(text)) / sum(
            len(words(text)) for text in clean
        )
    assert source_shares == pytest.approx(
        {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8}, abs=0.005
    )
    assert count_doc_ids(tokens) == count_doc_ids(mixed)


def test_stages_leave_retained_edge_case_rows_unchanged(spark, odd_docs, tmp_path):
    labels = [(None, 1), (20, 1), (20, 1), (21, None), (-5, 1)]
    data_dir = write_data_dir(spark, tmp_path, labels, [(None, None), (1, prose(3))])
    *stage_outputs, tokens = run_pipeline_stages(spark, odd_docs, data_dir)
    for input_df, output_df in zip([odd_docs, *stage_outputs], stage_outputs):
        assert set(rows(output_df)) <= set(rows(input_df))
    assert [count_doc_ids(df)[20] for df in stage_outputs] == [3, 2, 1, 3]
    assert count_doc_ids(tokens) == count_doc_ids(stage_outputs[-1])


def test_all_stages_handle_empty_tables(spark, no_docs, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, [], [])
    assert all(
        result.isEmpty() for result in run_pipeline_stages(spark, no_docs, data_dir)
    )


def test_quality_stage_keeps_all_rows_without_labels(spark, odd_docs, tmp_path):
    filtered_df = corpus_pipeline.keep_good_quality(
        spark, odd_docs, write_data_dir(spark, tmp_path, [], [])
    )
    assert count_doc_ids(filtered_df) == count_doc_ids(odd_docs)


def test_end_to_end_run_produces_contiguous_quality_filtered_tokens(
    spark, small_dir, tmp_path
):
    tokens = corpus_pipeline.run(spark, small_dir).orderBy("start").toPandas()
    assert list(tokens["start"] + tokens["n_tokens"]) == list(
        tokens["ids"].map(len).cumsum()
    )
    assert tokens["doc_id"].is_monotonic_increasing
    low_quality_ids = count_doc_ids(
        read_table(spark, small_dir, "labels").where("quality = 0")
    )
    assert len(tokens) > 100
    assert tokens["doc_id"].isin(list(low_quality_ids)).mean() < 0.02

    corpus_pipeline.main([small_dir, str(tmp_path)])
    stored_tokens = TokenStore(spark, str(tmp_path)).read().orderBy("start").toPandas()
    assert stored_tokens[["doc_id", "start"]].equals(tokens[["doc_id", "start"]])
