"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes the session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages but the last preserve the input columns, including extra
ones. See each operator's docstring for how it handles nulls, duplicate rows and empty tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import corpus
from orderloom.llm.decontamination import Decontaminator
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.mixing import Mixture
from orderloom.llm.token_store import ids_checksum
from orderloom.tables import read_table
from orderloom.workspace import materialize, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled good as the target."""
    return corpus.resample_by_quality(docs, read_table(spark, sf_dir, "labels")).kept()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark passage."""
    return Decontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, preserving its id."""
    return Mixture(docs, corpus.SOURCE_WEIGHTS).documents()


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store every row as token ids, and return ``doc_id, start, n_tokens, ids_crc32, ids``."""
    checksum = ids_checksum(spark, "ids").alias("ids_crc32")
    return (
        corpus.build_token_store(docs)
        .read()
        .select("doc_id", "start", "n_tokens", checksum, "ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    return _run_stages(spark, sf_dir, STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, with the token store in a folder that outlasts the application."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the token store")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    corpus.build_token_store(
        _run_stages(spark, args.data_dir, STAGES[:-1]), args.output
    )


def _run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[tuple]) -> DataFrame:
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    main()
